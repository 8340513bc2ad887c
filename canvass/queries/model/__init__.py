"""Queries for the relational model's individual tables and the jobs that load, update and export it."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from canvass.jobs.consolidate import consolidate, read_page_sources
from canvass.jobs.export import export_results, read_export
from canvass.jobs.load import (
    CHANGE_LOG,
    Load,
    build_table,
    interrupt_after,
    replace_one,
)
from canvass.jobs.releases import Edition, Release, read_model
from canvass.jobs.retract import retract_day
from canvass.jobs.revise import merge_cells, with_merged_cells
from canvass.operators.reshape import union_all
from canvass.plans import cells, model
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.session import run_concurrently
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import (
    materialize,
    read_table,
    overwrite_in_batches,
    replace_table,
    row_counts,
)


def election(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Return the elections and their polling days, keyed by year, ballot type and round."""
    return replace_one(
        Scrape(spark, folder, profile), create_scratch_folder(spark), "election"
    )


def geographical_unit(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the regions and settlements with their hashed keys and administrative levels."""
    unit_batches = model.build_geographical_units(
        Scrape(spark, folder, profile).precincts, profile
    )
    return overwrite_in_batches(
        unit_batches, f"{create_scratch_folder(spark)}/geographical_unit"
    )


def district_hierarchy(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the mapping of settlements to their parent regions."""
    return replace_one(
        Scrape(spark, folder, profile),
        create_scratch_folder(spark),
        "district_hierarchy",
    )


def election_precinct(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the precincts with their name, address, electorate, external-vote flag, place and election."""
    return replace_one(
        Scrape(spark, folder, profile),
        create_scratch_folder(spark),
        "election_precinct",
    )


def election_precinct_compat(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the precincts with nulls filled with zero, for compatibility with earlier releases."""
    return model.fill_nulls_with_zero(
        build_table(Scrape(spark, folder, profile), "election_precinct")
    )


def vote_record(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return vote records with canonical organization names and consecutive IDs. Invalid cells are quarantined."""
    scrape = Scrape(spark, folder, profile)
    output = create_scratch_folder(spark)
    records, rejects = cells.split_records_and_rejects(scrape.labelled, scrape.rulebook)
    tables = {
        "vote_record": model.TABLE_SPECS["vote_record"].project(records),
        model.QUARANTINE_TABLE: rejects,
    }
    return run_concurrently(
        spark,
        (partial(replace_table, df, f"{output}/{name}") for name, df in tables.items()),
    )[0]


def vote_record_compat(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return vote records without counts that equal a label in their row, for compatibility with earlier releases."""
    scrape = Scrape(spark, folder, profile)
    return build_table(
        scrape.using(
            labelled=cells.label_cells(scrape.repaired, profile, by_value=True)
        ),
        "vote_record",
    )


def nominating_organization(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the parties and coalitions that appear on ballots."""
    return replace_one(
        Scrape(spark, folder, profile),
        create_scratch_folder(spark),
        "nominating_organization",
    )


def affiliation(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the member parties of each organization."""
    return replace_one(
        Scrape(spark, folder, profile), create_scratch_folder(spark), "affiliation"
    )


def party(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Return the individual parties parsed from organization names."""
    return replace_one(
        Scrape(spark, folder, profile), create_scratch_folder(spark), "party"
    )


def candidate_run(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the mapping of vote records to candidates."""
    return replace_one(
        Scrape(spark, folder, profile), create_scratch_folder(spark), "candidate_run"
    )


def candidate(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return one row per distinct candidate name, as printed in the source."""
    return replace_one(
        Scrape(spark, folder, profile), create_scratch_folder(spark), "candidate"
    )


def load_model(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Load all ten model tables, and report their row counts and the vote total."""
    output = create_scratch_folder(spark)
    Load(Scrape(spark, folder, profile), output).run()
    return model.compute_table_sizes(read_model(spark, output))


def load_model_restart(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Stop a load after three tables, resume it twice, and report which run wrote each table."""
    output = create_scratch_folder(spark)
    for stop_after in (3, None, None):
        Load(Scrape(spark, folder, profile), output).run(
            resume=True, stop_after=stop_after
        )
    release = Release.current(spark, output)
    run_no_exprs = (
        when(col("table_name") == name, release.completion_note(name)["run_no"])
        for name in model.TABLE_SPECS
    )
    return row_counts(release.tables()).withColumn(
        "written_in_run", coalesce(*run_no_exprs)
    )


def _count_current_rows(spark: SparkSession, output: str, column: str) -> DataFrame:
    return materialize(row_counts(read_model(spark, output)).toDF("table_name", column))


def publish_release(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Publish revised pages after a simulated failure, and report visible row counts per stage and rows changed."""
    scrape = Scrape(spark, folder, profile)
    output = create_scratch_folder(spark)
    run_concurrently(
        spark, [Load(scrape, output).run, partial(merge_cells, scrape, output)]
    )
    revised_scrape = with_merged_cells(scrape, output)
    stage_counts = [_count_current_rows(spark, output, "rows_before")]
    with suppress(InterruptedError):
        Load(revised_scrape, output, on_written=interrupt_after("vote_record")).run()
    stage_counts.append(_count_current_rows(spark, output, "rows_after_failure"))
    Load(revised_scrape, output, log_changes=True).run(resume=True)
    stage_counts.append(_count_current_rows(spark, output, "rows_after"))

    change_log_path = Release.current(spark, output).path(CHANGE_LOG)
    changes = union_all(
        read_table(
            spark, f"{change_log_path}/{name}", "n_added bigint, n_removed bigint"
        ).withColumn("table_name", lit(name))
        for name in model.TABLE_SPECS
    )
    change_aggs = [
        F.sum(f"n_{change_type}").alias(f"rows_{change_type}")
        for change_type in ("added", "removed")
    ]
    metric_dfs = [*stage_counts, changes.groupBy("table_name").agg(*change_aggs)]
    return reduce(
        lambda acc, df: acc.join(df, "table_name", "left"), metric_dfs
    ).fillna(0)


def retract_polling_day(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Load the model, retract its earliest polling day, and report the rows and votes removed per table."""
    scrape = Scrape(spark, folder, profile)
    output = create_scratch_folder(spark)
    Load(scrape, output).run()
    initial_edition = Edition.current(spark, output)
    first_day = scrape.precincts.agg(F.min("held_date")).first()[0]
    edition = retract_day(spark, output, first_day) if first_day else initial_edition
    removed_counts = model.compute_table_sizes(
        {name: edition.removed(name) for name in model.TABLE_SPECS}
    )
    return (
        row_counts(initial_edition.tables())
        .toDF("table_name", "rows_before")
        .join(
            removed_counts.toDF("table_name", "rows_removed", "votes_removed"),
            "table_name",
        )
        .join(
            row_counts(read_model(spark, output)).toDF("table_name", "rows_after"),
            "table_name",
        )
        .select(
            "table_name", "rows_before", "rows_removed", "rows_after", "votes_removed"
        )
    )


def consolidate_sources(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Load one model from the revisions, the converted cells and the crawl, and report each page's source and votes."""
    release = consolidate(Scrape(spark, folder, profile), create_scratch_folder(spark))
    tables = release.tables()
    page_dfs = [
        read_page_sources(release),
        tables["election_precinct"].selectExpr("pid AS meta_id", "election_eid AS eid"),
        cells.sum_votes_by_precinct(tables["vote_record"]).withColumnRenamed(
            "precinct_pid", "meta_id"
        ),
    ]
    pages = reduce(lambda acc, df: acc.join(df, "meta_id", "left"), page_dfs).fillna(
        0, ["n_records", "votes"]
    )
    return pages.select("meta_id", "source", "version_id", "eid", "n_records", "votes")


def strict_load_gate(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Load the model only if all data quality checks pass, and report which checks block the load."""
    return Load(
        Scrape(spark, folder, profile), create_scratch_folder(spark)
    ).run_if_guards_pass()


def export_results_by_election(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Export votes with their precinct details as a denormalized dataset, partitioned by election."""
    output = create_scratch_folder(spark)
    export_results(Scrape(spark, folder, profile).staged(), output)
    return read_export(spark, output)
