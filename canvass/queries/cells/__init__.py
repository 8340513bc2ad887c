"""Queries for each stage of cell processing, from the raw scrape to aggregated measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from canvass.jobs.load import replace_one
from canvass.operators.cells import flatten_blocks
from canvass.operators.reshape import union_all, unpivot_non_null
from canvass.plans import summaries
from canvass.plans.model import QUARANTINE_TABLE
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import replace_table


def promote_headers(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return deduplicated cells with their column names, promoting headers that were parsed as the first row."""
    return flatten_blocks(Scrape(spark, folder, profile).repaired)


def labelled_cells(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return each cell with its row labels, parsed count and classification as a vote or a summary."""
    return Scrape(spark, folder, profile).labelled.drop("is_rejected")


def rejected_cells(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the quarantine table of invalid cells and their rejection reasons."""
    return replace_one(
        Scrape(spark, folder, profile), create_scratch_folder(spark), QUARANTINE_TABLE
    )


def summary_measures(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return one value per page and summary measure, after header normalization."""
    return summaries.measures(Scrape(spark, folder, profile).summary_cells)


def precinct_summary_wide(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return one row per page with its electorate, turnout and ballot counts."""
    return Scrape(spark, folder, profile).ballot_summaries


def split_summary_by_turnout(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Split pages by whether they report turnout, keeping the measures common to all pages in each group.

    Each group is written as a wide table with no nulls. The result is their union in long format.
    """
    scrape = Scrape(spark, folder, profile)
    output = create_scratch_folder(spark)
    measures = summaries.measures(scrape.summary_cells)
    long_dfs = [
        measures.select(
            "meta_id", "measure", lit(True).alias("has_turnout"), "amount"
        ).limit(0)
    ]
    for has_turnout, wide_df in summaries.split_by_turnout(measures, profile).items():
        stored_df = replace_table(
            wide_df, f"{output}/{'with' if has_turnout else 'without'}_turnout"
        )
        measure_by_column = {
            field.name: field.metadata["measure"] for field in wide_df.schema.fields[1:]
        }
        long_df = unpivot_non_null(stored_df, ["meta_id"], "measure", "amount").replace(
            measure_by_column, subset="measure"
        )
        long_dfs.append(long_df.withColumn("has_turnout", lit(has_turnout)))
    return union_all(long_dfs)
