"""Page-level summary measures: electorate, turnout and ballot counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from canvass.functions import sql
from canvass.functions.text import replace_ordered
from canvass.operators.reshape import pivot_mean, row_max
from canvass.plans.cells import is_summary
from canvass.profiles import DEFAULT, Measures, Profile, Rulebook, Vocabulary
from canvass.sources.tables import collect_bounded, materialize

MAX_WIDE_COLUMNS = 10_000


def extract_readings(labelled_cells: DataFrame, profile: Profile) -> DataFrame:
    """Select ``meta_id``, ``variable`` and ``amount`` from the valid ballot-level summary cells."""
    in_scope = f"scope IS NULL OR {sql.is_in('scope', profile.counted_scopes)}"
    summary_cells = labelled_cells.filter(is_summary()).filter(
        f"NOT is_rejected AND ({in_scope})"
    )
    return summary_cells.selectExpr("meta_id", "variable", "amount")


def _normalize_readings(raw_readings: DataFrame, rulebook: Rulebook) -> DataFrame:
    measure = replace_ordered(col("variable"), rulebook.header)
    return raw_readings.select("meta_id", measure.alias("measure"), "amount")


def extract_measures(
    labelled_cells: DataFrame, rulebook: Rulebook, profile: Profile
) -> DataFrame:
    """Extract the summary readings and normalize each header to a ``measure``."""
    return _normalize_readings(extract_readings(labelled_cells, profile), rulebook)


def compute_electorates(
    raw_readings: DataFrame, rulebook: Rulebook, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each page's ``eligible_voters`` from readings with raw headers."""
    return build_page_summaries(
        _normalize_readings(raw_readings, rulebook), vocabulary, DEFAULT
    ).select("meta_id", "eligible_voters")


def measures(summary_cells: DataFrame) -> DataFrame:
    """Return the mean amount and cell count per page and measure."""
    return summary_cells.groupBy("meta_id", "measure").agg(
        avg("amount").alias("amount"), count("*").alias("n_cells")
    )


def build_page_summaries(
    summary_cells: DataFrame, vocabulary: Vocabulary, profile: Profile
) -> DataFrame:
    """Pivot to one row per page, with its electorate and a column for each of the profile's measures.

    Pages report the electorate under several headers, some of which exclude voters, so the maximum is
    used. On a tie, ``electorate_measure`` is the header that sorts first.
    """
    electorate_terms = {
        f"electorate_{n}": term for n, term in enumerate(sorted(vocabulary.electorate))
    }
    matching_terms = [
        when(expr(f"{column} = eligible_voters"), term)
        for column, term in electorate_terms.items()
    ]
    headers = {
        column: header
        for column, header in profile.measures._asdict().items()
        if header is not None
    }
    return (
        pivot_mean(
            summary_cells, ["meta_id"], "measure", "amount", headers | electorate_terms
        )
        .withColumns(
            {
                column: lit(None).cast("double")
                for column in Measures._fields
                if column not in headers
            }
        )
        .withColumn(
            "eligible_voters",
            row_max([col(column) for column in electorate_terms]).cast("double"),
        )
        .withColumn(
            "electorate_measure", coalesce(*matching_terms, lit(None).cast("string"))
        )
        .selectExpr(
            "meta_id", "eligible_voters", "electorate_measure", *Measures._fields
        )
    )


def compute_turnout_fractions(
    summary_cells: DataFrame, vocabulary: Vocabulary, profile: Profile
) -> DataFrame:
    """Return each page's turnout as an integer ``numerator`` and ``denominator``, exact even for a ratio of means."""
    measure = col("measure")
    is_turnout = measure == profile.measures.appeared
    is_electorate = measure.isin(list(vocabulary.electorate))
    mean_stats = struct(
        avg("amount").alias("value"),
        F.sum(col("amount").cast("decimal(18, 0)")).alias("total"),
        count("*").cast("int").alias("n_cells"),
    )
    return (
        summary_cells.filter(is_turnout | is_electorate)
        .groupBy("meta_id", measure)
        .agg(mean_stats.alias("mean"))
        .groupBy("meta_id")
        .agg(
            F.max(when(is_turnout, col("mean"))).alias("voters"),
            F.max(when(is_electorate, col("mean"))).alias("electorate"),
        )
        .selectExpr(
            "meta_id",
            "voters.total * electorate.n_cells AS numerator",
            "electorate.total * voters.n_cells AS denominator",
        )
    )


def split_by_turnout(
    page_measures: DataFrame, profile: Profile
) -> dict[bool, DataFrame]:
    """Split pages by whether they report a turnout, and pivot each group on the measures common to all its pages.

    Measures are selected before pivoting, because rare misspelt headers would make the column count grow
    with the data. Column names are sanitized for storage, since headers may differ only in case; each
    column's metadata holds its original ``measure``. Groups with no pages or no common measures are omitted.
    """
    has_turnout = bool_or(col("measure") == profile.measures.appeared).alias(
        "has_turnout"
    )
    page_measures = materialize(page_measures)
    pages = materialize(page_measures.groupBy("meta_id").agg(has_turnout))
    flagged_measures = materialize(page_measures.join(pages, "meta_id"))
    measure_counts = flagged_measures.groupBy("has_turnout", "measure").count()
    measure_counts = measure_counts.join(
        pages.groupBy("has_turnout").count(), ["has_turnout", "count"], "left_semi"
    )

    common_measures: dict[bool, list[str]] = {}
    for row in collect_bounded(
        measure_counts, MAX_WIDE_COLUMNS, "measures shared by all pages"
    ):
        common_measures.setdefault(row.has_turnout, []).append(row.measure)

    wide_tables = {}
    for flag in sorted(common_measures, reverse=True):
        columns = _sanitize_column_names(sorted(common_measures[flag]))
        pivoted = pivot_mean(
            flagged_measures.filter(f"has_turnout = {flag}"),
            ["meta_id"],
            "measure",
            "amount",
            columns,
        )
        annotated_cols = (
            col(name).alias(name, metadata={"measure": measure})
            for name, measure in columns.items()
        )
        wide_tables[flag] = pivoted.select("meta_id", *annotated_cols)
    return wide_tables


def _sanitize_column_names(headers: list[str]) -> dict[str, str]:
    """Return the headers keyed by unique lowercase column names made of letters, digits and underscores."""
    columns: dict[str, str] = {}
    for header in headers:
        name = "_".join(
            "".join(c if c.isalnum() else " " for c in header.lower()).split()
        )
        while name in columns or name in ("", "meta_id"):
            name += "_"
        columns[name] = header
    return columns
