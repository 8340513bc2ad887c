"""Recover unparseable vote counts from the totals reported on the same page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, when, zeroifnull

from canvass.functions.names import canonical_org_name
from canvass.operators.cells import CELL_COLUMNS, POSITION_KEY
from canvass.operators.joins import salted_join
from canvass.operators.reshape import union_all
from canvass.plans import cells, summaries
from canvass.profiles import Profile, Rulebook

# A count has at most 18 digits.
COUNT_LIMIT = 10**18


def _compute_page_totals(
    labelled_cells: DataFrame, rulebook: Rulebook, profile: Profile
) -> DataFrame:
    """Sum the votes, and sum and count the valid-ballot totals, of pages with exactly one rejected vote cell.

    The sums use decimals because a page's counts may overflow a long or lose precision as a double.
    """
    measures = summaries.extract_measures(labelled_cells, rulebook, profile)
    inputs = [
        labelled_cells.filter("kind = 'vote' AND is_rejected").select(
            "meta_id", "is_rejected"
        ),
        cells.extract_raw_votes(labelled_cells).selectExpr(
            "precinct_pid AS meta_id", "vote_count"
        ),
        measures.filter(col("measure") == profile.measures.valid_ballots).select(
            "meta_id", "amount"
        ),
    ]
    page_totals = (
        union_all(inputs)
        .groupBy("meta_id")
        .agg(
            count("is_rejected").alias("n_rejected"),
            zeroifnull(F.sum(col("vote_count").cast("decimal(18, 0)"))).alias("votes"),
            F.sum(col("amount").cast("decimal(18, 0)")).alias("totals"),
            count("amount").alias("n_totals"),
        )
    )
    return page_totals.filter("n_rejected = 1")


def recover_counts(
    labelled_cells: DataFrame, rulebook: Rulebook, profile: Profile
) -> DataFrame:
    """Return each unparseable count of a known organization with its ``outcome`` and any recovered ``vote_count``.

    A ``recovered`` count is the page's valid ballots minus its parsed votes; the cell's raw text is ignored.
    Recovery fails if the page has multiple rejected vote cells (``several_rejected``), reports no total
    (``no_total``), or the difference is not a valid count (``inconsistent``). Repeated totals are averaged.

    Args:
        labelled_cells: Scanned several times, so it should be materialized by cell type.
    """
    profile.require_measures()
    raw_name = concat_ws("", *cells.ORGANIZATION_LABELS)
    rejected_cells = labelled_cells.filter("kind = 'vote' AND is_rejected").filter(
        ~cells.has_conflicting_labels()
    )
    org_cells = rejected_cells.select(
        *CELL_COLUMNS, canonical_org_name(raw_name, rulebook).alias("org_nid")
    )

    residual = expr("totals DIV n_totals - votes")
    outcome = (
        when(isnull("n_rejected"), "several_rejected")
        .when(isnull("totals"), "no_total")
        .when(
            expr("totals % n_totals = 0") & residual.between(0, COUNT_LIMIT - 1),
            "recovered",
        )
        .otherwise("inconsistent")
    )
    recovered_count = when(outcome == "recovered", residual.cast("bigint"))
    joined = salted_join(
        org_cells,
        _compute_page_totals(labelled_cells, rulebook, profile),
        "meta_id",
        POSITION_KEY,
        how="left",
    )
    return joined.select(
        *org_cells.columns,
        outcome.alias("outcome"),
        recovered_count.alias("vote_count")
    )
