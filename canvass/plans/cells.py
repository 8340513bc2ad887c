"""Parse raw cells into counts and classify them as votes, page summaries or rejected cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from canvass.functions.keys import vote_id
from canvass.functions.names import canonical_org_name
from canvass.functions.tallies import top_by_votes
from canvass.functions.text import parse_count
from canvass.operators.cells import (
    POSITION_KEY,
    lift_labels,
    lift_labels_by_value,
    promote_headers,
    with_cell_roles,
)
from canvass.operators.ordering import with_row_number
from canvass.profiles import Profile, Rulebook
from canvass.sources.tables import materialize

ORGANIZATION_LABELS = ("nominated_by", "party_list", "list_name")

# Vote ids are assigned by cell position, so they don't depend on the input order.
VOTE_ORDER = ("precinct_pid", "table_no", "row_no", "variable", "vote_count")

REJECTED_COLUMNS = {
    "meta_id": "string",
    "table_no": "bigint",
    "row_no": "bigint",
    "variable": "string",
    "value": "string",
    "reason": "string",
}


def _get_header_renames(profile: Profile) -> list[tuple[str, str]]:
    """Return the header renames: a serial column that already had its header becomes the scope column."""
    return [(profile.labels.serial, profile.labels.scope)]


def repair_headers(cells: DataFrame, profile: Profile) -> DataFrame:
    """Promote misplaced headers and return the cells as blocks under their correct headers."""
    return promote_headers(
        cells, _get_header_renames(profile), profile.placeholder_length
    )


def find_structural_cells(cells: DataFrame, profile: Profile) -> DataFrame:
    """Return the distinct raw cells whose ``role`` is ``header`` (misplaced or repeated) or ``label``."""
    return with_cell_roles(
        cells, profile.labels, _get_header_renames(profile), profile.placeholder_length
    ).dropna(subset="role")


def _has_candidate_or_organization(prefix: str = "") -> Column:
    return coalesce(
        *(prefix + column for column in ("candidate", *ORGANIZATION_LABELS))
    ).isNotNull()


def has_conflicting_labels(max_labels: int = 2) -> Column:
    """Check whether a row has more than ``max_labels`` organization labels, making its organization ambiguous."""
    label_count_sql = " + ".join(
        f"int({column} IS NOT NULL)" for column in ORGANIZATION_LABELS
    )
    return expr(f"{label_count_sql} > {max_labels}")


def _with_parsed_counts(labelled_cells: DataFrame) -> DataFrame:
    kind = when(_has_candidate_or_organization(), "vote").otherwise("summary")
    parsed_cells = labelled_cells.withColumns(
        {"amount": parse_count(col("value")), "kind": kind}
    )
    return parsed_cells.withColumn(
        "is_rejected", has_conflicting_labels() | isnull("amount")
    )


def label_cells(
    repaired_cells: DataFrame, profile: Profile, by_value: bool = False
) -> DataFrame:
    """Add the row's labels, the parsed ``amount``, the ``kind`` and the ``is_rejected`` flag to each cell.

    Rows that name a candidate or an organization contain votes; all other rows are summaries.
    """
    return _with_parsed_counts(
        (lift_labels_by_value if by_value else lift_labels)(
            repaired_cells, profile.labels._asdict()
        )
    )


def materialize_by_cell_type(labelled_cells: DataFrame) -> DataFrame:
    """Materialize labelled cells partitioned by type, so reads of votes, summaries or rejects can prune the rest.

    Each task has to sort by the partition columns anyway. Also sorting by position reduces the size of this output
    and of downstream tables and shuffles.
    """
    partition_columns = ("kind", "is_rejected")
    return materialize(
        labelled_cells.sortWithinPartitions(*partition_columns, *POSITION_KEY),
        partition_by=partition_columns,
        dense=True,
    )


def drop_parsed_text(labelled_cells: DataFrame) -> DataFrame:
    """Drop text the model doesn't need: remove ``serial`` and keep the raw ``value`` only for rejected cells."""
    return labelled_cells.drop("serial").withColumn(
        "value", when(col("is_rejected"), col("value"))
    )


def is_summary() -> Column:
    """Check whether a labelled cell is a page summary rather than a vote count."""
    return expr("kind = 'summary'")


def get_rejected_cells(labelled_cells: DataFrame) -> DataFrame:
    """Return the rejected cells, each with the first ``reason`` that applies."""
    reason = (
        when(has_conflicting_labels(), "three_labels")
        .when(isnull("value"), "null_value")
        .otherwise("not_a_count")
    )
    return (
        labelled_cells.filter("is_rejected")
        .withColumn("reason", reason)
        .select(*REJECTED_COLUMNS)
    )


def extract_raw_votes(labelled_cells: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per valid vote cell, with the organization name as spelled on the page."""
    return labelled_cells.filter("kind = 'vote' AND NOT is_rejected").selectExpr(
        "meta_id AS precinct_pid",
        "table_no",
        "row_no",
        "variable",
        "amount AS vote_count",
        f"concat_ws('', {', '.join(ORGANIZATION_LABELS)}) AS raw_name",
        "candidate AS candidate_cid",
        *extra_columns,
    )


def with_org_nid(vote_cells: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Add the canonical name of each vote's organization."""
    return vote_cells.withColumn(
        "org_nid", canonical_org_name(col("raw_name"), rulebook)
    )


def votes(
    labelled_cells: DataFrame, rulebook: Rulebook, *extra_columns: str
) -> DataFrame:
    """Return the vote cells with their canonical ``org_nid``. Ids are not assigned, since that requires a sort."""
    return with_org_nid(extract_raw_votes(labelled_cells, *extra_columns), rulebook)


def find_votes_lost_by_value_match(
    repaired_cells: DataFrame, rulebook: Rulebook, profile: Profile
) -> DataFrame:
    """Return the vote cells that are lost when label cells are removed by value instead of by header."""
    labelled_cells = _with_parsed_counts(
        lift_labels(repaired_cells, profile.labels._asdict(), also_by_value=True)
    )
    return votes(
        labelled_cells.filter(~_has_candidate_or_organization("by_value.")), rulebook
    )


def number_votes(vote_cells: DataFrame, first_number: int = 0) -> DataFrame:
    """Add a consecutive ``vid``, starting at ``first_number``."""
    numbered = with_row_number(vote_cells, VOTE_ORDER, first_number)
    return numbered.withColumn("vid", vote_id(col("number"))).drop("number")


def split_records_and_rejects(
    labelled_cells: DataFrame, rulebook: Rulebook
) -> tuple[DataFrame, DataFrame]:
    """Return the votes with their ids and the rejected vote cells, both from one copy sorted with rejects last."""
    vote_cells = labelled_cells.filter(~is_summary()).drop("serial", "scope")
    numbered = with_row_number(
        vote_cells, ["is_rejected", *POSITION_KEY, "amount"]
    ).withColumn("vid", vote_id(col("number")))
    return votes(numbered, rulebook, "vid"), get_rejected_cells(numbered)


def sum_votes_by_precinct(vote_cells: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate ``votes`` and ``n_records`` by precinct and the given columns.

    Analyses start from these aggregates, which limit skew: even the largest page has at most one row per ballot entry.
    """
    return vote_cells.groupBy("precinct_pid", *group_columns).agg(
        expr("sum(vote_count) AS votes"), expr("count(*) AS n_records")
    )


def find_precinct_leaders(vote_cells: DataFrame) -> DataFrame:
    """Return the organization with the most votes in each precinct as ``leader``."""
    org_votes = sum_votes_by_precinct(vote_cells, "org_nid")
    return org_votes.groupBy("precinct_pid").agg(
        top_by_votes(col("org_nid"), col("votes")).alias("leader")
    )
