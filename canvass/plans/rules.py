"""Diagnostic reports that show rule maintainers how the rewrite rules affect the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    replace,
    struct,
    upper,
    when,
    zeroifnull,
)

from canvass.functions import sql
from canvass.functions.names import canonical_org_name
from canvass.functions.text import replace_ordered
from canvass.operators.cells import flatten_blocks
from canvass.operators.joins import with_group_aggregates
from canvass.operators.reshape import union_all
from canvass.plans.cells import ORGANIZATION_LABELS, is_summary, extract_raw_votes
from canvass.profiles import Profile, Rule, Rulebook, Vocabulary
from canvass.sources.inputs import SCHEMAS
from canvass.sources.tables import to_ddl, materialize, single_row_df


def org_spellings(labelled_cells: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return each raw organization spelling with its canonical name, record count and total votes.

    The rules are applied after aggregation, so they run once per spelling rather than once per record.
    """
    return (
        extract_raw_votes(labelled_cells)
        .groupBy("raw_name")
        .agg(
            canonical_org_name(col("raw_name"), rulebook).alias("org_nid"),
            count("*").alias("n_records"),
            F.sum("vote_count").alias("votes"),
        )
    )


def build_org_name_mapping(spellings: DataFrame) -> DataFrame:
    """Flag the spellings that a rule changed, and add the number of spellings per canonical name."""
    flagged_spellings = materialize(spellings).withColumn(
        "rewritten", col("org_nid") != upper("raw_name")
    )
    return with_group_aggregates(flagged_spellings, ["org_nid"], n_spellings=count("*"))


def build_header_catalogue(
    labelled_cells: DataFrame, rulebook: Rulebook, vocabulary: Vocabulary
) -> DataFrame:
    """Return each distinct raw summary header with its normalized measure and its cell and page counts."""
    measure = replace_ordered(col("raw_header"), rulebook.header)
    return (
        labelled_cells.filter(is_summary())
        .withColumnRenamed("variable", "raw_header")
        .groupBy("raw_header")
        .agg(
            measure.alias("measure"),
            measure.isin(list(vocabulary.electorate)).alias("is_electorate"),
            count("*").alias("n_cells"),
            count_if(col("amount").isNull()).alias("n_unreadable"),
            count_distinct("meta_id").alias("n_pages"),
        )
    )


def _rules_to_array(rules: Sequence[Rule]) -> Column:
    structs_sql = ", ".join(
        f"struct({rule_no}, {', '.join(map(sql.literal, fields))})"
        for rule_no, *fields in rules
    )
    return expr(
        f"CAST(array({structs_sql}) AS array<struct<{to_ddl(SCHEMAS['rewrite_rules'])}>>)"
    )


def _find_matching_rules(text: Column, rules: list[Rule]) -> Column:
    """Return the rules that match ``text`` when applied in order, each to the output of the previous rule."""

    def apply_rule(state: Column, rule: Column) -> Column:
        is_match = (rule["old_text"] != "") & state["text"].contains(rule["old_text"])
        rewritten = replace(state["text"], rule["old_text"], rule["new_text"])
        next_state = struct(
            rewritten.alias("text"), concat(state["fired"], array(rule)).alias("fired")
        )
        return when(is_match, next_state).otherwise(state)

    initial_state = struct(text.alias("text"), _rules_to_array([]).alias("fired"))
    return aggregate(_rules_to_array(rules), initial_state, apply_rule)["fired"]


def compute_rule_usage(labelled_cells: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count the distinct inputs and the cells that each rule matches, including rules with no matches."""
    inputs = {
        "organization": (
            extract_raw_votes(labelled_cells).groupBy("raw_name").count(),
            upper("raw_name"),
        ),
        "header": (
            labelled_cells.filter(is_summary()).groupBy("variable").count(),
            col("variable"),
        ),
    }
    rule_matches = [
        text_counts.select(
            "count", inline(_find_matching_rules(text, rulebook.of(rule_set)))
        )
        for rule_set, (text_counts, text) in inputs.items()
    ]
    all_rules = single_row_df(
        labelled_cells.sparkSession, inline(_rules_to_array(rulebook.rules))
    )
    return (
        union_all([*rule_matches, all_rules])
        .groupBy("rule_no", "rule_set")
        .agg(
            count("count").alias("n_inputs"),
            zeroifnull(F.sum("count")).alias("n_cells"),
        )
    )


def rewrite_to_fixpoint(
    spellings: DataFrame, rulebook: Rulebook, max_passes: int = 10
) -> DataFrame:
    """Reapply the rules to each canonical name until it converges, for at most ``max_passes`` passes.

    All passes run in a single per-row expression. ``settled`` is false for names that cycle or have not converged.
    """

    def build_state(text: Column, n_passes: Column) -> Column:
        rewritten = replace_ordered(text, rulebook.organization)
        return struct(
            text.alias("text"), rewritten.alias("next"), n_passes.alias("n_passes")
        )

    def apply_pass(state: Column, _: Column) -> Column:
        has_changed = state["next"] != state["text"]
        return when(
            has_changed, build_state(state["next"], state["n_passes"] + 1)
        ).otherwise(state)

    final_state = aggregate(
        array_repeat(lit(0), max_passes),
        build_state(col("org_nid"), lit(0)),
        apply_pass,
    )
    return (
        spellings.select("org_nid")
        .distinct()
        .withColumn("end", final_state)
        .select(
            "org_nid",
            col("end.text").alias("final_nid"),
            "end.n_passes",
            (col("end.next") == col("end.text")).alias("settled"),
        )
    )


def find_frequent_spellings(
    repaired_blocks: DataFrame, profile: Profile, one_in: int = 1000
) -> DataFrame:
    """Return the raw organization spellings that account for at least ``1 / one_in`` of all organization cells.

    Counts are exact: with partial aggregation each task emits one count per spelling, which costs no more than a sketch.
    """
    headers = [getattr(profile.labels, label) for label in ORGANIZATION_LABELS]
    org_cells = flatten_blocks(repaired_blocks).filter(
        col("variable").isin(headers) & col("value").isNotNull()
    )
    counts = org_cells.groupBy(col("value").alias("spelling")).agg(
        count("*").alias("n_estimated")
    )
    counts = counts.withColumn("n_total", counts.agg(F.sum("n_estimated")).scalar())
    return counts.filter(col("n_estimated") * one_in >= col("n_total"))
