"""Measure the overlap between document filters: what each removes at every step of every possible filter order.

The texts are scanned once to compute a bitmask of failed filters. Documents with the same part and mask behave
identically in every order, so they are aggregated into *cells*, over which a recursive query enumerates the orders.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)

from canvass.functions.text import replace_ordered
from canvass.llm.frames import stage
from canvass.operators.joins import salted_join

# The output has one row per part, order and step, and the number of orders is the factorial of the number of filters.
MAX_FILTERS = 7

# Maps each loss metric to its label column. The metric counts the removed documents whose label is 1.
LOSS_LABELS = {"good_lost": "quality", "toxic_lost": "toxic"}

# Each recursion level extends every prefix with each unused letter and appends that step's metrics, computed from the
# part's cells and the bitmask of filters already ``applied``. ``LIMIT ALL`` lifts Spark's recursion row limit.
_FILTER_ORDERS_SQL = """
WITH RECURSIVE prefixes (part, filter_order, applied, steps) AS (
    SELECT part, '', 0, CAST(array() AS array<array<bigint>>) FROM {{cells}}
    UNION ALL
    SELECT part, filter_order || letter, applied | bit, array_append(steps, array({figures}))
    FROM prefixes JOIN {{cells}} USING (part)
    LATERAL VIEW inline(filter(array({filters}), candidate -> candidate.bit & applied = 0)) AS letter, bit
)
SELECT part, filter_order, posexplode(steps) AS (place, figures)
FROM (SELECT * FROM prefixes LIMIT ALL)
WHERE length(filter_order) = {n_filters}
"""
_IS_REMOVED = "cell.mask & (applied | bit) = bit"
_COUNT_CONDITIONS = {
    "kept": "cell.mask & (applied | bit) = 0",
    "removed": _IS_REMOVED,
    "redundant": "cell.mask & bit > 0 AND cell.mask & applied > 0",
    "unique_fails": "cell.mask = bit",
}


def has_fewer_words(min_words: int) -> Column:
    """Return a filter that rejects documents with fewer than ``min_words`` words."""
    return size("words") < min_words


def has_few_distinct_words(percent: int) -> Column:
    """Return a filter that rejects documents in which less than ``percent`` percent of the words are distinct."""
    return 100 * size(array_distinct("words")).cast("long") < percent * size(
        "words"
    ).cast("long")


def has_many_capitals(percent: int) -> Column:
    """Return a filter that rejects documents in which more than ``percent`` percent of the code points are A-Z."""
    return 100 * regexp_count("text", lit("[A-Z]")).cast("long") > percent * length(
        "text"
    ).cast("long")


def has_any_of(characters: str) -> Column:
    """Return a filter that rejects documents containing any of the given characters."""
    return reduce(operator.or_, map(col("text").contains, characters), lit(False))


def compute_failure_masks(
    docs: DataFrame, filters: Sequence[Column], part_column: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``mask`` for every row. Bit n of the mask is set if the full text fails filter n.

    A filter is a condition on ``text`` and ``words`` (the text split on ASCII whitespace); a null result counts as a
    pass. One extra bit, above the filter bits, flags duplicates: texts that also occur with a smaller ``doc_id`` in
    any part. Identical rows therefore get the same mask, and a row with a null id is neither duplicate nor original.

    A null text or part is treated as an empty string. Other columns are ignored.
    """
    text, part = (
        coalesce(col(column).cast("string"), lit(""))
        for column in ("text", part_column)
    )
    words = array_remove(
        split(
            replace_ordered(col("text"), [(char, " ") for char in "\t\n\v\f\r"]), " "
        ),
        "",
    )
    texts = docs.select("doc_id", part.alias("part"), text.alias("text")).withColumn(
        "words", words
    )
    mask = sum(
        (when(condition, 1 << n).otherwise(0) for n, condition in enumerate(filters)),
        lit(0),
    )
    masks = stage(
        texts.select(
            "doc_id",
            "part",
            mask.alias("mask"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )

    id_ranges = masks.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = salted_join(
        masks, id_ranges.filter("first_id < last_id"), "digest", ["doc_id"], how="left"
    )
    duplicate_bit = when(col("doc_id") > col("first_id"), 1 << len(filters)).otherwise(
        0
    )
    return joined.select("doc_id", "part", (col("mask") + duplicate_bit).alias("mask"))


def _aggregate_mask_counts(
    masks: DataFrame, labels: DataFrame, losses: Mapping[str, str]
) -> DataFrame:
    """Return one row per part with an array of cells: the document and positive label counts for each distinct mask."""
    flags = {
        f"marked_{n}": col(column).cast("int") == 1
        for n, column in enumerate(losses.values())
    }
    if flags:
        doc_flags = labels.groupBy("doc_id").agg(
            *(bool_or(flag).alias(name) for name, flag in flags.items())
        )
        masks = masks.join(doc_flags.hint("merge"), "doc_id", "left")
    cells = masks.groupBy("part", "mask").agg(
        count("*").alias("n_docs"), *(count_if(n).alias(n) for n in flags)
    )
    return cells.groupBy("part").agg(
        collect_list(struct("mask", "n_docs", *flags)).alias("cells")
    )


def audit_filter_orders(
    masks: DataFrame,
    letters: str,
    labels: DataFrame,
    losses: Mapping[str, str] = LOSS_LABELS,
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    A part's documents are counted as ``kept`` if they remain after the step, ``removed`` if the step drops them,
    ``redundant`` if they fail its filter but were dropped earlier, and ``unique_fails`` if they fail only that filter.
    Each entry of ``losses`` counts the removed documents labeled 1 by any row of ``labels``; missing and null labels
    are not counted. ``shapley`` is the total that the step's filter removes across all orders, which equals its
    Shapley value times the number of orders. An empty ``masks`` produces no rows.

    Args:
        masks: the output of :func:`compute_failure_masks`. Every row is counted, including duplicates.
        letters: a distinct letter for each mask bit, starting from the least significant.
    """
    if not letters.isalnum() or not len(set(letters)) == len(letters) <= MAX_FILTERS:
        raise ValueError(f"name the filters by 1 to {MAX_FILTERS} different letters")
    metrics = {
        name: ("n_docs", condition) for name, condition in _COUNT_CONDITIONS.items()
    }
    metrics |= {name: (f"marked_{n}", _IS_REMOVED) for n, name in enumerate(losses)}
    totals = (
        f"aggregate(cells, 0L, (n, cell) -> n + IF({condition}, cell.{field}, 0))"
        for field, condition in metrics.values()
    )
    filters = (
        f"named_struct('letter', '{letter}', 'bit', {1 << n})"
        for n, letter in enumerate(letters)
    )
    query = _FILTER_ORDERS_SQL.format(
        figures=", ".join(totals), filters=", ".join(filters), n_filters=len(letters)
    )

    cells = stage(
        _aggregate_mask_counts(masks.select("doc_id", "part", "mask"), labels, losses)
    )
    metric_columns = (col("figures")[n].alias(name) for n, name in enumerate(metrics))
    steps = masks.sparkSession.sql(query, cells=cells)
    steps = steps.select(
        "part", "filter_order", (col("place") + 1).alias("step"), *metric_columns
    )
    filter_window = Window.partitionBy("part", expr("substring(filter_order, step, 1)"))
    return steps.withColumn("shapley", F.sum("removed").over(filter_window))
