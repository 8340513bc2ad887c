"""Table specifications and validation of their unique key, not-null and foreign key constraints."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, zeroifnull

from canvass.operators import joins
from canvass.operators.key_sets import KeySet
from canvass.operators.reshape import union_all
from canvass.sources.tables import conform_to_schema, materialize, single_row_df

_CHECK_COLUMNS = {"table_name": "string", "column_name": "string", "rule": "string"}
VIOLATION_COLUMNS = {**_CHECK_COLUMNS, "value": "string", "n_rows": "bigint"}
REPORT_COLUMNS = {**_CHECK_COLUMNS, "n_violations": "bigint"}


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a table.

    Attributes:
        columns: column names and types, in order.
        key: the unique key column, if there is one.
        optional: the nullable columns.
        foreign_keys: maps each foreign key column to the table it references.
    """

    columns: dict[str, str]
    key: str | None = None
    optional: tuple[str, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)

    def project(self, rows: DataFrame) -> DataFrame:
        """Select exactly the declared columns, cast to the declared types."""
        return conform_to_schema(rows, self.columns)


class _ConstraintCheck(NamedTuple):
    """A single constraint. Checks on the same ``domain`` of values are counted in separate slots."""

    table_name: str
    column_name: str
    rule: str
    domain: str
    slot: int


def _build_checks(specs: Mapping[str, TableSpec]) -> list[_ConstraintCheck]:
    """Build one check per constraint. Keys use slot 0; a column's nulls form a keyless domain, so all count as orphans."""
    checks, last_slot = [], Counter()
    for name, spec in specs.items():
        if spec.key:
            checks.append(_ConstraintCheck(name, spec.key, "duplicate_key", name, 0))
        for column, target in spec.foreign_keys.items():
            last_slot[target] += 1
            checks.append(
                _ConstraintCheck(name, column, "orphan", target, last_slot[target])
            )
        required_columns = (
            column for column in spec.columns if column not in spec.optional
        )
        checks += [
            _ConstraintCheck(name, column, "null_value", f"{name}.{column}", 1)
            for column in required_columns
        ]
    return checks


def _extract_table_occurrences(
    rows: DataFrame, checks: Iterable[_ConstraintCheck], sign: int
) -> DataFrame:
    occurrence_exprs = ", ".join(
        f"IF({column} IS {'' if rule == 'null_value' else 'NOT'} NULL, "
        f"named_struct('domain', '{domain}', 'slot', {slot}, 'value', string({column}), 'n_rows', {sign}L), NULL)"
        for _, column, rule, domain, slot in checks
    )
    return rows.selectExpr(f"inline(array({occurrence_exprs}))").dropna(subset="domain")


def _extract_occurrences(
    tables: Mapping[str, DataFrame], checks: list[_ConstraintCheck], sign: int = 1
) -> list[DataFrame]:
    """Return, per table, a row of ``domain``, ``slot``, ``value`` and ``n_rows`` for each value that a check counts."""
    checks_by_table = groupby(checks, lambda check: check.table_name)
    return [
        _extract_table_occurrences(tables[name], table_checks, sign)
        for name, table_checks in checks_by_table
        if name in tables
    ]


def _extract_changed_occurrences(
    changes: Mapping[str, DataFrame], checks: list[_ConstraintCheck], sign: int = 1
) -> list[DataFrame]:
    """Extract occurrences only for the columns present in the changed rows."""
    present_columns = {
        (name, column) for name, rows in changes.items() for column in rows.columns
    }
    return _extract_occurrences(
        changes,
        [
            check
            for check in checks
            if (check.table_name, check.column_name) in present_columns
        ],
        sign,
    )


def _lookup_stored_occurrences(
    stored_tables: Mapping[str, DataFrame],
    checks: list[_ConstraintCheck],
    lookup_values: DataFrame,
) -> list[DataFrame]:
    """Find stored occurrences of ``lookup_values``. Parquet statistics prune files outside each domain's range."""
    values = materialize(lookup_values.select("domain", "value").dropna().distinct())
    domain_stats = (
        values.groupBy("domain")
        .agg(F.min("value"), F.max("value"), joins.broadcast_bytes(values))
        .collect()
    )
    ranges = {
        domain: (min_value, max_value)
        for domain, min_value, max_value, _ in domain_stats
    }
    in_range = [
        stored_tables[name]
        .selectExpr(
            f"'{domain}' AS domain",
            f"{slot} AS slot",
            f"string({column}) AS value",
            "1L AS n_rows",
        )
        .filter(col("value").between(*ranges[domain]))
        for name, column, _, domain, slot in checks
        if domain in ranges
    ]
    if not in_range:
        return []
    key_set = KeySet(
        values, min(ranges), max(ranges), sum(n_bytes for *_, n_bytes in domain_stats)
    )
    if key_set.is_small:
        return [
            union_all(in_range).join(
                broadcast(values), ["domain", "value"], "left_semi"
            )
        ]
    prefiltered = key_set.sift(union_all(in_range), "domain", "value")
    if any(check.slot for check in checks):
        counts = prefiltered.groupBy("domain", "slot", "value").agg(
            F.sum("n_rows").alias("n_rows")
        )
        return [counts.join(values.hint("merge"), ["domain", "value"], "left_semi")]
    # The prefilter's false positives are unique keys, so counting them is harmless, and a join would shuffle them anyway.
    return [prefiltered]


def _with_check_metadata(
    rows: DataFrame, checks: list[_ConstraintCheck], *key_fields: str
) -> DataFrame:
    """Add the remaining fields of the check identified by ``key_fields``. The checks are inlined as a map literal."""

    def to_struct_sql(check: _ConstraintCheck, names: Iterable[str]) -> str:
        return (
            "named_struct("
            + ", ".join(f"'{name}', {getattr(check, name)!r}" for name in names)
            + ")"
        )

    value_fields = [name for name in _ConstraintCheck._fields if name not in key_fields]
    entries = ", ".join(
        f"{to_struct_sql(check, key_fields)}, {to_struct_sql(check, value_fields)}"
        for check in checks
    )
    return rows.selectExpr(
        "*", f"inline(array(map({entries})[struct({', '.join(key_fields)})]))"
    )


def _violations(occurrences: DataFrame, checks: list[_ConstraintCheck]) -> DataFrame:
    slots = range(1 + max(check.slot for check in checks))
    counts = array(*(expr(f"sum(IF(slot = {slot}, n_rows, 0))") for slot in slots))
    violations = (
        occurrences.groupBy("domain", "value")
        .agg(counts.alias("counts"))
        .selectExpr(
            "domain",
            "value",
            "counts[0] AS n_keys",
            "posexplode(counts) AS (slot, n_rows)",
        )
        .filter("IF(slot = 0, n_rows > 1, n_rows > 0 AND n_keys = 0)")
    )
    return conform_to_schema(
        _with_check_metadata(violations, checks, "domain", "slot"), VIOLATION_COLUMNS
    )


def find_violations(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return each ``value`` that violates a declared constraint, with its row count in ``n_rows``.

    The ``rule`` is ``duplicate_key`` for a key that occurs more than once, ``null_value`` for the nulls of a required
    column, and ``orphan`` for a foreign key that has no matching key.

    Each table is scanned once, with no joins. Keys and foreign keys are counted per value in the same
    aggregation, so a heavily referenced value is reduced to a count before the shuffle.
    """
    checks = _build_checks(specs)
    return _violations(
        union_all(_extract_occurrences({name: tables[name] for name in specs}, checks)),
        checks,
    )


def find_violations_incremental(
    stored_tables: Mapping[str, DataFrame],
    known_violations: DataFrame,
    specs: Mapping[str, TableSpec],
    added: Mapping[str, DataFrame],
    removed: Mapping[str, DataFrame],
) -> DataFrame:
    """Update ``known_violations`` to what :func:`find_violations` would return after adding and removing rows.

    Stored keys are counted only for the affected values, and stored foreign keys only where their target is removed.
    Existing orphans are already among the known violations, and are resolved by adding the key or removing the row.
    A key that is removed and added again, as in an update, is treated as unchanged.

    Args:
        stored_tables: the tables before the change.
        added, removed: the inserted and deleted rows per changed table. They are read several times, so materialize
            them. For an update, both may omit the unchanged columns.
    """
    if not added and not removed:
        return known_violations
    checks = _build_checks(specs)
    key_checks, foreign_key_checks = (
        [check for check in checks if check.rule == rule]
        for rule in ("duplicate_key", "orphan")
    )
    changes = union_all(
        [
            *_extract_changed_occurrences(added, checks),
            *_extract_changed_occurrences(removed, checks, sign=-1),
        ]
    )
    known_occurrences = _with_check_metadata(
        known_violations, checks, "table_name", "column_name", "rule"
    ).select(*changes.columns)

    affected_values = changes.filter("slot = 0 OR n_rows > 0").union(
        known_occurrences.filter("slot = 0")
    )
    occurrences = [
        changes,
        known_occurrences.filter("slot > 0"),
        *_lookup_stored_occurrences(stored_tables, key_checks, affected_values),
    ]
    if removed:
        key_deltas = (
            changes.filter("slot = 0")
            .groupBy("domain", "value")
            .agg(F.sum("n_rows").alias("balance"))
        )
        occurrences += _lookup_stored_occurrences(
            stored_tables, foreign_key_checks, key_deltas.filter("balance < 0")
        )
    return _violations(union_all(occurrences), checks)


def compare_violations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each violation in either input, with its ``rows_before`` and ``rows_after``.

    The ``outcome`` is ``caused`` for a new violation, ``healed`` for a resolved one and ``remains`` otherwise.
    """
    sides = {"rows_before": before, "rows_after": after}
    outcome = expr(
        "CASE WHEN rows_before = 0 THEN 'caused' WHEN rows_after = 0 THEN 'healed' ELSE 'remains' END"
    )
    return (
        union_all(
            violations.withColumnRenamed("n_rows", side)
            for side, violations in sides.items()
        )
        .groupBy(*_CHECK_COLUMNS, "value")
        .agg(*(zeroifnull(F.sum(side)).alias(side) for side in sides))
        .withColumn("outcome", outcome)
    )


def count_violations(
    violations: DataFrame, specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return ``n_violations`` per declared constraint, including zeros. A duplicate key counts once, others per row."""
    group_columns = [name for name in REPORT_COLUMNS if name != "n_violations"]
    check_structs = ", ".join(
        f"struct{check[: len(group_columns)]!r}" for check in _build_checks(specs)
    )
    zero_counts = single_row_df(
        violations.sparkSession, expr(f"inline(array({check_structs}))"), lit(0)
    )
    weighted = violations.selectExpr(
        *group_columns, "IF(rule = 'duplicate_key', 1, n_rows) AS n"
    )
    return (
        weighted.union(zero_counts)
        .groupBy(*group_columns)
        .agg(F.sum("n").alias("n_violations"))
    )


def check_constraints(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Count the violations of every declared constraint, including constraints that have none."""
    return count_violations(find_violations(tables, specs), specs)
