"""Header promotion and label extraction for scraped tables stored in long format.

A cell is a row of ``meta_id`` (the page), ``table_no``, ``row_no``, ``variable`` (the column's header)
and ``value``. The cells are shuffled once, into *blocks*: one row per range of consecutive table rows,
with their ``cells`` as an array. Spark builds each block with a sort-based aggregation. Headers and labels are
then resolved inside that row, with no join or window.

Block size is bounded regardless of table size. A block spans at most ``ROWS_PER_BLOCK`` table rows and holds at
most about ``BLOCK_CELLS`` cells, since a larger one is split across its columns into *strips*. The header and label
cells that a block or strip needs from the rest of its table are replicated into it.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, desc, expr, struct, when, xxhash64

from canvass.functions import sql
from canvass.functions.text import differs_or_null, replace_ordered
from canvass.operators.joins import lookup_join
from canvass.operators.key_sets import KeySet
from canvass.operators.ordering import latest, top_k_per_group
from canvass.sources.tables import materialize

TABLE_KEY = ("meta_id", "table_no")
POSITION_KEY = (*TABLE_KEY, "row_no", "variable")
CELL_COLUMNS = (*POSITION_KEY, "value")
BLOCK_KEY = (*TABLE_KEY, "block_no")

ROWS_PER_BLOCK = 128
BLOCK_CELLS = 4096
# A single task replicates a block's label cells. Above this limit, several strips share one copy.
MAX_LABEL_COPIES = 10_000

_BLOCK_NO_SQL = f"row_no DIV {ROWS_PER_BLOCK} AS block_no"
_BLOCK_HASH_SQL = "xxhash64(meta_id, table_no, block_no)"
_STRIP_NO_SQL = "pmod(xxhash64({cell}variable, {cell}value), n_strips)"

# The header in row 0 of a cell's column; null unless the column has a placeholder name.
_HEADER_TEXT_SQL = (
    "get(header_texts, int(array_position(placeholders, cell.variable)) - 1)"
)
_IS_HEADER_SQL = "cell.row_no = 0 AND array_contains(placeholders, cell.variable) OR cell.value = header"

# A block's cells with their promoted headers, excluding the header cells and repeated headers.
_PROMOTED_CELLS_SQL = f"""
    IF(size(placeholders) = 0, cells, array_compact(zip_with(
        cells,
        transform(cells, cell -> {_HEADER_TEXT_SQL}),
        (cell, header) -> CASE
            WHEN {_IS_HEADER_SQL} THEN NULL
            ELSE struct(cell.row_no, coalesce(header, cell.variable) AS variable, cell.renamed_from, cell.value)
        END
    )))
"""

# The cells under one header, sorted descending. Most blocks have none and skip the slow, interpreted filter.
_CELLS_UNDER_HEADER_SQL = """
    CASE WHEN array_contains({cells}.variable, {header})
        THEN sort_array(filter({cells}, cell -> cell.variable = {header}), false)
    END
"""


def _evaluate_once(expression: str) -> str:
    """Wrap an expression in a generator so that Spark cannot inline it into later filters and re-evaluate it."""
    return f"explode(array({expression}))"


def _get_block_key_columns(rows: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify a block. The strip columns are present only if some block was split."""
    return (
        (*BLOCK_KEY, "n_strips", "strip_no")
        if "n_strips" in rows.columns
        else BLOCK_KEY
    )


def _pack_fields(fields: Sequence[str]) -> str:
    """Build SQL that serializes columns to a ``|``-delimited string. ``^`` escapes itself, the delimiter and null."""
    escaped = (
        f"coalesce(replace(replace(string({name}), '^', '^c'), '|', '^b'), '^n')"
        for name in fields
    )
    return f"concat_ws('|', {', '.join(escaped)})"


def _unpack_fields(text: str, fields: Sequence[str], types: Mapping[str, str]) -> str:
    """Build SQL that deserializes a string produced by :func:`_pack_fields` into a struct."""
    field_exprs = []
    for position, name in enumerate(fields, 1):
        prefix = (
            text
            if position == len(fields)
            else f"substring_index({text}, '|', {position})"
        )
        token = prefix if position == 1 else f"substring_index({prefix}, '|', -1)"
        if types[name] == "string":
            field_exprs.append(
                f"IF({token} = '^n', NULL, replace(replace({token}, '^b', '|'), '^c', '^')) AS {name}"
            )
        else:
            field_exprs.append(f"try_cast({token} AS {types[name]}) AS {name}")
    return f"struct({', '.join(field_exprs)})"


def _gather(cells: DataFrame, *fields: str) -> DataFrame:
    block_keys = _get_block_key_columns(cells)
    # Struct offsets and padding would be a large part of the shuffle, so serialize each cell to a single string.
    packed = cells.selectExpr(*block_keys, f"{_pack_fields(fields)} AS packed")
    cells_expr = f"transform(collect_set(packed), text -> {_unpack_fields('text', fields, dict(cells.dtypes))}) AS cells"
    # URLs share a long prefix, which makes them slow sort keys. A leading hash resolves most comparisons.
    return (
        packed.groupBy(expr(_BLOCK_HASH_SQL), *block_keys)
        .agg(expr(cells_expr))
        .selectExpr(*block_keys, "cells")
    )


def _count_rows_per_block(cells: DataFrame) -> DataFrame:
    """Return the row ``count`` per block. Only the key columns are read, and only counts are shuffled."""
    return cells.groupBy(expr(f"{_BLOCK_HASH_SQL} AS block_key"), "block_no").count()


def _split_wide_blocks(cells: DataFrame) -> DataFrame:
    """Hash-partition the cells of each wide block into ``n_strips`` strips by ``variable`` and ``value``.

    Duplicate rows don't count towards the number of strips, so equal tables are always split the same way.
    """
    oversized_blocks = (
        _count_rows_per_block(cells)
        .filter(f"count > {BLOCK_CELLS}")
        .select("block_key")
    )
    if oversized_blocks.isEmpty():
        return cells
    keyed = cells.withColumn("block_key", expr(_BLOCK_HASH_SQL))
    distinct_cells = lookup_join(
        keyed, materialize(oversized_blocks), "block_key", CELL_COLUMNS, "left_semi"
    ).distinct()
    strip_counts = materialize(
        distinct_cells.groupBy("block_key").agg(
            ceil(count("*") / BLOCK_CELLS).alias("n_strips")
        )
    )
    joined = (
        lookup_join(keyed, strip_counts, "block_key", CELL_COLUMNS, "left")
        .fillna(1, "n_strips")
        .drop("block_key")
    )
    return joined.withColumn("strip_no", expr(_STRIP_NO_SQL.format(cell="")))


def group_into_blocks(cells: DataFrame) -> DataFrame:
    """Group the distinct cells into blocks. Duplicate rows are removed map-side, before the shuffle."""
    return _gather(
        _split_wide_blocks(cells.selectExpr(*CELL_COLUMNS, _BLOCK_NO_SQL)),
        "row_no",
        "variable",
        "value",
    )


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks back into one row per cell."""
    return blocks.selectExpr(*TABLE_KEY, "inline(cells)").selectExpr(*CELL_COLUMNS)


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Remove duplicate cells. Only blocks with fewer distinct hashes than rows can have any, so only they are shuffled."""
    keyed = _split_wide_blocks(
        cells.selectExpr(*CELL_COLUMNS, _BLOCK_NO_SQL)
    ).withColumn("block_key", expr(_BLOCK_HASH_SQL))
    may_have_duplicates = expr(
        "size(collect_set(hash(row_no, variable, value))) < count(*) AS may_repeat"
    )
    strips = keyed.groupBy(
        "block_key", *_get_block_key_columns(keyed)[len(BLOCK_KEY) :]
    ).agg(may_have_duplicates)
    candidate_keys = KeySet.of(strips.filter("may_repeat").select("block_key"))
    deduplicated_blocks = _gather(
        candidate_keys.pick(keyed, "block_key"), "row_no", "variable", "value"
    )
    # Cluster the remaining cells by page within each partition, like the deduplicated ones, so they compress far better.
    unique_cells = candidate_keys.omit(keyed, "block_key").select(*CELL_COLUMNS)
    return unique_cells.sortWithinPartitions(
        xxhash64("meta_id"), *POSITION_KEY[1:]
    ).union(flatten_blocks(deduplicated_blocks))


def cells_of_pages(cells: DataFrame, pages: DataFrame, keep: bool = True) -> DataFrame:
    """Keep or drop the cells of the pages listed in a single-column DataFrame, without shuffling the cells."""
    page_keys = KeySet.of(pages)
    return (
        page_keys.pick(cells, "meta_id") if keep else page_keys.omit(cells, "meta_id")
    )


def _replicate_headers_to_blocks(
    cells: DataFrame, placeholder_length: int
) -> DataFrame:
    """Copy the header of each placeholder column of a large table into the blocks that have cells of that column."""
    block_keys = _get_block_key_columns(cells)
    column_keys = (*TABLE_KEY, "variable")
    needs_header_copy = (
        f"row_no >= {ROWS_PER_BLOCK} OR row_no <= -{ROWS_PER_BLOCK}"
        + " OR n_strips > 1" * ("n_strips" in block_keys)
    )
    placeholder_cells = cells.filter(f"length(variable) <= {placeholder_length}")
    targets = materialize(
        placeholder_cells.filter(needs_header_copy)
        .select(*block_keys, "variable")
        .distinct()
    )
    header_cells = lookup_join(
        placeholder_cells.filter("row_no = 0"),
        targets.select(*TABLE_KEY).distinct(),
        TABLE_KEY,
        CELL_COLUMNS,
        "left_semi",
    )
    headers = materialize(
        latest(
            header_cells.select(*CELL_COLUMNS, "renamed_from"),
            column_keys,
            ["value", "renamed_from"],
        )
    )
    return cells.unionByName(lookup_join(targets, headers, column_keys, block_keys))


def _build_blocks_with_headers(
    cells: DataFrame, renames: Sequence[tuple[str, str]], placeholder_length: int
) -> DataFrame:
    """Apply ``renames`` and group the cells into blocks, each with its ``placeholders`` and their ``header_texts``."""
    renamed_cells = (
        # Later joins would push this filter into only some branches of the plan, which would keep Spark from
        # reusing one shuffle for all of them.
        cells.filter("meta_id IS NOT NULL AND table_no IS NOT NULL")
        .selectExpr(*CELL_COLUMNS, _BLOCK_NO_SQL, "variable AS renamed_from")
        .withColumn("variable", replace_ordered(col("variable"), renames))
        # Cells that become equal only through renaming are not duplicates, so keep the original name as well.
        .withColumn("renamed_from", expr("nullif(renamed_from, variable)"))
    )
    if (
        not _count_rows_per_block(renamed_cells)
        .filter(f"count > {BLOCK_CELLS} OR block_no != 0")
        .isEmpty()
    ):
        renamed_cells = _replicate_headers_to_blocks(
            _split_wide_blocks(renamed_cells), placeholder_length
        )
    block_keys = _get_block_key_columns(renamed_cells)
    headers_expr = f"filter(cells, cell -> cell.row_no = 0 AND length(cell.variable) <= {placeholder_length})"
    return (
        _gather(renamed_cells, "row_no", "variable", "renamed_from", "value")
        .selectExpr("*", f"sort_array({headers_expr}, false) AS headers")
        .selectExpr(
            *block_keys,
            "cells",
            "headers.variable AS placeholders",
            "headers.value AS header_texts",
        )
    )


def promote_headers(
    cells: DataFrame,
    renames: Sequence[tuple[str, str]] = (),
    placeholder_length: int = 3,
) -> DataFrame:
    """Group cells into blocks and replace each placeholder column name with the header in its row 0.

    The header cell is dropped, as are later cells that repeat its text. If the header is null, the placeholder
    is kept; if there are several headers, the maximum is used. Duplicate input rows are removed.

    Args:
        cells: read more than once, so materialize anything more expensive than a scan first.
        renames: replacements applied to the input column names. They do not apply to promoted headers.
        placeholder_length: a name of at most this many characters, after renaming, is a placeholder.
    """
    blocks = _build_blocks_with_headers(cells, renames, placeholder_length)
    return blocks.selectExpr(
        *_get_block_key_columns(blocks),
        f"{_evaluate_once(_PROMOTED_CELLS_SQL)} AS cells",
    )


def with_cell_roles(
    cells: DataFrame,
    labels: Iterable[str],
    renames: Sequence[tuple[str, str]] = (),
    placeholder_length: int = 3,
) -> DataFrame:
    """Return the distinct input cells with a ``role`` that says why header promotion or label extraction drops them.

    The role is ``header`` for a header cell or a repeated header, ``label`` for a cell whose resolved header is
    one of ``labels``, and null for a cell that is kept.
    """
    is_label = sql.is_in("coalesce(header, cell.variable)", labels)
    blocks = _build_blocks_with_headers(cells, renames, placeholder_length)
    is_original = f"cell.row_no DIV {ROWS_PER_BLOCK} = block_no"
    if "n_strips" in blocks.columns:
        is_original += f" AND {_STRIP_NO_SQL.format(cell='cell.')} = strip_no"
    return (
        blocks.selectExpr("*", "explode(cells) AS cell")
        # Drop the header cells that were replicated into the other blocks of a large table.
        .filter(is_original)
        .selectExpr("*", f"{_HEADER_TEXT_SQL} AS header")
        .selectExpr(
            *TABLE_KEY,
            "cell.row_no",
            "coalesce(cell.renamed_from, cell.variable) AS variable",
            "cell.value",
            f"CASE WHEN {_IS_HEADER_SQL} THEN 'header' WHEN {is_label} THEN 'label' END AS role",
        )
    )


def _replicate_labels_to_strips(
    strips: DataFrame, headers: Collection[str]
) -> DataFrame:
    """Add the ``label_cells`` of the whole block to each of its strips.

    Only the largest values of a row's label can be selected, so a label that spans many columns is limited to those.
    """
    label_cells = strips.selectExpr(*BLOCK_KEY, "n_strips", "inline(cells)").filter(
        sql.is_in("variable", headers)
    )
    top_labels = top_k_per_group(
        label_cells.drop("renamed_from").distinct(),
        POSITION_KEY,
        [desc("value")],
        len(headers),
    )
    label_copies = (
        top_labels.groupBy(*BLOCK_KEY, "n_strips")
        .agg(expr("collect_list(struct(row_no, variable, value)) AS label_cells"))
        .selectExpr(
            *BLOCK_KEY,
            "label_cells",
            f"explode(sequence(0, least(n_strips, {MAX_LABEL_COPIES}) - 1)) AS copy_no",
        )
    )
    salted_strips = strips.withColumn("copy_no", col("strip_no") % MAX_LABEL_COPIES)
    # Size estimates ignore exploded rows, so the hint keeps Spark from broadcasting based on an underestimate.
    return salted_strips.join(
        label_copies.hint("merge"), [*BLOCK_KEY, "copy_no"], "left"
    )


def lift_labels(
    blocks: DataFrame, labels: Mapping[str, str], also_by_value: bool = False
) -> DataFrame:
    """Return one row per non-label cell, with the labels of its table row as columns.

    Args:
        labels: maps each output column name to the header of its label column. If a table row has several
            values for a label, the maximum is used.
        also_by_value: add the struct ``by_value``, with the labels that result from extracting them sequentially,
            each time also removing every cell of the table row that equals the label's value. It is null
            for a removed cell, such as a count equal to its row's serial number.
    """
    if "n_strips" not in blocks.columns:
        return _lift_block_labels(blocks, "cells", labels, also_by_value)
    strips = _replicate_labels_to_strips(blocks.filter("n_strips > 1"), labels.values())
    unsplit_cells = _lift_block_labels(
        blocks.filter("n_strips = 1"), "cells", labels, also_by_value
    )
    return unsplit_cells.union(
        _lift_block_labels(strips, "label_cells", labels, also_by_value)
    )


def _lift_block_labels(
    blocks: DataFrame, source: str, labels: Mapping[str, str], also_by_value: bool
) -> DataFrame:
    """Extract labels within each block. The array column ``source`` must hold the label cells of all its rows."""
    # Initially, each label column holds all of the block's cells under its header.
    label_array_exprs = (
        f"{_CELLS_UNDER_HEADER_SQL.format(cells=source, header=sql.literal(header))} AS {column}"
        for column, header in labels.items()
    )
    cells = (
        blocks.selectExpr("*", *label_array_exprs)
        .selectExpr(*TABLE_KEY, *labels, "inline(cells)")
        .filter(f"NOT {sql.is_in('variable', labels.values())}")
    )
    label_exprs = [
        f"get({name}.value, int(array_position({name}.row_no, row_no)) - 1) AS {name}"
        for name in labels
    ]
    if also_by_value:
        lifted_columns: list[str] = []
        for name in labels:
            remaining = f"array_except(filter({name}, cell -> cell.row_no = row_no).value, array({', '.join(lifted_columns)}))"
            lifted_columns.append(f"lifted_{name}")
            cells = cells.withColumn(
                lifted_columns[-1], expr(_evaluate_once(f"array_max({remaining})"))
            )
        is_retained = reduce(
            and_,
            (differs_or_null(col("value"), col(column)) for column in lifted_columns),
        )
        by_value = struct(
            *(col(column).alias(name) for column, name in zip(lifted_columns, labels))
        )
        cells = cells.withColumn("by_value", when(is_retained, by_value))
        label_exprs = [*label_exprs, "by_value"]
    return cells.selectExpr(*CELL_COLUMNS, *label_exprs)


def lift_labels_by_value(blocks: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Extract labels by value, which drops counts equal to a label. Use only to reproduce tables built that way."""
    return (
        lift_labels(blocks, labels, also_by_value=True)
        .filter("by_value IS NOT NULL")
        .select(*CELL_COLUMNS, "by_value.*")
    )
