"""Reference SQL definitions of the queries, in DuckDB's dialect, for the default profile.

Each definition is stored next to its query as ``<name>.sql``. It specifies the expected result and is not
written for scale; the tests compare the Spark output against it. An optional first line ``-- uses: a, b``
declares other definitions that it reads as tables. The dependency ``a_once_revised`` evaluates ``a`` on the
cells after page revisions have been merged.
"""

import re
from functools import cache
from pathlib import Path

_REVISED_SUFFIX = "_once_revised"
_MERGED_CELLS_SQL = """-- uses: merge_page_revisions
WITH result_cells AS (SELECT * EXCLUDE (revision_id) FROM merge_page_revisions)
SELECT * FROM ({statement})
"""


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _get_sql_text(name: str) -> str:
    if name.endswith(_REVISED_SUFFIX):
        return _MERGED_CELLS_SQL.format(
            statement=build_sql_definition(name.removesuffix(_REVISED_SUFFIX))
        )
    return _load_sql_files()[name]


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    uses_match = re.match(r"-- uses: (.+)", _get_sql_text(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for the query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_get_sql_text(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
