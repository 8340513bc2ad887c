"""Predefined queries. Each takes a SparkSession, an input folder and an optional profile, and returns a DataFrame.

Queries that build a table write it to a scratch folder and return the stored result. To persist these tables,
run the equivalent job from ``canvass.jobs`` or ``canvass.streaming`` with an output folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from canvass.queries import (
    candidates,
    cells,
    crawl,
    model,
    parties,
    precincts,
    quality,
    results,
    revisions,
    rules,
    steps,
    streams,
    turnout,
)

TABLE_MODULES = (crawl, cells, steps, model, revisions, streams)
REPORT_MODULES = (quality, rules, precincts, results, turnout, parties, candidates)
QUERY_MODULES = TABLE_MODULES + REPORT_MODULES


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
