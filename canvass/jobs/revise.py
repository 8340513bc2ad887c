"""Upsert batches of page revisions into stored tables. Only the revised pages are recomputed and written."""

from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from canvass.operators.cells import deduplicate_cells
from canvass.plans import cells, revisions
from canvass.plans.model import TABLE_SPECS
from canvass.plans.revisions import REVISION_ORDER
from canvass.plans.scrape import Scrape
from canvass.session import run_concurrently
from canvass.sources.inputs import SCHEMAS
from canvass.sources.layouts import Source
from canvass.sources.tables import read_in_small_splits, materialize
from canvass.sources.upserts import UpsertTable


def cell_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table of cells, each with its source ``revision_id``, if any."""
    columns = {**SCHEMAS["result_cells"], "revision_id": "bigint"}
    return UpsertTable(
        spark, f"{folder}/current_cells", columns, ["inst_url"], REVISION_ORDER
    )


def vote_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table of vote records, with ``revised`` flagging those that came from a revision."""
    columns = {**TABLE_SPECS["vote_record"].columns, "revised": "boolean"}
    return UpsertTable(
        spark, f"{folder}/current_votes", columns, ["precinct_pid"], REVISION_ORDER
    )


class _MergedCells(Source):
    def read(self, spark: SparkSession, name: str) -> DataFrame:
        merged = read_in_small_splits(
            spark,
            self.path,
            lambda session, path: cell_table(session, dirname(path)).read(),
        )
        return merged.select(*SCHEMAS[name])


def with_merged_cells(scrape: Scrape, folder: str) -> Scrape:
    """Return a scrape that reads its cells directly from the :func:`merge_cells` table, avoiding a second copy."""
    return scrape.reading(
        result_cells=_MergedCells(cell_table(scrape.spark, folder).folder)
    )


def merge_cells(scrape: Scrape, folder: str) -> DataFrame:
    """Upsert revised pages into the stored cell table, delete withdrawn pages, and return the table.

    The first run initializes the table from the scrape's cells. A revision is applied only if it is newer than all
    previous ones for its page, so the merge is idempotent and independent of batching and arrival order.
    """
    table = cell_table(scrape.spark, folder)
    batch_no = table.next_batch_no()
    steps = [
        lambda: materialize(
            table.newer(revisions.get_latest_revisions(scrape.revisions), batch_no)
        )
    ]
    if not table.is_initialized():
        steps.append(
            lambda: table.initialize(
                deduplicate_cells(scrape.cells).withColumnRenamed("meta_id", "inst_url")
            )
        )
    accepted, *_ = run_concurrently(scrape.spark, steps)
    table.upsert(
        batch_no,
        revisions.explode_revision_cells(
            accepted, "inst_url", "revision_id"
        ).distinct(),
        replaced=accepted,
    )
    return table.read()


def refresh_votes(scrape: Scrape, folder: str) -> DataFrame:
    """Recompute the revised pages in the stored vote table and return the table.

    The first run initializes the table from the scrape's vote records. Records of unrevised pages keep their ids.
    Each batch stores the next available id, so the ids of deleted records are never reused.
    """
    table = vote_table(scrape.spark, folder)
    if not table.is_initialized():
        table.initialize(scrape.numbered_votes.withColumn("revised", lit(False)))
    batch_no = table.next_batch_no()
    start_id = (
        table.note(batch_no - 1)["next_number"] if batch_no else table.read().count()
    )

    latest_revisions = revisions.get_latest_revisions(scrape.revisions).withColumn(
        "precinct_pid", col("inst_url")
    )
    accepted = materialize(table.newer(latest_revisions, batch_no))
    records = cells.number_votes(
        revisions.extract_revision_votes(accepted, scrape.rulebook, scrape.profile),
        start_id,
    )
    batch_metadata = {"next_number": start_id + records.count()}
    table.upsert(
        batch_no,
        records.withColumn("revised", lit(True)),
        replaced=accepted,
        note=batch_metadata,
    )
    return table.read()
