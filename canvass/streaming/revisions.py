"""Streaming jobs that are seeded from the loaded cells and consume the page revision feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from canvass.functions.keys import election_key_or_unknown
from canvass.operators.reshape import union_all
from canvass.plans import cells, revisions
from canvass.plans.revisions import REVISION_ORDER
from canvass.plans.scrape import Scrape
from canvass.profiles import Rulebook, RulesChangedError
from canvass.sources.tables import to_ddl, read_table, temporary
from canvass.sources.upserts import INITIAL_BATCH, RunningTotals, UpsertTable
from canvass.streaming.job import TableJob
from canvass.streaming.state import LatestVersionTracker, LatestRecordTracker

_TALLY_SCHEMA = {
    "eid": "string",
    "org_nid": "string",
    "votes": "bigint",
    "n_precincts": "bigint",
}
_FIRST_COUNT_SCHEMA = {
    "inst_url": "string",
    "eid": "string",
    "sums": "array<struct<org_nid:string,votes:bigint>>",
}
_FIRST_LEADER_SCHEMA = {"inst_url": "string", "old_leader": "string"}


class LiveTally(TableJob):
    """Maintains national vote and precinct totals per election and organization.

    The state holds each page's election, first count and latest revision. Each batch retracts its pages' previous
    contributions and adds the new ones. Elections and rewrite rules are fixed when the job first starts.
    """

    source = "page_revisions"
    seeded_from = ("result_cells", "precinct_meta")
    output_mode = "update"
    versions = LatestRecordTracker("inst_url", REVISION_ORDER)

    def __init__(self, scrape: Scrape, output: str):
        tally = RunningTotals(
            scrape.spark, f"{output}/live_tally", _TALLY_SCHEMA, ["eid", "org_nid"]
        )
        super().__init__(scrape, output, tally)

    def read(self) -> DataFrame:
        return self.table.read().filter(col("n_precincts") > 0)

    def _first_count(self) -> DataFrame:
        vote_totals = cells.sum_votes_by_precinct(self.scrape.votes, "org_nid")
        seed_dfs = [
            vote_totals.selectExpr(
                "precinct_pid AS inst_url", "struct(org_nid, votes) AS sum"
            ),
            self.scrape.precincts.selectExpr("meta_id AS inst_url", "eid"),
        ]
        return (
            union_all(seed_dfs)
            .groupBy("inst_url")
            .agg(F.max("eid").alias("eid"), collect_list("sum").alias("sums"))
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        seeds = self._seeds("first_count", _FIRST_COUNT_SCHEMA, self._first_count)
        rulebook = self.scrape.rulebook
        pages = read_table(
            self.spark, f"{self.output}/first_count", to_ddl(_FIRST_COUNT_SCHEMA)
        )
        signed_totals = pages.selectExpr("eid", "1 AS sign", "inline(sums)")
        self.table.add(
            INITIAL_BATCH, _to_tally_deltas(signed_totals), {"rules": rulebook.rules}
        )
        if not Rulebook.of_rows(self.table.note(INITIAL_BATCH)["rules"]).works_like(
            rulebook
        ):
            raise RulesChangedError(
                f"{self.table.folder} was counted by other rules; start a new output folder"
            )
        return self.versions.track(stream_df.drop("received_at"), seeds)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        with temporary(self.versions.accepted(changes)) as updated_pages:
            stack_expr = (
                "stack(2, 1, newest.cells, -1, displaced.cells) AS (sign, cells)"
            )
            versions = updated_pages.selectExpr("inst_url", "seed.eid", stack_expr)
            version_key = struct("inst_url", "eid", "sign")
            votes = revisions.extract_revision_votes(
                versions, self.scrape.rulebook, self.profile, page=version_key
            )
            signed_totals = [
                cells.sum_votes_by_precinct(votes, "org_nid").select(
                    "precinct_pid.*", "org_nid", "votes"
                ),
                updated_pages.filter("displaced IS NULL").selectExpr(
                    "seed.eid", "-1 AS sign", "inline(seed.sums)"
                ),
            ]
            self.table.add(batch_id, _to_tally_deltas(union_all(signed_totals)))


def _to_tally_deltas(signed_totals: DataFrame) -> DataFrame:
    """Convert vote totals per page and organization to tally deltas. A negative ``sign`` marks a retraction."""
    sign = col("sign")
    return signed_totals.withColumns(
        {
            "eid": election_key_or_unknown(col("eid")),
            "votes": sign * col("votes"),
            "n_precincts": sign,
        }
    )


class LeadChanges(TableJob):
    """Maintains the precincts whose leader in the latest revision differs from that of the first count.

    The state holds each page's initial leader and the version of its latest revision.
    """

    source = "page_revisions"
    seeded_from = ("result_cells",)
    output_mode = "update"
    versions = LatestVersionTracker("inst_url", REVISION_ORDER)

    def __init__(self, scrape: Scrape, output: str):
        schema = {
            **_FIRST_LEADER_SCHEMA,
            "new_leader": "string",
            "revision_id": "bigint",
        }
        super().__init__(
            scrape,
            output,
            UpsertTable(scrape.spark, f"{output}/lead_changes", schema, ["inst_url"]),
        )

    def _first_leaders(self) -> DataFrame:
        return cells.find_precinct_leaders(self.scrape.votes).toDF(
            *_FIRST_LEADER_SCHEMA
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return self.versions.track(
            stream_df,
            self._seeds("first_leaders", _FIRST_LEADER_SCHEMA, self._first_leaders),
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        with temporary(
            self.versions.accepted(changes).filter("seed IS NOT NULL")
        ) as latest_revisions:
            votes = revisions.extract_revision_votes(
                latest_revisions, self.scrape.rulebook, self.profile
            )
            lead_changes = (
                cells.find_precinct_leaders(votes)
                .toDF("inst_url", "new_leader")
                .join(
                    latest_revisions.select(
                        "inst_url", "revision_id", "seed.old_leader"
                    ),
                    "inst_url",
                )
                .filter(col("old_leader") != col("new_leader"))
            )
            self.table.upsert(batch_id, lead_changes, replaced=latest_revisions)
