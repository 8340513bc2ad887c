"""Export the vote records as one denormalized dataset, partitioned by election."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from canvass.functions.keys import election_key_or_unknown
from canvass.operators.joins import ROWS_PER_SALT, salted_join
from canvass.plans import model
from canvass.plans.scrape import Scrape
from canvass.sources.tables import to_ddl, read_table

EXPORT_TABLE = "results_by_election"
EXPORT_COLUMNS = {
    "vid": "string",
    "eid": "string",
    "region_name": "string",
    "main_name": "string",
    "precinct_pid": "string",
    "org_nid": "string",
    "candidate_cid": "string",
    "vote_count": "bigint",
    "eligible_voters": "double",
    "external_votes": "boolean",
}


def export_results(scrape: Scrape, output: str, elections: Sequence[str] = ()) -> None:
    """Overwrite the whole export, or only the partitions of the given elections.

    Records without metadata are written to the ``eid=unknown`` partition.
    """
    precincts = model.with_electorate(
        scrape.precincts, scrape.summaries, scrape.vocabulary
    )
    precincts = precincts.withColumnRenamed("meta_id", "precinct_pid")
    # Records are not aggregated here, so the national postal count page is a skewed join key and needs salting.
    records = salted_join(
        scrape.numbered_votes, precincts, "precinct_pid", ["vid"], ROWS_PER_SALT, "left"
    )
    export_df = records.withColumn("eid", election_key_or_unknown(col("eid"))).select(
        *EXPORT_COLUMNS
    )
    if elections:
        export_df = export_df.filter(col("eid").isin(list(elections)))
    # The join already distributes the records evenly, so each task writes its share of every election partition.
    writer = (
        export_df.write.partitionBy("eid")
        .mode("overwrite")
        .option("compression", "zstd")
    )
    writer.option(
        "partitionOverwriteMode", "dynamic" if elections else "static"
    ).parquet(f"{output}/{EXPORT_TABLE}")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export with its declared schema. Filtering on ``eid`` enables partition pruning."""
    return read_table(spark, f"{folder}/{EXPORT_TABLE}", to_ddl(EXPORT_COLUMNS)).select(
        *EXPORT_COLUMNS
    )
