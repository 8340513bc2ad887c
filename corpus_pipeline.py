"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT``.

Each stage takes the session, the previous stage's output and the input folder. Its result is materialized in the
shared folder and read back, so losing an executor never recomputes an earlier stage.

All stages accept texts of any length and return empty output for empty input. All but the last pass extra columns
through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from canvass.llm import packing, passages, queries, simhash
from canvass.llm.frames import freeing_stages
from canvass.llm.quality import QualityModel
from canvass.session import build_session
from canvass.sources.tables import IterationState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    The score depends only on the text, so duplicates get the same result and null ids work. Null text counts as empty.
    """
    model = QualityModel.fit(docs, queries.read(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Null and empty texts are duplicates of each other. Rows with the same id and text are deduplicated. Rows with a
    null id are never treated as duplicates.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, max_distance=2, keep_repeated_rows=False
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage of 50 or more words in its first document only. Documents emptied by this are dropped.

    ``n_chars``, if present, is recomputed from the remaining text. Null, empty and short texts and rows with a
    null id keep their text, and rows that share an id count as one document.
    """
    deduped = passages.remove_repeated_passages(
        docs, passages_column=None, keep_emptied=False
    )
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of ``ids`` a position in a 1,024-token sequence.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only an end token.
    ``doc_id`` is the only input column retained.
    """
    return packing.pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the input folder. Only the last stage's table stays on disk."""
    docs = queries.read(spark, sf_dir, "documents")
    results = IterationState()
    for _, run_stage in STAGES:
        with freeing_stages():
            docs = results.store(run_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
