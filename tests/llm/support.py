"""Test helpers and small corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Covers null, blank, Unicode, special-token and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "It's 12,345 o'clock: they'll've  gone ... 'Twas\n\n  so.",
    "ΟΔΟΣ İstanbul STRAẞE e\N{COMBINING ACUTE ACCENT} 漢字 😀\N{NO-BREAK SPACE} \N{EM SPACE}x\x00\x1c½",
    "before <|endoftext|> after<|startoftext|><|ENDOFTEXT|></w>",
    "a" * 5001,
    "abc" * 700 + " " * 300 + "漢字" * 400,
    " ".join(f"w{n % 977}" for n in range(40_000)),
]

# The edge-case texts as documents, plus a duplicate row, a duplicate id with different text, and a null id.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (4, "another text"),
    (None, "no id at all"),
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = ["an", "ble", "é", "er", "ing", "ou", "sch", "the", "tion", "ver"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values are their own names."""
    return df.withColumns({name: lit(name) for name in names})


def read_columns(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_duckdb(folder: str, tables: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return connection.sql(sql).fetchall()


def reference_token_ids(
    tokenizer_path: object, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def run_jobs_concurrently(jobs: Mapping[str, Callable]) -> dict[str, Future]:
    """Run several small Spark jobs concurrently, which is much faster than running them sequentially."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}
