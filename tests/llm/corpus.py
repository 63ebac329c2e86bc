"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

ID = pa.int64()
TEXT = pa.string()
FLAG = pa.int32()
SCHEMAS = {
    "documents": pa.schema(
        dict(doc_id=ID, text=TEXT, lang=TEXT, source=TEXT, n_chars=ID)
    ),
    "labels": pa.schema(dict(doc_id=ID, quality=FLAG, toxic=FLAG)),
    "benchmark": pa.schema(dict(item_id=ID, text=TEXT)),
    "pages": pa.schema(dict(page_id=ID, url=TEXT, html=TEXT)),
}

# Covers nulls, blanks, unusual whitespace, non-Latin scripts and very long texts.
EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "a\x00b \x1c c\x85d\xa0e\u2028f\u200bg",
    "ÉCOLE école ΟΔΟΣ İi STRASSE Straße 漢字 😀 e\u0301",
    "first\r\nsecond\n\n\nfirst\n",
    "x" * 20_000,
    " ".join(f"w{i * i % 999_983 % 30_011}" for i in range(60_000)),
)

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "score n_tokens n_words licenses host path rule verdict page component_id group_id shingles "
    "label statistics leaf epoch block is_target item_id distance _salt e"
).split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    words = (f"w{rng.randrange(vocab_size)}" for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words) + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + n_removed] = [f"new{rng.randrange(10**6)}"] * n_added
    return " ".join(words)


def arrow_rows(table: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing trailing columns are null."""
    schema = SCHEMAS[table]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark: SparkSession, rows, table: str = "documents") -> DataFrame:
    return spark.createDataFrame(arrow_rows(table, list(rows)))


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CLASHING_NAMES, "odd.name"], lit("kept")))


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_rows(name, list(tables.get(name, []))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()
