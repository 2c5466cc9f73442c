"""Synthetic documents for tests."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import length, lit

_SYLLABLES = "ka lo mi ne su ta ri po ve du an el or ig um".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row key counts spans size digest lane file sort_key number kept set score words a.b N_Words".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows, plus conflicting columns."""
    schema = pa.struct(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    batch = pa.RecordBatch.from_struct_array(
        pa.array([(*row, None, None)[:4] for row in rows], schema)
    )
    docs = spark.createDataFrame(pa.Table.from_batches([batch])).repartition(partitions)
    return docs.select(
        "*",
        length("text").cast("long").alias("n_chars"),
        *(lit("x").alias(c) for c in CONFLICTING_COLUMNS),
    )


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(query).fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, turning list values into tuples so they are hashable."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
