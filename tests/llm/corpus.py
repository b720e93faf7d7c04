"""Synthetic documents for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from matchyard.runtime import create_local_df
from matchyard.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\x00",
    "Grüße aus 東京 🧿 \u00a0 \u2028 ▁ \ufeff",
    "  spaces   all  over \r\n\r\n",
    "x" * 30_000,
    " ".join(f"w{i}" for i in range(30_000)),
]

# Names that the operators use for internal columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row rest key count digest salt cell draw shard shingles cluster leaf line number numbers "
    "shape bad label features end formatted targets repeat a.b c`d"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate random alphabetic words, in a different sequence for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvw", k=4)) for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame, assigning ids from 0 unless given (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def clashes_survive(row):
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def read_rows(data_dir, table="documents"):
    return pq.read_table(table_path(str(data_dir), table)).to_pylist()


def write_table(data_dir, table, schema, rows):
    """Write `rows` as a Parquet table. `schema` maps column names to Arrow type names."""
    records = [dict(zip(schema, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema)),
        table_path(str(data_dir), table),
    )
    return str(data_dir)


def write_documents(data_dir, rows):
    """Write the documents table from (id, text, source) rows."""
    schema = {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
    }
    return write_table(
        data_dir, "documents", schema, [(*row, len(row[1] or "")) for row in rows]
    )
