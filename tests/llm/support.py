"""Helpers for building small document tables and comparing results. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from offertrail.definitions import load_sql_definition

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that collide with operators' output and intermediate columns, plus two that need quoting.
CLASHING_COLUMNS = (
    *(
        "block",
        "count",
        "copy",
        "kept",
        "label",
        "length",
        "n_tokens",
        "own_kept",
        "own_text",
    ),
    *(
        "rank",
        "rate",
        "record",
        "row",
        "row_no",
        "salt",
        "Score",
        "spans",
        "a.b",
        "with space",
    ),
)

EDGE_CASE_TEXTS = [
    *(None, "", " \t\n\x0b\x0c\r", "one", "One", "a b c d", "a  b\tc\nd", "12 34 !?"),
    *(
        "É\u00a0é\u2003乗 🎁\x1c\x85 x",
        "\ufeffnul\x00inside",
        "<|endoftext|> it's <|endoftext|>",
    ),
    "word " * 300,
    "x" * 70_000,
]


def make_documents_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENT_TYPES, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(DOCUMENT_TYPES))


def documents(spark, rows):
    """Build a documents DataFrame with extra string columns that collide with operator columns."""
    table = make_documents_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(
            name, pa.array(["theirs"] * len(table), pa.string())
        )
    return spark.createDataFrame(table)


def write_documents(data_dir, rows):
    """Write the rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    pq.write_table(make_documents_table(rows), Path(data_dir) / "documents.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name="documents"):
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_edge_case_rows(first_id=10_000):
    """Return each edge-case text twice, plus a duplicate row, a conflicting ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, first_id))
    return [
        *rows,
        rows[-2],
        (first_id, "another text"),
        (None, EDGE_CASE_TEXTS[-2]),
        (None, None),
    ]


def random_words(rng, n_words):
    """Generate a list of random synthetic words."""
    return [f"w{rng.randrange(5000)}" for _ in range(n_words)]


def make_long_text(n_words=200_000):
    """Generate a deterministic text, over a megabyte by default."""
    return " ".join(random_words(random.Random(9), n_words))


def split_words(text):
    """Split text on ASCII whitespace, as a reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name):
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def run_reference_sql(name, data_dir):
    """Run a job's reference SQL in DuckDB on the documents in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(load_sql_definition(name)).fetchall()
