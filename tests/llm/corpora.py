"""Helpers for building small corpora in tests. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from flatlens.frames import create_small_dataframe
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "\x00 \x1c\xa0  İ ß",
    "Дом 🏠 家",
    "12 34 !!",
    "\nedge\n",
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def words(num_words, seed, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed, syllables=_SYLLABLES):
    return " ".join(words(num_words, seed, syllables))


def make_corpus(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        2
    )


def labels(spark, values):
    dtype = "string" if any(isinstance(value, str) for value in values) else "int"
    return create_small_dataframe(
        spark, enumerate(values), f"doc_id long, label {dtype}"
    )


def collect_by_doc_id(table):
    return {row.doc_id: row for row in table.collect()}


def write_table(data_dir, name, **columns):
    pq.write_table(pa.table(columns), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_documents(data_dir, texts):
    return write_table(
        data_dir,
        "documents",
        doc_id=range(len(texts)),
        text=pa.array(texts, pa.string()),
    )


def stored(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_document_texts(data_dir):
    return [row["text"] for row in stored(data_dir, "documents")]


def assert_matches_sql(table, query, data_dir, name="documents"):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
        expected = connection.sql(query)
        assert table.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(table.select(expected.columns).collect(), expected.fetchall())
