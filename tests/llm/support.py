"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from assayhouse.llm.tables import SCHEMAS
from assayhouse.sources.inputs import get_input_path
from tests.support import make_arrow_table, make_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "İ ß ǅ 😀 é\u0301 \ufeff\x00",
    "x" * 70_000,
    "ab " * 30_000,
]
# Caller column names that could collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = (
    "key hits row value kind start end count digest node toxic rank host text.x".split()
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0d]+", lower_ascii(text))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def documents(spark, texts):
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(folder, **tables):
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), get_input_path(folder, name)
        )
    return str(folder)


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_input_path(folder, name)}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()
