from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumflow.jobs import get_reference_sql
from forumflow.llm.tables import SCHEMAS

# Column names that the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "key count size score weight copies draw row variant digest block bucket start length piece "
    "target label votes rank offset sequence_id spans kept ids decoded term terms shard segment "
    "phrase words"
).split()


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def table(corpus_dir):
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def by_sql(corpus_dir):
    """Return a function that runs a job's reference SQL on the corpus in DuckDB."""

    def run_reference_sql(job):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
                )
            return connection.execute(get_reference_sql(job)).fetchall()

    return run_reference_sql


@pytest.fixture(scope="session")
def corpus(table):
    return [(row["doc_id"], row["text"]) for row in table("documents")]


@pytest.fixture(scope="session")
def documents(spark):
    """Return a DataFrame factory that null-pads partial document rows and adds clashing columns."""

    def build_documents(rows):
        padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
        arrow_table = spark.createDataFrame(padded_rows, SCHEMAS["documents"]).toArrow()
        return spark.createDataFrame(arrow_table).withColumns(
            dict.fromkeys(CLASHING_COLUMNS, F.lit("x"))
        )

    return build_documents


@pytest.fixture(scope="session")
def odd_texts():
    """Return edge-case texts: null, empty, whitespace-only, unusual characters and very long."""
    long_text = " ".join(f"w{number * number % 99_991}" for number in range(60_000))
    return [None, "", " \t\n", "a", "12 34", "가나 😀 é\x00", "z" * 3_000, long_text]
