"""Helpers for the corpus tests. All generated text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_NAMES = (
    "row digest node key term position document result score spans count text_hash match owner "
    "page payload content block codes scale held_out class_id"
).split()


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(to_arrow_table(rows, schema), schema)
    return df.withColumns(dict.fromkeys(CONFLICTING_NAMES, lit("extra")))


def write_table(data_dir: Path, name: str, rows: Iterable[tuple], schema: str) -> None:
    pq.write_table(to_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words. Different seeds produce non-overlapping word sequences."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu".split()
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def assert_matches_sql(result: DataFrame, data_dir: str | Path, query: str) -> None:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    relation = connection.sql(query)
    assert result.columns == relation.columns
    assert_same_rows(result, relation.fetchall())
