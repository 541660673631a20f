"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowslice.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the timestamp at `time_of_day`, `day_offset` days after the worked example's date."""
    return datetime.fromisoformat(f"2021-06-21 {time_of_day}") + timedelta(
        days=day_offset
    )


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, query: str):
    """Return the DuckDB relation for a query over the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert rows are equal as multisets, comparing doubles to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_in_emit_order(keys: list[tuple]):
    """Assert slice keys are sorted by event time, flow ID (nulls first) and start time."""
    assert keys == sorted(
        keys, key=lambda key: (key[0], key[1] is not None, key[1] or "", key[2])
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str):
    relation = run_sql(data_dir, query)
    expected = relation.fetchall()
    assert expected, "the data does not exercise this query"
    assert df.columns == relation.columns
    assert_same_rows(df, expected)


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    collected_rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collected_rows
    )
