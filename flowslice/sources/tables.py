"""Read input tables from a data folder, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from flowslice.feeds import FLOWS, POSITIONS

SCHEMAS = {
    "positions": POSITIONS.delivered_schema,
    "flows": FLOWS.delivered_schema,
    "feed_lines": (
        "folder string, file_name string, line_no bigint, line_text string, "
        "received_time timestamp_ntz"
    ),
    "cells": (
        "cell_id string, site_id bigint, area_id bigint, x_km double, y_km double, "
        "capacity_bytes bigint"
    ),
    "cell_alarms": (
        "alarm_id bigint, cell_id string, raised_time timestamp_ntz, cleared_time timestamp_ntz, "
        "detail string"
    ),
    "tariff_changes": "change_time timestamp_ntz, user_id string, tariff string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POSITIONS.name)


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOWS.name)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(flows, positions)``, matching the argument order of the library's functions."""
    return read_flows(spark, data_dir), read_positions(spark, data_dir)
