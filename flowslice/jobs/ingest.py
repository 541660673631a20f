"""Load a landing folder into typed tables and quarantine invalid lines."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from flowslice.feeds import ALL_FEEDS, FLOWS, MAX_ID_LENGTH, POSITIONS, Feed
from flowslice.functions.clock import HALF_HOUR
from flowslice.jobs.tables import build_slices
from flowslice.plans.attribution import Limits
from flowslice.sources.feed_csv import (
    validate_lines,
    is_feed_line,
    list_files,
    read_lines,
)
from flowslice.sources.stored import StoredTable, replace_tables

# ``file_path`` is relative to the landing folder, and ``folder`` is the name of its parent.
QUARANTINE_SCHEMA = (
    "file_path string, folder string, file_name string, line_text string, reason string"
)
FILE_COUNTS_SCHEMA = "file_path string, accepted_lines bigint, rejected_lines bigint"


class IngestedFeeds:
    """The tables that `ingest` writes to an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self.quarantine = StoredTable(spark, output, "quarantine", QUARANTINE_SCHEMA)
        self.file_counts = StoredTable(spark, output, "file_counts", FILE_COUNTS_SCHEMA)

    def records(self, feed: Feed) -> StoredTable:
        schema = f"file_path string, folder string, {feed.delivered_schema}"
        return StoredTable(self._spark, self._output, feed.name, schema)


def ingest(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    max_id_length: int = MAX_ID_LENGTH,
) -> IngestedFeeds:
    """Write valid records to their feed's table and quarantine the rest with a rejection reason.

    The files are read once and only the per-file counts are shuffled. ``file_counts`` has a row for
    every file, including files with no records.
    """
    tables = IngestedFeeds(spark, output)
    feed_tables = [tables.records(feed) for feed in feeds]
    validated_lines = validate_lines(
        read_lines(spark, landing_dir, feeds), feeds, max_id_length
    )
    replace_tables(
        [*feed_tables, tables.quarantine], _with_destination(validated_lines, feeds)
    )
    status_dfs = [
        *(
            table.read().select("file_path", lit(True).alias("accepted"))
            for table in feed_tables
        ),
        tables.quarantine.read().select("file_path", lit(False)),
        list_files(spark, landing_dir, feeds).select("file_path", lit(None)),
    ]
    tables.file_counts.replace(
        reduce(DataFrame.union, status_dfs)
        .groupBy("file_path")
        .agg(
            count_if("accepted").alias("accepted_lines"),
            count_if(~col("accepted")).alias("rejected_lines"),
        )
    )
    return tables


def attribute_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    grid: timedelta = HALF_HOUR,
    limits: Limits | None = None,
) -> DataFrame:
    """Run the full batch job: ingest both feeds, attribute the flows and write the slices."""
    get_feed_table = ingest(spark, landing_dir, output).records
    return build_slices(
        get_feed_table(FLOWS).read(),
        get_feed_table(POSITIONS).read(),
        output,
        grid,
        limits,
    )


def _with_destination(validated_lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each line's destination ``table``, keeping typed fields if valid and raw text if not."""
    is_valid = col("reason").isNull()
    feed_table_name = coalesce(*(when(is_feed_line(feed), feed.name) for feed in feeds))
    source_fields = {
        name: [f"{feed.name}.{name}" for feed in feeds if name in feed.columns]
        for feed in feeds
        for name in feed.columns
    }
    return validated_lines.select(
        *("file_path", "folder", "file_name", "received_time", "reason"),
        *(
            when(is_valid, coalesce(*fields)).alias(name)
            for name, fields in source_fields.items()
        ),
        when(~is_valid, col("line_text")).alias("line_text"),
        when(is_valid, feed_table_name).otherwise("quarantine").alias("table"),
    )
