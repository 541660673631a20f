"""Read the CSV feeds from a landing folder and validate them against their declared schemas.

The format is stricter and simpler than what Spark's CSV reader implements: the first line is
always skipped as a header, every comma is a delimiter, quotes are ordinary characters and nothing
is trimmed. Files are therefore read as text and parsed with column expressions, which also
preserves the raw line for quarantine.

A file's received time comes from a ``received=yyyyMMddTHHmmss`` folder in its path, falling back
to its modification time.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring_index,
    to_timestamp_ntz,
    unix_seconds,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from flowslice.feeds import ALL_FEEDS, MAX_BATCH_BYTES, MAX_ID_LENGTH, Feed
from flowslice.functions.clock import EPOCH, SECOND, timestamp_ntz_lit, shift_time
from flowslice.sources.paths import StoragePath

# The only accepted formats for timestamps (yyyy-MM-dd HH:mm:ss) and integers.
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

RECEIVED_FORMAT = "yyyyMMdd'T'HHmmss"
RECEIVED_PATTERN = r"\A[0-9]{8}T[0-9]{6}\z"
# Prefix for folder names that are URL-encoded because the original name is not path-safe.
ESCAPED_PREFIX = "escaped="


def read_lines(
    spark: SparkSession, landing: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Recursively read the record lines of the feed files under ``landing``."""
    return filter_record_lines(_read_raw_lines(spark.read, landing, feeds))


def read_lines_stream(
    spark: SparkSession,
    landing: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream all lines of the landing files. Pass each micro-batch to `filter_record_lines`."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return _read_raw_lines(reader, landing, feeds)


def list_files(
    spark: SparkSession, landing: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Return the ``file_path`` of every feed file, including empty files."""
    uris = pa.array(
        _read_text_files(spark.read, landing, feeds).inputFiles(), pa.string()
    )
    files = spark.createDataFrame(pa.table({"uri": uris}))
    return files.select(
        _decode_uri(_relative_path(col("uri"), spark, landing)).alias("file_path")
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header and empty lines without a shuffle.

    ``lines`` must come directly from the reader. A task reads its splits sequentially and in line
    order, so a header is the row where ``_head_of``, set only in a file's first split, changes.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = pa.array([0], pa.int64())
        for batch in filter(len, batches):
            file_hashes = batch["_head_of"]
            same_file = pc.equal(
                file_hashes, pa.concat_arrays([previous_hash, file_hashes[:-1]])
            )
            previous_hash = file_hashes[-1:]
            yield batch.filter(pc.or_(same_file, pc.equal(file_hashes, 0)))

    records = lines.mapInArrow(drop_headers, lines.schema)
    return records.filter(col("line_text") != "").drop("_head_of")


def validate_lines(
    lines: DataFrame,
    feeds: Sequence[Feed] = ALL_FEEDS,
    max_id_length: int = MAX_ID_LENGTH,
) -> DataFrame:
    """Parse each line with its feed's schema and set a rejection ``reason`` on invalid lines.

    Adds one struct column per feed, named after the feed and null for lines from other feeds.
    """
    parsed = lines.withColumn("_fields", split("line_text", ",")).withColumns(
        {feed.name: when(is_feed_line(feed), _typed_fields(feed)) for feed in feeds}
    )
    reasons = [
        when(is_feed_line(feed), _first_violation(feed, max_id_length))
        for feed in feeds
    ]
    return parsed.withColumn("reason", coalesce(*reasons)).drop("_fields")


def select_valid_records(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's valid records from `validate_lines` output, with folder and received time."""
    return validated_lines.filter(is_feed_line(feed) & col("reason").isNull()).select(
        "folder", f"{feed.name}.*", "received_time"
    )


def is_feed_line(feed: Feed) -> Column:
    return col("file_name") == feed.file_name


def _read_text_files(
    reader: DataFrameReader | DataStreamReader, landing: str, feeds: Sequence[Feed]
) -> DataFrame:
    file_glob = "{" + ",".join(feed.file_name for feed in feeds) + "}"
    return reader.text(
        landing, lineSep="\n", pathGlobFilter=file_glob, recursiveFileLookup=True
    )


def _read_raw_lines(
    reader: DataFrameReader | DataStreamReader, landing: str, feeds: Sequence[Feed]
) -> DataFrame:
    lines = _read_text_files(reader, landing, feeds)
    path = col("_metadata.file_path")
    time_text = substring_index(substring_index(path, "/received=", -1), "/", 1)
    path_time = to_timestamp_ntz(time_text, lit(RECEIVED_FORMAT))
    modified_time = shift_time(
        timestamp_ntz_lit(EPOCH),
        unix_seconds("_metadata.file_modification_time"),
        SECOND,
    )
    received_time = when(time_text.rlike(RECEIVED_PATTERN), path_time).otherwise(
        modified_time
    )
    in_first_split = col("_metadata.file_block_start") == 0
    return lines.select(
        _decode_uri(_relative_path(path, lines.sparkSession, landing)).alias(
            "file_path"
        ),
        _folder_name(path).alias("folder"),
        col("_metadata.file_name").alias("file_name"),
        received_time.alias("received_time"),
        col("value").alias("line_text"),
        when(in_first_split, xxhash64(path).bitwiseOR(1))
        .otherwise(0)
        .alias("_head_of"),
    )


def _relative_path(file_uri: Column, spark: SparkSession, landing: str) -> Column:
    """Return the path relative to the landing folder, regardless of URI scheme and authority."""
    depth = urlsplit(StoragePath(spark, landing).uri()).path.rstrip("/").count("/")
    return regexp_extract(
        file_uri, f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.*)", 1
    )


def _decode_uri(uri_part: Column) -> Column:
    return url_decode(replace(uri_part, lit("+"), lit("%2B")))


def _folder_name(file_uri: Column) -> Column:
    parent = substring_index(substring_index(file_uri, "/", -2), "/", 1)
    unescaped = url_decode(substring_index(_decode_uri(parent), "=", -1))
    return when(parent.startswith(ESCAPED_PREFIX), unescaped).otherwise(
        _decode_uri(parent)
    )


def _raw_fields(feed: Feed) -> dict[str, Column]:
    return {name: get("_fields", index) for index, name in enumerate(feed.columns)}


def _typed_fields(feed: Feed) -> Column:
    """Cast fields to their declared types. Empty or unparseable fields become null."""
    patterns = {"timestamp_ntz": TIME_PATTERN, "bigint": INTEGER_PATTERN}
    raw = _raw_fields(feed)

    def cast_field(text: Column, dtype: str) -> Column:
        is_well_formed = (
            text.rlike(patterns[dtype]) if dtype in patterns else text != ""
        )
        return when(is_well_formed, text.try_cast(dtype))

    return struct(
        *(cast_field(raw[name], dtype).alias(name) for name, dtype in feed.fields)
    )


def _first_violation(feed: Feed, max_id_length: int) -> Column:
    raw, parsed = _raw_fields(feed), col(feed.name)
    time_cols, id_cols, int_cols = map(
        feed.columns_of_type, ("timestamp_ntz", "string", "bigint")
    )
    return (
        when(size("_fields") != len(feed.fields), "field_count")
        .when(_any(raw[name] == "" for name in time_cols), "missing_time")
        .when(_any(parsed[name].isNull() for name in time_cols), "bad_time")
        .when(
            _any(length(raw[name]) > max_id_length for name in id_cols), "id_too_long"
        )
        .when(
            _any((raw[name] != "") & parsed[name].isNull() for name in int_cols),
            "bad_bytes",
        )
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
