"""Reconstruct the original feed files from archived lines.

An archive has one row per line: ``folder``, ``file_name``, ``line_no``, ``line_text`` and
``received_time``.
"""

import uuid
from itertools import groupby

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    lit,
    sort_array,
    struct,
    url_encode,
    when,
)

from flowslice.functions.columns import int_div
from flowslice.sources.feed_csv import ESCAPED_PREFIX, RECEIVED_FORMAT
from flowslice.sources.paths import StoragePath

# Printable ASCII names that Spark does not treat as hidden and that cannot cause path traversal.
PLAIN_NAME_PATTERN = rf"\A(?![._]|{ESCAPED_PREFIX})[ -~&&[^/:]]+\z"
LINES_PER_CHUNK = 1_000


def delivery_folder_name() -> Column:
    """Build the folder name from which readers derive the received time of its files."""
    return concat(lit("received="), date_format("received_time", RECEIVED_FORMAT))


def write_landing_files(
    lines: DataFrame, landing: str, prefix: Column | None = None
) -> None:
    """Write ``landing/[prefix/]folder/file_name`` for every archived file.

    Lines are sorted and concatenated into chunks in parallel, so the task that writes a large
    file only has to append the chunks.
    """
    folder = _escape_path_component("folder")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    chunks = lines.groupBy(
        (folder if prefix is None else concat_ws("/", prefix, folder)).alias("folder"),
        _escape_path_component("file_name").alias("file_name"),
        int_div("line_no", LINES_PER_CHUNK).alias("chunk"),
    ).agg(
        F.min("line_no").alias("first_line_no"),
        concat(array_join(sorted_lines, "\n"), lit("\n"))
        .cast("binary")
        .alias("content"),
    )
    _append_chunks(chunks.drop("chunk"), StoragePath(lines.sparkSession, landing))


def _escape_path_component(column: str) -> Column:
    escaped = concat(lit(ESCAPED_PREFIX), url_encode(column))
    return when(col(column).rlike(PLAIN_NAME_PATTERN), col(column)).otherwise(escaped)


def _append_chunks(chunks: DataFrame, root: StoragePath) -> None:
    """Write each file's chunks through Arrow, since Spark's writers choose their own file names.

    Each file is streamed to a hidden temporary file and then renamed, so retries are idempotent.
    """
    root.make_folder()
    root_uri = root.uri()

    def write_files(batches):
        file_system, root_path = fs.FileSystem.from_uri(root_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (folder, name), file_chunks in groupby(rows, key=lambda row: row[:2]):
            file_system.create_dir(f"{root_path}/{folder}")
            temp_path = f"{root_path}/{folder}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as out:
                for chunk_index, (_, _, first_line_no, content) in enumerate(
                    file_chunks
                ):
                    # Readers skip the header, so write a placeholder if the archive lacks one.
                    if chunk_index == 0 and first_line_no > 1:
                        out.write(b"\n")
                    out.write(content)
            file_system.move(temp_path, f"{root_path}/{folder}/{name}")
        yield from ()

    chunks_by_file = chunks.repartition("folder", "file_name")
    sorted_chunks = chunks_by_file.sortWithinPartitions(
        "folder", "file_name", "first_line_no"
    )
    sorted_chunks.mapInArrow(write_files, "nothing int").write.format("noop").mode(
        "append"
    ).save()
