"""Read and write web archives in the ``.warc.zst`` format."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowslice.llm import warc_format
from flowslice.llm.tables import sanitize_text
from flowslice.operators.lookup import counting_lookup, salted_lookup
from flowslice.session import materialize_as_table, distribute_package
from flowslice.sources.paths import StoragePath

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 1 << 10
ROWS_PER_STEP = 256

DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLES = 500
DICTIONARY_SAMPLE_CHARS = 8192

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def read_records(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = 256 << 20,
    streamed: bool = True,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``input_dir`` into one `RECORD_SCHEMA` row per record.

    Frame checksums, mandatory headers, lengths and digests are validated. A record that is invalid
    or exceeds ``max_record_bytes`` produces a row with only its location and an ``error``; the rest
    of the archive is still read. Header names are lowercased. ``payload_digest`` is the base-32
    SHA-1 of the payload as read. Revisits have no payload; use `resolve_revisits` to look it up.
    Empty files and directories produce no rows.

    Tasks stream their archives through PyArrow, so archives can be of any size. For storage that
    only Spark can access, pass ``streamed=False`` to load each archive fully into memory.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in _iter_rows(batches):
            with (
                _open(file["uri"]) if streamed else pa.BufferReader(file["content"])
            ) as stream:
                for frame in warc_format.ArchiveReader(
                    stream, file["length"], max_record_bytes
                ):
                    yield {"archive": file["uri"], **_parse_frame(frame)}

    distribute_package(spark)
    reader = spark.read.format("binaryFile")
    files = reader.load(
        input_dir, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    columns = ["length"] if streamed else ["length", "content"]
    return files.select(col("_metadata.file_path").alias("uri"), *columns).mapInArrow(
        lambda batches: _iter_record_batches(parse_archives(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``original``: the ``columns`` of the record referenced by a revisit's ``refers_to_id``.

    It is null for non-revisit records and when the original is missing from ``records``. The join
    is salted for heavily duplicated payloads. ``records`` is scanned three times, so materialize
    it first.
    """
    originals = (
        records.where(col("record_type") != "revisit")
        .groupBy(col("record_id").alias("_original_id"))
        .agg(first(struct(*columns)).alias("original"))
    )
    # Non-revisit records join on their own id to avoid skew on a null join key.
    is_revisit = col("record_type") == "revisit"
    join_key = coalesce(when(is_revisit, col("refers_to_id")), "record_id")
    keyed = records.drop("original").withColumn("_original_id", join_key)
    joined = counting_lookup(keyed, originals, "_original_id", col("record_id"), "left")
    return joined.drop("_original_id").withColumn(
        "original", when(is_revisit, col("original"))
    )


def write_pages(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` row as a WARC record in a new ``output_dir``.

    Among pages with identical HTML, the one with the largest id is written as a response and the
    others as revisits of it. Null HTML is treated as empty, a null or empty URL becomes
    ``about:blank`` and null ids sort first. Duplicate rows produce duplicate records.
    ``captured_at`` defaults to the current time.

    Each task streams one archive to a hidden temporary file and renames it on completion, so task
    retries leave no partial or duplicate records.
    """
    spark = pages.sparkSession
    target = StoragePath(spark, output_dir)
    if target.children():
        raise FileExistsError(output_dir)
    target.make_folder()
    uri = target.uri().rstrip("/")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = pages.select(
        struct("page_id", sanitize_text("url").alias("url")), sanitize_text("html")
    )
    pages = pages.toDF("page", "html")
    dictionary = _train_dictionary(pages)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page_record(date, **row) for row in _iter_rows(batches))
        if first_record := next(records, None):
            name = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
            _write_archive(uri, name, chain([first_record], records), dictionary)
            yield pa.record_batch({"archive": [name]})

    distribute_package(spark)
    archives = _deduplicate_payloads(pages).mapInArrow(
        write_partition, "archive string"
    )
    archives.write.format("noop").mode("append").save()


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` that stores it."""
    payload = col("html").cast("binary")
    keyed = pages.select(
        "page", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    duplicates = materialize_as_table(
        keyed.groupBy("content")
        .agg(F.max("page").alias("page"), count("*").alias("copies"))
        .where("copies > 1")
        .select("content", "copies", "page.*")
    )
    joined = salted_lookup(keyed, duplicates, "content", "copies", col("page"), "left")
    original = struct("page_id", "url")
    is_revisit = col("url").isNotNull() & (original != col("page"))
    return joined.select(
        "page", "payload", when(is_revisit, original).alias("original")
    )


def _train_dictionary(pages: DataFrame) -> bytes:
    """Train a Zstandard dictionary on sampled pages. Return empty bytes if data is insufficient."""
    excerpts = pages.select(substring("html", 1, DICTIONARY_SAMPLE_CHARS))
    samples = [
        excerpt.encode() for (excerpt,) in excerpts.take(DICTIONARY_SAMPLES) if excerpt
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _format_page_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = warc_format.format_sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    http_header = HTTP_HEADER % len(payload) + warc_format.BLANK_LINE
    if not original:
        return warc_format.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(fields | revisit_fields, http_header)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=URL_SAFE_CHARS) or "about:blank"


def _write_archive(
    output_uri: str, name: str, records: Iterable[bytes], dictionary: bytes
) -> None:
    file_system, output_dir = FileSystem.from_uri(output_uri)
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary:
            stream.write(warc_format.build_dictionary_frame(dictionary))
        for record in records:
            stream.write(compressor.compress(record))
    file_system.move(temp_path, f"{output_dir}/{name}")


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _parse_frame(frame: warc_format.Frame) -> dict:
    location = {"offset": frame.offset, "frame_bytes": frame.size}
    if frame.content is None:
        return location | {"error": frame.error}
    try:
        fields, payload = warc_format.parse_record(frame.content)
    except warc_format.WarcFormatError as error:
        return location | {"error": str(error)}
    record = location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "headers": fields,
    }
    if fields["warc-type"] == "revisit":
        return record
    digest = warc_format.format_sha1_digest(payload).removeprefix("sha1:")
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_STEP):
            yield from batch.slice(start, ROWS_PER_STEP).to_pylist()


def _iter_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += record.get("payload_bytes", 0) + ROW_OVERHEAD_BYTES
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
