"""Read and write crawls as Zstandard WARC archives. Each archive is streamed by a single task."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidroster.llm import blobs
from bidroster.llm.lookups import broadcast_if_small, null_safe_join
from bidroster.llm.warc_format import (
    ArchiveError,
    Record,
    format_record,
    read_records,
    write_records,
)
from bidroster.llm.workers import Batches, map_arrow_partitions, iter_rows, encode_utf8
from bidroster.storage.scratch import materialize

# WARC extension field that stores a record's page id.
PAGE_ID_FIELD = "page-id"

_ARCHIVE_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Header fields exposed as top-level columns.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the `*.warc.zst` files at or under `path`, returning one row per record.

    The columns are `archive`, the frame's `offset`, `headers` keyed by lowercase name, `payload`, `error`,
    `record_type`, `record_id`, `target_uri` and `refers_to`. A record that has an invalid checksum, header, length or
    digest, or exceeds `max_record_bytes`, fails the job. If `strict` is false, it instead produces a row with only
    `archive`, `offset` and `error` set. An empty file or folder produces no rows.
    """
    archives = blobs.list_files(spark, path, f"*{_ARCHIVE_SUFFIX}").select(
        "file", "content"
    )
    records = map_arrow_partitions(
        archives,
        partial(_read, strict, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )
    return records.withColumns(
        {column: F.col("headers")[field] for column, field in _HEADER_COLUMNS.items()}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that a revisit refers to. It is null for other records.

    `records` must have `record_type`, `record_id` and `refers_to`. It is scanned several times, so materialize it first.
    """
    responses = records.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = responses.agg(F.first(F.struct(*columns)).alias("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = null_safe_join(
        records.drop("original").where(is_revisit), originals, ["refers_to"]
    )
    return (
        records.drop("original")
        .where(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per page to an empty `folder`, and return each `archive` with its count of `records`.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest page_id (nulls last, ties broken by smallest URL) is written as a response,
    and the others as revisits of it with no payload. Duplicate rows produce identical records. A null or empty URL
    becomes `about:blank`, and characters not allowed in a header are percent-encoded. A retried task overwrites its
    own archive, so retries never duplicate records.
    """
    folder = blobs.prepare_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id",
        "url",
        encode_utf8("html").alias("payload"),
        F.sha2(encode_utf8("html"), 256).alias("digest"),
    )
    originals = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .select(
            "digest",
            F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url").alias(
                "page"
            ),
        )
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            "digest",
            "copies",
            F.col("first.page_id").alias("first_id"),
            F.col("first.url").alias("first_url"),
        )
    )
    is_original = F.col("page_id").eqNullSafe(F.col("first_id")) & F.col(
        "url"
    ).eqNullSafe(F.col("first_url"))
    is_revisit = F.isnotnull("copies") & ~is_original
    pages_to_write = null_safe_join(
        payloads, broadcast_if_small(originals), ["digest"]
    ).select(
        "page_id",
        "url",
        "digest",
        F.length("payload"),
        F.when(~is_revisit, F.col("payload")),
        "first_id",
        "first_url",
    )
    return materialize(
        map_arrow_partitions(
            pages_to_write,
            partial(_write, folder, date, level),
            "archive string, records long",
        )
    )


def _read(strict: bool, max_record_bytes: int, archives: Batches) -> Batches:
    rows, n_bytes = [], 0
    for file, offset, result in _iter_archive_records(archives, max_record_bytes):
        if isinstance(result, Record):
            rows.append(
                {
                    "archive": file,
                    "offset": offset,
                    "headers": result.headers,
                    "payload": result.payload,
                }
            )
            n_bytes += len(result.payload)
        elif strict:
            raise ArchiveError(f"{file}, offset {offset}: {result}")
        else:
            rows.append({"archive": file, "offset": offset, "error": str(result)})
        if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archive_records(
    archives: Batches, max_record_bytes: int
) -> Iterator[tuple[str, int, Record | ArchiveError]]:
    for file, content in iter_rows(archives):
        with blobs.open_file(file, content) as stream:
            for offset, result in read_records(stream, max_record_bytes):
                yield file, offset, result


def _write(folder: str, date: str, level: int, pages: Batches) -> Batches:
    records = (_format_page_record(date, page) for page in iter_rows(pages))
    if (first_record := next(records, None)) is not None:
        archive_path = blobs.get_task_output_path(folder, _ARCHIVE_SUFFIX)
        with blobs.create_file(archive_path) as stream:
            n_records = write_records(stream, chain([first_record], records), level)
        yield pa.record_batch({"archive": [archive_path], "records": [n_records]})


def _format_page_record(date: str, page: tuple) -> bytes:
    page_id, url, digest, length, payload, original_id, original_url = page
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _derive_record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    if payload is None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _derive_record_id(
            date, original_id, original_url, digest
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original_url)
        fields["WARC-Refers-To-Date"] = date
    return format_record(fields, _HTTP_HEADER % length + (payload or b""))


def _derive_record_id(*parts: object) -> str:
    """Derive a deterministic record id, so that a revisit can reference a response in another task's archive."""
    return f"<{uuid5(NAMESPACE_URL, ascii(parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)
