"""Reading and writing web archives as ``.warc.zst`` files.

Tasks stream the files through Arrow's file systems, so archives can be any size and can be stored
on a shared disk, HDFS or an object store.
"""

import base64
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flatlens.llm import warc_format
from flatlens.llm.warc_format import (
    MAX_RECORD_BYTES,
    ArchiveError,
    FrameReader,
    try_parse_int,
)
from flatlens.operators.joins import hot_key_join
from flatlens.operators.membership import bloom_anti_join
from flatlens.parallel import ship_package
from flatlens.sources import storage

SUFFIX = ".warc.zst"
MIN_SPLIT_BYTES = 64 << 20

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 4 << 20
_ROW_OVERHEAD = 500
_SPLITS_SCHEMA = "path string, start long, end long"


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    min_split_bytes: int = MIN_SPLIT_BYTES,
) -> DataFrame:
    """Read the archives at ``path`` into a DataFrame with one ``RECORDS_SCHEMA`` row per record.

    Frames, mandatory headers, lengths and digests are validated. In ``strict`` mode a failure
    aborts the job. Otherwise it produces a row with ``error`` set, and reading resumes at the next
    frame if its start can be located. Revisit records have an empty ``payload`` and the original's
    size and digest. ``page_id`` and ``refers_to`` are null in files written by other tools.

    Archives larger than both ``min_split_bytes`` and half the input bytes per core are split at
    frame boundaries and read by multiple tasks. Splitting does not change the resulting rows.
    """
    ship_package(spark)
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    files = binary_files.selectExpr(
        "_metadata.file_path AS path", "0L AS start", "length AS end"
    )
    read_partition = partial(
        _read_splits, strict=strict, max_record_bytes=max_record_bytes
    )
    return _plan_splits(files, min_split_bytes).mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as one record per row to a new directory at ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the smallest id gets a response record and the rest get revisit
    records. Rows without an id are always responses, duplicate rows are preserved, and a missing
    URL becomes ``about:blank``. ``date`` defaults to the current time.

    Only digests are shuffled. Each task commits its file by renaming it, and a retried task
    overwrites it, so executor loss leaves no partial archives or extra records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = storage.create_folder(spark, path)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    page_payloads = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    revisits = _find_revisits(page_payloads, min_revisit_bytes)
    responses = bloom_anti_join(page_payloads, revisits.select("page_id"))
    records = responses.unionByName(revisits, allowMissingColumns=True)

    timestamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_file, folder=folder, date=timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _find_revisits(page_payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate a payload, with its ``digest``, ``size`` and ``original`` page."""
    metadata = page_payloads.where(F.col("page_id").isNotNull()).select(
        "page_id",
        "url",
        F.unhex(F.sha1("payload")).alias("digest"),
        F.length("payload").alias("size"),
    )
    with storage.materialized(metadata.where(F.col("size") >= min_bytes)) as digests:
        groups = digests.groupBy("digest").agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        with storage.materialized(
            groups.where(F.col("copies") > 1).drop("copies")
        ) as originals:
            duplicates = hot_key_join(
                digests, originals, ["digest"], spread_by="page_id", how="inner"
            )
            return storage.materialize(
                duplicates.where(F.col("page_id") > F.col("original.page_id"))
            )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    records = (_format_page(page, folder, date) for page in pages)
    first_record = next(records, None)
    if first_record is None:
        return
    file_system, base_path = FileSystem.from_uri(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    temp_path = f"{base_path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        warc_format.write_archive(stream, chain([first_record], records))
    file_system.move(temp_path, f"{base_path}/{file_name}")
    yield pa.record_batch({"path": [file_name]})


def _format_page(page: dict, folder: str, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        deterministic_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{date}/{page_id}")
        return f"<{(uuid.uuid4() if page_id is None else deterministic_id).urn}>"

    def format_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=punctuation)

    original = page["original"]
    payload = page["payload"] or b""
    size = len(payload)
    digest = warc_format.sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": format_uri(page["url"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if original:
        size = page["size"]
        digest = base64.b32encode(page["digest"]).decode()
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": format_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return warc_format.format_record(
        fields, f"{http_headers}\r\n\r\n".encode() + payload
    )


def _plan_splits(files: DataFrame, min_split_bytes: int) -> DataFrame:
    """Return byte ranges covering the files, with one partition per split of an oversized file."""
    total_bytes, max_file_bytes = (
        files.agg(F.sum("end"), F.max("end")).fillna(0).first()
    )
    split_bytes = max(
        min_split_bytes,
        total_bytes // (2 * files.sparkSession.sparkContext.defaultParallelism),
    )
    if max_file_bytes <= split_bytes:
        return files
    is_oversized = F.col("end") > split_bytes
    split_files = partial(_split_files, split_bytes=split_bytes)
    splits = storage.materialize(
        files.where(is_oversized).mapInArrow(split_files, _SPLITS_SCHEMA)
    )
    return splits.repartitionByRange(splits.count(), "path", "start").union(
        files.where(~is_oversized)
    )


def _split_files(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        starts = [0]
        with _open(file["path"]) as stream:
            for boundary in FrameReader(stream).boundaries():
                if boundary - starts[-1] >= split_bytes:
                    starts.append(boundary)
        ends = [*starts[1:], file["end"]]
        yield pa.record_batch(
            {"path": [file["path"]] * len(starts), "start": starts, "end": ends}
        )


def _read_splits(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for row in _read_split(**split, max_record_bytes=max_record_bytes):
            if strict and "error" in row:
                raise ArchiveError(
                    f"{split['path']} at byte {row['offset']}: {row['error']}"
                )
            rows.append({"path": split["path"], **row})
            buffered_bytes += len(row.get("payload", b"")) + _ROW_OVERHEAD
            if buffered_bytes > _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _read_split(
    path: str, start: int, end: int, max_record_bytes: int
) -> Iterator[dict]:
    with _open(path) as stream:
        reader = FrameReader(stream, max_record_bytes, start, end)
        while True:
            try:
                for frame in reader:
                    yield {"offset": reader.offset, **_frame_to_row(frame)}
                return
            except ArchiveError as error:
                yield {"offset": reader.offset, "error": str(error)}
                if not reader.recover():
                    return


def _open(path: str) -> io.BufferedReader:
    file_system, file_path = FileSystem.from_uri(path)
    return io.BufferedReader(file_system.open_input_file(file_path), _BUFFER_BYTES)


def _frame_to_row(frame: bytes) -> dict:
    try:
        fields, http_headers, payload = warc_format.parse_record(frame)
    except ArchiveError as error:
        return {"error": str(error)}
    is_revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").partition(":")[2]
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": try_parse_int(fields.get("page-id")),
        "refers_to": try_parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": (
            try_parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest
        or (None if is_revisit else warc_format.sha1_base32(payload)),
        "payload": payload,
    }
