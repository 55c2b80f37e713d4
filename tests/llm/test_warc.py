import base64
import hashlib
import io
import random
import struct

import duckdb
import pytest
import zstandard

from flatlens.llm import queries, warc, warc_format
from flatlens.llm.warc_format import (
    ArchiveError,
    FrameReader,
    format_record,
    parse_record,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table
from tests.support import assert_same_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
RECORDS = [
    format_record(HEADER_FIELDS, generate_prose(200, seed).encode())
    for seed in range(40)
]


def build_archive(records) -> bytes:
    stream = io.BytesIO()
    warc_format.write_archive(stream, records)
    return stream.getvalue()


def read_archive_frames(archive: bytes, **options) -> list[bytes]:
    return list(FrameReader(io.BytesIO(archive), **options))


def test_round_trip_preserves_pages(spark, tmp_path):
    # Synthetic pages, two of which contain text resembling WARC separators and headers.
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *["hot"] * 30,
        *map(str, range(200)),
    ]
    urls = [None, "", "http://example.com/é x\r\nWARC-Type: revisit"]
    rows = [(100 - n, urls[n % 3], body, "clash") for n, body in enumerate(bodies)]
    pages_df = table(spark, [*rows, rows[3], rows[20]], PAGES_SCHEMA)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    archive_dir = f"{tmp_path}/with space%20"
    result_df = queries.warc_round_trip(spark, str(tmp_path), archive_dir)
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    expected = connection.sql(queries.reference_sql("archive_records")).fetchall()
    assert_same_rows(collect_sorted_tuples(result_df), expected)

    payloads = {page_id: (body or "").encode() for page_id, _, body, _ in rows}
    responses_df = warc.read_archives(spark, archive_dir).filter(
        "record_type = 'response'"
    )
    assert all(row.payload == payloads[row.page_id] for row in responses_df.collect())
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_small_payloads_and_rows_without_ids_are_never_revisits(spark, tmp_path):
    bodies = [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc"), (None, "abc")]
    pages_df = table(
        spark, [(page_id, None, body, None) for page_id, body in bodies], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    actual = collect_sorted_tuples(
        warc.read_archives(spark, f"{tmp_path}/out"), "page_id", "refers_to"
    )
    assert actual == [(1, None), (2, None), (3, None), (4, 3), (None, None)]


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").isEmpty()


def test_each_record_is_a_frame_that_requires_the_leading_dictionary():
    archive = build_archive(RECORDS)
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.decompress(archive[8 : 8 + size])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    reader = FrameReader(io.BytesIO(archive))
    assert magic == 0x184D2A5D
    assert [
        decompressor.decompress(archive[reader.offset :]) for _ in reader
    ] == RECORDS

    frames = archive[8 + size :]
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    uncompressed_dict_frame = struct.pack("<II", magic, len(dictionary)) + dictionary
    assert (
        read_archive_frames(uncompressed_dict_frame + skippable_frame + frames)
        == RECORDS
    )
    with pytest.raises(ArchiveError, match="cannot be decoded"):
        read_archive_frames(frames)


def test_finds_frame_boundaries_for_all_block_types():
    random_bytes = random.Random(1).randbytes(300_000)
    records = [
        *RECORDS,
        bytes(500_000),
        random_bytes,
        random_bytes[:999] + build_archive(RECORDS),
        b"x",
    ]
    no_checksum_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        b"no checksum"
    )
    archive = build_archive(records) + no_checksum_frame + no_checksum_frame
    reader = FrameReader(io.BytesIO(archive))
    offsets = list(FrameReader(io.BytesIO(archive)).boundaries())
    assert (
        offsets == [reader.offset for _ in reader] and len(offsets) == len(records) + 2
    )
    assert (
        read_archive_frames(archive, start=offsets[38], end=offsets[43])
        == records[38:43]
    )


# The corruption cases below are synthetic.
@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda archive: archive[:-3], "ends inside"),
        (lambda archive: archive[:6], "ends inside"),
        (lambda archive: archive + b"junk", "no Zstandard frame"),
        (lambda archive: archive + archive, "only at the start"),
        (lambda archive: archive[:-1] + bytes([archive[-1] ^ 1]), "cannot be decoded"),
    ],
)
def test_rejects_corrupt_frames(damage, message):
    with pytest.raises(ArchiveError, match=message):
        read_archive_frames(damage(build_archive(RECORDS)))


def test_rejects_frames_over_decompressed_size_limit():
    with pytest.raises(ArchiveError, match="over 1000 bytes"):
        read_archive_frames(build_archive([bytes(100_000)]), max_record_bytes=1000)


@pytest.mark.parametrize(
    "frame, message",
    [
        (RECORDS[0].replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORDS[0].replace(b"WARC-Date", b"Date"), "missing warc-date"),
        (RECORDS[0].replace(b"WARC-Type:", b"WARC-Type"), "not a named field"),
        (
            RECORDS[0].replace(b"Content-Length: ", b"Content-Length: x"),
            "Content-Length",
        ),
        (RECORDS[0][:-2], "Content-Length"),
        (RECORDS[0] + RECORDS[1], "Content-Length"),
        (RECORDS[0][:-5] + b"?\r\n\r\n", "warc-block-digest"),
        (
            format_record(HEADER_FIELDS | {"WARC-Payload-Digest": "sha1:AAAA"}, b""),
            "warc-payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_corrupt_records(frame, message):
    with pytest.raises(ArchiveError, match=message):
        parse_record(frame)


def test_large_archive_is_split_across_tasks_and_read_past_corrupt_frame(
    spark, tmp_path
):
    archive = bytearray(build_archive(RECORDS * 20))
    offsets = list(FrameReader(io.BytesIO(archive)).boundaries())
    archive[offsets[301] - 1] ^= 1
    (tmp_path / "large file.warc.zst").write_bytes(archive + b"junk")
    (tmp_path / "small.warc.zst").write_bytes(build_archive(RECORDS[:1]))

    unsplit_df = warc.read_archives(spark, str(tmp_path), strict=False)
    split_df = warc.read_archives(spark, str(tmp_path), strict=False, min_split_bytes=1)
    assert (
        collect_sorted_tuples(split_df) == collect_sorted_tuples(unsplit_df)
        and unsplit_df.filter("error IS NULL").count() == 800
    )
    assert collect_sorted_tuples(unsplit_df.filter("error IS NOT NULL"), "offset") == [
        (offsets[300],),
        (len(archive),),
    ]
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_corruption_raises_in_strict_mode_and_yields_error_rows_otherwise(
    spark, tmp_path
):
    archive = build_archive([RECORDS[0][:-2], RECORDS[1], RECORDS[2]])
    (tmp_path / "cut.warc.zst").write_bytes(archive[:-9])
    malformed, valid, truncated = (
        warc.read_archives(spark, str(tmp_path), strict=False).sort("offset").collect()
    )
    assert (
        "Content-Length" in malformed.error
        and "ends inside" in truncated.error
        and valid.error is None
    )
    assert valid.payload_digest.encode() == base64.b32encode(
        hashlib.sha1(valid.payload).digest()
    )
    with pytest.raises(Exception, match="at byte 0: Content-Length"):
        warc.read_archives(spark, str(tmp_path)).collect()
