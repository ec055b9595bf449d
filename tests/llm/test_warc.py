import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import defaultdict

import pytest

from tests.llm.support import frame
from tests.support import collect_rows
from tickweave.llm.warc import describe_records, read_warc_chunks, write_warc
from tickweave.llm.warc_format import read_chunks

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_RECORD = b"WARC/1.0\r\nWARC-Record-ID: <urn:a>\r\nX: one\r\n two\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    rng = random.Random(6)
    payloads = {
        str(n): rng.randbytes(size)
        for n, size in enumerate([0, 1, 699, 700, 701, 1000, *range(2000, 2040)])
    }
    pages_df = frame(
        spark,
        [(n, "u", data) for n, data in payloads.items()],
        "page_id string, url string, html binary",
    )
    output_dir = tmp_path / "two words"
    write_warc(
        pages_df.coalesce(1),
        str(output_dir),
        chunk_bytes=1000,
        segment_bytes=5000,
        archive_bytes=30_000,
    )
    # Simulate a partial file left by a lost executor.
    (output_dir / "unfinished.warc.gz").write_bytes(b"\x1f\x8b")

    chunks_df = read_warc_chunks(spark, str(output_dir), 700).selectExpr(
        "*", "headers['warc-page-id'] AS page"
    )
    reassembled = defaultdict(bytes)
    columns = ("chunk_number", "data", "bytes_so_far", "digest_so_far", "is_last")
    for page_id, chunk_number, data, *progress in collect_rows(
        chunks_df, "page", *columns
    ):
        assert len(reassembled[page_id]) == 700 * chunk_number
        reassembled[page_id] += data
        assert progress == [
            len(reassembled[page_id]),
            digest(reassembled[page_id]),
            reassembled[page_id] == payloads[page_id],
        ]
    assert reassembled == payloads
    assert (
        spark.read.parquet(str(output_dir / "manifest")).count()
        > len(list(output_dir.glob("*.warc.gz")))
        > 3
    )


def test_handles_revisits_edge_case_rows_and_large_payload(spark, tmp_path):
    long_html = "é" * 3_000_000
    embedded_warc = SAMPLE_RECORD.decode()
    rows = [
        (1, "a", embedded_warc),
        (3, "b\r\nWARC-Type: x", embedded_warc),
        (None, None, embedded_warc),
        (4, "c", None),
        (5, "", ""),
    ]
    rows += [
        (6, "d", long_html),
        (7, "e", "twice"),
        (7, "e", "twice"),
        *((n, "f", "twice") for n in range(-400, 0)),
    ]
    write_warc(
        frame(spark, rows, f"{PAGES_SCHEMA}, payload int, size int, capture int"),
        str(tmp_path),
    )
    records_df = describe_records(read_warc_chunks(spark, str(tmp_path)))

    def make_record(page_id, html, refers_to=None):
        return (
            page_id,
            len(html.encode()),
            digest(html.encode()),
            "revisit" if refers_to else "response",
            refers_to,
            True,
        )

    expected = [
        make_record("1", embedded_warc, "3"),
        make_record("3", embedded_warc),
        make_record(None, embedded_warc, "3"),
    ]
    expected += [
        make_record("4", "", "5"),
        make_record("5", ""),
        make_record("6", long_html),
        make_record("7", "twice"),
        make_record("7", "twice"),
    ]
    expected += [make_record(str(n), "twice", "7") for n in range(-400, 0)]
    actual = collect_rows(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "digest_matches",
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
        ).count(SAMPLE_RECORD)
        == 1
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    records_df = describe_records(read_warc_chunks(spark, str(tmp_path)))
    assert collect_rows(records_df, "page_id", "refers_to") == [
        ("1", None),
        ("2", None),
        ("3", "4"),
        ("4", None),
    ]


def test_handles_empty_input(spark, tmp_path):
    write_warc(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert collect_rows(describe_records(read_warc_chunks(spark, str(tmp_path)))) == []


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    (tmp_path / "a+b c.warc").write_bytes(SAMPLE_RECORD * 2)
    (tmp_path / "d.warc.gz").write_bytes(gzip.compress(SAMPLE_RECORD))
    chunks_df = read_warc_chunks(spark, str(tmp_path)).selectExpr(
        "record_id", "headers['x'] AS x", "data"
    )
    assert collect_rows(chunks_df) == [("<urn:a>", "one two", b"hello")] * 3


# These archives are intentionally truncated or malformed.
@pytest.mark.parametrize(
    "archive",
    [
        SAMPLE_RECORD[:-7],
        SAMPLE_RECORD[:30],
        b"<html>",
        SAMPLE_RECORD.replace(b": 5", b": -5"),
    ],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(ValueError, match="record"):
        list(read_chunks(io.BytesIO(archive), 100))


def test_reader_streams_chunks_without_buffering_entire_record():
    archive = gzip.compress(
        b"WARC/1.1\r\nContent-Length: 50000000\r\n\r\n" + bytes(50_000_000), 1
    )
    tracemalloc.start()
    total_bytes = sum(
        len(chunk["data"])
        for chunk in read_chunks(gzip.GzipFile(fileobj=io.BytesIO(archive)), 2**16)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 50_000_000
    assert peak_memory < 2_000_000
