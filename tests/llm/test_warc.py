"""All pages and archives here are synthetic test data; some are intentionally corrupted."""

import gzip
import json
import zlib
from datetime import datetime
from hashlib import sha256
from random import Random

from dimtide.llm.queries import archived_pages
from dimtide.llm.warc import (
    INDEX_SUFFIX,
    normalise_archives,
    read_records,
    write_archives,
)
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def members(content: bytes) -> list[bytes]:
    decompressed_members = []
    while content:
        decompressor = zlib.decompressobj(31)
        decompressed_members.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return decompressed_members


def round_trip(spark, rows, output_dir, **options) -> list:
    archives_df = write_archives(
        pages(spark, rows), f"{output_dir}/whole", datetime(2024, 1, 2), **options
    )
    normalise_archives(archives_df, f"{output_dir}/by record")
    return read_records(spark, f"{output_dir}/by record").collect()


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", f"<p>{n}</p>" * 50) for n in range(40)]
    assert len(round_trip(spark, rows, tmp_path, archive_bytes=5000)) == 40
    source_archives = [
        members(path.read_bytes()) for path in (tmp_path / "whole").iterdir()
    ]
    assert len(source_archives) > 2 and {
        len(gzip_members) for gzip_members in source_archives
    } == {1}
    for index_path in (tmp_path / "by record").glob(f"*{INDEX_SUFFIX}"):
        entries = [json.loads(line) for line in index_path.read_text().splitlines()]
        content = (index_path.parent / entries[0]["file"]).read_bytes()
        records = [
            gzip.decompress(content[x["offset"] :][: x["length"]]) for x in entries
        ]
        assert records == members(content)
        source_archives.remove([b"".join(records)])
    assert not source_archives


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = Random(0).randbytes(1_500_000).hex()
    cases = [
        (1, None, None),
        (2, "", None),
        (3, nested_record, None),
        (4, large_html, None),
        *[(-5, at_threshold, None)] * 2,
        (6, at_threshold, -5),
        (None, at_threshold, -5),
        (7, below_threshold, None),
        (8, below_threshold, None),
    ]
    urls = [None, "http://example.org/ä b\r\nWARC-Type: other"] * 5
    rows = [(page_id, url, html) for (page_id, html, _), url in zip(cases, urls)]
    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        stored_record = (
            ("response", payload) if original_id is None else ("revisit", b"")
        )
        expected.append(
            (
                page_id,
                original_id,
                len(payload),
                sha256(payload).hexdigest(),
                *stored_record,
            )
        )
    actual = [
        (
            x.page_id,
            x.refers_to,
            x.payload_bytes,
            x.payload_digest,
            x.record_type,
            bytes(x.payload),
        )
        for x in round_trip(spark, rows, tmp_path)
    ]
    assert sorted(actual, key=lambda x: str(x[0])) == sorted(
        expected, key=lambda x: str(x[0])
    )


def test_recovers_complete_records_from_external_and_corrupt_archives_idempotently(
    spark, tmp_path
):
    def build_record(block: bytes) -> bytes:
        header = (
            b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\ncontent-length: %d"
            % len(block)
        )
        return b"\r\n\r\n".join([header, block, b""])

    short_record = build_record(b"one")
    long_record = build_record(Random(1).randbytes(500_000))
    files = {
        "plain.warc": short_record * 2,
        "members.warc.gz": gzip.compress(short_record) * 3,
        "cut.warc.gz": gzip.compress(short_record + long_record)[:-1000],
        "junk.warc.gz": gzip.compress(short_record + b"no record\r\n\r\n"),
        "empty.warc.gz": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    path_rows = [(f"{tmp_path}/{name}",) for name in files]
    paths_df = spark.createDataFrame([*path_rows, *path_rows, (None,)], ["path"])
    for _ in range(2):
        report = sorted(normalise_archives(paths_df, f"{tmp_path}/out").collect())
    outcomes = [(row.records, row.error is not None) for row in report]
    assert outcomes == [(1, True), (0, False), (1, True), (3, False), (2, False)]
    assert [
        row.payload for row in read_records(spark, f"{tmp_path}/out").collect()
    ] == [b"one"] * 7


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []


def test_query_round_trips_every_page(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_parquet_rows(sample_dir, "pages")
    }
    expected = [
        (page_id, len(html), sha256(html).hexdigest())
        for page_id, html in payloads.items()
    ]
    actual = [row[:3] for row in archived_pages(spark, sample_dir).collect()]
    assert sorted(actual) == sorted(expected)
