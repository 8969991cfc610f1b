"""Write WARC archives, make whole-file gzip archives seekable, and read records by index.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalising it compresses each record as a separate gzip member and writes the offsets to a sidecar
index, so any number of tasks can read any of its records.

Tasks open the files directly, so folders must be on a shared file system that Arrow supports.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256
from io import BufferedReader
from itertools import chain, groupby
from posixpath import basename
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtide.llm import warc_format
from dimtide.llm.tasks import map_rows
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize
from dimtide.sources.files import SharedPath

INDEX_SUFFIX = ".index.jsonl"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
_BUFFER_SIZE = 1 << 20

_INDEX_SCHEMA = "file string, offset long, length long"
_RECORD_SCHEMA = """record_id string, record_type string, url string, refers_to_record string,
    declared_digest string, declared_bytes string, payload binary"""


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    refers_to: int | None


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe="/:@")
    )


def _open_input(location: str) -> BufferedReader:
    fs, path = _resolve_filesystem(location)
    return BufferedReader(fs.open_input_file(path), _BUFFER_SIZE)


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so failed tasks publish no partial output."""
    fs, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_SIZE
    ) as sink:
        yield sink
    fs.move(temp_path, path)


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    path = SharedPath(spark, folder)
    path.make_folder()
    return path.qualified()


def _build_record(page: _Page, date: str) -> bytes:
    def format_record_id(page_id: int | None) -> str:
        return f"<urn:page:{'' if page_id is None else page_id}:{page.digest}>"

    is_revisit = page.refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": format_record_id(page.refers_to),
        }
    http_header = warc_format.build_http_header(len(page.payload))
    return warc_format.record(
        fields, http_header if is_revisit else http_header + page.payload
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("first"), F.count("*").alias("count")
    )
    joined = lookup(
        hashed_pages,
        materialize(originals.where("count > 1").drop("count")),
        ["digest"],
    )
    return joined.select(*hashed_pages.columns, F.nullif("first", "page_id"))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 27,
    level: int = 1,
) -> DataFrame:
    """Write a record per ``(page_id, url, html)`` to whole-file gzip archives; return each ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the minimum
    id is stored as a ``response`` and the others as ``revisit`` records that refer to it. Rows tied
    for that id are all responses, and null ids sort last. Null html becomes an empty payload and a
    null url becomes ``about:blank``; other columns are not read. Empty input writes no archives.

    An archive is closed after the record that brings its uncompressed size to ``archive_bytes``.
    A task that runs twice may leave orphaned archives that are not listed in the result.
    """
    folder, date = (
        _prepare_output_folder(pages.sparkSession, folder),
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            path = f"{folder}/pages-{uuid4().hex}.warc.gz"
            with _open_atomic_output(path) as sink, gzip.GzipFile(
                "", "wb", level, sink, mtime=0
            ) as archive:
                bytes_written = 0
                for row in chain([first_row], rows):
                    bytes_written += archive.write(_build_record(_Page(*row), date))
                    if bytes_written >= archive_bytes:
                        break
            yield (path,)

    return materialize(
        map_rows(
            _with_revisits(pages, min_revisit_bytes), write_partition, "path string"
        )
    )


def _normalise_archive(source: str, folder: str, level: int) -> tuple:
    filename = f"{sha256(source.encode()).hexdigest()[:16]}-{basename(source).removesuffix('.gz')}.gz"
    path = f"{folder}/{filename}"
    record_count = 0
    error = None
    with _open_input(source) as raw, _open_atomic_output(
        path + INDEX_SUFFIX
    ) as index, _open_atomic_output(path) as archive:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2)[:2] == b"\x1f\x8b"
            else raw
        )
        try:
            for fields, member in warc_format.iter_gzip_members(stream, level):
                entry = {
                    "file": filename,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                entry |= {
                    "type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (
            warc_format.CorruptArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as exc:
            error = str(exc)
    return source, path, record_count, error


def normalise_archives(
    archives: DataFrame, folder: str, *, level: int = 6
) -> DataFrame:
    """Rewrite each ``path`` into ``folder`` with one gzip member per record, and index it.

    Each file is decompressed in a single streaming pass. The index is a JSON Lines sidecar with each
    record's ``file``, ``offset``, ``length``, ``type`` and ``url``. Output names are derived from
    the source path, so a rerun overwrites the previous output. Uncompressed and already normalised
    archives are also accepted.

    Returns ``(source, path, records, error)``. For a corrupt file, records before the corruption are
    kept and ``error`` describes the problem. Null and duplicate paths are dropped.
    """
    folder = _prepare_output_folder(archives.sparkSession, folder)
    sources = materialize(archives.select("path").dropna().distinct())

    def normalise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (_normalise_archive(source, folder, level) for (source,) in rows)

    repartitioned = sources.repartitionByRange(max(sources.count(), 1), "path")
    summary_schema = "source string, path string, records long, error string"
    return materialize(map_rows(repartitioned, normalise_partition, summary_schema))


def _parse_record(member: bytes) -> tuple:
    fields, payload = warc_format.parse_gzip_member(member)
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = warc_format.split_message(payload)
    field_names = "record-id", "type", "target-uri", "refers-to", "payload-digest"
    return (
        *(fields.get(f"warc-{name}") for name in field_names),
        http_fields.get("content-length"),
        payload,
    )


def _extract_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all normalised archives in a folder, using the offsets in their indexes.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from ``payload``. Revisit
    records have no payload and report the values they declare for the original. ``page_id`` and
    ``refers_to`` are null unless the record was written by :func:`write_archives`.
    """
    folder = SharedPath(spark, folder).qualified()

    def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        for filename, file_entries in groupby(entries, lambda entry: entry[0]):
            with _open_input(f"{folder}/{filename}") as archive:
                for _, offset, length in file_entries:
                    archive.seek(offset)
                    yield _parse_record(archive.read(length))

    index = spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    is_revisit = F.col("record_type") == "revisit"
    revisit_size = F.when(is_revisit, F.col("declared_bytes").try_cast("long"))
    revisit_digest = F.when(
        is_revisit, F.regexp_substr("declared_digest", F.lit("(?<=^sha256:).*"))
    )
    return map_rows(index, read_partition, _RECORD_SCHEMA).select(
        "record_id",
        "record_type",
        "url",
        _extract_page_id("record_id").alias("page_id"),
        _extract_page_id("refers_to_record").alias("refers_to"),
        revisit_size.otherwise(F.length("payload")).alias("payload_bytes"),
        revisit_digest.otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "payload",
    )
