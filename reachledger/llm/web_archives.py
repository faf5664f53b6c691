"""Read and write WACZ web archives: ZIP files with WARC members under ``archive/`` and CDXJ under ``indexes/``.

Archives are read in place. ``read_index`` parses each archive's central directory and index members into a
DataFrame of byte ranges, which can be filtered as usual. ``read_records`` then fetches only those ranges,
parallelizing even a single large archive across many tasks.
"""

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
    xxhash64,
)

from reachledger.llm import zip_directory
from reachledger.llm.files import atomic_output, open_random_access
from reachledger.llm.joins import join_lookup_table
from reachledger.llm.tasks import repartition_round_robin, map_records
from reachledger.llm.warc_records import (
    GZIP_WINDOW,
    Capture,
    decode_record,
    encode_record,
    format_index_line,
)
from reachledger.sources.filesystem import qualify_path
from reachledger.workspace import work_table

_ARCHIVES_SCHEMA = "archive string, n_records long"
_MEMBERS_SCHEMA = "archive string, name string, method int, data_offset long, stored_bytes long, size long"
_INDEX_SCHEMA = "archive string, url_key string, timestamp string, url string, mime string, offset long, length long"
_RECORDS_SCHEMA = """archive string, offset long, record_id string, record_type string, page_id long, url string,
    captured_at string, http_status int, stated_digest string, refers_to_record string, payload binary"""

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_MAX_READ_GAP_BYTES = 64 << 10


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical bytes."""
    digest = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return the archive manifest.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest ``page_id`` stores the payload
    and the others become revisit records. Null HTML is written as an empty payload, a null URL as ``about:blank``,
    and a null ID round-trips as null. Rows that match on all three columns produce identical records.
    Payloads are never truncated. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumns(
        {"digest": sha1("payload"), "payload_bytes": F.length("payload")}
    )
    originals = (
        rows.filter(col("payload_bytes") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "last.*")
        .select(
            "digest", _record_id().alias("original"), col("url").alias("refers_to_url")
        )
    )
    captures = (
        join_lookup_table(rows, work_table(originals), ["digest"])
        .withColumn("record_id", _record_id())
        .withColumn("refers_to", nullif("original", "record_id"))
        .withColumn(
            "payload", when(isnull("refers_to"), col("payload")).otherwise(lit(b""))
        )
    )
    utc_time = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write = partial(
        _write_partition,
        folder=qualify_path(spark, folder),
        captured_at=utc_time,
        archive_bytes=archive_bytes,
    )
    map_records(
        captures.select(*Capture._fields), write, _ARCHIVES_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_ARCHIVES_SCHEMA).parquet(f"{folder}/manifest")


def _write_partition(
    rows: Iterator[tuple], folder: str, captured_at: datetime, archive_bytes: int
) -> Iterator[tuple]:
    captures = map(Capture._make, rows)
    for file_index, first_capture in enumerate(captures):
        path = (
            f"{folder}/part-{TaskContext.get().partitionId():07d}-{file_index:03d}.wacz"
        )
        with atomic_output(path) as output, zipfile.ZipFile(output, "w") as package:
            n_records = _write_package(
                package, chain([first_capture], captures), captured_at, archive_bytes
            )
        yield path, n_records


def _write_package(
    package: zipfile.ZipFile,
    captures: Iterator[Capture],
    captured_at: datetime,
    target_bytes: int,
) -> int:
    index_lines = []
    bytes_written = 0
    checksum = hashlib.sha256()
    with package.open(
        zipfile.ZipInfo(f"archive/{_WARC_NAME}"), "w", force_zip64=True
    ) as warc:
        for capture in captures:
            record = encode_record(capture, captured_at)
            index_lines.append(
                format_index_line(
                    capture, captured_at, _WARC_NAME, bytes_written, len(record)
                )
            )
            bytes_written += warc.write(record)
            checksum.update(record)
            if bytes_written >= target_bytes:
                break
    index = zlib.compress("".join(sorted(index_lines)).encode(), 1, GZIP_WINDOW)
    package.writestr(zipfile.ZipInfo("indexes/index.cdx.gz"), index)
    resources = [
        {
            "name": posixpath.basename(member.filename),
            "path": member.filename,
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": member.file_size,
        }
        for member, digest in zip(
            package.infolist(), (checksum, hashlib.sha256(index)), strict=True
        )
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(descriptor))
    return len(index_lines)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.wacz`` and ``.zip`` files under a folder, returning their paths as ``archive``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("archive"))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    with open_random_access(archive) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"Cannot read {archive}: {error}") from error


def _repartition_archives(archives: DataFrame) -> DataFrame:
    return repartition_round_robin(
        archives.select("archive").dropna(), xxhash64("archive")
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per member of each ``archive``, with its compression method and byte range."""

    def read_members(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in rows:
            with _open_archive(archive) as file:
                yield from (
                    (archive, *member) for member in zip_directory.members(file)
                )

    return map_records(_repartition_archives(archives), read_members, _MEMBERS_SCHEMA)


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``offset`` and ``length`` within the ZIP file.

    Reading fails with an error naming the archive if it is corrupt, has no index, or has WARC members with
    ZIP-level compression, which prevents range reads.
    """

    def read_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in rows:
            with _open_archive(archive) as file:
                yield from ((archive, *entry) for entry in _read_index_entries(file))

    return map_records(_repartition_archives(archives), read_entries, _INDEX_SCHEMA)


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    members = {member.name: member for member in zip_directory.members(file)}
    indexes = [
        member for name, member in members.items() if name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise ValueError("It holds no index")
    for line in chain.from_iterable(
        zip_directory.iter_member_lines(file, index) for index in indexes
    ):
        if not line.strip() or line.startswith(b"!"):
            continue
        url_key, timestamp, entry_json = line.decode().split(" ", 2)
        entry = json.loads(entry_json)
        warc = members.get(f"archive/{entry['filename']}") or members.get(
            entry["filename"]
        )
        offset = int(entry["offset"])
        length = int(entry["length"])
        if (
            warc is None
            or warc.method != zip_directory.STORED
            or not 0 <= offset <= warc.size - length
        ):
            raise ValueError(
                f"The index points outside any stored member, at {entry['filename']}"
            )
        yield url_key, timestamp, entry.get("url"), entry.get(
            "mime"
        ), warc.data_offset + offset, length


def read_records(index: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records listed in ``index``, coalescing nearby byte ranges within each ``split_bytes`` split."""
    ranges = index.select(
        "archive", expr(f"offset div {split_bytes}").alias("split"), "offset", "length"
    )
    ranges = repartition_round_robin(
        ranges, F.hash("archive") + col("split")
    ).sortWithinPartitions("archive", "offset")
    return map_records(ranges, _fetch_records, _RECORDS_SCHEMA)


def _fetch_records(ranges: Iterator[tuple]) -> Iterator[tuple]:
    for archive, archive_ranges in groupby(ranges, itemgetter(0)):
        with _open_archive(archive) as file:
            for batch in _coalesce_ranges(archive_ranges):
                start = batch[0][0]
                data = file.read_at(max(end for _, end in batch) - start, start)
                for offset, end in batch:
                    yield archive, offset, *decode_record(
                        data[offset - start : end - start]
                    )


def _coalesce_ranges(ranges: Iterator[tuple]) -> Iterator[list[tuple[int, int]]]:
    for _, split_ranges in groupby(ranges, itemgetter(1)):
        batch = []
        for _, _, offset, length in split_ranges:
            if batch and offset - batch[-1][1] > _MAX_READ_GAP_BYTES:
                yield batch
                batch = []
            batch.append((offset, offset + length))
        yield batch


def resolve_revisits(records: DataFrame, payload_columns: list[str]) -> DataFrame:
    """Fill each revisit's ``payload_columns`` from its original record and add that ``page_id`` as ``refers_to``.

    These columns are null if the original is missing. ``records`` is scanned three times, so materialize it first.
    """
    referenced_ids = (
        records.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    original = struct("page_id", *payload_columns)
    originals = join_lookup_table(
        records, work_table(referenced_ids), ["record_id"], "left_semi"
    )
    originals = originals.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max(original).alias("original")
    )
    is_revisit = col("record_type") == "revisit"
    resolved = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in payload_columns
    }
    joined = join_lookup_table(records, work_table(originals), ["refers_to_record"])
    return joined.withColumns({**resolved, "refers_to": col("original.page_id")}).drop(
        "original"
    )
