"""Test web archive round trips and reading third-party ZIP files. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from reachledger.llm import queries, web_archives, zip_directory
from reachledger.llm.warc_records import decode_record
from tests.llm.support import add_conflicting_columns, table
from tests.support import NOON, values

PAGES = "page_id long, url string, html string"
AT_LIMIT = "é" * 500
UNDER_LIMIT = "é" * 499 + "x"
ROWS = [
    (1, "https://a.example/1", AT_LIMIT),
    (9, "https://www.a.example/9", AT_LIMIT),
    (5, None, AT_LIMIT),
    (2, "https://a.example/a b\r\nWARC-Type: x", UNDER_LIMIT),
    (3, "", UNDER_LIMIT),
    (4, "https://b.example/", None),
    (-6, "https://b.example/", ""),
    (
        7,
        "https://b.example/7",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\nPK\x05\x06" * 100_000,
    ),
]


@pytest.mark.parametrize("plan", ["spark", "without_broadcasts"])
def test_pages_round_trip_with_full_payload(request, spark, tmp_path, plan):
    request.getfixturevalue(plan)
    add_conflicting_columns(
        table(spark, PAGES, ROWS), "digest", "payload", "original"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    revisits = {1: ("revisit", 9), 5: ("revisit", 9)}
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    assert sorted(values(queries.archived_pages(spark, str(tmp_path)))) == [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, payload in sorted(payloads.items())
    ]


def test_archives_roll_over_and_are_readable_by_standard_tools(spark, tmp_path):
    rows = [*ROWS[:4], ROWS[0], (None, None, "no id")]
    output_dir = f"{tmp_path}/with space"
    archives_df = web_archives.write_archives(
        table(spark, PAGES, rows).coalesce(1), output_dir, NOON, archive_bytes=600
    )
    assert archives_df.count() > 1
    content = b""
    for path in values(archives_df, "archive"):
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            content += gzip.decompress(package.read("archive/data.warc.gz"))
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
    assert (content.count(b"WARC/1.1\r\n"), content.count(AT_LIMIT.encode())) == (6, 1)

    index_df = web_archives.read_index(web_archives.find_archives(spark, output_dir))
    assert sorted(
        values(web_archives.read_records(index_df, split_bytes=100), "page_id"), key=str
    ) == [1, 1, 2, 5, 9, None]
    selected_df = web_archives.read_records(index_df.filter("url_key = 'example,a)/9'"))
    assert values(selected_df, "captured_at", "payload") == [
        ("2025-07-07T12:00:00Z", AT_LIMIT.encode())
    ]
    assert web_archives.list_members(archives_df).count() == 3 * archives_df.count()


def test_empty_input_produces_no_records(spark, tmp_path):
    table(spark, PAGES, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def write_third_party_package(file, warc_compression=zipfile.ZIP_STORED):
    block = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n"
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <http://c.example/>\r\n"
    )
    record += (
        b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )
    index_entry = json.dumps(
        {"filename": "ü.warc", "offset": "4", "length": str(len(record))}
    )
    with zipfile.ZipFile(file, "w") as package:
        package.writestr(
            "indexes/index.cdxj",
            f"!meta 0 {{}}\nexample,c)/ 2025 {index_entry}",
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/ü.warc", b"skip" + record, warc_compression)
        package.comment = (
            b"PK\x05\x06 is no directory record, although it starts like one"
        )


def test_reads_third_party_archive_larger_than_4_gib(spark, tmp_path):
    with open(tmp_path / "sparse.wacz", "wb") as file:
        file.seek(5 << 30)
        write_third_party_package(file)
    records_df = web_archives.read_records(
        web_archives.read_index(table(spark, "archive string", [(file.name,)]))
    )
    assert values(records_df, "url", "http_status", "payload") == [
        ("http://c.example/", 404, b"abcde")
    ]
    assert records_df.first().offset > 5 << 30


@pytest.mark.parametrize("zip64_from", [0, 200, zipfile.ZIP64_LIMIT])
def test_locates_members_with_and_without_zip64_fields(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"1" * 300, "b": b"", "c/d": b"22"}
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for name, content in contents.items():
            package.writestr(name, content)
    data = file.getvalue()
    members = zip_directory.members(pa.BufferReader(data))
    assert {
        member.name: data[member.data_offset : member.data_offset + member.stored_bytes]
        for member in members
    } == contents


def test_corrupt_archives_raise_errors(spark, tmp_path):
    write_third_party_package(tmp_path / "deflated.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(
        Exception, match="deflated.zip: The index points outside any stored member"
    ):
        web_archives.read_index(
            web_archives.find_archives(spark, str(tmp_path))
        ).collect()
    data = (tmp_path / "deflated.zip").read_bytes()
    for corrupt_data in (b"", data[:-1], data[:100], data[7:]):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.members(pa.BufferReader(corrupt_data)))
    with pytest.raises(ValueError, match="whole WARC record"):
        decode_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
