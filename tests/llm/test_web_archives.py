"""Tests for reading and writing WACZ packages. All pages, URLs and corrupt packages are synthetic."""

import gzip
import json
import zipfile
from base64 import b32encode
from dataclasses import replace
from datetime import UTC, datetime
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from inkshelf.llm import queries, warc_records, web_archives, zip_directory
from inkshelf.llm.web_archives import (
    PackagingOptions,
    find_packages,
    read_index,
    read_records,
    write_packages,
)
from tests.builders import collect_column, make_df, collect_rows
from tests.llm.corpus import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, payload binary"
PACKAGING = PackagingOptions(datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC))


def test_pages_round_trip_through_valid_packages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "SPAN_BYTES", 1_000)
    payload_with_markers = (
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06\xff\x00"
    )
    payloads = [
        payload_with_markers,
        random_text(0, 400_000).encode(),
        *(random_text(n, 60).encode() for n in range(1, 40)),
    ]
    pages = [
        (n, f"https://example.org/{n}?a=%20", payload)
        for n, payload in enumerate(payloads)
    ]
    edge_cases = [
        (None, None, None),
        (-1, "http://é.example/a b\r\nWARC-Type: x", b"1"),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages + edge_cases)
    )
    packages_df = write_packages(
        input_df, str(tmp_path / "an archive"), replace(PACKAGING, archive_bytes=5_000)
    )

    escaped = [
        (None, None, b""),
        (-1, "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x", b"1"),
    ]
    assert (
        collect_rows(read_records(read_index(packages_df)), "page_id", "url", "payload")
        == escaped + pages
    )
    assert packages_df.count() > 3
    with zipfile.ZipFile(packages_df.first().package) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
            )


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, either_plan
):
    pages = [(n, "u", "hot é") for n in range(30)] + [
        (40, None, None),
        (41, "u", ""),
        (50, "u", "x"),
        (50, "u", "x"),
    ]
    make_df(spark, "page_id bigint, url string, html string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def expected_row(page_id, html, refers_to):
        digest = b32encode(sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    assert collect_rows(queries.archive_pages(spark, str(tmp_path))) == [
        *(expected_row(n, "hot é", 29) for n in range(29)),
        expected_row(29, "hot é", None),
        expected_row(40, "", 41),
        expected_row(41, "", None),
        *[expected_row(50, "x", None)] * 2,
    ]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "a", b"ab"), (2, "b", b"ab"), (3, "c", b"abc"), (4, "d", b"abc")],
    )
    index_df = read_index(
        write_packages(pages_df, str(tmp_path), replace(PACKAGING, min_revisit_bytes=3))
    )
    assert collect_column(index_df.filter("mime = 'warc/revisit'"), "url") == ["c"]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert read_records(
        read_index(
            write_packages(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), PACKAGING)
        )
    ).isEmpty()


def write_external_package(path: Path, compression: int = zipfile.ZIP_STORED) -> None:
    """Write a package with plain and gzipped WARCs, garbage between records, and a two-member gzip index."""
    index = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06 is not the end record" * 3
        for name, encode in [("é.warc", bytes), ("b.warc.gz", gzip.compress)]:
            content = b""
            for number in range(3):
                url, content = f"http://{name}/{number}", content + b"garbage"
                record = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {url}\r\nContent-Length: 1\r\n\r\n"
                encoded = encode(f"{record}{number}\r\n\r\n".encode())
                entry = {
                    "url": url,
                    "offset": str(len(content)),
                    "length": str(len(encoded)),
                    "filename": name,
                }
                index.append(f"key 20250101000000 {json.dumps(entry)}\n".encode())
                content += encoded
            package.writestr(f"archive/{name}", content, compression)
        compressed_index = gzip.compress(b"".join(index[:3])) + gzip.compress(
            b"".join(index[3:])
        )
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)


def test_reads_selected_records_from_external_zip64_package(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_external_package(tmp_path / "foreign.wacz")
    assert b"PK\x06\x06" in (tmp_path / "foreign.wacz").read_bytes()
    filtered_index_df = read_index(find_packages(spark, f"{tmp_path}/*.wacz")).filter(
        "url NOT LIKE '%/1'"
    )
    expected = [
        (f"http://{name}/{n}", str(n).encode())
        for name in ("b.warc.gz", "é.warc")
        for n in (0, 2)
    ]
    assert collect_rows(read_records(filtered_index_df), "url", "payload") == expected


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", b"one\ntwo")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as package:
        (member,) = zip_directory.read_members(package)
        assert member.offset > 5 << 30 and list(
            zip_directory.read_lines(package, member)
        ) == [b"one", b"two"]


def test_deflated_archive_member_raises_with_package_name(spark, tmp_path):
    write_external_package(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="deflated.wacz: no stored member"):
        read_index(find_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "kept", [slice(0, 0), slice(0, 10), slice(0, -1), slice(200, None)]
)
def test_rejects_truncated_package(tmp_path, kept):
    write_external_package(tmp_path / "whole.wacz")
    with pytest.raises(ValueError):
        list(
            zip_directory.read_members(
                pa.BufferReader((tmp_path / "whole.wacz").read_bytes()[kept])
            )
        )


def test_rejects_modified_or_truncated_record():
    encoded = warc_records.encode(
        warc_records.build_page_record(1, "u", "2025", b"payload", None),
        "text/plain",
        1,
    )
    for corrupted in (
        gzip.decompress(encoded).replace(b"payload", b"PAYLOAD"),
        encoded[:-9],
        gzip.decompress(encoded)[:-9],
    ):
        with pytest.raises(ValueError):
            warc_records.decode(corrupted)
