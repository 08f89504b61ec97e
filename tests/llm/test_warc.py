"""Test WARC round trips and compatibility with an independent parser, using synthetic pages."""

import base64
import gzip
import shutil
from collections import defaultdict
from email.parser import BytesHeaderParser
from hashlib import sha1

import pytest
from pyspark.errors import AnalysisException, PythonException

from tallyplane.llm import queries, warc
from tallyplane.llm.warc import WarcArchive, coalesce_ranges
from tallyplane.operators import joins
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    *["x" * 999] * 2,
    *["é" * 500] * 3,
    *[generate_text(1, 300)] * 40,
    generate_text(2, 500_000),
]
PAGES = [(2**40 + i, f"https://example.org/{i}", body) for i, body in enumerate(BODIES)]


def make_pages_df(spark, pages):
    return create_local_df(spark, pages, queries.SCHEMAS["pages"]).repartition(3)


def expected_records(pages):
    page_ids_by_body = defaultdict(list)
    for page_id, _, body in pages:
        page_ids_by_body[body].append(page_id)
    for page_id, url, body in pages:
        payload = (body or "").encode()
        original_id = max(page_ids_by_body[body])
        revisit_fields = (
            ("revisit", original_id)
            if len(payload) >= 1000 and page_id < original_id
            else None
        )
        yield page_id, url, *(revisit_fields or ("response", None)), sha1(
            payload
        ).hexdigest(), payload


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive") / "with space%20"
    WarcArchive.write(with_conflicting_columns(make_pages_df(spark, PAGES)), str(path))
    return path


def test_round_trip(spark, folder):
    assert_same_rows(
        WarcArchive(spark, str(folder)).read_pages(), list(expected_records(PAGES))
    )


def test_round_trip_with_many_files_and_no_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(warc, "FILE_BYTES", 1500)
    archive = WarcArchive.write(make_pages_df(spark, PAGES), str(tmp_path))
    assert len(list(tmp_path.glob("records/*.warc.gz"))) > 10
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "records" / "lost.warc.gz").write_bytes(b"\x1f\x8b")
    assert_same_rows(archive.read_pages(), list(expected_records(PAGES)))


def test_writes_standard_warc_files(folder):
    headers_by_id = {}
    for path in folder.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_headers, remaining = remaining.split(b"\r\n\r\n", 1)
            assert raw_headers.startswith(b"WARC/1.1\r\n")
            headers = BytesHeaderParser().parsebytes(raw_headers.split(b"\r\n", 1)[1])
            headers_by_id[headers["WARC-Record-ID"]] = headers
            remaining = remaining[int(headers["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    record_types = [headers["WARC-Type"] for headers in headers_by_id.values()]
    assert (record_types.count("revisit"), record_types.count("response")) == (
        41,
        len(PAGES) - 41,
    )
    for headers in headers_by_id.values():
        if headers["WARC-Type"] == "revisit":
            original_headers = headers_by_id[headers["WARC-Refers-To"]]
            assert original_headers["WARC-Type"] == "response"
            assert (
                original_headers["WARC-Payload-Digest"]
                == headers["WARC-Payload-Digest"]
            )


def test_reads_only_selected_records(spark, folder):
    archive, (page_id, url, body) = WarcArchive(spark, str(folder)), PAGES[20]
    selected_df = archive.index().filter(f"url = '{url}'")
    duplicated_df = archive.read(selected_df.union(selected_df)).select(
        "page_id", "payload"
    )
    assert_same_rows(duplicated_df, [(page_id, None)] * 2)
    assert_same_rows(
        archive.read_pages(selected_df).select("url", "payload"), [(url, body.encode())]
    )


def test_rebuilt_index_matches_written_index(spark, folder, tmp_path):
    shutil.copytree(folder / "records", tmp_path / "records")
    rebuilt_index_df = WarcArchive.build_index(spark, str(tmp_path)).index()
    assert_same_rows(
        rebuilt_index_df, WarcArchive(spark, str(folder)).index().collect()
    )


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    def make_gzip_member(record_type, url, block, extra_headers=""):
        headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: {url}\r\n{extra_headers}"
        return gzip.compress(
            f"{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    digest_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1(b'hi').digest()).decode()}\r\n"
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "crawl.warc.gz").write_bytes(
        make_gzip_member("request", "http://a/", "GET / HTTP/1.1\r\n\r\n")
        + make_gzip_member("response", "http://a/", "HTTP/1.1 200 OK\r\n\r\nhi")
        + make_gzip_member("revisit", "http://b/", "", digest_header)
    )
    pages_df = (
        WarcArchive.build_index(spark, str(tmp_path))
        .read_pages()
        .select("url", "payload")
    )
    assert_same_rows(pages_df, [("http://a/", b"hi"), ("http://b/", b"hi")])


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 46), (86, 1), (87, 500)]
    groups = list(coalesce_ranges(ranges, max_gap=5, max_read=50))
    assert groups == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]


def test_handles_null_ids_duplicate_ids_and_header_injection(spark, tmp_path):
    body = "y" * 1000
    malicious_url = "http://a/é b\r\nWARC-Type: x"
    pages = [
        (5, None, body),
        (5, None, body),
        (None, malicious_url, body),
        *[(None, "", "z" * 1000)] * 2,
    ]
    result_df = WarcArchive.write(
        make_pages_df(spark, pages), str(tmp_path)
    ).read_pages()
    expected = [
        *[(5, "about:blank", "response", None, b"y" * 1000)] * 2,
        (None, "http://a/é%20b%0D%0AWARC-Type:%20x", "revisit", 5, b"y" * 1000),
        *[(None, "about:blank", "response", None, b"z" * 1000)] * 2,
    ]
    assert_same_rows(result_df.drop("payload_digest"), expected)


def test_read_raises_on_corrupt_file(spark, tmp_path):
    archive = WarcArchive.write(make_pages_df(spark, PAGES[4:5]), str(tmp_path))
    [path] = tmp_path.glob("records/*.warc.gz")
    path.write_bytes(path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        archive.read().collect()


def test_write_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        WarcArchive.write(make_pages_df(spark, []), str(tmp_path))
        .read_pages()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException):
        WarcArchive.write(make_pages_df(spark, PAGES[:1]), str(tmp_path))


def test_archived_pages_query(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_rows(sample_dir, "pages")]
    expected = [(r[0], len(r[5]), r[4], r[2], r[3]) for r in expected_records(pages)]
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
