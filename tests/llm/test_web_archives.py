"""Tests for ZIP directory parsing and WACZ archives. Pages are synthetic, and some files are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from axlewise.llm import jobs, zip_members
from axlewise.llm.web_archives import (
    ArchiveOptions,
    list_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.helpers import fail_first_attempt, collect_sorted_tuples
from tests.llm.corpora import read_sample_table

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_warc_record(url, block, record_type="resource"):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def write_archive(
    path, members, index_name="indexes/index.cdx.gz", method=zipfile.ZIP_STORED
):
    """Write an archive that mimics third-party output, given ``{member name: {url: record}}``."""
    index_lines = []
    with zipfile.ZipFile(path, "w") as archive:
        for name, records in members.items():
            content = b""
            for url, record in records.items():
                entry = {
                    "url": url,
                    "filename": name,
                    "offset": str(len(content)),
                    "length": str(len(record)),
                }
                index_lines.append(f"key 20240304000000 {json.dumps(entry)}\n".encode())
                content += record
            archive.writestr(f"archive/{name}", content, method)
        archive.writestr(index_name, b"".join(map(gzip.compress, index_lines)))


@pytest.mark.parametrize("zip64_from", [2**31, 5])
def test_locates_members_in_standard_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    lines = [random.Random(n).randbytes(20).hex().encode() for n in range(20_000)]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06" + bytes(30)
        archive.writestr("empty", b"")
        archive.writestr("größe.txt", b"one\ntwo")
        archive.writestr("packed", b"\n".join(lines), zipfile.ZIP_DEFLATED)
        archive.writestr(
            "twice.gz",
            gzip.compress(b"a\nb") + gzip.compress(b"c\n"),
            zipfile.ZIP_DEFLATED,
        )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 5)
    file = pa.BufferReader(buffer.getvalue())
    actual = {
        member.name: list(zip_members.iter_member_lines(file, member))
        for member in zip_members.list_members(file)
    }
    assert actual == {
        "empty": [],
        "größe.txt": [b"one", b"two"],
        "packed": lines,
        "twice.gz": [b"a", b"bc"],
    }
    for corrupted in (b"", buffer.getvalue()[:-40], buffer.getvalue()[7:]):
        with pytest.raises(ValueError, match="ZIP file"):
            zip_members.list_members(pa.BufferReader(corrupted))


def test_reads_third_party_archive_records_by_byte_range(spark, tmp_path):
    members = {
        "one.warc": {
            "a": build_warc_record("a", b"x\r\n\r\ny"),
            "cut": build_warc_record("cut", b"0123456789")[:-9],
        },
        "two.warc.gz": {
            "bad": gzip.compress(build_warc_record("bad", b"z"))[:-6],
            "b": gzip.compress(build_warc_record("b", b"")),
        },
    }
    (tmp_path / "a folder").mkdir()
    write_archive(tmp_path / "a folder" / "100% crawl.wacz", members)
    index_df = read_index(list_archives(spark, str(tmp_path)))
    records = collect_sorted_tuples(
        read_records(index_df), "url", "payload", F.col("error").isNotNull()
    )
    assert records == [
        ("a", b"x\r\n\r\ny", False),
        ("b", b"", False),
        *[(None, None, True)] * 2,
    ]
    assert collect_sorted_tuples(
        read_records(index_df.where(F.col("url") == "b")), "url", "record_type"
    ) == [("b", "resource")]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"index_name": "other"}, "no index"),
        ({"method": zipfile.ZIP_DEFLATED}, "not a stored member"),
    ],
)
def test_archive_without_range_read_support_raises_with_filename(
    spark, tmp_path, fault, message
):
    write_archive(
        tmp_path / "odd.wacz",
        {"one.warc": {"a": build_warc_record("a", b"x")}},
        **fault,
    )
    with pytest.raises(Exception, match=f"odd.wacz.*{message}"):
        read_index(list_archives(spark, str(tmp_path))).collect()


def test_retried_tasks_write_valid_archives_without_duplicates(spark, tmp_path):
    pages = [
        (n, f"https://www.example.org/{n}", ["ab", "abc", f"<p>{n}"][n % 3])
        for n in range(12)
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1)
    archives_df = write_archives(
        fail_first_attempt(pages_df),
        str(tmp_path / "out"),
        ArchiveOptions(min_revisit_bytes=3, max_archive_records=5),
    )
    actual = collect_sorted_tuples(
        read_records(read_index(archives_df)),
        F.col("page_id").cast("long"),
        "url",
        F.col("payload").cast("string"),
    )
    assert (
        set(actual)
        == {
            (n, url, None if html == "abc" and n > 1 else html)
            for n, url, html in pages
        }
        and len(actual) == 12
    )
    assert archives_df.count() == 3
    for (path,) in collect_sorted_tuples(archives_df):
        with zipfile.ZipFile(path.removeprefix("file:")) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            assert archive.read("indexes/index.cdxj").startswith(b"org,example)/")
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    long_html = random.Random(11).randbytes(2_000_000).hex()
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (5, "u", None),
        (3, None, ""),
        (None, "u", adversarial_html),
        (-1, "a b\r\nWARC-Type: x", adversarial_html),
        (7, "ü", long_html),
        (8, "", long_html),
    ]
    pages += [(9, "u", "twice")] * 2 + [(10, "u", "twice")] * 2
    ids, urls, htmls = zip(*pages)
    extra_columns = dict.fromkeys(("payload", "content", "original", "copies"), ids)
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": htmls} | extra_columns),
        tmp_path / "pages.parquet",
    )
    refers_to = {5: 3, None: -1, 8: 7, 10: 9}
    expected = [
        (
            n,
            len((html or "").encode()),
            digest(html),
            "revisit" if n in refers_to else "response",
            refers_to.get(n),
        )
        for n, _, html in pages
    ]
    assert sorted(
        collect_sorted_tuples(jobs.archive_pages(spark, str(tmp_path))), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_records(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out")
    )
    assert read_records(read_index(archives_df)).count() == 0


def test_sample_pages_round_trip(spark, data_dir):
    pages = sorted(
        (page["page_id"], page["html"]) for page in read_sample_table(data_dir, "pages")
    )
    actual = collect_sorted_tuples(
        jobs.archive_pages(spark, data_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [
        (page_id, len(html.encode()), digest(html)) for page_id, html in pages
    ]
