"""Read and write WACZ web archives: ZIP files containing CDXJ indexes and WARC members stored without ZIP compression.

Archives are never extracted. `read_index` loads the ZIP directories and indexes into a DataFrame of byte ranges, which
can be filtered as usual, and `read_records` fetches those ranges. This lets many tasks read one archive in parallel.
Tasks open files through PyArrow, so paths may be on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from axlewise.functions import arrays
from axlewise.llm import zip_members
from axlewise.llm.frames import store, utf8
from axlewise.llm.warc_records import (
    build_record,
    escape_header_value,
    parse_record,
    payload_digest,
)
from axlewise.operators.keyed import lookup_join
from axlewise.session import shuffle_partitions
from axlewise.sources.files import Location

INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Output columns that are copied from WARC headers.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
}
RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_COLUMN_TO_HEADER, pa.string())
    | {"payload": pa.binary(), "payload_digest": pa.string(), "error": pa.string()}
)

_MANIFEST = "_manifest"
_WARC_NAME = "data.warc.gz"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Records that start in the same byte range of this size are fetched in a single request.
_RANGE_BYTES = 1 << 20
_ROWS_PER_BATCH = 8192


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives. Payloads smaller than ``min_revisit_bytes`` are never deduplicated."""

    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))
    min_revisit_bytes: int = 0
    max_archive_records: int = 100_000
    compression_level: int = 1


def write_archives(
    pages: DataFrame, folder: str, packaging: ArchiveOptions | None = None
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return its `list_archives`.

    Identical payloads are deduplicated: the page with the smallest id becomes a response record and the others become
    revisit records. Null html is written as an empty payload, a null URL as ``about:blank``, and null ids sort last.
    Duplicate rows produce duplicate records. Empty input produces no archives.

    Each task attempt writes its own files, and a manifest lists only the files from successful attempts, so losing an
    executor never drops or duplicates records.
    """
    packaging = packaging or ArchiveOptions()
    content_hash = F.when(
        F.length("payload") >= packaging.min_revisit_bytes,
        F.unhex(F.sha2("payload", 256)),
    )
    url = F.make_valid_utf8(F.coalesce("url", F.lit("about:blank")))
    hashed = pages.select(
        "page_id", url.alias("url"), utf8("html").alias("payload")
    ).withColumn("content", content_hash)
    sort_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = store(
        hashed.groupBy("content")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    with_originals = hashed.join(originals, "content", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(F.col("original") != sort_key, F.col("original")).alias("original"),
    )
    target = Location(pages.sparkSession, folder)
    manifest = with_originals.mapInArrow(
        partial(_write_partition, target.qualified(), packaging), "name string"
    )
    manifest.write.parquet((target / _MANIFEST / "files").path)
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each archive in the folder's manifest, or of each ``*.wacz`` file if it has none."""
    location = Location(spark, folder)
    if (location / _MANIFEST).exists():
        manifest = spark.read.schema("name string").parquet(
            (location / _MANIFEST / "files").path
        )
        return manifest.select(
            F.concat(F.lit(f"{location.qualified()}/"), "name").alias("path")
        )
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")


def read_index(archives: DataFrame) -> DataFrame:
    """Read the index entries of the archives in ``path`` as `INDEX_SCHEMA` rows, with offsets relative to the ZIP file.

    Duplicate and null paths are ignored. If an archive lacks a valid ZIP directory, an index or stored WARC members,
    the read fails with an error that includes its path.
    """
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(archives.sparkSession))
    )
    return paths.mapInArrow(_read_indexes, from_arrow_schema(INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each `read_index` entry as a `RECORD_SCHEMA` row.

    ``payload_digest`` is computed from the bytes read. Revisit records have no payload and use the digest from their
    header. Corrupt records have only ``path``, ``offset`` and ``error`` set.
    """
    ranges = index.select(
        "path", "offset", "length", F.expr(f"offset div {_RANGE_BYTES}").alias("range")
    )
    return (
        ranges.repartition(shuffle_partitions(index.sparkSession), "path", "range")
        .sortWithinPartitions("path", "offset")
        .mapInArrow(_read_ranges, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to. Other records get null."""
    records = store(records.drop("original"))
    is_revisit = F.col("refers_to_record").isNotNull()
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    revisits = lookup_join(
        records.where(is_revisit), originals, ["refers_to_record"], "left"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    fs, root = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority or ''}/"
    )
    return fs, root.rstrip("/") + fs_path


def _write_partition(
    folder: str, packaging: ArchiveOptions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _file_system(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{name}", buffer_size=_RANGE_BYTES
        ) as file:
            with zipfile.ZipFile(file, "w") as package:
                _write_package(
                    package,
                    chain(
                        [first_page], islice(pages, packaging.max_archive_records - 1)
                    ),
                    packaging,
                )
        yield pa.record_batch({"name": [name]})


def _write_package(
    package: zipfile.ZipFile, pages: Iterable[dict], packaging: ArchiveOptions
) -> None:
    date = f"{packaging.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    timestamp = re.sub(r"\D", "", date)
    index_lines = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
    offset, checksum = 0, hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
        for page in pages:
            url = escape_header_value(page["url"])
            record = _page_record(page, url, date, packaging.compression_level)
            member.write(record)
            checksum.update(record)
            entry = {
                "url": url,
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
            page_lines.append(json.dumps({"url": url, "ts": date}))
            offset += len(record)

    resources = [(f"archive/{_WARC_NAME}", checksum, offset)]
    for path, lines in (
        ("indexes/index.cdxj", sorted(index_lines)),
        ("pages/pages.jsonl", page_lines),
    ):
        content = "\n".join([*lines, ""]).encode()
        package.writestr(
            path, content, zipfile.ZIP_DEFLATED, packaging.compression_level
        )
        resources.append((path, hashlib.sha256(content), len(content)))
    resource_entries = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": size,
        }
        for path, digest, size in resources
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resource_entries,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))


def _page_record(page: dict, url: str, date: str, compression_level: int) -> bytes:
    digest = payload_digest(page["payload"])
    original = page["original"]

    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], date, digest))).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": (
            None
            if page["page_id"] is None
            else escape_header_value(str(page["page_id"]))
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if original else None,
        "WARC-Refers-To": make_record_id(original) if original else None,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if original else page["payload"])
    return build_record(headers, block, compression_level)


def _surt_key(url: str) -> str:
    """The form in which indexes list a URL: ``https://www.example.org/a#top`` is ``org,example)/a``."""
    host, path_and_query = re.match(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"


def _read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _file_system(path)
        with fs.open_input_file(fs_path) as file:
            entries = _index_entries(file, path)
            try:
                while chunk := list(islice(entries, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"Cannot read the archive {path}: {error}") from error


def _index_entries(file: pa.NativeFile, path: str) -> Iterator[dict]:
    members = zip_members.list_members(file)
    member_offsets = {
        member.name.removeprefix("archive/"): zip_members.data_offset(file, member)
        for member in members
        if member.name.startswith("archive/") and member.method == zip_members.STORED
    }
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    if not indexes:
        raise ValueError("It has no index.")
    for line in (
        line
        for member in indexes
        for line in zip_members.iter_member_lines(file, member)
    ):
        if not line.strip() or line.startswith(b"!meta "):
            continue
        _, timestamp, entry_json = line.decode().split(" ", 2)
        entry = json.loads(entry_json)
        if entry["filename"] not in member_offsets:
            raise ValueError(
                f"Its index names {entry['filename']}, which is not a stored member."
            )
        offset = member_offsets[entry["filename"]] + int(entry["offset"])
        length = int(entry["length"])
        yield {
            "path": path,
            "url": entry.get("url"),
            "timestamp": timestamp,
            "offset": offset,
            "length": length,
        }


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for start_row, end_row in pairwise(
            arrays.group_offsets(batch, "path", "range")
        ):
            path, starts = (
                batch["path"][start_row].as_py(),
                batch["offset"].to_numpy()[start_row:end_row],
            )
            stops = starts + batch["length"].to_numpy()[start_row:end_row]
            fs, fs_path = _file_system(path)
            with fs.open_input_file(fs_path) as file:
                data = file.read_at(int(np.max(stops) - starts[0]), int(starts[0]))
            records = [
                {"path": path, "offset": start}
                | _record_columns(data[start - starts[0] : stop - starts[0]])
                for start, stop in zip(starts, stops)
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _record_columns(raw: bytes) -> dict:
    try:
        headers, payload = parse_record(raw)
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}
    columns = {
        column: headers.get(header) for column, header in _COLUMN_TO_HEADER.items()
    }
    if columns["record_type"] == "revisit":
        return columns | {
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None
        }
    return columns | {"payload": payload, "payload_digest": payload_digest(payload)}
