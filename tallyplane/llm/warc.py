"""Read and write WARC archives using a Parquet index.

Alongside the ``.warc.gz`` files, the writer stores a Parquet table with the file, offset, length,
URL and digest of every record. Readers filter that index; the selected byte ranges are then sorted,
coalesced where they are close, and fetched with one read per coalesced range. Externally produced
files are scanned once to build their index.

Tasks access the archive folder through PyArrow, so it can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyplane import files
from tallyplane.llm import warc_records as records
from tallyplane.llm.batches import slice_by_text_size
from tallyplane.llm.warc_records import RESPONSE, REVISIT
from tallyplane.operators.joins import lookup_join, get_shuffle_partitions
from tallyplane.workspace import ScratchSpace, materialize

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
# Byte ranges at most MAX_GAP_BYTES apart are coalesced into reads of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20
_INDEX_ROWS_PER_BATCH = 10_000

_RECORD_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_RECORD_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*_RECORD_FIELDS, ("payload", pa.binary())])


class WarcArchive:
    """An archive folder with WARC files under ``records`` and a Parquet index under ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
    ) -> WarcArchive:
        """Write one WARC record per row to a folder that does not contain a completed archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id is stored as a response, and the others as revisits that refer to it. Rows that
        tie for that id are all responses, and a null id sorts lowest. Null HTML becomes an empty
        payload, a null or empty URL becomes ``about:blank``, and payloads are never truncated.
        Other columns are ignored. An empty DataFrame produces an empty index.

        Each task attempt writes uniquely named files and the index is committed last, so orphaned
        files from a lost executor are never read.
        """
        archive = cls(pages.sparkSession, folder)
        records_folder = f"{archive._folder}/records"
        files.create_directory(pages.sparkSession, records_folder)
        warc_date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

        hashed_df = pages.select(
            col(id_col).cast("long").alias("page_id"),
            col(url_col).alias("url"),
            coalesce(col(html_col).cast("binary"), lit(b"")).alias("payload"),
        ).withColumn("content", unhex(sha2("payload", 256)))
        originals_df = (
            hashed_df.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
            )
            .where("n > 1")
            .select("content", "original")
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _batch_index_entries(
                _write_files(_iter_pages(batches), records_folder, warc_date)
            )

        with ScratchSpace() as scratch:
            is_revisit = col("original.page_id").isNotNull() & ~col(
                "page_id"
            ).eqNullSafe(col("original.page_id"))
            records_df = lookup_join(
                hashed_df, scratch.store(originals_df), ["content"], "left"
            ).select(
                "page_id",
                "url",
                "payload",
                when(is_revisit, col("original")).alias("original"),
            )
            index_df = records_df.mapInArrow(
                write_partition, from_arrow_schema(INDEX_SCHEMA)
            )
            index_df.write.parquet(f"{archive._folder}/index")
        return archive

    @classmethod
    def build_index(cls, spark: SparkSession, folder: str) -> WarcArchive:
        """Index externally produced ``.warc.gz`` files in ``<folder>/records``.

        Each file is streamed once by a single task. Only responses and revisits are indexed.
        """
        archive = cls(spark, folder)
        records_folder = f"{archive._folder}/records"

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_names = (name for batch in batches for name in batch[0].to_pylist())
            return _batch_index_entries(_scan_files(file_names, records_folder))

        files_df = spark.read.load(
            records_folder, "binaryFile", pathGlobFilter="*.warc.gz"
        )
        file_names_df = files_df.select(substring_index("path", "/", -1))
        file_names_df.mapInArrow(
            index_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{archive._folder}/index")
        return archive

    def index(self) -> DataFrame:
        """Return one ``INDEX_SCHEMA`` row per record. Filter the result to select records."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self._folder}/index"
        )

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index rows (all by default) as ``RECORD_SCHEMA`` rows.

        All values are parsed from the WARC files. Revisits have a null payload; see ``read_pages``.
        Duplicate index rows produce duplicate records. A corrupt record fails the job.
        """
        records_folder = f"{self._folder}/records"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = _resolve_filesystem(records_folder)
            locations = chain.from_iterable(
                zip(*batch.to_pydict().values()) for batch in batches
            )
            for name, file_locations in groupby(locations, itemgetter(0)):
                with file_system.open_input_file(f"{path}/{name}") as source:
                    for ranges in coalesce_ranges(
                        location[1:] for location in file_locations
                    ):
                        yield _read_coalesced_ranges(source, ranges)

        locations_df = (self.index() if index_df is None else index_df).select(
            "file", "offset", "length"
        )
        # Set the partition count explicitly: Spark would otherwise coalesce partitions by the size
        # of these index rows rather than the size of the records they point to.
        offset_bucket = floor(col("offset") / MAX_READ_BYTES)
        return (
            locations_df.repartition(
                get_shuffle_partitions(locations_df), "file", offset_bucket
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
        )

    def read_pages(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read records like ``read``, filling in each revisit's payload from its response.

        The referenced response does not need to be in ``index_df``.
        """
        index_df = self.index() if index_df is None else index_df
        responses_df, revisits_df = (
            index_df.where(col("record_type") == t) for t in (RESPONSE, REVISIT)
        )
        if not revisits_df.count():
            return self.read(responses_df)
        revisits_df = materialize(self.read(revisits_df).drop("payload"))
        join_keys = ["refers_to", "payload_digest"]
        originals_df = (
            self.index()
            .where(col("record_type") == RESPONSE)
            .withColumn("refers_to", col("page_id"))
            .groupBy(*join_keys)
            .agg(F.min(struct("file", "offset", "length")).alias("place"))
            .join(
                revisits_df.select("payload_digest").distinct(),
                "payload_digest",
                "left_semi",
            )
        )
        payloads_df = self.read(originals_df.select("place.*")).select(
            "page_id", *join_keys[1:], "payload"
        )
        resolved_df = lookup_join(
            revisits_df,
            materialize(payloads_df.toDF(*join_keys, "payload")),
            join_keys,
            "left",
        )
        return self.read(responses_df).unionByName(resolved_df)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _batch_index_entries(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)


def _scan_files(names: Iterable[str], folder: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    for name in names:
        with file_system.open_input_stream(
            f"{path}/{name}", None, MAX_READ_BYTES
        ) as source:
            for offset, length, record in records.scan_members(source):
                if (entry := _parse_record(record))["record_type"] in (
                    RESPONSE,
                    REVISIT,
                ):
                    yield entry | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_text_size(batch["payload"]):
            yield from batch[row_slice].to_pylist()


def _write_files(pages: Iterator[dict], folder: str, warc_date: str) -> Iterator[dict]:
    """Write WARC files, rolling over at ``FILE_BYTES``, and yield an index entry per page."""
    file_system, path = _resolve_filesystem(folder)
    for first_page in pages:
        name = f"{uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{path}/{name}", None, MAX_READ_BYTES
        ) as sink:
            offset = sink.write(_build_warcinfo_record(name, warc_date))
            for page in chain([first_page], pages):
                entry, member = _build_page_record(warc_date, **page)
                yield entry | {"file": name, "offset": offset, "length": len(member)}
                offset += sink.write(member)
                if offset >= FILE_BYTES:
                    break


def _build_warcinfo_record(name: str, warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.make_record_id(name),
        "WARC-Date": warc_date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return records.pack_record(
        fields, b"software: tallyplane\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple[dict, bytes]:
    uri = records.encode_target_uri(url)
    digest = hashlib.sha1(payload).hexdigest()
    record_type, refers_to = (
        (REVISIT, original["page_id"]) if original else (RESPONSE, None)
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": records.make_record_id(page_id, uri, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": records.format_digest_field(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        original_uri = records.encode_target_uri(original["url"])
        fields |= {
            "WARC-Profile": records.REVISIT_PROFILE,
            "WARC-Refers-To": records.make_record_id(
                refers_to, original_uri, digest, warc_date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": refers_to,
        }
    block = records.build_http_header(len(payload)) + (b"" if original else payload)
    entry = dict(
        zip(INDEX_SCHEMA.names, (page_id, uri, record_type, refers_to, digest))
    )
    return entry, records.pack_record(fields, block)


def _read_coalesced_ranges(
    source: pa.NativeFile, ranges: list[tuple[int, int]]
) -> pa.RecordBatch:
    start = ranges[0][0]
    data = source.read_at(sum(ranges[-1]) - start, start)
    members = (
        data[offset - start : offset - start + length] for offset, length in ranges
    )
    parsed_records = [
        _parse_record(records.decompress_member(member)) for member in members
    ]
    return pa.RecordBatch.from_pylist(parsed_records, RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    fields, block = records.unpack_record(record)
    record_type = fields["warc-type"]
    digest = records.parse_digest_field(fields.get("warc-payload-digest", ""))
    payload = records.extract_http_payload(block) if record_type == RESPONSE else None
    if digest is None and payload is not None:
        digest = hashlib.sha1(payload).hexdigest()
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    values = (
        page_id,
        fields.get("warc-target-uri"),
        record_type,
        refers_to,
        digest,
        payload,
    )
    return dict(zip(RECORD_SCHEMA.names, values))
