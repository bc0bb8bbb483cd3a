"""Read and write web archives packaged as ZIP files (WACZ format) without extracting them.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes of
their records under ``indexes/``. Reading takes two steps. ``read_index`` parses each package's central
directory and loads its indexes into a filterable DataFrame of byte ranges. ``read_records`` then
repartitions those ranges by offset, so that many tasks can read one large package in parallel.

Tasks open packages through PyArrow, so the storage must be accessible to it from every executor.
"""

import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from inkshelf.llm import warc_records, zip_directory
from inkshelf.llm.rows import join_decisions, pack_with_row_id
from inkshelf.operators.joins import join_lookup
from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize

# Records that start in the same span of a package are fetched by one task, using coalesced reads.
SPAN_BYTES = 4 << 20
_MAX_READ_GAP_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")

_INDEX_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("package", "member", "url", "timestamp", "mime", "digest")
    }
    | {"offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {name: pa.string() for name in warc_records.Record._fields}
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class PackagingOptions:
    """Options for archiving pages. A package rolls over once its archive or index reaches its size limit."""

    captured_at: datetime
    media_type: str = "text/html; charset=utf-8"
    min_revisit_bytes: int = 0
    archive_bytes: int = 1 << 30
    index_bytes: int = 32 << 20
    gzip_level: int = 3


def write_packages(
    pages: DataFrame, output_dir: str, options: PackagingOptions
) -> DataFrame:
    """Archive ``(page_id, url, payload)`` rows to a new ``output_dir`` and return the package manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    is stored as a response and the others as revisits. Rows tied for the largest id are all responses.
    Null payloads are treated as empty, and null ids sort lowest. Bytes that are invalid in a URI are
    percent-encoded.

    The manifest is written to ``<output_dir>/manifest``. Treat it as the source of truth, because a
    failed task can leave orphaned packages behind.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = pack_with_row_id(
        pages,
        page_id=F.col("page_id").cast("bigint"),
        url=F.col("url"),
        payload=payload,
    ).drop("row")
    dedup_candidates = rows.where(F.length("payload") >= options.min_revisit_bytes)
    digests = materialize(
        dedup_candidates.select(
            "row_id", "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    digest_stats = digests.groupBy("digest").agg(
        F.max("page_id").alias("stored_by"), F.count("*").alias("copies")
    )
    duplicates = join_lookup(
        digests, digest_stats.where("copies > 1"), ["digest"], "inner"
    )
    revisits = duplicates.where("NOT page_id <=> stored_by").select(
        "row_id", "stored_by"
    )
    date = f"{options.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_records.build_page_record(date=date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            package_path = f"{output_dir}/packages/{uuid4().hex}.wacz"
            num_records = _write_package(
                package_path, chain([first_record], records), options
            )
            yield pa.record_batch({"package": [package_path], "records": [num_records]})

    captures = join_decisions(rows, revisits).drop("row_id")
    captures.mapInArrow(
        write_partition, "package string, records bigint"
    ).write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.parquet(f"{output_dir}/manifest")


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List each ``package`` matching a path or glob, for archives without a manifest."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(F.col("path").alias("package"))
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``url``, ``package``, byte ``offset`` and ``length``.

    Duplicate package paths are read once. If a package is corrupt, has no index or contains a
    ZIP-compressed archive member, the job fails with an error naming that package.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["package"].to_pylist())
        return _batched(
            chain.from_iterable(map(_read_index_entries, paths)), _INDEX_SCHEMA
        )

    repartitioned = (
        packages.select("package")
        .dropna()
        .repartition(get_parallelism(packages.sparkSession), "package")
    )
    return repartitioned.distinct().mapInArrow(
        read_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows, with one column per ``Record`` field.

    SHA-1 payload digests are verified. A corrupt record fails the job with an error naming its package.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        spans = groupby(rows, key=lambda row: row[:2])
        records = (
            _read_record_ranges(path, [row[2:] for row in span_rows])
            for (path, _), span_rows in spans
        )
        return _batched(chain.from_iterable(records), _RECORD_SCHEMA)

    byte_ranges = index.selectExpr(
        "package", f"`offset` div {SPAN_BYTES} AS span", "`offset`", "length"
    )
    repartitioned = byte_ranges.repartition(
        get_parallelism(index.sparkSession), "package", "span"
    )
    return repartitioned.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct with the ``columns`` of the response that stores each record's payload.

    Records other than revisits resolve to themselves. The struct is null for a revisit whose
    response is missing from ``records``.
    """
    records = materialize(records)
    originals = records.where("refers_to IS NULL").withColumn(
        "response", F.struct(*columns)
    )
    revisits = records.where("refers_to IS NOT NULL")
    response_lookup = originals.select(
        F.col("record_id").alias("refers_to"), "response"
    )
    responses = response_lookup.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return originals.unionByName(
        join_lookup(revisits, responses, ["refers_to"], "left")
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:/*", "/", path)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = _resolve_filesystem(path)
    try:
        with fs.open_input_file(fs_path) as package:
            yield package
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from error


def _write_package(
    path: str, records: Iterator[warc_records.Record], options: PackagingOptions
) -> int:
    """Write ``records`` to one package until it reaches a size limit, and return the number written."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    index_lines = []
    offset = 0
    index_size = 0
    checksum = sha256()
    with fs.open_output_stream(fs_path, None, 1 << 20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for record in records:
                encoded = warc_records.encode(
                    record, options.media_type, options.gzip_level
                )
                archive.write(encoded)
                checksum.update(encoded)
                index_lines.append(
                    _format_index_line(record, options.media_type, offset, len(encoded))
                )
                offset, index_size = offset + len(encoded), index_size + len(
                    index_lines[-1]
                )
                if offset >= options.archive_bytes or index_size >= options.index_bytes:
                    break
        resources = [_build_resource_entry(_ARCHIVE, checksum.hexdigest(), offset)]
        pages_header = (
            json.dumps(
                {"format": "json-pages-1.0", "id": "pages", "title": "Entry pages"}
            )
            + "\n"
        )
        for name, content in (
            (_INDEX, "".join(sorted(index_lines)).encode()),
            (_PAGES, pages_header.encode()),
        ):
            package.writestr(name, content, zipfile.ZIP_DEFLATED, options.gzip_level)
            resources.append(
                _build_resource_entry(name, sha256(content).hexdigest(), len(content))
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_resource_entry(path: str, checksum: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum}",
        "bytes": size,
    }


def _format_index_line(
    record: warc_records.Record, media_type: str, offset: int, length: int
) -> str:
    """Format a CDXJ line: a SURT-style URL key (host reversed), a 14-digit timestamp and a JSON object."""
    host, _, path_and_query = (
        (record.url or "").lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    entry = {
        "url": record.url,
        "mime": "warc/revisit" if record.refers_to else media_type.partition(";")[0],
        "status": 200,
        "digest": record.payload_digest,
        "offset": offset,
        "length": length,
        "filename": _ARCHIVE.removeprefix("archive/"),
    }
    return f"{','.join(reversed(host.split('.')))})/{path_and_query} {re.sub('[^0-9]', '', record.date)} {json.dumps(entry)}\n"


def _read_index_entries(path: str) -> Iterator[tuple]:
    with _open_package(path) as package:
        members = {
            member.name: member for member in zip_directory.read_members(package)
        }
        indexes = [
            member for name, member in members.items() if _INDEX_NAME.fullmatch(name)
        ]
        if not indexes:
            raise ValueError("the package has no index")
        for line in chain.from_iterable(
            zip_directory.read_lines(package, index) for index in indexes
        ):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            member = members.get(f"archive/{entry['filename']}")
            offset, length = int(entry["offset"]), int(entry["length"])
            if (
                not member
                or member.method != zip_directory.STORED
                or not 0 <= offset <= member.length - length
            ):
                raise ValueError(
                    f"no stored member holds the record at {offset} of {entry['filename']}"
                )
            metadata = (
                entry.get("url"),
                timestamp,
                entry.get("mime"),
                entry.get("digest"),
            )
            yield path, member.name, *metadata, member.offset + offset, length


def _read_record_ranges(
    path: str, byte_ranges: list[tuple[int, int]]
) -> Iterator[warc_records.Record]:
    """Yield the records at ``(offset, length)`` ranges sorted by offset, coalescing nearby reads."""
    range_groups = [[byte_ranges[0]]]
    for offset, length in byte_ranges[1:]:
        if offset > sum(range_groups[-1][-1]) + _MAX_READ_GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append((offset, length))
    with _open_package(path) as package:
        for group in range_groups:
            start = group[0][0]
            data = package.read_at(max(map(sum, group)) - start, start)
            for offset, length in group:
                yield warc_records.decode(
                    data[offset - start : offset - start + length]
                )


def _batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches by byte size, to limit memory usage when values are large."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*pending)], schema=schema
        )

    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if size >= _BATCH_BYTES:
            yield build_batch()
            pending, size = [], 0
    if pending:
        yield build_batch()
