"""Keyed, versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a folder loses the table if the job fails midway. Each
write therefore goes to new folders and is validated there. It becomes visible only when a small
version file, the manifest of the table's folders, is committed. No files are ever deleted.

Each key is stored in only one folder, so reads need no deduplication. Writes are hash-bucketed by
key, and an upsert rewrites only the buckets that contain matching keys (copy-on-write).
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from inkshelf.errors import EmptyBackfill, SchemaMismatch
from inkshelf.operators.constraints import (
    RowStats,
    conform_to_schema,
    enforce_constraints,
)
from inkshelf.operators.merging import locate_keys, semi_join_on_keys, anti_join_on_keys
from inkshelf.operators.shaping import UNKNOWN_BYTES, input_bytes
from inkshelf.sources.exports import validate_export_schema
from inkshelf.sources.files import FileSystem
from inkshelf.sources.schemas import TableSpec
from inkshelf.sources.scratch import materialize

BUCKET_BYTES = 512 << 20
# Single-bucket writes are compacted once this many have accumulated.
MAX_SMALL_WRITES = 12
# Each task writes one file per bucket. Above this bucket count, rows are shuffled by bucket first.
MAX_BUCKETS_PER_TASK = 16

# Job write modes: the first two upsert, while backfill overwrites the table.
WRITE_MODES = ("incremental", "manual_run", "backfill")

Notes = Mapping[str, object]

_REJECTED_FIELD = StructField("rejected", BooleanType())
_SINGLE_BUCKET = "0of1"
_BUCKET_PATH_PATTERN = r"/[0-9a-f]{32}/(?:rejected=\w+/)?bucket=((\d+)of(\d+))"


def replaces_table(mode: str) -> bool:
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )
    return mode == "backfill"


def _bucket_count(rows: DataFrame) -> int:
    return ceil(input_bytes(rows) / BUCKET_BYTES)


@dataclass(frozen=True)
class Version:
    """The contents of a version file. Version 0 represents data inherited from the table's origin.

    ``notes`` is commit metadata that lets a writer atomically record which unit of work it wrote.
    ``greatest`` holds the maximum timestamp ever written to each tracked column, where known.
    """

    number: int
    folders: list[str]
    columns: dict[str, str]
    description: str
    notes: dict[str, object] = field(default_factory=dict)
    greatest: dict[str, int | None] = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult:
    """The rows of a single write, read back from storage, and the row count."""

    rows: DataFrame
    counted: int | None = None

    @property
    def count(self) -> int:
        return self.rows.count() if self.counted is None else self.counted


class StoredTable:
    """The table ``spec`` at ``location``. Its initial data comes from ``origin``: an export or another table."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        location: str,
        origin: "str | StoredTable | None",
    ):
        self.spec = spec
        self._spark = spark
        self._location = location
        self._origin = origin
        self._known_number = 0
        self._files = FileSystem(spark, location)
        self._columns = {f.name: f.dataType.simpleString() for f in spec.stored_schema}
        self._lineage = [name for name in self._columns if name not in spec.columns]

    def exists(self) -> bool:
        return self._origin is not None or self._files.exists(self._version_file(1))

    def version(self, checked: bool = False) -> Version:
        """Return the latest version. If ``checked``, validate it against the declared schema."""
        if number := self._newest_number():
            version = Version(
                **json.loads(self._files.read_text(self._version_file(number)))
            )
            mismatched_columns = sorted(
                {name for name, _ in version.columns.items() ^ self._columns.items()}
            )
            if checked and mismatched_columns:
                raise SchemaMismatch(
                    f"the stored table {self.spec.name} differs in {', '.join(mismatched_columns)}; rebuild it"
                )
            return version
        if isinstance(self._origin, StoredTable):
            return replace(self._origin.version(checked), number=0)
        if checked and self._origin:
            validate_export_schema(self._spark, self.spec, self._origin)
        return Version(
            0,
            [self._origin] if self._origin else [],
            self._columns,
            self.spec.description,
        )

    def folders(self) -> list[str]:
        return self.version(checked=True).folders

    def read(self, lineage: bool = False) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        rows = self._scan(self.folders())
        return rows if lineage else rows.drop(*self._lineage)

    def lookup(self, *key: object) -> DataFrame:
        """Return the row with this key, if any, scanning only the matching bucket of each write."""
        key_values = [
            F.lit(value).cast(self._columns[name])
            for name, value in zip(self.spec.key, key, strict=True)
        ]
        (key_hash,) = (
            self._spark.range(0, 1, 1, numPartitions=1)
            .select(F.xxhash64(*key_values))
            .first()
        )
        bucket_matches = {
            folder: re.search(_BUCKET_PATH_PATTERN, folder) for folder in self.folders()
        }
        rows = self._scan(
            [
                folder
                for folder, match in bucket_matches.items()
                if not match or key_hash % int(match[3]) == int(match[2])
            ]
        )
        for name, value in zip(self.spec.key, key_values):
            rows = rows.filter(F.col(name) == value)
        return rows.drop(*self._lineage)

    def greatest(self, column: str) -> int | None:
        """Return a column's maximum timestamp in microseconds, from the version file if it is tracked there."""
        max_timestamps = self.version(checked=True).greatest
        return (
            max_timestamps[column]
            if column in max_timestamps
            else self.read().select(F.unix_micros(F.max(column))).first()[0]
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.note({})

    def note(self, notes: Notes) -> None:
        """Record ``notes`` in a metadata-only commit."""
        self._commit(lambda version: version, notes)

    def replace(
        self, rows: DataFrame, allow_empty: bool = True, notes: Notes | None = None
    ) -> WriteResult:
        return self._publish(
            self._store(rows, whole=True), notes, whole=True, allow_empty=allow_empty
        )

    def upsert(
        self, rows: DataFrame, notes: Notes | None = None, new_to: int | None = None
    ) -> WriteResult:
        """Insert rows with new keys and update all columns of rows with existing keys.

        If the rows are already validated and their keys are absent from a version, pass its number as
        ``new_to`` to skip validation and key matching. Keys are still matched if another writer has
        committed since, and checked tables with tracked columns are still validated.
        """
        if self.spec.append_only:
            raise ValueError(f"{self.spec.name} is append-only")
        return self._publish(self._store(rows), notes, new_to=new_to)

    def append(self, rows: DataFrame, notes: Notes | None = None) -> WriteResult:
        if not self.spec.append_only:
            raise ValueError(f"{self.spec.name} is keyed; upsert into it")
        return self._publish(self._store(rows), notes)

    def write(
        self, rows: DataFrame, mode: str, notes: Notes | None = None
    ) -> WriteResult:
        """Upsert or overwrite, depending on ``mode``. A backfill with no rows raises ``EmptyBackfill``."""
        if replaces_table(mode):
            return self.replace(rows, allow_empty=False, notes=notes)
        return self.upsert(rows, notes)

    def write_diverting(
        self,
        rows: DataFrame,
        rejected: Column,
        quarantine: "StoredTable",
        replace: bool = False,
        notes: Notes | None = None,
    ) -> WriteResult:
        """Write valid rows to this table and ``rejected`` rows to ``quarantine`` in a single pass.

        ``rows`` must contain the columns of both tables.
        """
        quarantine_fields = [
            field
            for field in quarantine.spec.stored_schema
            if field.name not in self._columns
        ]
        quarantine_columns = {
            field.name: F.when(F.col(_REJECTED_FIELD.name), F.col(field.name))
            for field in quarantine_fields
        }
        flagged_rows = rows.withColumn(_REJECTED_FIELD.name, rejected).withColumns(
            quarantine_columns
        )
        folder = self._store(
            flagged_rows, replace, [*quarantine_fields, _REJECTED_FIELD]
        )
        quarantine._publish(f"{folder}/{_REJECTED_FIELD.name}=true")
        return self._publish(
            f"{folder}/{_REJECTED_FIELD.name}=false", notes, whole=replace
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Apply ``transform``, which must preserve constraints, and compact the table into one set of buckets."""

        def rewrite_version(version: Version) -> Version:
            folder = self._store(transform(self._scan(version.folders)), whole=True)
            return replace(version, folders=self._buckets_in(folder))

        self._commit(rewrite_version)

    def _version_file(self, number: int) -> str:
        return f"{self._location}/versions/{number:012d}/version.json"

    def _newest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a file listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        last_known, step = self._known_number, 1
        while not is_missing(last_known + step):
            last_known, step = last_known + step, 2 * step
        self._known_number = (
            bisect_left(
                range(last_known + step), True, lo=last_known + 1, key=is_missing
            )
            - 1
        )
        return self._known_number

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            # An always-false filter lets the optimizer detect the empty relation and eliminate joins with it.
            return conform_to_schema(
                self._spark.range(1).drop("id"), self.spec.stored_schema, self._columns
            ).filter("false")
        return self._spark.read.schema(self.spec.stored_schema).parquet(*folders)

    def _buckets_in(self, folder: str) -> list[str]:
        return self._files.children(folder, "bucket=")

    def _store(
        self,
        rows: DataFrame,
        whole: bool = False,
        quarantine_fields: Sequence[StructField] = (),
    ) -> str:
        """Write ``rows`` to a new, uncommitted folder of buckets. ``whole`` marks a full-table write."""
        if not whole:
            self.version(checked=True)
        rows = conform_to_schema(
            rows, [*self.spec.stored_schema, *quarantine_fields], self._lineage
        )
        # A full write is about the size of its input. A partial one can be any fraction, so materialize to size it.
        if input_bytes(rows) >= (UNKNOWN_BYTES if whole else BUCKET_BYTES):
            rows = materialize(rows)
        num_buckets = _bucket_count(rows)
        bucket = self._bucket_among(num_buckets)
        if not quarantine_fields:
            return self._write_buckets(rows.withColumn("bucket", bucket), num_buckets)
        # The quarantine table has a different key, so rejected rows go to a single bucket.
        bucket = F.when(F.col(_REJECTED_FIELD.name), _SINGLE_BUCKET).otherwise(bucket)
        return self._write_buckets(
            rows.withColumn("bucket", bucket), num_buckets, _REJECTED_FIELD.name
        )

    def _bucket_among(self, count: int) -> Column:
        bucket_id = F.pmod(
            F.xxhash64(*self.spec.key or self.spec.columns), F.lit(count)
        )
        return (
            F.format_string(f"%dof{count}", bucket_id)
            if count > 1
            else F.lit(_SINGLE_BUCKET)
        )

    def _write_buckets(
        self, rows: DataFrame, num_buckets: int, *partition_columns: str
    ) -> str:
        """Write ``rows`` partitioned by bucket. ``num_buckets`` counts only newly assigned buckets."""
        if num_buckets > MAX_BUCKETS_PER_TASK:
            rows = rows.hint("rebalance", "bucket")
        if input_bytes(rows) > BUCKET_BYTES:
            sort_columns = self.spec.sorted_by or self.spec.key
            rows = rows.sortWithinPartitions(
                *partition_columns, "bucket", *sort_columns
            )
        folder = f"{self._location}/data/{uuid4().hex}"
        rows.write.partitionBy(*partition_columns, "bucket").parquet(folder)
        return folder

    def _publish(
        self,
        folder: str,
        notes: Notes | None = None,
        whole: bool = False,
        allow_empty: bool = True,
        new_to: int | None = None,
    ) -> WriteResult:
        new_folders = self._buckets_in(folder)
        spec = self.spec
        if not new_folders and not allow_empty:
            raise EmptyBackfill(f"refusing to replace {spec.name} with no rows")
        rows, stats = self._scan(new_folders), RowStats(
            None if new_folders else 0, dict.fromkeys(spec.tracked)
        )
        if new_folders and spec.checked and (new_to is None or spec.tracked):
            stats = enforce_constraints(
                rows, spec.key, spec.required, spec.name, spec.tracked
            )

        def apply_write(version: Version) -> Version:
            if whole or not version.folders:
                return replace(version, folders=new_folders, greatest=stats.greatest)
            may_replace = not spec.append_only and version.number != new_to
            retained_folders = (
                self._make_room(version.folders, rows if may_replace else None)
                if new_folders
                else version.folders
            )
            timestamps = {
                name: {timestamp, stats.greatest[name]} - {None}
                for name, timestamp in version.greatest.items()
            }
            max_timestamps = {
                name: max(values, default=None) for name, values in timestamps.items()
            }
            return replace(
                version, folders=retained_folders + new_folders, greatest=max_timestamps
            )

        self._commit(apply_write, notes, checked=not whole)
        return WriteResult(rows.drop(*self._lineage), stats.rows)

    def _make_room(self, folders: list[str], updates: DataFrame | None) -> list[str]:
        """Return the table's folders after removing the keys in ``updates`` and compacting small writes.

        Only key columns are read to find the affected folders.
        """
        key = self.spec.key
        file_path = F.col("_metadata.file_path")
        bucket_matches = {
            folder: re.search(_BUCKET_PATH_PATTERN, folder) for folder in folders
        }
        small_folders = {
            folder
            for folder, match in bucket_matches.items()
            if match and match[1] == _SINGLE_BUCKET
        }
        to_rewrite = small_folders if len(small_folders) >= MAX_SMALL_WRITES else set()
        key_locations = None
        if updates is not None:
            existing_rows = self._scan(folders)
            key_locations = locate_keys(existing_rows, updates, key)
            matched_rows = (
                semi_join_on_keys(
                    existing_rows.withColumn("_file", file_path), updates, key
                )
                if key_locations is None
                else key_locations
            )
            affected_paths = {
                path
                for (path,) in matched_rows.select(
                    F.regexp_extract("_file", _BUCKET_PATH_PATTERN, 0)
                )
                .distinct()
                .collect()
            }
            to_rewrite = to_rewrite | {
                folder
                for folder, match in bucket_matches.items()
                if (match[0] if match else "") in affected_paths
            }
        if not to_rewrite:
            return folders

        # Bucketed rows keep their bucket. Exports and small writes are rebucketed based on their combined size.
        unbucketed_rows = self._scan(
            [
                folder
                for folder in to_rewrite
                if folder in small_folders or not bucket_matches[folder]
            ]
        )
        current_bucket = F.regexp_extract(file_path, _BUCKET_PATH_PATTERN, 1)
        num_buckets = _bucket_count(unbucketed_rows)
        bucket = F.when(
            current_bucket.isin("", _SINGLE_BUCKET), self._bucket_among(num_buckets)
        ).otherwise(current_bucket)
        rows = self._scan(sorted(to_rewrite)).withColumn("bucket", bucket)
        folder = self._write_buckets(
            (
                rows
                if updates is None
                else anti_join_on_keys(rows, updates, key, key_locations)
            ),
            num_buckets,
        )
        return [path for path in folders if path not in to_rewrite] + self._buckets_in(
            folder
        )

    def _commit(
        self,
        update_version: Callable[[Version], Version],
        notes: Notes | None = None,
        checked: bool = True,
    ) -> None:
        """Apply ``update_version`` to the latest version and commit optimistically, retrying on conflict."""
        while True:
            previous = self.version(checked)
            version = replace(
                update_version(previous),
                number=previous.number + 1,
                columns=self._columns,
                description=self.spec.description,
                notes={**previous.notes, **(notes or {})},
            )
            if self._files.create_text(
                self._version_file(version.number),
                json.dumps(asdict(version), indent=2),
            ):
                return
