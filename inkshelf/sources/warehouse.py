"""A collection of tables under a common root directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from inkshelf.errors import InkshelfError, TableNotFound
from inkshelf.session import allow_duplicate_json_keys
from inkshelf.sources.checkpoints import CheckpointStore
from inkshelf.sources.exports import validate_export_schema
from inkshelf.sources.files import FileSystem
from inkshelf.sources.schemas import CHECKPOINTS, TABLES, TableSpec
from inkshelf.sources.scratch import scratch_path
from inkshelf.sources.table import StoredTable


class Warehouse:
    """Provides access to the tables under ``root``.

    Until its first write, a table reads from the plain Parquet export ``<root>/<name>.parquet``,
    falling back to the same table in the warehouse that this one was branched from.
    Neither source is copied or modified, so an export of any size is usable immediately.
    """

    def __init__(self, spark: SparkSession, root: str):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self._files = FileSystem(spark, str(root))
        self.root = self._files.absolute(str(root))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to an empty temporary one scoped to the application."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def branch(self, root: str | None = None) -> "Warehouse":
        """Return a zero-copy branch that inherits this warehouse's tables and isolates its own writes."""
        if not self._files.exists(self.root):
            raise TableNotFound(f"no tables at {self.root}")
        branch = Warehouse.at(self.spark, root)
        ancestor = self
        while ancestor is not None:
            if ancestor.root == branch.root:
                raise InkshelfError(f"{branch.root} cannot branch off itself")
            ancestor = ancestor._origin
        if not branch._files.exists(branch._origin_file):
            branch._files.create_text(branch._origin_file, self.root)
        if branch._origin.root != self.root:
            raise InkshelfError(
                f"{branch.root} already starts from {branch._origin.root}"
            )
        return branch

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(
            self.spark, spec, self.path(spec.layer, spec.name), self._inherited(spec)
        )

    def has(self, spec: TableSpec) -> bool:
        return self.table(spec).exists()

    def existing(self, spec: TableSpec) -> StoredTable:
        table = self.table(spec)
        if not table.exists():
            raise TableNotFound(f"no table {spec.name} in {self.root}")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        return self.existing(spec).read()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def export_of(self, spec: TableSpec) -> str:
        """Return the path of a table's Parquet export, falling back to the origin warehouse."""
        if self._files.exists(self._export_path(spec)):
            return self._export_path(spec)
        if self._origin is None:
            raise TableNotFound(f"no table {spec.name} in {self.root}")
        return self._origin.export_of(spec)

    def check_exports(self) -> None:
        """Validate all export schemas up front to fail fast rather than on first use."""
        for spec in TABLES.values():
            if self._files.exists(self._export_path(spec)):
                validate_export_schema(self.spark, spec, self._export_path(spec))

    @property
    def checkpoints(self) -> CheckpointStore:
        return CheckpointStore(self.spark, self.table(CHECKPOINTS))

    @property
    def _origin_file(self) -> str:
        return self.path("origin", "root.txt")

    @cached_property
    def _origin(self) -> "Warehouse | None":
        if not self._files.exists(self._origin_file):
            return None
        return Warehouse(self.spark, self._files.read_text(self._origin_file))

    def _export_path(self, spec: TableSpec) -> str:
        return self.path(f"{spec.name}.parquet")

    def _inherited(self, spec: TableSpec) -> str | StoredTable | None:
        if self._files.exists(self._export_path(spec)):
            return self._export_path(spec)
        if self._origin is None:
            return None
        table = self._origin.table(spec)
        return table if table.exists() else None
