"""Schema validation for plain Parquet exports, since an explicit read schema null-fills missing columns."""

from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from inkshelf.errors import SchemaMismatch
from inkshelf.sources.files import FileSystem
from inkshelf.sources.schemas import TableSpec


def validate_export_schema(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Raise ``SchemaMismatch`` on missing columns or, for staging tables, extra columns or type mismatches.

    The other layers are written by external systems and may have extra columns or types that Spark can widen.
    """
    actual = _read_footer_columns(
        spark, path, FileSystem(spark, path).modified_at(path)
    )
    if actual is None:
        return
    expected = {
        field.name: field.dataType.simpleString() for field in spec.stored_schema
    }
    mismatched = [name for name in spec.columns if name not in actual]
    if spec.layer == "staging":
        mismatched += [
            name for name, dtype in actual.items() if expected.get(name) != dtype
        ]
    errors = [
        f"{name} must be {expected.get(name, 'absent')} but is {actual.get(name, 'missing')}"
        for name in mismatched
    ]
    if errors:
        raise SchemaMismatch(f"{spec.name}: {'; '.join(errors)}")


@lru_cache(maxsize=256)
def _read_footer_columns(
    spark: SparkSession, path: str, modified_at: int
) -> dict[str, str] | None:
    """Return column names and types from one Parquet footer, or None if the directory has no files."""
    try:
        return dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None
