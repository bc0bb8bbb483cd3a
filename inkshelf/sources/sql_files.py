"""Run ad hoc SQL files against the catalogue's tables."""

import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from inkshelf.errors import MissingParameter, TableNotFound
from inkshelf.sources.schemas import TABLES, TableSpec


def run_sql_file(
    spark: SparkSession,
    path: str | Path,
    read_table: Callable[[TableSpec], DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the Spark SQL in ``path``, registering referenced tables as temp views under their declared names.

    ``parameters`` are bound to the ``:name`` markers as values rather than interpolated into the
    query text, which prevents SQL injection.
    """
    path = Path(path)
    if not path.is_file():
        raise FileNotFoundError(f"no SQL file at {path}")
    query = path.read_text(encoding="utf-8")
    for name in TABLES.keys() & set(re.findall(r"\w+", query.lower())):
        try:
            read_table(TABLES[name]).createOrReplaceTempView(name)
        except TableNotFound:
            # The match may be an alias or part of a comment. If it is a table, Spark reports it as missing.
            spark.catalog.dropTempView(name)
    try:
        return spark.sql(query, args=dict(parameters or {}))
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise MissingParameter(f"{path.name} needs the parameter {name}") from None
