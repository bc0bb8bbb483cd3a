"""Load the DuckDB reference SQL that the tests use to verify each query's Spark results."""

import re
from functools import cache
from pathlib import Path

_SUFFIX = ".duckdb.sql"


@cache
def _files() -> dict[str, Path]:
    paths = Path(__file__).parent.glob(f"*/*{_SUFFIX}")
    return {path.name.removesuffix(_SUFFIX): path for path in paths}


def has_duckdb_sql(name: str) -> bool:
    return name in _files()


def load_duckdb_sql(name: str) -> str:
    """Load one SQL statement over the input tables, inlining each ``{{other}}`` file as a subquery."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", sql
    )
