"""Builders for small test corpora. All texts are generated from random words."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "key",
    "size",
    "place",
    "range",
    "origin",
    "node",
    "words",
    "lines",
    "dropped",
    "scan",
    "Score",
    "items",
    "rule",
    "shard",
    "taken",
    "n_lines",
    "digest",
    "stored_by",
    "block",
    "_hash",
    "_salt",
    "_metadata",
    "a.b",
)


def random_text(seed: int | str, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    existing_columns = {name.lower() for name in df.columns}
    extra_columns = [
        F.lit("theirs").alias(name)
        for name in CONFLICTING_COLUMNS
        if name.lower() not in existing_columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("properties")
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def assert_extra_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *overwritten: str
) -> None:
    """Assert that the extra columns of ``input_df`` are unchanged, except those listed in ``overwritten``."""
    extra_columns = [
        name
        for name in input_df.columns
        if name in CONFLICTING_COLUMNS and name.lower() not in overwritten
    ]
    assert result_df.select(*[f"`{name}`" for name in extra_columns]).first() == (
        "theirs",
    ) * len(extra_columns)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
