"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the ``documents`` schema; the last adds ``shard`` and ``slot``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.llm import mixing, quality, queries
from inkshelf.llm.decontamination import drop_contaminated
from inkshelf.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from inkshelf.llm.sharding import assign_shards, write_shards
from inkshelf.llm.words import word_count
from inkshelf.session import build_session
from inkshelf.sources.files import FileSystem
from inkshelf.sources.scratch import materialize_and_clean_up


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count.

    The document that crosses a source's word budget is truncated and its ``n_chars`` is updated.
    """
    nested_docs = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", "text"
    )
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    mixed_docs = mixing.build_word_mix(
        mixing.allocate_tokens(
            nested_docs, weights, word_count("text"), max_epochs=queries.MAX_EPOCHS
        )
    )
    truncated_doc = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    is_truncated = F.octet_length("text") < F.octet_length("document.text")
    return mixed_docs.select(
        F.when(is_truncated, truncated_doc)
        .otherwise(F.col("document"))
        .alias("document")
    ).select("document.*")


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight shards of roughly equal byte size, ordered by text hash."""
    return assign_shards(
        docs, queries.SHARDS, F.xxhash64("text"), queries.stored_size()
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet and cleaned up once the next one is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or under ``spark-submit``, and write its shards."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    # Fail fast: the writer also rejects an existing path, but only after the pipeline has run.
    if FileSystem(spark, args.shards).exists(args.shards):
        parser.error(f"{args.shards} exists already")
    write_shards(run(spark, args.corpus), args.shards)


if __name__ == "__main__":
    main()
