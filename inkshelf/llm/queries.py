"""Queries that run each corpus operator on a full table from a directory of ``<table>.parquet`` files.

The ``.sql`` files next to this module contain DuckDB equivalents for the queries expressible in SQL.
"""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshelf.llm import mixing, quality, url_filter, vector_search, web_archives
from inkshelf.llm.decontamination import mark_contaminated
from inkshelf.llm.license_signatures import SIGNATURES
from inkshelf.llm.licenses import scan_licenses
from inkshelf.llm.line_dedup import drop_repeated_lines
from inkshelf.llm.near_duplicates import SimilarityConfig, label_near_duplicates
from inkshelf.llm.sharding import assign_shards
from inkshelf.llm.words import null_to_empty, word_count
from inkshelf.sources.scratch import materialize, scratch_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARDS = 8

# The pages table has no crawl timestamp.
CRAWLED_AT = datetime(2025, 7, 1, tzinfo=UTC)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)

# Matches for these signatures are always reported, regardless of suppression rules.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def duckdb_sql(query_name: str) -> str:
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product, with values quantised in steps of 1/256."""
    finite_vectors = read_table(spark, data_dir, "embeddings").filter(
        vector_search.is_finite("embedding")
    )
    quantised = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 256)
    )
    vectors = finite_vectors.select("vec_id", quantised.alias("embedding"))
    return vector_search.top_k(
        vector_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``out_dir`` or scratch space, then read the records back and return their metadata."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.col("html").alias("payload")
    )
    archive_dir = out_dir or scratch_path(spark, "archive")
    packages = web_archives.write_packages(
        pages, archive_dir, web_archives.PackagingOptions(CRAWLED_AT)
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    metadata = records.select(
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    return web_archives.resolve_revisits(
        metadata, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(F.isnotnull("refers_to"), F.col("response.page_id")).alias("refers_to"),
    )


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a weighted mix the same size as the corpus."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    allocations = mixing.allocate_tokens(
        doc_sizes, weights, F.col("size"), max_epochs=MAX_EPOCHS
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def is_held_out() -> Column:
    """Return a predicate that matches the 20% of ids held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit(read_table(spark, data_dir, "documents"), labels)


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it meets ``QUALITY_THRESHOLD``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score(documents, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, url_filter.build_site_rules(rules)).drop(
        "url"
    )


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(SIGNATURES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    with_base_matches = scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"].isin(base_rule_ids)),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return with_base_matches.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "licenses")).alias("labels"),
        F.greatest("score", F.array_max("base.confidence")).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents from all but the last, and return per-document stats."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(
        documents, min_length=40, min_documents=5, keep_in_last=True
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def stored_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one terminator byte."""
    return F.octet_length(null_to_empty("text")).cast("bigint") + 1


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, keeping identical texts adjacent."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    sharded = assign_shards(materialize(metadata), SHARDS, F.col("key"), F.col("size"))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("items.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("items.item_id").cast("array<string>"), ",").alias("items"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag each component's canonical document."""
    documents = read_table(spark, data_dir, "documents")
    labelled = label_near_duplicates(
        documents, SimilarityConfig(threshold=0.8, shingle_words=2)
    )
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))
