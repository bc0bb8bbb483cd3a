"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets collapse into one node, so duplicates add no work after hashing.
2. Nodes that match in an LSH band share a bucket. Buckets with the same minimum node form a candidate group.
3. Groups are split into task-sized blocks. Each task compares shingle sets exactly and emits only
   spanning edges. A group's most central member is replicated to all of its blocks.
4. This connects most of a large group of near duplicates. The few nodes outside its main
   component are compared with the whole group using pairs of blocks.
5. If many nodes remain outside, as with pages that share a template, that would be quadratic. Those
   groups' nodes are regrouped by their rarest shingles, which loses no edges (prefix filtering: Xiao,
   Wang, Lin and Yu, WWW 2008), and steps 3 and 4 are repeated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.llm.bloom import BlockedBloomFilter
from inkshelf.llm.rows import join_decisions, pack_with_row_id, unpack_rows
from inkshelf.llm.shingles import MinMaxHasher, compute_min_bands, find_spanning_edges
from inkshelf.llm.words import null_to_empty
from inkshelf.operators.components import connected_components
from inkshelf.operators.joins import join_lookup
from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize, materialize_and_clean_up

# Approximate block size limits, in documents and total shingles. Whichever is reached first applies.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 1 << 19
# Paired blocks hold this many times as many documents, since each is shuffled once per pair.
_PAIRED_BLOCK_FACTOR = 4
# Each node skips its largest buckets, which come from shared boilerplate. Extra bands preserve recall.
_EXTRA_BANDS = 2
# With up to this many blocks outside a group's main component, pairwise comparison is cheaper than regrouping.
MAX_OUTER_BLOCKS = 4
_EDGES_PER_BATCH = 10_000

_NODE_COLUMNS = ("node", "component", "row_id", "n_shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. ``miss_chance`` is the LSH false negative
    probability for a pair exactly at the threshold; it drops sharply at higher similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-6

    def hasher(self) -> MinMaxHasher:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.band_rows) < 1
            or self.miss_chance <= 0
        ):
            raise ValueError(f"out of range: {self}")
        bands = compute_min_bands(
            self.threshold, self.band_rows, _EXTRA_BANDS, self.miss_chance
        )
        return MinMaxHasher(self.shingle_words, bands, self.band_rows)


def label_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A null or blank ``text`` has no shingles and matches nothing. Each row is compared by its own text,
    even when ids are duplicated. ``component_id`` is null only if all ids in the component are null.
    """
    labels = _compute_component_labels(
        pack_with_row_id(documents.select("doc_id", "text")), config
    )
    return labels.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, preserving the input columns."""
    rows = pack_with_row_id(documents)
    duplicates = (
        _compute_component_labels(rows, config)
        .filter("is_surplus")
        .select("row_id", "is_surplus")
    )
    return unpack_rows(
        join_decisions(rows, materialize(duplicates)).filter("is_surplus IS NULL")
    )


def _compute_component_labels(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    hasher = config.hasher()
    texts = rows.select(
        "row_id", "row.doc_id", null_to_empty("row.text").cast("binary").alias("text")
    )
    comparator = _BlockComparator(
        texts, hasher, Fraction(config.threshold).limit_denominator(10_000)
    )

    def compute_labels() -> DataFrame:
        passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
        schema = f"{passthrough_ddl}, n_shingles bigint, digest binary, buckets array<bigint>"
        signatures = materialize(
            texts.mapInArrow(partial(_compute_signatures, hasher), schema)
        )
        nodes = _deduplicate_shingle_sets(signatures)
        return _assign_component_ids(signatures, nodes, comparator.components(nodes))

    return materialize_and_clean_up(rows.sparkSession, compute_labels)


def _compute_signatures(
    hasher: MinMaxHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_counts, digests, buckets = [], [], []
        for text in batch["text"]:
            shingles = hasher.shingles(text.as_py())
            shingle_counts.append(len(shingles))
            digests.append(sha256(shingles).digest()[:16] if len(shingles) else None)
            buckets.append(hasher.buckets(shingles) if len(shingles) else None)
        signatures = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(shingle_counts, pa.int64())
        )
        signatures = signatures.append_column("digest", pa.array(digests, pa.binary()))
        yield signatures.append_column(
            "buckets", pa.array(buckets, pa.list_(pa.int64()))
        )


def _shingles_as_buckets(
    hasher: MinMaxHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_sets = [
            hasher.shingles(text.as_py()).view(np.int64) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "buckets", pa.array(shingle_sets, pa.list_(pa.int64()))
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its ``first`` row and its row count (``copies``)."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_id")
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = by_digest.agg(
        first_row.alias("first"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


@dataclass
class _BlockComparator:
    texts: DataFrame
    hasher: MinMaxHasher
    threshold: Fraction

    def components(self, nodes: DataFrame) -> DataFrame:
        """Return the connected ``component`` of every ``node`` with at least one edge."""
        banded = nodes.select(
            "node",
            F.col("node").alias("component"),
            "first.row_id",
            "n_shingles",
            "buckets",
        )
        members = _assign_candidate_groups(
            banded, lambda bucket, remaining: remaining > _EXTRA_BANDS
        )
        components = connected_components(self._links(_blocks(members)))
        unresolved = _filter_unresolved_groups(members, components)
        has_few_outer_blocks = F.col("outer_blocks") <= MAX_OUTER_BLOCKS
        components = self._extended(
            components, _build_block_pairs(unresolved.filter(has_few_outer_blocks))
        )

        to_regroup = unresolved.filter(~has_few_outer_blocks).select(*_NODE_COLUMNS)
        if to_regroup.isEmpty():
            return components
        with_text = join_decisions(self.texts, to_regroup.distinct(), "inner").select(
            *_NODE_COLUMNS, "text"
        )
        schema = f"{to_regroup.schema.toNullable().toDDL()}, buckets array<bigint>"
        shingled = materialize(
            with_text.mapInArrow(partial(_shingles_as_buckets, self.hasher), schema)
        )
        members = _assign_candidate_groups(shingled, self._leaves_enough_overlap)
        components = self._extended(components, _blocks(members))
        return self._extended(
            components,
            _build_block_pairs(_filter_unresolved_groups(members, components)),
        )

    def _leaves_enough_overlap(self, shingle: Column, remaining: Column) -> Column:
        """Check whether this could be a match's rarest shared shingle, given the smallest set containing it."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        size = F.col("n_shingles")
        in_prefix = remaining * denominator >= size * numerator
        return in_prefix & (
            remaining * (numerator + denominator)
            >= (size + shingle["smallest"]) * numerator
        )

    def _extended(self, components: DataFrame, blocks: DataFrame) -> DataFrame:
        if blocks.isEmpty() or (edges := materialize(self._links(blocks))).isEmpty():
            return components
        return connected_components(
            components.selectExpr("component AS a", "node AS b").union(edges)
        )

    def _links(self, blocks: DataFrame) -> DataFrame:
        """Return verified edges ``(a, b)`` between the components in each ``(leader, block)``."""
        with_text = join_decisions(self.texts, blocks, "inner").select(
            "leader", "block", "component", "text"
        )
        partitioned = with_text.repartition(
            get_parallelism(blocks.sparkSession), "leader", "block"
        )
        compare = partial(_compare_blocks, self.hasher, self.threshold)
        return partitioned.sortWithinPartitions("leader", "block").mapInArrow(
            compare, "a bigint, b bigint"
        )


def _assign_candidate_groups(
    nodes: DataFrame, bucket_filter: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one row per node and candidate group (keyed by ``leader``), with the group's ``blocks`` and ``hub``.

    Buckets that span multiple components are ranked in one global order, smallest first. Two nodes
    only need to be compared in their first common bucket, so ``bucket_filter`` keeps a node's bucket
    only if enough buckets remain from that position onward.
    """
    entries = nodes.select(
        *_NODE_COLUMNS,
        F.size("buckets").alias("keys"),
        F.explode("buckets").alias("bucket"),
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    entries = materialize(
        BlockedBloomFilter(shared_buckets, "bucket").possible(entries)
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("crowd"),
        F.min("node").alias("leader"),
        F.min("n_shingles").alias("smallest"),
        _spans_components().alias("is_open"),
    )
    candidates = join_lookup(
        entries, bucket_stats.filter("is_open").drop("is_open"), ["bucket"], "inner"
    )
    ranked_buckets = candidates.groupBy(*_NODE_COLUMNS).agg(
        F.sort_array(
            F.collect_list(F.struct("crowd", "bucket", "leader", "smallest"))
        ).alias("ranked"),
        (F.sum("crowd") / F.max("keys")).alias("centrality"),
    )
    selected_buckets = F.filter(
        "ranked",
        lambda bucket, i: bucket_filter(bucket, F.size("ranked").cast("bigint") - i),
    )
    leaders = F.explode(F.array_distinct(selected_buckets["leader"])).alias("leader")
    members = materialize(ranked_buckets.select(*_NODE_COLUMNS, "centrality", leaders))

    groups = members.groupBy("leader").agg(
        F.ceil(F.sum(_block_weight(BLOCK_DOCUMENTS))).alias("blocks"),
        F.max_by(F.struct("row_id", "component"), "centrality").alias("hub"),
        _spans_components().alias("is_open"),
    )
    return materialize(
        join_lookup(
            members, groups.filter("is_open").drop("is_open"), ["leader"], "inner"
        )
    )


def _spans_components() -> Column:
    return F.min("component") != F.max("component")


def _block_weight(docs_per_block: int) -> Column:
    """Return the fraction of a block that a node occupies, capped so that even the longest texts share a block."""
    return F.least(
        F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / docs_per_block)),
        F.lit(0.25),
    )


def _hash_to_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), num_blocks)


def _blocks(members: DataFrame) -> DataFrame:
    assignments = members.withColumn("block", _hash_to_block("blocks"))
    hubs = (
        assignments.filter("blocks > 1").select("hub.*", "leader", "block").distinct()
    )
    return materialize(assignments.select(*hubs.columns).union(hubs))


def _filter_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-block groups that still span multiple components.

    Each row includes its group's largest component (``main``), the block count for that component
    (``main_blocks``) and the block count for all other components (``outer_blocks``).
    """
    multi_block_members = members.filter("blocks > 1").select(
        "node", "row_id", "n_shingles", "leader"
    )
    labelled = join_lookup(multi_block_members, components, ["node"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    weight = _block_weight(_PAIRED_BLOCK_FACTOR * BLOCK_DOCUMENTS)
    component_weights = labelled.groupBy("leader", "component").agg(
        F.sum(weight).alias("weight")
    )
    groups = component_weights.groupBy("leader").agg(
        F.max_by("component", "weight").alias("main"),
        F.ceil(F.max("weight")).alias("main_blocks"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
    )
    return materialize(
        join_lookup(labelled, groups.filter("outer_blocks > 0"), ["leader"], "inner")
    )


def _build_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Pair blocks so that each node outside its group's main component is compared with the whole group."""
    outer_blocks = F.col("outer_blocks")
    total_blocks = F.col("outer_blocks") + F.col("main_blocks")
    in_main = F.col("component") == F.col("main")
    own_block = F.when(in_main, outer_blocks + _hash_to_block("main_blocks")).otherwise(
        _hash_to_block(outer_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_main, outer_blocks).otherwise(total_blocks) - 1
    )
    paired = (
        unresolved.withColumn("own", own_block)
        .withColumn("other", F.explode(other_blocks))
        .filter("own != other")
    )
    pair_id = F.least("own", "other") * total_blocks + F.greatest("own", "other")
    return paired.select("row_id", "component", "leader", pair_id.alias("block"))


def _compare_blocks(
    hasher: MinMaxHasher, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, block in groupby(rows, itemgetter(0, 1)):
            nodes, shingle_sets = zip(
                *[(node, hasher.shingles(text)) for _, _, node, text in block]
            )
            yield from find_spanning_edges(np.array(nodes), shingle_sets, threshold)

    edges = iter_edges()
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(list(np.array(edge_batch, np.int64).T), names=["a", "b"])


def _assign_component_ids(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row with the id of its component's first row, and flag all other rows as duplicates."""
    labelled = nodes.select("digest", "node", "first", "copies").join(
        components, "node", "left"
    )
    clustered = labelled.filter("component IS NOT NULL OR copies > 1")
    clustered = materialize(
        clustered.select(
            "digest", "first", F.coalesce("component", "node").alias("component")
        )
    )
    canonical_rows = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_digest = join_lookup(
        clustered, canonical_rows, ["component"], "inner"
    ).select("digest", "keeper")
    return join_lookup(
        signatures.drop("buckets"), canonical_by_digest, ["digest"], "left"
    ).select(
        "row_id",
        "doc_id",
        "n_shingles",
        F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        F.expr("keeper IS NOT NULL AND keeper.row_id != row_id").alias("is_surplus"),
    )
