"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, VLDB 1998).

Alongside each vector, the index stores the quantisation cell of each component in a few bits. The
cells bound the vector's distance from a query, defined as the negated inner product. A search scans
the cells, then reads exact vectors in ascending order of lower bound until no remaining candidate
can beat the k-th result.

Queries and index blocks are cogrouped into bounded-size tiles, each emitting at most k rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from inkshelf.operators.ordering import top_rows_per_group
from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize

# Sizes are measured in vector components, so memory usage is independent of the dimension.
BLOCK_COMPONENTS = 1 << 19
STRIPE_COMPONENTS = 1 << 23
QUERY_BLOCK_COMPONENTS = 1 << 19
_BOUNDS_PER_BATCH = 1 << 20

# Widens each cell enough to cover floating-point rounding error in an inner product.
_ROUNDING_TOLERANCE = 1e-9
_MAX_SCORE = 2**63 - 1


def build_index(vectors: DataFrame, bits: int = 6) -> DataFrame:
    """Index ``(vec_id, embedding)`` rows using ``bits`` bits per component, one row per block of vectors.

    Rows with a null id, a null vector, or a null or non-finite component are skipped.
    The result is a regular DataFrame that can be saved and searched later.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    valid_vectors = _filter_valid_vectors(vectors)
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"ids array<bigint>, width int, bits int, marks array<double>, cells binary, exact {embedding_type}"
    blocks = valid_vectors.mapInArrow(
        partial(_build_index_blocks, bits=bits, components=BLOCK_COMPONENTS), schema
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def top_k(
    index: DataFrame, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must have the same columns and numeric kind (integer or floating-point) as the indexed
    vectors, and invalid rows are skipped in the same way. Ties go to the smaller ``vec_id``, and a
    query with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded. Queries
    are deduplicated, but duplicate indexed rows remain separate candidates. Integer scores are exact
    up to +/-(2**63 - 1).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_filter_valid_vectors(queries).distinct())
    element_type = queries.schema["embedding"].dataType.elementType
    if element_type != index.schema["exact"].dataType.elementType:
        raise ValueError(
            "queries and index must both hold whole numbers, or both fractions"
        )

    query_components = queries.agg(F.sum(F.size("embedding") + 1)).first()[0] or 1
    num_index_blocks, index_components = index.agg(
        F.count("*"), F.sum(F.size("ids") * (F.col("width") + 1))
    ).first()
    num_query_blocks = ceil(query_components / QUERY_BLOCK_COMPONENTS)
    stripes_for_parallelism = min(
        num_index_blocks, ceil(get_parallelism(index.sparkSession) / num_query_blocks)
    )
    num_stripes = max(
        ceil((index_components or 1) / STRIPE_COMPONENTS), stripes_for_parallelism
    )

    queries = queries.withColumn(
        "query_block", _hash_to_bucket(num_query_blocks, "vec_id", "embedding")
    )
    queries = queries.withColumn("stripe", _explode_bucket_ids(num_stripes))
    index = index.withColumn("stripe", _hash_to_bucket(num_stripes, "block"))
    index = index.withColumn("query_block", _explode_bucket_ids(num_query_blocks))
    tiles = queries.groupBy("query_block", "stripe").cogroup(
        index.groupBy("query_block", "stripe")
    )
    candidates = tiles.applyInArrow(
        lambda query_block, stripe: _search_tile(query_block, stripe, k, skip_own_id),
        f"query_id bigint, vec_id bigint, score {element_type.simpleString()}",
    )
    top_matches = top_rows_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", F.col("list_pos").alias("rank"), "vec_id", "score"
    )


def _hash_to_bucket(count: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def _explode_bucket_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def is_finite(vector_col: str) -> Column:
    """Check that a vector is not null and has no null, infinite or NaN component."""
    return F.forall(
        vector_col, lambda value: F.abs(value.cast("double")) < float("inf")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    embedding = F.col("embedding").cast(
        "array<bigint>" if is_integral else "array<double>"
    )
    typed = vectors.select(F.col("vec_id").cast("bigint"), embedding)
    return typed.filter(F.isnotnull("vec_id") & is_finite("embedding"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], bits: int, components: int
) -> Iterator[pa.RecordBatch]:
    def to_single_row_list(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, values.size], values.ravel())

    for batch in batches:
        max_width = pc.max(pc.list_value_length(batch["embedding"])).as_py() or 1
        rows_per_block = max(1, components // max_width)
        for start in range(0, len(batch), rows_per_block):
            block = batch.slice(start, rows_per_block)
            vectors = _to_matrix(block["embedding"])
            boundaries, cells = _quantise(vectors.astype(float), bits)
            yield pa.record_batch(
                {
                    "ids": to_single_row_list(block["vec_id"].to_numpy()),
                    "width": pa.array([vectors.shape[1]], pa.int32()),
                    "bits": pa.array([bits], pa.int32()),
                    "marks": to_single_row_list(boundaries),
                    "cells": [
                        np.packbits(
                            np.unpackbits(cells[..., None], axis=2)[..., -bits:]
                        ).tobytes()
                    ],
                    "exact": to_single_row_list(vectors),
                }
            )


def _quantise(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-frequency cell boundaries for each dimension, and the cell index of each component."""
    quantile_indices = np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(int)
    boundaries = np.sort(vectors, axis=0)[quantile_indices]
    cells = [
        np.searchsorted(splits, values, "right")
        for splits, values in zip(boundaries[1:-1].T, vectors.T)
    ]
    return boundaries, np.column_stack(cells).astype(np.uint8)


@dataclass
class IndexBlock:
    """A decoded index row, holding the cell centres, cell radii and exact values of each vector."""

    ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, index: pa.Table, row_idx: int) -> "IndexBlock":
        ids, boundaries, exact = (
            index[name][row_idx].values.to_numpy() for name in ("ids", "marks", "exact")
        )
        width, bits, packed_cells = (
            index[name][row_idx].as_py() for name in ("width", "bits", "cells")
        )
        cell_bits = np.unpackbits(
            np.frombuffer(packed_cells, np.uint8), count=exact.size * bits
        )
        cells = np.packbits(cell_bits.reshape(-1, bits), axis=1).reshape(-1, width) >> (
            8 - bits
        )
        boundaries = boundaries.reshape(-1, width)
        low, high = (
            np.take_along_axis(edges, cells, axis=0)
            for edges in (boundaries[:-1], boundaries[1:])
        )
        radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(low) + abs(high))
        return cls(ids, (low + high) / 2, radii, exact.reshape(-1, width))

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper distance bounds from the cells for each query-vector pair."""
        width = min(queries.shape[1], self.exact.shape[1])
        negated = -queries[:, :width].astype(float)
        estimate = negated @ self.centres[:, :width].T
        max_error = abs(negated) @ self.radii[:, :width].T
        lower = estimate - max_error
        upper = estimate + max_error
        if self.exact.dtype.kind == "i":
            np.minimum(lower, float(_MAX_SCORE), out=lower)
            np.maximum(upper, -float(_MAX_SCORE), out=upper)
        return lower, upper

    def distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact distances from ``query`` to the vectors at ``rows``."""
        vectors = self.exact[rows, : len(query)]
        query = query[: self.exact.shape[1]]
        if (
            vectors.dtype.kind == "i"
            and (abs(vectors * 1.0) @ abs(query * 1.0)).max() > 2**62
        ):
            unclipped = -(vectors.astype(object) @ query.astype(object))
            return unclipped.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        return -(vectors * query).sum(axis=1)


class NearestNeighbours:
    """Track the ``k`` nearest vectors found so far for a single query."""

    def __init__(self, query: np.ndarray, k: int):
        self.query, self.k = query, k
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0, query.dtype)

    @property
    def kth_distance(self) -> float:
        return float(self.distances[-1]) if len(self.ids) == self.k else np.inf

    def refine(
        self,
        block: IndexBlock,
        lower: np.ndarray,
        upper: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Score the block's eligible vectors by ascending lower bound until none can enter the top k."""
        upper = upper[is_eligible]
        kth_upper_bound = (
            np.partition(upper, self.k - 1)[self.k - 1]
            if len(upper) >= self.k
            else np.inf
        )
        candidates = np.flatnonzero(
            is_eligible & (lower <= min(kth_upper_bound, self.kth_distance))
        )
        candidates = candidates[np.argsort(lower[candidates])]
        batch_size = self.k
        while len(candidates) and lower[candidates[0]] <= self.kth_distance:
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            ids = np.concatenate([self.ids, block.ids[rows]])
            distances = np.concatenate(
                [self.distances, block.distances(self.query, rows)]
            )
            top_indices = np.lexsort((ids, distances))[: self.k]
            self.ids, self.distances = ids[top_indices], distances[top_indices]


def _search_tile(
    query_block: pa.Table, stripe: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(query_block) or not len(stripe):
        element_type = query_block.schema.field("embedding").type.value_type
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": element_type}
        ).empty_table()
    query_ids = query_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block["embedding"].combine_chunks())
    results = [NearestNeighbours(query, k) for query in queries]
    for row_idx in range(len(stripe)):
        block = IndexBlock.of(stripe, row_idx)
        batch_size = max(1, _BOUNDS_PER_BATCH // len(block.ids))
        for start in range(0, len(queries), batch_size):
            bounds = block.distance_bounds(queries[start : start + batch_size])
            for query_idx, (lower, upper) in enumerate(zip(*bounds), start):
                is_eligible = (block.ids != query_ids[query_idx]) | (not skip_own_id)
                results[query_idx].refine(block, lower, upper, is_eligible)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(result.ids) for result in results]),
            "vec_id": np.concatenate([result.ids for result in results]),
            "score": -np.concatenate([result.distances for result in results]),
        }
    )
