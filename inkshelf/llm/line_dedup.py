"""Deduplicate lines across documents, using two Bloom filters to select candidates for an exact count.

Each task adds its line hashes to a seen-once filter, and adds those already present to a seen-twice
filter. The partial filters are merged by segment, and a bit set in two seen-once filters counts as
seen twice. Only lines that match the seen-twice filter are shuffled, to count them by exact text
and choose which occurrence to keep.

Both filters store a line's eight bits in one 64-bit word, so a task emits only the words it updated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshelf.llm.bloom import BlockedBloomFilter
from inkshelf.llm.rows import join_large_decisions, pack_with_row_id, unpack_rows
from inkshelf.llm.words import null_to_empty
from inkshelf.operators.joins import join_lookup
from inkshelf.operators.shaping import input_bytes
from inkshelf.session import get_parallelism
from inkshelf.sources.scratch import materialize, materialize_and_clean_up

# Sizes the filters at about one 64-bit word per line. Affects only the false positive rate.
INPUT_BYTES_PER_WORD = 64
_MAX_SEGMENT_WORDS = 1 << 21
_REPEATS_PER_WORD = 2
_SLICE_BYTES = 4 << 20


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 2,
    keep_in_last: bool = False,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line is a duplicate if
    it has at least ``min_length`` code points and occurs under at least ``min_documents`` distinct
    ``doc_id`` values. All its occurrences are kept in the document with the smallest ID (the largest
    with ``keep_in_last``) and removed from the others.

    Null or empty text counts as one empty line and is returned as empty. Rows that share an ID count
    as one document. So do rows with a null ID, which never keep a duplicate line.

    The seen-twice filter is folded to fit ``max_filter_bytes`` before it is broadcast. Above one
    distinct duplicate line per byte, false positives rise, which slows the job but does not change
    the result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    rows = pack_with_row_id(documents)
    texts = rows.select("row_id", "row.doc_id", null_to_empty("row.text").alias("text"))

    def find_lines_to_drop() -> DataFrame:
        seen_twice = _build_duplicate_filter(texts, min_length, max_filter_bytes)
        schema = texts.selectExpr(
            "row_id", "doc_id", "0 AS number", "text AS line"
        ).schema.toNullable()
        candidates = materialize(
            texts.mapInArrow(
                partial(_find_candidate_lines, min_length, seen_twice), schema
            )
        )
        line_counts = candidates.groupBy("line").agg(
            F.count_distinct(F.struct("doc_id")).alias("documents"),
            (F.max if keep_in_last else F.min)("doc_id").alias("keeper"),
        )
        duplicates = materialize(
            line_counts.filter(F.col("documents") >= min_documents).select(
                "line", "keeper"
            )
        )
        prefiltered = BlockedBloomFilter(duplicates, "line").possible(candidates)
        lines_to_drop = join_lookup(prefiltered, duplicates, ["line"], "inner").filter(
            "NOT doc_id <=> keeper"
        )
        return lines_to_drop.groupBy("row_id").agg(
            F.collect_list("number").alias("dropped")
        )

    marked = join_large_decisions(
        rows, materialize_and_clean_up(documents.sparkSession, find_lines_to_drop)
    )
    marked = marked.withColumn("lines", F.split(null_to_empty("row.text"), "\n"))
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    )
    output_columns = {
        "text": F.when(F.isnull("dropped"), null_to_empty("row.text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.array_size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    }
    return unpack_rows(marked.withColumns(output_columns), *output_columns)


def _build_duplicate_filter(
    texts: DataFrame, min_length: int, max_bytes: int
) -> Broadcast:
    """Broadcast the full filter's word count and the seen-twice filter, folded to fit its contents."""
    spark = texts.sparkSession
    word_count = max(1, input_bytes(texts) // INPUT_BYTES_PER_WORD)
    words_per_segment = min(
        ceil(word_count / (4 * get_parallelism(spark))), _MAX_SEGMENT_WORDS
    )

    def merge_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offset = key[0].as_py() * words_per_segment
        merged_once, merged_twice = np.zeros((2, words_per_segment), np.int64)
        for batch in batches:
            word_indices, once, twice = _merge_filter_words(
                *(batch[name].to_numpy() for name in ("word", "once", "twice"))
            )
            merged_twice[word_indices - offset] |= twice | (
                once & merged_once[word_indices - offset]
            )
            merged_once[word_indices - offset] |= once
        # Each line sets one bit per byte, so a word with a zero byte cannot match any line.
        matchable_indices = np.flatnonzero(
            merged_twice.view(np.uint8).reshape(-1, 8).all(axis=1)
        )
        yield pa.record_batch(
            {
                "word": matchable_indices + offset,
                "twice": merged_twice[matchable_indices],
            }
        )

    partial_filters = texts.select("text").mapInArrow(
        partial(_build_partial_filters, min_length, word_count),
        "word bigint, once bigint, twice bigint",
    )
    segments = partial_filters.withColumn(
        "segment", F.expr(f"word div {words_per_segment}")
    ).groupBy("segment")
    merged_filter = materialize(
        segments.applyInArrow(merge_segment, "word bigint, twice bigint")
    )

    folded_filter = np.zeros(
        max(1, min(merged_filter.count() // _REPEATS_PER_WORD, max_bytes // 8)),
        np.int64,
    )
    buckets = merged_filter.groupBy((F.col("word") % len(folded_filter)).alias("place"))
    bucket_masks = buckets.agg(F.bit_or("twice").alias("twice")).toArrow()
    folded_filter[bucket_masks["place"].to_numpy()] = bucket_masks["twice"].to_numpy()
    return spark.sparkContext.broadcast((word_count, folded_filter))


@dataclass
class _LongLines:
    """The lines of a batch that meet the minimum length, with their Bloom filter bitmasks."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    words: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int, word_count: int) -> "_LongLines":
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        keys = pc.ascii_lower(keys.take(line_indices))
        encoded = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(keys)
        ).view(np.int64)
        bitmasks = sum(1 << (8 * byte + (hashes >> 3 * byte & 7)) for byte in range(8))
        return cls(
            row_indices,
            line_indices - lines.offsets.to_numpy()[row_indices],
            keys,
            (hashes >> 24) % word_count,
            bitmasks,
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit memory use, since extracting lines and keys copies the text several times."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(1, batch.nbytes))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def _build_partial_filters(
    min_length: int, word_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        lines = _LongLines.of(batch["text"], min_length, word_count)
        merged = _merge_filter_words(lines.words, lines.bits, np.zeros_like(lines.bits))
        yield pa.record_batch(list(merged), names=["word", "once", "twice"])


def _merge_filter_words(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word index, using a segmented prefix scan with a doubling stride."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while len(left := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])):
        right = left + stride
        twice[right] |= twice[left] | (once[left] & once[right])
        once[right] |= once[left]
        stride *= 2
    is_last = np.diff(word_indices, append=-1) != 0
    return word_indices[is_last], once[is_last], twice[is_last]


def _find_candidate_lines(
    min_length: int, seen_twice: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_count, folded_filter = seen_twice.value
    for batch in _split_batches(batches):
        lines = _LongLines.of(batch["text"], min_length, word_count)
        is_candidate = (
            folded_filter[lines.words % len(folded_filter)] & lines.bits
        ) == lines.bits
        candidate_ids = batch.select(["row_id", "doc_id"]).take(
            lines.rows[is_candidate]
        )
        with_line_numbers = candidate_ids.append_column(
            "number", pa.array(lines.numbers[is_candidate], pa.int32())
        )
        yield with_line_numbers.append_column("line", lines.keys.filter(is_candidate))
