"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad. Each text is compressed with both,
and the normalised size difference indicates which class it resembles. A logistic regression,
fitted on out-of-fold features, converts that difference into a probability.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from inkshelf.llm.words import null_to_empty
from inkshelf.sources.scratch import materialize

_COMPRESSION_LEVEL = 1
# Compress in chunks, since in a long text back-references to earlier content outweigh any dictionary.
_CHUNK_BYTES = 512
# Lines in at least this many examples are boilerplate, which would bias scores toward the dictionary containing it.
_MIN_BOILERPLATE_EXAMPLES = 3
# Training data beyond about 100 times the dictionary size brings no improvement.
_TRAINING_BYTES_PER_BYTE = 100
_FOLDS = 4
# Keeps the coefficients finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.002
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries, in (bad, good) order, and calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    coefficients: tuple[float, ...]

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _logistic(
            _extract_features(self.dictionaries, texts) @ self.coefficients
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 32 << 10,
) -> QualityModel:
    """Train a model on the ``text`` of documents whose ``quality`` in ``labels`` is 0 or 1.

    Training uses a hash-based sample of at most ``max_rows`` whole texts and ``max_bytes`` in total;
    texts larger than a sixteenth of ``max_bytes`` are excluded. Null ids, null labels and ids with
    conflicting labels are ignored. Examples are deduplicated by id and by text. With no examples every
    score is 0.5, and with only one class every score is the smoothed prior.
    """
    texts, is_good = _sample_training_data(documents, labels, max_rows, max_bytes)
    if is_good.all() or not is_good.any():
        prior_odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
        return QualityModel((b"", b""), (float(np.log(prior_odds)), 0.0, 0.0))

    boilerplate_hashes = _find_boilerplate_hashes(texts)

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        byte_budget = _TRAINING_BYTES_PER_BYTE * dictionary_bytes
        bad_chunks, good_chunks = (
            _build_training_chunks(
                texts[train_mask & class_mask], boilerplate_hashes, byte_budget
            )
            for class_mask in (~is_good, is_good)
        )
        # Use equal sizes, or the larger dictionary would compress any text better.
        size = min(
            dictionary_bytes,
            *(sum(map(len, chunks)) // 2 for chunks in (bad_chunks, good_chunks)),
        )
        return _train_dictionary(bad_chunks, size), _train_dictionary(good_chunks, size)

    folds = np.where(is_good, is_good.cumsum(), (~is_good).cumsum()) % _FOLDS
    features = np.empty((len(texts), 3))
    for fold in np.unique(folds):
        features[folds == fold] = _extract_features(
            train_dictionaries(folds != fold), texts[folds == fold]
        )
    return QualityModel(
        train_dictionaries(folds >= 0), tuple(_calibrate(features, is_good).tolist())
    )


def score(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document's full ``text`` is good quality. Null text is scored as empty."""

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.probabilities(texts.to_pylist()))

    # The UDF is deterministic, but marking it otherwise stops Spark from evaluating it twice when filtering on it.
    score_udf = predict_probability.asNondeterministic()
    return documents.withColumn(
        output_col, score_udf(null_to_empty("text").cast("binary"))
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep documents that score at least ``threshold``, preserving the input columns."""
    scored = score(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    sort_keys = F.xxhash64("doc_id"), F.col("doc_id")
    labels_by_id = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_id.agg(F.avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(matched_labels.orderBy(*sort_keys).limit(max_rows))

    texts = documents.select(
        "doc_id", null_to_empty("text").cast("binary").alias("text")
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.length("text") <= max_bytes // 16
    )
    examples = labelled_texts.groupBy("doc_id", "quality").agg(
        F.max("text").alias("text")
    )
    with_running_bytes = examples.withColumn(
        "bytes", F.sum(F.length("text")).over(Window.orderBy(*sort_keys))
    )
    sample = sorted(
        with_running_bytes.filter(F.col("bytes") <= max_bytes).collect(),
        key=lambda row: (row.bytes, row.doc_id),
    )
    label_by_text = {bytes(row.text): row.quality == 1 for row in sample}
    return np.array(list(label_by_text), object), np.array(
        list(label_by_text.values()), bool
    )


def _find_boilerplate_hashes(texts: np.ndarray) -> set[int]:
    """Return the hashes of lines that appear in at least ``_MIN_BOILERPLATE_EXAMPLES`` examples."""
    doc_frequencies = Counter(
        line_hash
        for text in texts
        for line_hash in set(map(xxh3_64_intdigest, text.split(b"\n")))
    )
    return {
        line_hash
        for line_hash, count in doc_frequencies.items()
        if count >= _MIN_BOILERPLATE_EXAMPLES
    }


def _build_training_chunks(
    texts: np.ndarray, boilerplate_hashes: set[int], byte_budget: int
) -> list[bytes]:
    filtered_lines = (
        [
            line
            for line in text.split(b"\n")
            if xxh3_64_intdigest(line) not in boilerplate_hashes
        ]
        for text in texts
    )
    chunks = (
        chunk
        for lines in filtered_lines
        for chunk in _split_into_chunks(b"\n".join(lines))
        if chunk
    )
    return list(islice(chunks, byte_budget // _CHUNK_BYTES))


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split the text into chunks of near-equal length. Empty text yields one empty chunk."""
    num_chunks = max(1, round(len(text) / _CHUNK_BYTES))
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=256, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(chunks)[:size]


def _extract_features(
    dictionaries: tuple[bytes, bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return three features per text: an intercept, the normalised size difference and the log compression ratio.

    Repetitive text gains little from either dictionary, so the calibration uses the compression
    ratio to account for its small size difference.
    """

    def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return np.array(
            [
                sum(
                    len(compressor.compress(chunk))
                    for chunk in _split_into_chunks(text)
                )
                for text in texts
            ],
            float,
        )

    bad_sizes, good_sizes = map(compute_compressed_sizes, dictionaries)
    raw_sizes = np.array([len(text) for text in texts], float)
    log_ratio = np.log(np.maximum(raw_sizes / np.minimum(bad_sizes, good_sizes), 1))
    return np.column_stack(
        [
            np.ones(len(texts)),
            (bad_sizes - good_sizes) / (bad_sizes + good_sizes),
            log_ratio,
        ]
    )


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit Platt scaling coefficients: a logistic regression on labels smoothed by class size."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    ridge = _RIDGE_PENALTY * (features.var(axis=0) + 1e-6)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge @ coefficients**2 / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(ridge)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - ridge * coefficients
        )
        coefficients = min(
            (coefficients + step / 4**backtracks for backtracks in range(4)), key=loss
        )
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
