"""Score text quality with a factorisation machine (Rendle, 2010).

The features are hashed words, structural statistics and metadata. Each feature has a linear weight and a latent
vector, and pairwise interactions are dot products of those vectors. The sum over all pairs equals half of (the
square of the vectors' sum minus the sum of their squares), so scoring time is linear in the text length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, xxhash64

from airtally.llm.rows import use_small_batches
from airtally.llm.text import (
    NON_SPACE,
    RaggedArray,
    sizes_to_offsets,
    iter_text_slices,
    concat_ranges,
    shingles,
    split_and_hash,
    to_struct_array,
    words,
)

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 10

# Byte classes whose relative frequencies are used as statistics. Lowercase letters are the implicit remainder.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(_BYTE_CLASSES)
            if byte in class_bytes
        ),
        255,
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 9

_STEPS = 300
_BATCH_ROWS = 256
_LEARNING_RATE = 0.05


class QualityModel(NamedTuple):
    """A trained factorisation machine.

    ``parameters`` has one column per feature: its linear weight followed by its latent vector. Statistics are
    standardised with ``centre`` and ``scale`` before scoring.
    """

    bias: float
    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


class Features(NamedTuple):
    """A sparse feature matrix: each text's feature indices (``numbers``, at least one) and matching ``values``."""

    numbers: RaggedArray
    values: np.ndarray

    def rows(self, row_indices: np.ndarray) -> Features:
        sizes = self.numbers.sizes()[row_indices]
        positions = concat_ranges(self.numbers.bounds[row_indices], sizes)
        return Features(
            RaggedArray(self.numbers.values[positions], sizes_to_offsets(sizes)),
            self.values[positions],
        )


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return (items.sizes() - items.distinct().sizes()) / np.maximum(items.sizes(), 1)


def _extract_text_features(
    texts: Sequence[bytes],
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's distinct word feature indices, their L2-normalised values, and a row of statistics."""
    tokens = words(texts, NON_SPACE)
    lines = split_and_hash(texts, ord("\n"))
    word_indices = (tokens.values & np.uint64(WORD_FEATURES - 1)).astype(np.int32)
    vocabulary, counts = RaggedArray(word_indices, tokens.bounds).counted()
    num_words = np.maximum(tokens.sizes(), 1)
    num_bytes = np.array([len(text) + 1 for text in texts])
    term_frequencies = counts / np.repeat(num_words, vocabulary.sizes())
    byte_classes = np.frombuffer(
        b"\n".join([*texts, b""]).translate(_BYTE_TO_CLASS), np.uint8
    )
    starts = sizes_to_offsets(num_bytes)[:-1]
    class_counts = [
        np.add.reduceat(byte_classes == class_id, starts, dtype=np.int32)
        for class_id in range(len(_BYTE_CLASSES))
    ]
    statistics = [
        *(np.sqrt(count / num_bytes) for count in class_counts),
        np.log(num_words),
        np.log(num_bytes / num_words),
        np.log(num_words / np.maximum(lines.sizes(), 1)),
        np.log1p(lines.sizes()),
        vocabulary.sizes() / num_words,
        np.sqrt(np.bincount(vocabulary.owners(), term_frequencies**2, len(texts))),
        _duplicate_ratio(shingles(tokens, 3)),
        _duplicate_ratio(lines),
        1 / np.sqrt(num_words),
    ]
    return (
        vocabulary,
        np.sqrt(term_frequencies).astype(np.float32),
        np.stack(statistics, 1).astype(np.float32),
    )


def _assemble_features(
    vocabulary: RaggedArray,
    values: np.ndarray,
    statistics: np.ndarray,
    metadata_hashes: np.ndarray,
) -> Features:
    """Combine words, standardised statistics and hashed metadata into one feature space, indexed in that order.

    The statistics and metadata features are present for every text.
    """
    fixed_indices = np.hstack(
        [
            np.tile(np.arange(_NUM_STATISTICS), (len(metadata_hashes), 1)),
            _NUM_STATISTICS + metadata_hashes % METADATA_FEATURES,
        ]
    )
    fixed_values = np.hstack(
        [np.clip(statistics, -4, 4) / 2, np.full(metadata_hashes.shape, 0.5)]
    )
    offsets = sizes_to_offsets(vocabulary.sizes() + fixed_indices.shape[1])
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[:-1, None] + np.arange(fixed_indices.shape[1])] = False
    all_indices = np.empty(offsets[-1], np.int32)
    all_values = np.empty(offsets[-1], np.float32)
    all_indices[is_word], all_indices[~is_word] = (
        vocabulary.values,
        WORD_FEATURES + fixed_indices.ravel(),
    )
    all_values[is_word], all_values[~is_word] = values, fixed_values.ravel()
    return Features(RaggedArray(all_indices, offsets), all_values)


def compute_logits(
    bias: float, parameters: np.ndarray, features: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logit, plus the per-feature terms and their per-text sums needed to compute gradients."""
    starts = features.numbers.bounds[:-1]
    terms = parameters.take(features.numbers.values, axis=1) * features.values
    sums = np.add.reduceat(terms, starts, axis=1)
    sum_of_squares = np.add.reduceat(np.square(terms[1:]).sum(axis=0), starts)
    return (
        bias
        + sums[0]
        + (np.square(sums[1:], dtype=np.float64).sum(axis=0) - sum_of_squares) / 2,
        terms,
        sums,
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def fit(
    features: Features, labels: np.ndarray, size: int, rank: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise the total log loss plus ``penalty`` times half the parameters' squared L2 norm, with mini-batch Adam."""
    rng = np.random.default_rng(0)
    # The bias is stored in the first row of an extra column during training.
    parameters = np.vstack(
        [np.zeros((1, size + 1)), rng.normal(0, 0.02, (rank, size + 1))]
    ).astype(np.float32)
    parameters[0, size] = math.log(
        (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        batch_indices = rng.permutation(len(labels))[:_BATCH_ROWS]
        batch = features.rows(batch_indices)
        logits, terms, sums = compute_logits(parameters[0, size], parameters, batch)
        errors = (
            (_sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        ).astype(np.float32)
        feature_gradients = np.repeat(sums, batch.numbers.sizes(), axis=1) - terms
        feature_gradients[0] = 1
        feature_gradients *= np.repeat(errors, batch.numbers.sizes()) * batch.values
        gradient = parameters * np.float32(penalty / len(labels))
        for row, contributions in zip(gradient, feature_gradients):
            np.add.at(row, batch.numbers.values, contributions)
        gradient[0, size] = errors.sum()
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        learning_rate = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
    # Zero out features unseen in training so their random initialisation cannot affect scores.
    parameters[
        :, np.flatnonzero(np.bincount(features.numbers.values, minlength=size) == 0)
    ] = 0
    return float(parameters[0, size]), parameters[:, :size].copy()


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    return array(
        *(xxhash64(lit(index), column) for index, column in enumerate(metadata))
    ).cast("array<long>")


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _sample_training_data(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the examples with the lowest hashes, keeping at least one. Both limits count distinct examples only."""
    hashed_examples = examples.withColumn("draw", xxhash64("text", "label", "tags"))
    sizes = hashed_examples.selectExpr(
        "draw", "coalesce(octet_length(text), 0) AS size"
    ).distinct()
    candidates = sizes.orderBy("draw").take(max_rows)
    num_within_budget = np.searchsorted(
        np.cumsum([row.size for row in candidates]), max_bytes, "right"
    )
    return (
        hashed_examples.where(
            col("draw") <= candidates[max(num_within_budget, 1) - 1].draw
        )
        if candidates
        else hashed_examples
    )


def _extract_text_features_arrow(texts: pa.Array) -> pa.Array:
    chunks = []
    for vocabulary, values, statistics in map(
        _extract_text_features, iter_text_slices(texts)
    ):
        statistic_rows = RaggedArray(
            statistics.ravel(), np.arange(len(statistics) + 1) * _NUM_STATISTICS
        )
        values = RaggedArray(values, vocabulary.bounds)
        chunks.append(
            to_struct_array(
                numbers=vocabulary.to_arrow(),
                values=values.to_arrow(),
                statistics=statistic_rows.to_arrow(),
            )
        )
    return pa.concat_arrays(chunks)


def train_quality(
    labelled_docs: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
    rank: int = 8,
    penalty: float = 0.5,
) -> QualityModel:
    """Train a binary classifier that predicts ``label`` from ``text`` and the categorical ``metadata`` columns.

    Training uses a bounded sample: the distinct examples with the lowest hashes, up to ``max_rows`` rows and
    ``max_bytes`` of text. Duplicates therefore count once and row order has no effect. Rows whose label is null or
    not 0 or 1 are dropped. Null text is treated as empty, and null metadata as a separate category. With no training
    examples, the model scores every text 0.5.
    """
    use_small_batches(labelled_docs.sparkSession)
    examples = labelled_docs.where("label IN (0, 1)").select(
        "text", col("label").cast("int"), _hash_metadata(metadata).alias("tags")
    )
    extract_features_udf = arrow_udf(
        _extract_text_features_arrow,
        "numbers array<int>, values array<float>, statistics array<float>",
    )
    sample = _sample_training_data(examples, max_rows, max_bytes).dropDuplicates(
        ["draw"]
    )
    sample = sample.withColumn("text", extract_features_udf("text")).select(
        "draw", "label", "tags", "text.*"
    )
    table = sample.toArrow().sort_by("draw")

    num_features = WORD_FEATURES + _NUM_STATISTICS + METADATA_FEATURES
    if not table.num_rows:
        return QualityModel(
            0.0,
            np.zeros((rank + 1, num_features), np.float32),
            np.zeros(_NUM_STATISTICS),
            np.ones(_NUM_STATISTICS),
        )
    labels, metadata_hashes, word_indices, values, statistics = (
        column.combine_chunks() for column in table.columns[1:]
    )
    statistics = _to_matrix(statistics)
    centre = statistics.mean(axis=0)
    scale = np.maximum(statistics.std(axis=0), 0.01)
    vocabulary = RaggedArray(
        word_indices.flatten().to_numpy(),
        sizes_to_offsets(word_indices.value_lengths().to_numpy()),
    )
    features = _assemble_features(
        vocabulary,
        values.flatten().to_numpy(),
        (statistics - centre) / scale,
        _to_matrix(metadata_hashes),
    )
    return QualityModel(
        *fit(features, labels.to_numpy(), num_features, rank, penalty), centre, scale
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    metadata: Sequence[Column | str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to each row.

    ``metadata`` must match the columns used in training. The full ``text`` is scored, with null treated as empty.
    Duplicate rows are preserved, and existing columns with these two names are replaced. No shuffle is required.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array, metadata_array: pa.Array) -> pa.Array:
        bias, parameters, centre, scale = broadcast_model.value
        metadata_hashes = _to_matrix(metadata_array)
        scores = []
        for vocabulary, values, statistics in map(
            _extract_text_features, iter_text_slices(texts)
        ):
            slice_hashes, metadata_hashes = np.split(metadata_hashes, [len(statistics)])
            features = _assemble_features(
                vocabulary, values, (statistics - centre) / scale, slice_hashes
            )
            scores.append(_sigmoid(compute_logits(bias, parameters, features)[0]))
        return pa.array(np.concatenate(scores), pa.float64())

    score = arrow_udf(score_batch, "double")("text", _hash_metadata(metadata))
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
