"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Shards are trained in
parallel from the same optimizer state, and their states are averaged after each epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.draws import random_int64
from faultcast.llm import arrays
from faultcast.llm.columns import text_bytes
from faultcast.operators.blocks import map_batches
from faultcast.runtime import materialize
from faultcast.sources.storage import Folder

_INTERCEPT_SLOT = 0

# Byte classes: uppercase, digits, and lowercase or non-ASCII. Every other byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
(
    _BYTE_CLASSES[65:91],
    _BYTE_CLASSES[48:58],
    _BYTE_CLASSES[97:123],
    _BYTE_CLASSES[128:],
) = b"A0aa"


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word n-grams of up to ``max_words`` words into unit vectors of ``n_slots`` slots.

    Each slot holds the square root of its relative frequency; slot 0 is the intercept. So that
    words unseen in training still carry signal, each word also adds a word-shape feature: the
    classes of its first and last byte, and whether it repeats the previous word.
    """

    n_slots: int = 2**18
    max_words: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as (rows, slots, values), sorted by row."""
        words = arrays.Words.of(texts)
        hashes = words.hashes()
        text_indices = arrays.lengths_to_run_ids(words.counts)
        starts_run = arrays.is_run_start(hashes) | arrays.is_run_start(text_indices)
        first_class, last_class = (
            _BYTE_CLASSES[words.data[words.starts + i]] for i in (0, words.lengths - 1)
        )
        terms = [
            (
                arrays.mix64(first_class << 9 | last_class << 1 | starts_run),
                words.counts,
            )
        ]
        terms += [
            arrays.ngram_hashes(hashes, words.counts, n + 1)
            for n in range(self.max_words)
        ]
        rows = [np.arange(len(texts))]
        slots = [np.full(len(texts), _INTERCEPT_SLOT)]
        for term_hashes, counts in terms:
            rows.append(arrays.lengths_to_run_ids(counts))
            slots.append(
                ((term_hashes >> 32) * (self.n_slots - 1) >> 32).view(np.int64) + 1
            )
        rows, slots, counts = arrays.count_pairs(
            np.concatenate(rows), np.concatenate(slots)
        )
        frequencies = counts / np.maximum(np.bincount(rows, counts) - 1, 1)[rows]
        return (
            rows,
            slots,
            np.where(slots == _INTERCEPT_SLOT, 1.0, np.sqrt(frequencies)),
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature slot."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, predicted from the text alone.

        Null text and text without words are scored on the intercept only. No shuffle is required.
        """
        features = self.features
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in arrays.iter_bounded_slices(texts):
                    rows, slots, values = features.of(texts[row_slice])
                    yield pa.array(
                        _sigmoid(np.bincount(rows, values * weights_bc.value[slots]))
                    )

        return docs.withColumn("score", predict_proba(text_bytes()))

    def save(self, folder: Folder) -> None:
        """Write the feature settings and the non-zero weights."""
        slots = np.flatnonzero(self.weights)
        with folder.publishing() as staging_dir:
            table = pa.table({"slot": slots, "weight": self.weights[slots]})
            (staging_dir / "weights").write(folder.spark.createDataFrame(table))
            (staging_dir / "features.json").write_json(asdict(self.features))

    @classmethod
    def load(cls, folder: Folder) -> QualityModel:
        """Load a model written by :meth:`save`."""
        features = HashedNgrams(**(folder / "features.json").read_json())
        table = (folder / "weights").read().toArrow()
        weights = np.zeros(features.n_slots)
        weights[table["slot"].to_numpy()] = table["weight"].to_numpy()
        return cls(features, weights)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-slot learning rates ``alpha / (beta + sqrt(n))``.

    The state has two rows: ``z``, the adjusted gradient sums, and ``n``, the squared gradient sums.
    """

    features: HashedNgrams = HashedNgrams()
    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 1e-3
    l2: float = 1e-3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, texts: pa.Array, labels: list[float]) -> None:
        """Update ``state`` in place, one example at a time."""
        rows, *entries = self.features.of(texts)
        boundaries = np.flatnonzero(arrays.is_run_start(rows))[1:]
        for slots, values, label in zip(
            *(np.split(part, boundaries) for part in entries), labels
        ):
            z, n = state[0, slots], state[1, slots]
            weights = self.weights(z, n)
            gradient = (_sigmoid(np.sum(weights * values)) - label) * values
            state[1, slots] = new_n = n + gradient**2
            state[0, slots] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    ftrl: Ftrl = Ftrl(),
    n_epochs: int = 4,
    max_rows: int = 20_000,
    n_shards: int = 4,
    seed: int = 42,
) -> QualityModel:
    """Train a model to predict ``label_col`` of ``labels`` from the texts, joined on ``doc_id``.

    At most ``max_rows`` labelled documents are used, sampled by a hash of their ids. Labels other
    than 0 and 1, and those without an id or a matching document, are ignored. Multiple labels for
    one document are averaged. With no training examples, every score is 0.5.

    The same hash partitions the examples into ``n_shards`` tasks, regardless of the sample size.
    """
    labels_df = labels.select("doc_id", F.col(label_col).alias("label"))
    examples = _examples(docs, labels_df, max_rows, n_shards, seed)
    state = np.zeros((2, ftrl.features.n_slots))
    for _ in range(n_epochs):
        state = _train_epoch(examples, ftrl, state)
    return QualityModel(ftrl.features, ftrl.weights(*state))


def _examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, n_shards: int, seed: int
) -> DataFrame:
    """Sample texts and labels, one shard per partition, in a random order fixed across epochs."""
    label = F.col("label").cast("double")
    mean_labels_df = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    matched_df = mean_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    hashed_df = matched_df.withColumn("lot", random_int64(seed, "examples", "doc_id"))
    sample_df = materialize(hashed_df.orderBy("lot").limit(max_rows))
    texts_df = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    sharded_df = texts_df.repartitionById(
        n_shards, F.pmod("lot", F.lit(n_shards)).cast("int")
    )
    return materialize(
        sharded_df.sortWithinPartitions("lot", "text").select("text", "label")
    )


def _train_epoch(
    examples: DataFrame, ftrl: Ftrl, initial_state: np.ndarray
) -> np.ndarray:
    """Run one epoch and average the shard states. Each sends two floats per slot to the driver."""
    state_bc = examples.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, has_examples = state_bc.value.copy(), False
        for batch in batches:
            for row_slice in arrays.iter_bounded_slices(batch["text"]):
                ftrl.learn(
                    state,
                    batch["text"][row_slice],
                    batch["label"][row_slice].to_pylist(),
                )
                has_examples = True
        if has_examples:
            yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})

    state_rows = map_batches(examples, train_shard, "state binary").collect()
    state_bc.destroy()
    states = [
        np.frombuffer(row.state, np.float32).reshape(initial_state.shape)
        for row in state_rows
    ]
    return np.mean(states or [initial_state], axis=0, dtype=np.float64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
