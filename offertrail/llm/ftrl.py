"""Sparse multinomial logistic regression on texts, trained by follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al., 2013) with an elastic-net penalty, whose L1 term
leaves most weights at exactly zero. Shards of the examples are trained in parallel on the
executors, and their states are averaged after each epoch (iterative parameter mixing).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    count_distinct,
    get,
    lit,
    pmod,
    xxhash64,
)

from offertrail.functions.constants import typed_literal
from offertrail.llm.calibration import softmax
from offertrail.llm.columns import deterministic_uniform, with_struct_fields
from offertrail.llm.features import SparseRows
from offertrail.llm.ragged import RaggedArray
from offertrail.llm.words import iter_slices
from offertrail.llm.workers import prepare_workers
from offertrail.operators.ordering import get_top_n_per_group
from offertrail.storage import collect_bounded, checkpoint_partitions

# Texts are featurized in slices of this size so that they fit in the CPU cache.
SLICE_BYTES = 256 << 10

# Limits the model size (classes times feature columns) that is broadcast and collected.
MAX_WEIGHTS = 1 << 25

# Every Nth sampled row is held out from training for calibration.
CALIBRATION_EVERY = 5

_SHARD_ROWS = 4096
_MIN_BATCHES_PER_PASS = 40

Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` limits the number of labelled rows sampled."""

    max_examples: int = 20_000
    passes: int = 3
    batch_rows: int = 32
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class TrainingSample:
    """Up to ``max_rows`` rows with ``class_no`` and ``for_calibration``, plus the class sizes."""

    rows: DataFrame
    classes: list[str]
    class_sizes: np.ndarray
    max_rows: int


@dataclass(frozen=True)
class FitResult:
    """Fitted weights (one row per class), plus the logits and labels of the calibration set."""

    weights: np.ndarray
    calibration_logits: np.ndarray
    calibration_classes: np.ndarray


def draw_stratified_sample(
    labelled_df: DataFrame, key_col: str, n_features: int, config: TrainingConfig
) -> TrainingSample:
    """Sample distinct rows, up to an equal share of ``max_examples`` for each string ``label``.

    Rows are selected by a hash of ``key_col`` and downsampled before the shuffle.
    Duplicates count towards class sizes but do not affect which rows are selected.
    """
    counts_df = labelled_df.groupBy("label").agg(
        count("*"), count_distinct(xxhash64(key_col))
    )
    error_context = f"labels for {n_features} feature columns; use fewer feature bits"
    label_counts = sorted(
        collect_bounded(counts_df, MAX_WEIGHTS // n_features, error_context)
    )
    class_sizes = {label: size for label, size, _ in label_counts}
    distinct_sizes = [size for _, _, size in label_counts]
    quota = max(1, config.max_examples // max(1, len(class_sizes)))
    class_no = (
        array_position(typed_literal(list(class_sizes), "array<string>"), col("label"))
        - 1
    )
    # Sample many standard deviations above the quota so that the top-N step sets the final size.
    presample_size = quota + 8 * quota**0.5 + 32
    sampling_rates = typed_literal(
        [presample_size / size for size in distinct_sizes], "array<double>"
    )
    candidates_df = labelled_df.select(
        key_col,
        class_no.cast("int").alias("class_no"),
        deterministic_uniform(key_col).alias("draw"),
    )
    downsampled_df = candidates_df.where(
        col("draw") < get(sampling_rates, "class_no")
    ).distinct()
    ranked_df = get_top_n_per_group(
        downsampled_df, ["class_no"], ["draw"], quota, "rank"
    )
    sample_df = ranked_df.withColumn(
        "for_calibration", col("rank") % CALIBRATION_EVERY == 0
    )
    max_rows = sum(min(size, quota) for size in distinct_sizes)
    return TrainingSample(
        sample_df.drop("rank", "draw"),
        list(class_sizes),
        np.array(list(class_sizes.values())),
        max_rows,
    )


def fit(
    sample: TrainingSample,
    featurize: Featurizer,
    n_features: int,
    config: TrainingConfig,
) -> FitResult:
    """Fit one weight per class and feature. The sample must have a ``text`` column."""
    prepare_workers(sample.rows.sparkSession)
    n_shards = sample.max_rows // _SHARD_ROWS + 1
    hashed_df = sample.rows.withColumn("position", xxhash64("*"))
    partitioned_df = hashed_df.repartitionById(
        n_shards, pmod("position", lit(n_shards)).cast("int")
    )
    # Keep one partition per shard so that no epoch has to shuffle the features.
    shards_df = checkpoint_partitions(
        _with_features(partitioned_df.sortWithinPartitions("position"), featurize)
    )
    # Iterate over small samples several times per epoch.
    n_repeats = -(-_MIN_BATCHES_PER_PASS * config.batch_rows // sample.max_rows)
    state = np.zeros((2, len(sample.classes), n_features), np.float32)
    for seed in range(config.passes):
        state = _train_averaged_epoch(
            shards_df.where("NOT for_calibration"), state, config, n_repeats, seed
        )
    weights = config.weights(*state)
    return FitResult(
        weights,
        *_collect_logits_and_classes(shards_df.where("for_calibration"), weights),
    )


def _with_features(examples_df: DataFrame, featurize: Featurizer) -> DataFrame:
    @arrow_udf("columns binary, values binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = []
        for features in map(featurize, iter_slices(texts, SLICE_BYTES)):
            arrays = [
                features.columns.to_binary(),
                features.columns.holding(features.values).to_binary(),
            ]
            batches.append(pa.StructArray.from_arrays(arrays, ["columns", "values"]))
        return pa.concat_arrays(batches)

    return with_struct_fields(examples_df, extract_features("text")).drop("text")


def _deserialize_sparse_rows(columns: pa.Array, values: pa.Array) -> SparseRows:
    values = RaggedArray.from_binary(values, np.float32).values
    return SparseRows(RaggedArray.from_binary(columns, np.int32), values)


def _train_averaged_epoch(
    shards_df: DataFrame,
    state: np.ndarray,
    config: TrainingConfig,
    n_repeats: int,
    seed: int,
) -> np.ndarray:
    """Train every shard from ``state``, one Arrow batch at a time, and return the mean state."""
    broadcast_state = shards_df.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        rng = np.random.default_rng(seed)
        for batch in batches:
            features = _deserialize_sparse_rows(batch["columns"], batch["values"])
            labels = batch["class_no"].to_numpy()
            shuffled_indices = np.concatenate(
                [rng.permutation(len(features)) for _ in range(n_repeats)]
            )
            for start in range(0, len(shuffled_indices), config.batch_rows):
                batch_indices = shuffled_indices[start : start + config.batch_rows]
                _apply_ftrl_update(
                    local_state,
                    features.take(batch_indices),
                    labels[batch_indices],
                    config,
                )
        delta = local_state - broadcast_state.value
        updated_columns = np.flatnonzero(delta.any(axis=(0, 1)))
        if len(updated_columns):
            arrays = [
                [updated_columns.tobytes()],
                [delta[:, :, updated_columns].tobytes()],
            ]
            yield pa.record_batch(arrays, ["touched", "change"])

    shard_updates = shards_df.mapInArrow(
        train_partition, "touched binary, change binary"
    ).collect()
    broadcast_state.destroy()
    averaged_state = state.copy()
    for updated_columns, delta in shard_updates:
        updated_columns = np.frombuffer(updated_columns, np.int64)
        delta = np.frombuffer(delta, np.float32).reshape(
            *state.shape[:2], len(updated_columns)
        )
        averaged_state[:, :, updated_columns] += delta / len(shard_updates)
    return averaged_state


def _apply_ftrl_update(
    state: np.ndarray, features: SparseRows, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Update ``state`` in place with one mini-batch, changing only its active feature columns."""
    active_columns, local_indices = np.unique(
        features.columns.values, return_inverse=True
    )
    z, n = state[:, :, active_columns]
    weights = config.weights(z, n)
    errors = softmax(
        SparseRows(features.columns.holding(local_indices), features.values).dot(
            weights
        )
    )
    errors[np.arange(len(features)), labels] -= 1
    gradient = np.array(
        [
            np.bincount(local_indices, features.columns.spread(error) * features.values)
            for error in errors.T
        ]
    )
    updated_n = n + gradient * gradient
    sigma = (np.sqrt(updated_n) - np.sqrt(n)) / config.alpha
    state[:, :, active_columns] = z + gradient - sigma * weights, updated_n


def _collect_logits_and_classes(
    features_df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_weights = features_df.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def compute_logits(columns: pa.Array, values: pa.Array) -> pa.Array:
        logits = _deserialize_sparse_rows(columns, values).dot(broadcast_weights.value)
        return RaggedArray(
            logits.ravel(), np.arange(len(logits) + 1) * logits.shape[1]
        ).to_lists()

    scored = features_df.select(
        "position", "class_no", compute_logits("columns", "values").alias("logits")
    )
    scored = scored.toArrow().sort_by("position")
    broadcast_weights.destroy()
    flat_logits = RaggedArray.from_lists(scored["logits"]).values
    return flat_logits.reshape(-1, len(weights)), scored["class_no"].to_numpy()
