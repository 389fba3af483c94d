"""Data-parallel training of the neural classifiers by periodic model averaging.

Users are partitioned once into Parquet files, one per round and shard. Each round is one Spark job: every task starts
from the broadcast weights and runs Adam over its file, and the results are averaged by tree aggregation. An epoch runs
all rounds. Only weights and a few aggregates leave the executors. Each task's RNG is seeded only from the config, the
epoch and the shard, so neither task retries nor cluster size affect the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from clickloom.defaults import AGE_GROUPS, SEED
from clickloom.functions.draws import random_hash
from clickloom.functions.packing import FLOAT32, flatten_values, to_bytes
from clickloom.models.layers import LayerChain, log_softmax
from clickloom.models.networks import Network, unpack_ragged
from clickloom.models.tasks import USERS_PER_STEP, Sums, accumulate_sums, sum_over_tasks
from clickloom.session import clone_session
from clickloom.sources import files
from clickloom.sources.weights import MAX_PARAMETERS
from clickloom.sources.workspace import new_folder

TRAINING_SPLIT = "tr"
CROSS_ENTROPY, FOCAL = "cross_entropy", "focal"

# Read exactly one file per task: with these settings a scan neither splits nor combines files.
TASK_PER_FILE_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**40)
)
# A user's sequence is about 20 KB. Small batches stay in the CPU cache while being read from Parquet into NumPy.
SMALL_BATCH_CONF = dict.fromkeys(
    [
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    ],
    "128",
)
CODE_DTYPE = np.dtype("<i4")
ADAM_BETAS = (0.9, 0.999)
# Small enough for the parameters, gradients and moments to stay in the CPU cache across all passes of an update.
PARAMETERS_PER_UPDATE = 49_152
SHARDS_SETTING = "spark.clickloom.shards"
USUAL_SHARDS = 8


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``l2`` applies to kernels only, and ``group_weight`` scales the group head's loss.

    ``shards`` model replicas train in parallel, each on batches of ``batch_size`` users, and are averaged about every
    ``average_every`` steps and at the end of each epoch. Set ``shards`` to the number of cores to use. It defaults to
    the session's ``spark.clickloom.shards``. The shard count affects the trained model, so it is saved with it.
    """

    epochs: int = 50
    learning_rate: float = 1e-3
    batch_size: int = 64
    shards: int | None = None
    average_every: int = 64
    dropout: float = 0.2
    l2: float = 0.0
    loss: str = CROSS_ENTROPY
    gamma: float = 2.0
    group_weight: float = 0.0
    checkpoint_every: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.loss not in (CROSS_ENTROPY, FOCAL):
            raise ValueError(f"unknown loss {self.loss!r}")
        if (
            min(self.batch_size, self.average_every) < 1
            or self.shards is not None
            and self.shards < 1
        ):
            raise ValueError("batch_size, shards and average_every must be positive")

    def in_session(self, spark: SparkSession) -> Training:
        """Return a copy with ``shards`` resolved from the session config if it is unset."""
        return replace(
            self,
            shards=self.shards
            or int(spark.conf.get(SHARDS_SETTING, str(USUAL_SHARDS))),
        )


@dataclass(frozen=True)
class TrainingState:
    """Model and optimizer state after ``epoch``. The rows of ``state`` are the parameters and Adam's two moments."""

    epoch: int
    state: np.ndarray


@dataclass(frozen=True)
class EpochMetrics:
    """Metrics for one split in one epoch. Training metrics are collected during training, with dropout enabled."""

    epoch: int
    split: str
    n_users: int
    loss: float
    accuracy: float
    n_predicted: list[int]


def init_training_state(network: Network, seed: int) -> TrainingState:
    """Initialize kernels with Glorot-uniform values, and biases and Adam moments with zeros."""
    if network.n_parameters > MAX_PARAMETERS:
        raise ValueError(f"{network.n_parameters} parameters are too many to broadcast")
    rng = np.random.default_rng(seed)
    state = np.zeros((3, network.n_parameters), np.float32)
    for kernel, _ in network.views(state[0]).values():
        kernel[:] = rng.uniform(-1, 1, kernel.shape) * math.sqrt(6 / sum(kernel.shape))
    return TrainingState(0, state)


def train_epochs(
    samples: DataFrame,
    network: Network,
    training: Training,
    checkpoint: TrainingState,
    vector_width: int | None = None,
) -> Iterator[tuple[TrainingState, list[EpochMetrics]]]:
    """Resume training from ``checkpoint`` on the labelled ``samples``, yielding state and metrics after each epoch.

    Trains on split ``tr`` and evaluates all other splits. To save a job per epoch, the pass that trains one
    epoch also evaluates the previous epoch's weights. If a sequence step consists of several item vectors,
    passing their ``vector_width`` reduces the data read per epoch without changing the model.
    """
    if checkpoint.epoch >= training.epochs:
        return
    training = training.in_session(samples.sparkSession)
    n_users = samples.filter(col("split") == TRAINING_SPLIT).count()
    if not n_users:
        raise ValueError("there are no users to train on")
    n_steps = n_users / (training.shards * training.batch_size)
    n_rounds = math.ceil(n_steps / training.average_every)
    task = _RoundTask(
        network, training, n_rounds, steps_per_round=math.ceil(n_steps / n_rounds)
    )
    users = samples.select("user_id", "split", "label", *network.columns)
    with _shard_users(
        users, training, n_rounds, vector_width or network.n_inputs
    ) as round_dfs:
        state, metric_sums = _run_epoch(round_dfs, task, checkpoint)
        while checkpoint.epoch < training.epochs:
            checkpoint = TrainingState(checkpoint.epoch + 1, state)
            train_metrics = _build_epoch_metrics(
                checkpoint.epoch, TRAINING_SPLIT, metric_sums[TRAINING_SPLIT]
            )
            if not math.isfinite(train_metrics.loss):
                raise FloatingPointError(
                    f"training diverged in epoch {checkpoint.epoch}"
                )
            state, metric_sums = _run_epoch(round_dfs, task, checkpoint)
            eval_splits = sorted(metric_sums.keys() - {TRAINING_SPLIT})
            yield checkpoint, [
                train_metrics,
                *[
                    _build_epoch_metrics(checkpoint.epoch, split, metric_sums[split])
                    for split in eval_splits
                ],
            ]


@contextmanager
def _shard_users(
    users: DataFrame, training: Training, n_rounds: int, width: int
) -> Iterator[list[DataFrame]]:
    """Write users to temporary Parquet files and yield one DataFrame per round.

    Each partition holds one complete shard, encoded by ``_dictionary_encode_shard``.
    """
    n_files = n_rounds * training.shards
    sharded_df = users.withColumn(
        "shard",
        pmod(random_hash("shards", training.seed, "user_id"), lit(n_files)).cast("int"),
    )
    sharded_df = sharded_df.withColumn(
        "round", col("shard") % n_rounds
    ).repartitionById(n_files, "shard")
    spark = clone_session(users.sparkSession, TASK_PER_FILE_CONF | SMALL_BATCH_CONF)
    folder = new_folder(users.sparkSession, "shards")
    try:
        placeholder_cols = {"inputs": lit(b""), "codes": lit(b""), "place": lit(0)}
        encoded_df = sharded_df.mapInArrow(
            partial(_dictionary_encode_shard, width),
            sharded_df.drop("user_id", "inputs").withColumns(placeholder_cols).schema,
        )
        sorted_df = encoded_df.sortWithinPartitions("round", "place").drop("place")
        sorted_df.write.partitionBy("round").parquet(folder)
        reader = spark.read.schema(sorted_df.drop("round").schema)
        yield [
            reader.parquet(f"{folder}/{name}")
            for name in files.list_names(spark, folder)
        ]
    finally:
        files.remove_created_path(spark, folder)


def _dictionary_encode_shard(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a shard's users deterministically and dictionary-encode their input vectors of length ``width``.

    Codes are assigned in order of first occurrence. Each user's ``inputs`` is replaced by the bytes of the vectors
    not seen in any earlier user, and ``codes`` holds the packed dictionary indices of all the user's vectors. An epoch
    therefore reads each vector once per shard rather than once per click.
    """
    metadata_batches, inputs = [], []
    for batch in batches:
        vectors, lengths = unpack_ragged(batch["inputs"], width, FLOAT32)
        inputs += np.split(vectors, np.cumsum(lengths)[:-1])
        metadata_batches.append(batch.drop_columns("inputs"))
    if not metadata_batches:
        return
    users = pa.concat_batches(metadata_batches)
    rank = pc.rank(users["user_id"], tiebreaker="dense").cast(pa.int64()).to_numpy()
    is_duplicate = np.bincount(rank)[rank] > 1
    order = sorted(
        range(len(users)),
        key=lambda row: (rank[row], inputs[row].tolist() if is_duplicate[row] else []),
    )
    vector_type = pa.binary(width * FLOAT32.itemsize)
    chunks = [
        pa.Array.from_buffers(
            vector_type, len(inputs[row]), [None, pa.py_buffer(inputs[row])]
        )
        for row in order
    ]
    encoded = pa.chunked_array(chunks).dictionary_encode().chunks
    codes = [chunk.indices.to_numpy() for chunk in encoded]
    dictionary_sizes = np.maximum.accumulate(
        [0, *(user_codes.max() + 1 for user_codes in codes)]
    )
    values = np.frombuffer(
        encoded[-1].dictionary.buffers()[1], FLOAT32, dictionary_sizes[-1] * width
    )
    encoded_cols = {
        "inputs": to_bytes(values, np.diff(dictionary_sizes) * width),
        "codes": to_bytes(
            np.concatenate(codes, dtype=CODE_DTYPE), np.array([*map(len, codes)])
        ),
        "place": np.arange(len(order), dtype=np.int32),
    }
    sorted_users = users.drop_columns("user_id").take(order)
    yield from pa.table(
        dict(zip(sorted_users.column_names, sorted_users.columns)) | encoded_cols
    ).to_batches(USERS_PER_STEP)


@dataclass(frozen=True)
class _EncodedShard:
    """A shard produced by ``_dictionary_encode_shard``: its users, the distinct vectors, and each user's codes."""

    users: pa.RecordBatch
    vectors: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def received(cls, batches: Iterator[pa.RecordBatch]) -> _EncodedShard:
        users = pa.concat_batches(list(batches))
        (values, _), (codes, lengths) = flatten_values(users["inputs"]), flatten_values(
            users["codes"], CODE_DTYPE
        )
        vectors = values.reshape(codes.max() + 1, -1)
        return cls(
            users.drop_columns(["inputs", "codes"]),
            vectors,
            np.split(codes, np.cumsum(lengths)[:-1]),
        )

    def in_steps(
        self, row_indices: np.ndarray, batch_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the users at ``row_indices`` in batches of ``batch_size``, with their inputs decoded."""
        for batch_indices in np.split(
            row_indices, range(batch_size, len(row_indices), batch_size)
        ):
            batch_codes = [self.codes[row] for row in batch_indices.tolist()]
            offsets = (
                np.cumsum([0, *map(len, batch_codes)], dtype=np.int32)
                * self.vectors.shape[1]
            )
            values = self.vectors.take(np.concatenate(batch_codes), axis=0).ravel()
            yield self.users.take(batch_indices).append_column(
                "inputs", pa.ListArray.from_arrays(offsets, values)
            )


def _build_epoch_metrics(
    epoch: int, split: str, metric_sums: np.ndarray
) -> EpochMetrics:
    loss, n_correct, *n_predicted = metric_sums.tolist()
    n_users = round(sum(n_predicted))
    return EpochMetrics(
        epoch,
        split,
        n_users,
        loss / n_users,
        n_correct / n_users,
        [round(n) for n in n_predicted],
    )


def _run_epoch(
    round_dfs: Sequence[DataFrame], task: _RoundTask, checkpoint: TrainingState
) -> tuple[np.ndarray, Sums]:
    """Run one epoch and return the new state and per-split metric sums. Only evaluates once all epochs are done."""
    state, metric_sums = checkpoint.state, {}
    for round_index, users in enumerate(round_dfs):
        broadcast_state = users.sparkSession.sparkContext.broadcast(
            (state, checkpoint.state[0] if round_index else None)
        )
        try:
            sums = sum_over_tasks(
                users,
                task.training.shards,
                partial(task.run, checkpoint.epoch, round_index, broadcast_state),
            )
        finally:
            broadcast_state.destroy()
        if "state" in sums:
            state = (sums.pop("state") / sums.pop("n_trained")).astype(np.float32)
        accumulate_sums(metric_sums, sums)
    return state, metric_sums


def compute_loss_and_gradient(
    logits: np.ndarray, labels: np.ndarray, gamma: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row loss and its gradient with respect to the logits.

    The loss is cross-entropy or, if ``gamma`` is set, focal loss divided by the number of classes.
    """
    log_prob = log_softmax(logits.astype(np.float64))
    rows = np.arange(len(labels))
    loss = -log_prob[rows, labels]
    grad = np.exp(log_prob)
    grad[rows, labels] -= 1
    if gamma is None:
        return loss, grad
    error_prob = np.maximum(-np.expm1(-loss), 1e-12)
    focal_weight = error_prob**gamma / logits.shape[1]
    return (
        focal_weight * loss,
        grad
        * (focal_weight * (1 + gamma * (1 - error_prob) * loss / error_prob))[:, None],
    )


@dataclass(frozen=True)
class _RoundTask:
    """Executor-side training and evaluation of one shard in one round."""

    network: Network
    training: Training
    n_rounds: int
    steps_per_round: int

    def run(
        self,
        epoch: int,
        round_index: int,
        broadcast_state: Broadcast,
        batches: Iterator[pa.RecordBatch],
    ) -> Sums:
        """Return per-split metric sums and, if epochs remain, the new ``state`` weighted by the training user count.

        ``broadcast_state`` holds the round's initial state and, after an epoch's first round, the parameters from the
        start of the epoch, which are used for evaluation.
        """
        initial_state, eval_params = broadcast_state.value
        shard = _EncodedShard.received(batches)
        rng = np.random.default_rng(
            [self.training.seed, epoch, shard.users["shard"][0].as_py()]
        )
        sums: Sums = {}
        for split in shard.users["split"].unique().to_pylist():
            row_indices = np.flatnonzero(pc.equal(shard.users["split"], split))
            if split != TRAINING_SPLIT:
                eval_chain = LayerChain(
                    self.network.views(
                        initial_state[0] if eval_params is None else eval_params
                    )
                )
                for minibatch in shard.in_steps(row_indices, USERS_PER_STEP):
                    accumulate_sums(sums, {split: self._tally(eval_chain, minibatch)})
            elif epoch < self.training.epochs:
                state = initial_state.copy()
                gradient = np.zeros_like(initial_state[0])
                train_chain = LayerChain(
                    self.network.views(state[0]), self.network.views(gradient), rng
                )
                first_step = (
                    epoch * self.n_rounds + round_index
                ) * self.steps_per_round + 1
                minibatches = shard.in_steps(
                    rng.permutation(row_indices), self.training.batch_size
                )
                for step, minibatch in enumerate(minibatches, first_step):
                    accumulate_sums(sums, {split: self._tally(train_chain, minibatch)})
                    self._adam_step(state, gradient, step)
                sums |= {
                    "state": state * np.float32(len(row_indices)),
                    "n_trained": np.array([len(row_indices)]),
                }
        return sums

    def _tally(self, chain: LayerChain, users: pa.RecordBatch) -> np.ndarray:
        """Return the batch's total loss, number of correct predictions and prediction count per class.

        Also backpropagates gradients if ``chain`` is in training mode.
        """
        n_classes = self.network.n_classes
        labels = users["label"].to_numpy() - 1
        logits = self.network.logits(chain, users, self.training.dropout)
        gamma = self.training.gamma if self.training.loss == FOCAL else None
        loss, grad = compute_loss_and_gradient(logits[:, :n_classes], labels, gamma)
        if self.network.n_groups:
            group_loss, group_grad = compute_loss_and_gradient(
                logits[:, n_classes:], np.take(AGE_GROUPS, labels), None
            )
            loss = loss + self.training.group_weight * group_loss
            grad = np.hstack([grad, self.training.group_weight * group_grad])
        # Divide by the configured batch size so that users in a shard's final, partial batch get the same weight.
        chain.backward((grad / self.training.batch_size).astype(logits.dtype))
        predicted = logits[:, :n_classes].argmax(axis=1)
        return np.array(
            [
                loss.sum(),
                (predicted == labels).sum(),
                *np.bincount(predicted, minlength=n_classes),
            ]
        )

    @cached_property
    def _pieces(self) -> list[tuple[slice, float]]:
        """Slices of the parameter vector that are updated together, each with its L2 coefficient."""
        chunks, start = [], 0
        for n_in, n_out in self.network.shapes().values():
            for size, l2 in (n_in * n_out, self.training.l2), (n_out, 0.0):
                boundaries = [
                    *range(start, start + size, PARAMETERS_PER_UPDATE),
                    start + size,
                ]
                chunks += [(slice(*bounds), l2) for bounds in pairwise(boundaries)]
                start += size
        return chunks

    def _adam_step(self, state: np.ndarray, gradient: np.ndarray, step: int) -> None:
        """Apply one Adam update to ``state`` in place. ``gradient`` is overwritten as scratch space."""
        beta1, beta2 = ADAM_BETAS
        # The moments are unscaled decayed sums; the (1 - beta) factors and bias corrections are folded into the step size.
        step_size = (
            self.training.learning_rate
            * (1 - beta1)
            / (1 - beta1**step)
            * math.sqrt((1 - beta2**step) / (1 - beta2))
        )
        for chunk, l2 in self._pieces:
            (parameters, first_moment, second_moment), grad = (
                state[:, chunk],
                gradient[chunk],
            )
            if l2:
                grad += l2 * parameters
            first_moment *= beta1
            first_moment += grad
            second_moment *= beta2
            second_moment += np.square(grad, out=grad)
            np.sqrt(second_moment, out=grad)
            grad += 1e-7
            np.divide(first_moment, grad, out=grad)
            grad *= step_size
            parameters -= grad
