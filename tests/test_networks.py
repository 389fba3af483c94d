import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from clickloom.models.layers import LayerChain
from clickloom.models.networks import ATTENTION, LSTM, Network
from clickloom.models.scoring import network_from_weights
from clickloom.models.tasks import USERS_PER_STEP, map_users, sum_over_tasks
from clickloom.models.training import (
    Training,
    _RoundTask,
    init_training_state,
    compute_loss_and_gradient,
    train_epochs,
)
from clickloom.queries import prediction
from clickloom.sources.tables import read_table
from clickloom.sources.weights import read_weights
from tests import plain_networks
from tests.compare import assert_same_rows, cluster_of, rows_of, sql_rows

SMALL_NETWORKS = {
    "dense": Network(4, 3, (5, 4)),
    "relu": Network(4, 3, (5,), activation="relu"),
    "sigmoid with side": Network(
        4, 3, (5,), activation="sigmoid", side_width=2, side_units=3
    ),
    "deep lstm with side": Network(
        4, 3, (5,), LSTM, units=3, depth=2, side_width=2, side_units=3
    ),
    "attention": Network(4, 3, (5,), ATTENTION, heads=2, length=6),
}


@pytest.mark.parametrize("gamma", [None, 2.0])
@pytest.mark.parametrize("network", SMALL_NETWORKS.values(), ids=SMALL_NETWORKS)
def test_gradients_match_finite_differences(network, gamma):
    rng = np.random.default_rng(0)
    lengths = [2, 5, 1, 5] if network.encoder in (LSTM, ATTENTION) else [1] * 4
    inputs = [rng.normal(size=4 * n) for n in lengths]
    users = pa.record_batch({"inputs": inputs, "side": list(rng.normal(size=(4, 2)))})
    parameters = rng.normal(0, 0.5, network.n_parameters)
    gradient = np.full(network.n_parameters, np.nan)

    def compute_loss(params, grad_buffer):
        chain = LayerChain(
            network.views(params), network.views(grad_buffer), np.random.default_rng(1)
        )
        loss, d_logits = compute_loss_and_gradient(
            network.logits(chain, users, dropout=0.2), np.array([0, 2, 1, 2]), gamma
        )
        chain.backward(d_logits)
        return loss.sum()

    compute_loss(parameters, gradient)
    deltas = 1e-6 * np.eye(len(parameters))
    scratch = np.empty_like(gradient)
    numeric_grad = [
        (compute_loss(parameters + h, scratch) - compute_loss(parameters - h, scratch))
        / 2e-6
        for h in deltas
    ]
    np.testing.assert_allclose(gradient, numeric_grad, atol=1e-7)


def test_dense_scores_match_reference(spark, tables):
    net = plain_networks.read_net(tables, "mlp")
    expected = []
    for user, cohort, features in sql_rows("FROM user_features", tables):
        x = np.array(features or [], float)
        is_valid = len(x) == 64 and np.isfinite(x).all()
        expected.append(
            (
                user,
                cohort,
                *(plain_networks.classify(x, net) if is_valid else (None, None)),
            )
        )
    assert_same_rows(rows_of(prediction.score_dense_network(spark, tables)), expected)


def test_invalid_features_get_null_scores(spark, odd_tables):
    scored = prediction.score_dense_network(spark, odd_tables)
    unscored = scored.filter("prob IS NULL AND predicted_age IS NULL")
    assert sorted(row[0] for row in rows_of(unscored)) == [1, 2, 3, 4, 5]


def test_rejects_missing_or_malformed_weights(spark, tables):
    weights_df = read_table(spark, tables, "net_weights")
    with pytest.raises(ValueError, match="lacks layer fc_1"):
        network_from_weights(
            read_weights(weights_df.filter("layer <> 'fc_1'"), "rnn2"),
            128,
            10,
            n_hidden=3,
            depth=1,
        )
    with pytest.raises(ValueError, match="layer lstm_0 has shape"):
        network_from_weights(
            read_weights(weights_df, "rnn2"), 64, 10, n_hidden=3, depth=1
        )
    with pytest.raises(ValueError, match="not a finite"):
        read_weights(weights_df.withColumn("bias", F.slice("bias", 1, 3)), "mlp")


def test_tree_aggregation_counts_retried_task_once(spark):
    def sum_partition(batches):
        context = TaskContext.get()
        if (context.partitionId(), context.attemptNumber()) == (3, 0):
            raise OSError("this task is lost on purpose")
        return {
            "total": np.array(
                [sum(batch["id"].to_numpy().sum() for batch in batches), 1]
            )
        }

    assert sum_over_tasks(spark.range(0, 1_000, 1, 40), 40, sum_partition)[
        "total"
    ].tolist() == [499_500, 40]


@pytest.fixture
def separable_users(spark):
    return spark.range(600).selectExpr(
        "id AS user_id",
        "if(id % 6 = 0, 'va', 'tr') AS split",
        "array(float(sin(id)), float(cos(3 * id))) AS inputs",
        "if(sin(id) * cos(3 * id) > 0, 2, 1) AS label",
    )


SHORT_TRAINING = Training(
    epochs=6, learning_rate=0.05, batch_size=32, shards=2, checkpoint_every=2
)


def test_model_depends_on_config_not_cluster_size(spark, separable_users):
    def train(config):
        network = Network(2, 2, (16,))
        *_, (progress, metrics) = train_epochs(
            separable_users, network, config, init_training_state(network, 1)
        )
        assert [split_metrics.n_users for split_metrics in metrics] == [500, 100]
        return progress.state

    config = replace(SHORT_TRAINING, epochs=2, shards=3, average_every=2)
    with cluster_of(spark, 2):
        baseline_state = train(config)
    with cluster_of(spark, 40):
        np.testing.assert_array_equal(train(config), baseline_state)
    for overrides in ({"batch_size": 8}, {"shards": 20}, {"average_every": 64}):
        assert not np.allclose(train(replace(config, **overrides)), baseline_state)


def test_epochs_read_inputs_as_binary_column(spark, separable_users, monkeypatch):
    input_dtypes = []

    def spy_sum_over_tasks(users, *args):
        input_dtypes.append(dict(users.dtypes)["inputs"])
        return sum_over_tasks(users, *args)

    monkeypatch.setattr("clickloom.models.training.sum_over_tasks", spy_sum_over_tasks)
    network = Network(2, 2, (16,))
    initial_state = init_training_state(network, SHORT_TRAINING.seed)
    *_, (_, metrics) = train_epochs(
        separable_users, network, SHORT_TRAINING, initial_state
    )
    assert set(input_dtypes) == {"binary"} and metrics[-1].accuracy > 0.85


def test_attention_matches_reference_without_materializing_keys_and_values():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 700, 300])
    steps = rng.normal(size=(1_001, 64))
    kernel = rng.normal(0, 0.2, (64, 192))
    bias = rng.normal(size=192)
    tracemalloc.start()
    actual = LayerChain({"attention": (kernel, bias)}).attend_from_first(
        steps, lengths, "attention", heads=4
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for sequence, row in zip(
        np.split(steps, np.cumsum(lengths)[:-1]), actual, strict=True
    ):
        query, key, value = (
            (sequence @ kernel + bias).reshape(len(sequence), 3, 4, 16).swapaxes(0, 1)
        )
        weights = np.exp(np.einsum("hd,shd->sh", query[0], key) / 4)
        attended = np.einsum("sh,shd->hd", weights / weights.sum(axis=0), value)
        np.testing.assert_allclose(row, sequence[0] + attended.ravel(), atol=1e-12)
    assert peak < steps.nbytes


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def random_histories(rng, count, width):
    histories = [
        rng.normal(size=(length, width)) for length in rng.integers(1, 100, count)
    ]
    return histories, pa.record_batch(
        {"inputs": [steps.ravel() for steps in histories]}
    )


def test_lstm_reuses_buffers_across_batches():
    rng = np.random.default_rng(0)
    network = Network(4, 3, (), LSTM, units=32)
    weights = network.views(rng.normal(0, 0.3, network.n_parameters))
    gradient, expected = np.zeros((2, network.n_parameters))
    reused_chain = LayerChain(weights, network.views(gradient))

    def forward_backward(chain, users):
        states = network.encode(chain, users)
        chain.backward(states)
        return states

    for batch_size in (5, 60, 1, 40):
        histories, users = random_histories(rng, batch_size, 4)
        last_states = [
            plain_networks.lstm(steps, weights["lstm_0"])[-1] for steps in histories
        ]
        np.testing.assert_allclose(
            forward_backward(reused_chain, users), last_states, atol=1e-12
        )
        forward_backward(LayerChain(weights, network.views(expected)), users)
        np.testing.assert_array_equal(gradient, expected)
    hidden_state_bytes = sum(map(len, histories)) * network.units * gradient.itemsize
    assert (
        measure_peak_memory(lambda: forward_backward(reused_chain, users))
        < hidden_state_bytes
    )


def test_task_receives_entire_shard_in_small_batches(
    spark, separable_users, monkeypatch
):
    batch_sizes = []

    def spy_sum_over_tasks(users, n_shards, task_fn):
        batch_sizes.append(
            sum_over_tasks(
                users, n_shards, lambda batches: {"n": np.array([*map(len, batches)])}
            )["n"]
        )
        return sum_over_tasks(users, n_shards, task_fn)

    monkeypatch.setattr("clickloom.models.training.sum_over_tasks", spy_sum_over_tasks)
    network = Network(2, 2, (16,))
    config = replace(SHORT_TRAINING, epochs=1, shards=1)
    [(_, metrics)] = train_epochs(
        separable_users, network, config, init_training_state(network, 1)
    )
    assert [split_metrics.n_users for split_metrics in metrics] == [500, 100]
    assert {(sizes.sum(), sizes.max()) for sizes in batch_sizes} == {(600, 128)}


def test_adam_applies_l2_to_kernels_only_without_copying_layers():
    rng = np.random.default_rng(0)
    network = Network(300, 3, (700,))
    config = Training(l2=0.5)
    task = _RoundTask(network, config, 1, 1)
    state = np.zeros((3, network.n_parameters))
    state[0] = parameters = rng.normal(size=network.n_parameters)
    moment1, moment2, l2 = np.zeros_like(state)
    for kernel, _ in network.views(l2).values():
        kernel[:] = config.l2
    for step in (1, 2, 3):
        gradient = rng.normal(size=network.n_parameters)
        regularized_grad = gradient + l2 * parameters
        moment1 = 0.9 * moment1 + 0.1 * regularized_grad
        moment2 = 0.999 * moment2 + 0.001 * regularized_grad**2
        denominator = (np.sqrt(moment2) + 1e-7 * 0.001**0.5) / (1 - 0.999**step) ** 0.5
        parameters = (
            parameters - config.learning_rate * moment1 / (1 - 0.9**step) / denominator
        )
        peak = measure_peak_memory(lambda: task._adam_step(state, gradient, step))
        np.testing.assert_allclose(state[0], parameters, rtol=0, atol=1e-12)
        assert peak < gradient.nbytes / 3


def test_map_users_reuses_one_chain_and_its_buffers_per_task(spark):
    chains = []

    def count_chains(chain, batch):
        chains.append(chain)
        return [np.full((len(batch), 1), len(set(map(id, chains))))]

    mapped = map_users(
        spark.range(0, 3 * USERS_PER_STEP, 1, 1), {}, [], ["n_chains"], count_chains
    )
    assert [row.n_chains for row in mapped.collect()] == [[1]] * 3 * USERS_PER_STEP


def test_full_size_lstm_uses_small_aligned_matmuls_and_matches_reference(monkeypatch):
    rng = np.random.default_rng(0)
    network = Network(128, 2, (), LSTM)
    parameters, direction = rng.normal(0, 0.05, (2, network.n_parameters))
    gradient, (histories, users) = np.zeros_like(parameters), random_histories(
        rng, 70, 128
    )
    chain = LayerChain(network.views(parameters), network.views(gradient))
    matmul_calls = []
    matmul = np.matmul

    def spy_matmul(x, matrix, out):
        matmul_calls.append(
            (x.shape[-2] * x.shape[-1] * matrix.shape[-1], matrix.ctypes.data % 64)
        )
        return matmul(x, matrix, out=out)

    def compute_loss(params):
        return (
            np.square(network.encode(LayerChain(network.views(params)), users)).sum()
            / 2
        )

    with monkeypatch.context() as patch:
        patch.setattr(np, "matmul", spy_matmul)
        states = network.encode(chain, users)
        chain.backward(states)
    # Skip the last matmul, which computes the kernel gradient over all timesteps at once.
    assert all(
        size <= 1_000_000 and not misaligned for size, misaligned in matmul_calls[:-1]
    )
    last_states = [
        plain_networks.lstm(steps, chain.weights["lstm_0"])[-1] for steps in histories
    ]
    np.testing.assert_allclose(states, last_states, atol=1e-12)
    finite_diff = (
        compute_loss(parameters + 1e-5 * direction)
        - compute_loss(parameters - 1e-5 * direction)
    ) / 2e-5
    assert gradient @ direction == pytest.approx(finite_diff, rel=1e-6)


def test_item_vectors_are_deduplicated_per_shard_without_changing_model(
    spark, monkeypatch
):
    rng, bytes_read = np.random.default_rng(0), []
    items = rng.normal(size=(10, 8))
    # Every user has two samples, and each timestep concatenates two item vectors.
    histories = [
        items[rng.integers(10, size=2 * length)].ravel().tolist()
        for length in rng.integers(1, 20, 600)
    ]
    rows = [
        (n // 2, "tr" if n % 5 else "va", 1 + n % 2, inputs)
        for n, inputs in enumerate(histories)
    ]

    def spy_sum_over_tasks(users, *args):
        bytes_read.append(users.select(F.sum(F.length("inputs"))).first()[0])
        return sum_over_tasks(users, *args)

    def train(rows, *vector_width):
        users = spark.createDataFrame(
            rows, "user_id bigint, split string, label int, inputs array<float>"
        )
        network = Network(16, 2, (4,), LSTM, units=4)
        config = replace(SHORT_TRAINING, epochs=1)
        [(progress, metrics)] = train_epochs(
            users, network, config, init_training_state(network, 1), *vector_width
        )
        _, _, labels, inputs = zip(*(row for row in rows if row[1] == "va"))
        logits = network.logits(
            LayerChain(network.views(progress.state[0])),
            pa.record_batch({"inputs": inputs}),
        )
        assert metrics[1].loss == pytest.approx(
            compute_loss_and_gradient(logits, np.array(labels) - 1, None)[0].mean()
        )
        assert [split_metrics.n_users for split_metrics in metrics] == [480, 120]
        return progress.state

    monkeypatch.setattr("clickloom.models.training.sum_over_tasks", spy_sum_over_tasks)
    baseline_state = train(rows)
    assert bytes_read[-1] == SHORT_TRAINING.shards * len(items) ** 2 * 16 * 4
    np.testing.assert_array_equal(train(rows[::-1], 8), baseline_state)
    assert bytes_read[-1] == SHORT_TRAINING.shards * items.size * 4
