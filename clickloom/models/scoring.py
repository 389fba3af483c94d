"""Batch inference on users: the weights are broadcast, and each task scores its Arrow batches."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.functions.arrays import argmax
from clickloom.models.layers import LayerChain, Weights, log_softmax
from clickloom.models.networks import DENSE, LSTM, Network, unpack_ragged
from clickloom.models.tasks import map_users


def _output_width(weights: Weights, layer: str) -> int:
    if layer not in weights:
        raise ValueError(f"the supplied net lacks layer {layer}")
    return len(weights[layer][1])


def _check_shapes(weights: Weights, shapes: Mapping[str, tuple[int, int]]) -> None:
    for layer, shape in shapes.items():
        _output_width(weights, layer)
        if weights[layer][0].shape != shape:
            raise ValueError(
                f"layer {layer} has shape {weights[layer][0].shape}, but {shape} is needed"
            )


def network_from_weights(
    weights: Weights, n_inputs: int, n_classes: int, n_hidden: int, depth: int = 0
) -> Network:
    """Build a network of ``depth`` LSTM and ``n_hidden`` dense layers that matches the supplied weights.

    Layer widths are inferred from the weights. Raises ``ValueError`` if a layer is missing or has the wrong shape.
    """
    hidden = tuple(_output_width(weights, f"fc_{level}") for level in range(n_hidden))
    units = _output_width(weights, "lstm_0") // 4 if depth else 0
    network = Network(
        n_inputs, n_classes, hidden, LSTM if depth else DENSE, units=units, depth=depth
    )
    _check_shapes(weights, network.shapes())
    return network


def score_users(
    users: DataFrame, network: Network, weights: Weights | Broadcast[Weights]
) -> DataFrame:
    """Replace the input columns with ``prob`` and the 1-based ``predicted``, plus any 0-based ``predicted_group``."""
    output_cols = ["prob", "group_prob"] if network.n_groups else ["prob"]

    def predict_proba(chain: LayerChain, batch: pa.RecordBatch) -> list[np.ndarray]:
        heads = np.hsplit(
            network.logits(chain, batch).astype(np.float64), [network.n_classes]
        )
        return [np.exp(log_softmax(head)) for head in heads[: len(output_cols)]]

    scored = map_users(users, weights, network.columns, output_cols, predict_proba)
    if network.n_groups:
        scored = scored.withColumn(
            "predicted_group", argmax(col("group_prob")) - 1
        ).drop("group_prob")
    return scored.withColumn("predicted", argmax(col("prob")))


def encoder_states(users: DataFrame, network: Network, weights: Weights) -> DataFrame:
    """Replace ``inputs`` with ``state``, the output of the network's sequence encoder."""
    return map_users(
        users,
        weights,
        ["inputs"],
        ["state"],
        lambda chain, batch: [network.encode(chain, batch)],
    )


def bidirectional_states(
    users: DataFrame, weights: Weights, n_inputs: int, depth: int
) -> DataFrame:
    """Replace ``inputs`` with ``state``, the concatenated final states of the top forward and backward LSTM layers.

    Layers ``fw_<level>`` and ``bw_<level>`` both take the concatenated outputs of the level below.
    """
    width = n_inputs
    for level in range(depth):
        units = {
            f"{prefix}_{level}": _output_width(weights, f"{prefix}_{level}") // 4
            for prefix in ("fw", "bw")
        }
        _check_shapes(
            weights, {layer: (width + size, 4 * size) for layer, size in units.items()}
        )
        width = sum(units.values())

    def encode_batch(chain: LayerChain, batch: pa.RecordBatch) -> list[np.ndarray]:
        steps, lengths = unpack_ragged(batch["inputs"], n_inputs, np.float64)
        for level in range(depth):
            forward = chain.lstm(steps, lengths, f"fw_{level}")
            backward = chain.lstm(steps, lengths, f"bw_{level}", reverse=True)
            steps = np.hstack([forward, backward])
        ends = np.cumsum(lengths)
        return [np.hstack([forward[ends - 1], backward[ends - lengths]])]

    return map_users(users, weights, ["inputs"], ["state"], encode_batch)
