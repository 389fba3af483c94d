"""Unbatched reference implementations of the supplied networks, used to verify the batched code."""

import numpy as np

from tests.compare import sql_rows


def read_net(data_dir, net_name):
    rows = sql_rows(
        f"SELECT layer, n_in, n_out, kernel, bias FROM net_weights WHERE net = '{net_name}'",
        data_dir,
    )
    return {
        layer: (np.reshape(kernel, (n_in, n_out)), np.array(bias))
        for layer, n_in, n_out, kernel, bias in rows
    }


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def lstm(steps, layer):
    kernel, bias = layer
    h = c = np.zeros(len(bias) // 4)
    states = []
    for step in steps:
        i, j, f, o = np.split(np.concatenate([step, h]) @ kernel + bias, 4)
        c = _sigmoid(f + 1) * c + _sigmoid(i) * np.tanh(j)
        h = _sigmoid(o) * np.tanh(c)
        states.append(h)
    return states


def classify(x, net):
    for layer in sorted(name for name in net if name.startswith("fc_")):
        x = np.tanh(x @ net[layer][0] + net[layer][1])
    exp_logits = np.exp(x @ net["logits"][0] + net["logits"][1])
    return (exp_logits / exp_logits.sum()).tolist(), int(exp_logits.argmax()) + 1
