"""Forward and backward passes of network layers on one mini-batch inside a task.

Sequences are ragged: the steps of all users are concatenated along the first axis, and ``lengths`` gives
the number of steps per user. Nothing is padded, so padding cannot affect a result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

# Layer name -> (kernel, bias).
Weights = dict[str, tuple[np.ndarray, np.ndarray]]

FORGET_BIAS = 1.0

# OpenBLAS skips packing its operands for products of up to this many multiplications. For the few rows of one time
# step, that copy takes longer than the product itself, so kernels are split into narrow column panels.
DIRECT_PRODUCT, PANEL_COLUMNS = 1_000_000, 64
CACHE_LINE_BYTES = 64


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


# Activation name -> (function, derivative in terms of the function's output).
ACTIVATIONS = {
    "identity": (lambda x: x, lambda y: 1),
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "sigmoid": (sigmoid, lambda y: y * (1 - y)),
    "tanh": (np.tanh, lambda y: 1 - y * y),
}


@dataclass
class LayerChain:
    """Applies layers sequentially. If ``gradients`` is given, it also records a tape for backpropagation."""

    weights: Weights
    gradients: Weights | None = None
    rng: np.random.Generator | None = None
    _way_back: list[Callable[[np.ndarray], np.ndarray]] = field(default_factory=list)
    _rooms: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def backward(self, grad: np.ndarray) -> None:
        """Backpropagate the loss gradient with respect to the last output, filling ``gradients``."""
        while self._way_back:
            grad = self._way_back.pop()(grad)

    def _remember(
        self, grad_fn: Callable[[np.ndarray], np.ndarray], has_weights: bool = False
    ) -> None:
        # Nothing before the first layer with weights is trainable, so gradients need not propagate that far.
        if self.gradients is not None and (has_weights or self._way_back):
            self._way_back.append(grad_fn)

    def _room(self, name: str, key: str, n_rows: int, *row_shape: int) -> np.ndarray:
        """Return a layer's work buffer. It is reused across batches, as new pages cost more to allocate than fill."""
        if (name, key) not in self._rooms or len(self._rooms[name, key]) < n_rows:
            self._rooms[name, key] = _aligned_empty(
                (n_rows + n_rows // 4, *row_shape), self.weights[name][1].dtype
            )
        return self._rooms[name, key][:n_rows]

    def _panels(self, name: str, key: str, *parts: np.ndarray) -> np.ndarray:
        """Concatenate the matrix stacks in ``parts`` row-wise and split each matrix into equal column panels."""
        (n_matrices, _, n_out), n_in = parts[0].shape, sum(
            part.shape[1] for part in parts
        )
        n_cols = n_out if n_out % PANEL_COLUMNS else PANEL_COLUMNS
        panels = [
            part.reshape(n_matrices, -1, n_out // n_cols, n_cols).swapaxes(1, 2)
            for part in parts
        ]
        return np.concatenate(
            panels,
            axis=2,
            out=self._room(name, key, n_matrices, n_out // n_cols, n_in, n_cols),
        )

    def dropout(self, x: np.ndarray, rate: float) -> np.ndarray:
        if self.rng is None or not rate:
            return x
        mask = (
            (self.rng.random(x.shape, np.float32) >= rate)
            .view(np.uint8)
            .astype(x.dtype)
        )
        mask *= 1 / (1 - rate)
        self._remember(lambda grad: grad * mask)
        return np.multiply(x, mask, out=None if self._way_back else mask)

    def dense(
        self, x: np.ndarray, name: str, activation: str = "identity"
    ) -> np.ndarray:
        kernel, bias = self.weights[name]
        activate, derivative = ACTIVATIONS[activation]
        y = activate(x @ kernel + bias)

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            grad = grad * derivative(y)
            np.matmul(x.T, grad, out=self.gradients[name][0])
            grad.sum(axis=0, out=self.gradients[name][1])
            return grad @ kernel.T if self._way_back else grad

        self._remember(grad_fn, has_weights=True)
        return y

    def beside(
        self, x: np.ndarray, branch: Callable[[LayerChain], np.ndarray]
    ) -> np.ndarray:
        """Concatenate ``x`` with the output of a separate branch of layers."""
        branch_chain = LayerChain(self.weights, self.gradients, self.rng)

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            branch_chain.backward(grad[:, x.shape[1] :])
            return grad[:, : x.shape[1]]

        self._remember(grad_fn, has_weights=True)
        return np.hstack([x, branch(branch_chain)])

    def lstm(
        self,
        steps: np.ndarray,
        lengths: np.ndarray,
        name: str,
        reverse: bool = False,
        last_only: bool = False,
    ) -> np.ndarray:
        """Return the hidden state at every step or, with ``last_only``, the final state of each sequence.

        The kernel maps input and state to the gates i, j, f, o.
        """
        kernel, bias = self.weights[name]
        batch_size = len(lengths)
        width = steps.shape[1]
        units = len(bias) // 4
        order, time_slices = _time_major_order(lengths, reverse)
        longest_first = np.argsort(-lengths, kind="stable")
        # sigmoid(x) is tanh(x / 2) / 2 + 1 / 2, so one in-place tanh computes all four gates. Each gate gets its own
        # contiguous block, as arithmetic on a column slice of a wider matrix is several times slower.
        gate_scale, forget_bias = np.array(
            [[0.5, 1, 0.5, 0.5], [0, 0, FORGET_BIAS, 0]], bias.dtype
        )[..., None, None]
        gate_kernels = kernel.reshape(-1, 4, units).swapaxes(0, 1)
        gate_panels = self._panels(
            name, "to_gates", gate_kernels, bias.reshape(4, 1, units) + forget_bias
        )
        gate_panels *= gate_scale[..., None]
        training = self.gradients is not None
        n_buffer_rows = len(steps) if training else batch_size
        # Each row holds the input, the hidden state, and a constant 1 that folds the bias into the matmul.
        xh = self._room(name, "joined", n_buffer_rows, width + units + 1)
        xh[:, -1] = 1
        activations = self._room(name, "values", n_buffer_rows, 6 * units)
        scratch = self._room(name, "scratch", 4 * batch_size, units)
        hidden = np.empty((batch_size if last_only else len(steps), units), bias.dtype)
        cache = []
        h, c = state = self._room(name, "state", 2 * batch_size, units).reshape(
            2, batch_size, units
        )
        state[:] = 0
        for time_slice in time_slices:
            n = time_slice.stop - time_slice.start
            rows = time_slice if training else slice(n)
            xh[rows, :width], xh[rows, width:-1] = (
                steps.take(order[time_slice], axis=0),
                h[:n],
            )
            block = activations[rows].reshape(6, n, units)
            gates = np.tanh(
                _panel_matmul(
                    xh[rows], gate_panels, scratch[: 4 * n].reshape(4, n, units)
                ),
                out=block[:4],
            )
            for sigmoid_gate in gates[0], gates[2:]:
                sigmoid_gate *= 0.5
                sigmoid_gate += 0.5
            i, j, f, o, c_prev, tanh_c = block
            c_prev[:] = c = c[:n]
            c *= f
            c += np.multiply(i, j, out=tanh_c)
            np.multiply(o, np.tanh(c, out=tanh_c), out=h[:n])
            if not last_only:
                hidden[order[time_slice]] = h[:n]
            if training:
                cache.append((time_slice, n, block))
        if last_only:
            hidden[longest_first] = h

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            recurrent_kernel_t = self._room(name, "to_state", 4 * units, units)
            recurrent_kernel_t[:] = kernel[width:].T
            recurrent_panels = self._panels(
                name, "by_halves", recurrent_kernel_t.reshape(2, -1, units)
            )
            state[:] = 0
            d_hidden, d_cell = state
            if last_only:
                d_hidden += grad[longest_first]
            # Each time step's gradients overwrite its activations, which earlier time steps do not need.
            d_gates = activations[:, : 4 * units]
            for time_slice, n, block in reversed(cache):
                (i, j, f, o, c_prev, tanh_c), gates, dh, dc = (
                    block,
                    block[:4],
                    d_hidden[:n],
                    d_cell[:n],
                )
                di, dj, df, do = d_block = scratch[: 4 * n].reshape(4, n, units)
                if not last_only:
                    dh += grad[order[time_slice]]
                dh *= o
                np.multiply(dh, tanh_c, out=do)
                dh *= np.subtract(1, np.square(tanh_c, out=tanh_c), out=tanh_c)
                dc += dh
                np.multiply(np.multiply(dc, i, out=dj), j, out=di)
                dc *= f
                np.multiply(dc, c_prev, out=df)
                j *= j
                d_block *= np.subtract(1, gates, out=gates)
                d_gates[time_slice].reshape(n, 4, units)[:] = d_block.swapaxes(0, 1)
                if n * recurrent_kernel_t.size <= DIRECT_PRODUCT:
                    np.matmul(d_gates[time_slice], recurrent_kernel_t, out=dh)
                else:
                    halves = (
                        d_gates[time_slice].reshape(n, 2, 1, -1).transpose(1, 2, 0, 3)
                    )
                    np.add(
                        *_panel_matmul(halves, recurrent_panels, d_block[:2]), out=dh
                    )
            np.matmul(xh[:, :-1].T, d_gates, out=self.gradients[name][0])
            d_gates.sum(axis=0, out=self.gradients[name][1])
            return (
                (d_gates @ kernel[:width].T)[np.argsort(order)]
                if self._way_back
                else grad
            )

        self._remember(grad_fn, has_weights=True)
        return hidden

    def with_cls(self, steps: np.ndarray, lengths: np.ndarray, name: str) -> np.ndarray:
        """Prepend a learned CLS token (the bias) to each sequence and add position embeddings (the kernel)."""
        position_embeddings, cls = self.weights[name]
        positions = _step_positions(lengths + 1)
        rows = position_embeddings[positions]
        rows[positions == 0] += cls
        rows[positions > 0] += steps

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            self.gradients[name][0][:] = (
                np.eye(len(position_embeddings), dtype=grad.dtype)[:, positions] @ grad
            )
            self.gradients[name][1][:] = grad[positions == 0].sum(axis=0)
            return grad[positions > 0]

        self._remember(grad_fn, has_weights=True)
        return rows

    def attend_from_first(
        self, steps: np.ndarray, lengths: np.ndarray, name: str, heads: int
    ) -> np.ndarray:
        """Apply multi-head self-attention at each sequence's first step, with a residual connection.

        With one query per sequence, per-step keys and values need not be computed. The query is projected through the
        transposed key kernel (the key bias shifts all scores equally), and steps are pooled before the value kernel.
        """
        kernel, bias = self.weights[name]
        batch_size, width = len(lengths), steps.shape[1]
        starts = np.cumsum(lengths) - lengths
        spans = [
            slice(start, start + length)
            for start, length in zip(starts.tolist(), lengths.tolist())
        ]
        scale = (width / heads) ** -0.5
        key_kernel, value_kernel = (
            kernel[:, width:].reshape(width, 2, heads, -1).transpose(1, 2, 0, 3)
        )

        def segment_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.repeat(ufunc.reduceat(values, starts), lengths, axis=0)

        def split_heads(rows: np.ndarray) -> np.ndarray:
            return rows.reshape(batch_size, heads, -1).swapaxes(0, 1)

        def dot_with_steps(vectors: np.ndarray) -> np.ndarray:
            return np.vstack(
                [steps[span] @ vectors[:, i].T for i, span in enumerate(spans)]
            )

        def pool_steps(weights: np.ndarray) -> np.ndarray:
            return np.stack([weights[span].T @ steps[span] for span in spans], axis=1)

        query = split_heads(steps[starts] @ kernel[:, :width] + bias[:width])
        projected_query = query @ key_kernel.mT
        scores = dot_with_steps(projected_query) * scale
        attention = np.exp(scores - segment_reduce(np.maximum, scores))
        attention /= segment_reduce(np.add, attention)
        context = pool_steps(attention)

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            d_context = split_heads(grad) @ value_kernel.mT
            d_attention = dot_with_steps(d_context)
            d_scores = (
                attention
                * (d_attention - segment_reduce(np.add, attention * d_attention))
                * scale
            )
            d_projected_query = pool_steps(d_scores)
            d_query = np.hstack(d_projected_query @ key_kernel)
            d_kernels = [
                steps[starts].T @ d_query,
                *(d_projected_query.mT @ query),
                *(context.mT @ split_heads(grad)),
            ]
            self.gradients[name][0][:] = np.hstack(d_kernels)
            self.gradients[name][1][:] = np.hstack(
                [d_query.sum(axis=0), np.zeros(width), grad.sum(axis=0)]
            )
            weights = np.hstack([attention, d_scores])
            vectors = np.vstack([d_context, projected_query])
            d_steps = np.vstack(
                [weights[span] @ vectors[:, i] for i, span in enumerate(spans)]
            )
            d_steps[starts] += grad + d_query @ kernel[:, :width].T
            return d_steps

        self._remember(grad_fn, has_weights=True)
        return steps[starts] + np.hstack(context @ value_kernel) + bias[2 * width :]

    def normalise(self, x: np.ndarray) -> np.ndarray:
        """Apply layer normalisation. Scale and shift are left to the dense layer that follows."""
        std = np.sqrt(x.var(axis=1, keepdims=True) + 1e-5)
        y = (x - x.mean(axis=1, keepdims=True)) / std

        def grad_fn(grad: np.ndarray) -> np.ndarray:
            return (
                grad
                - grad.mean(axis=1, keepdims=True)
                - y * (grad * y).mean(axis=1, keepdims=True)
            ) / std

        self._remember(grad_fn)
        return y


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array, so that no SIMD load spans two cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _panel_matmul(x: np.ndarray, panels: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Multiply ``x`` by each matrix in ``panels`` into ``out``, in chunks small enough to avoid BLAS packing."""
    (n_matrices, n_panels, n_in, n_cols), n_rows = panels.shape, x.shape[-2]
    out_panels = out.reshape(n_matrices, n_rows, n_panels, n_cols).swapaxes(1, 2)
    max_rows = DIRECT_PRODUCT // (n_in * n_cols)
    # If a panel is so large that a chunk could hold only a few rows, the packing copy is cheaper than chunking.
    chunk_size = (
        math.ceil(n_rows / math.ceil(n_rows / max_rows)) if max_rows >= 16 else n_rows
    )
    for start in range(0, n_rows, chunk_size):
        np.matmul(
            x[..., start : start + chunk_size, :],
            panels,
            out=out_panels[:, :, start : start + chunk_size],
        )
    return out


def _step_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each step's 0-based position in its sequence."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _time_major_order(
    lengths: np.ndarray, reverse: bool
) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that sort the steps into time-major order, and the slice of them for each time step.

    Longer sequences come first, so the active sequences are always the first rows of the state.
    """
    seq_lengths = np.repeat(lengths, lengths)
    time = (
        seq_lengths - 1 - _step_positions(lengths)
        if reverse
        else _step_positions(lengths)
    )
    ends = np.cumsum(np.bincount(time)).tolist()
    return np.lexsort((-seq_lengths, time)), [
        slice(start, end) for start, end in zip([0, *ends], ends)
    ]
