"""Architectures of the neural classifiers, and their input columns.

Each user is a row with ``inputs`` (the features, or the concatenated vectors of all steps), optionally
``side`` (extra features concatenated after the sequence encoder) and, for training, ``label``.
The inputs are an array, or its binary encoding from ``pack_array_column``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.defaults import SEQUENCE_LENGTH
from clickloom.functions.packing import flatten_values
from clickloom.models.layers import ACTIVATIONS, LayerChain, Weights

DENSE = "dense"
LSTM = "lstm"
ATTENTION = "attention"


def unpack_ragged(
    column: pa.Array, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column of flat or packed arrays into rows of ``width`` values, plus the row count of each array."""
    values, sizes = flatten_values(column)
    if (sizes % width).any() or not sizes.all():
        raise ValueError(
            f"inputs do not fit a layer that takes {width} values per step"
        )
    return values.astype(dtype, copy=False).reshape(-1, width), sizes // width


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


@dataclass(frozen=True)
class Network:
    """An optional sequence encoder, hidden layers, and outputs for the classes followed by any groups.

    The ``lstm`` encoder is ``depth`` stacked layers of ``units`` and outputs the final hidden state. The
    ``attention`` encoder is one transformer block whose output is taken at a leading CLS token.
    """

    n_inputs: int
    n_classes: int
    hidden: tuple[int, ...]
    encoder: str = DENSE
    activation: str = "tanh"
    units: int = 128
    depth: int = 1
    heads: int = 4
    length: int = SEQUENCE_LENGTH
    side_width: int = 0
    side_units: int = 32
    n_groups: int = 0

    def __post_init__(self) -> None:
        if (
            self.encoder not in (DENSE, LSTM, ATTENTION)
            or self.activation not in ACTIVATIONS
        ):
            raise ValueError(
                f"unknown encoder {self.encoder!r} or activation {self.activation!r}"
            )

    @property
    def columns(self) -> list[str]:
        return ["inputs", "side"] if self.side_width else ["inputs"]

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the kernel shape (inputs, outputs) of each layer."""
        shapes, width = {}, self.n_inputs
        if self.encoder == LSTM:
            for level in range(self.depth):
                shapes[f"lstm_{level}"], width = (
                    width + self.units,
                    4 * self.units,
                ), self.units
        elif self.encoder == ATTENTION:
            shapes |= {
                "positions": (self.length, width),
                "attention": (width, 3 * width),
            }
        if self.side_width:
            shapes["side"], width = (
                self.side_width,
                self.side_units,
            ), width + self.side_units
        for level, units in enumerate(self.hidden):
            shapes[f"fc_{level}"], width = (width, units), units
        return shapes | {"logits": (width, self.n_classes + self.n_groups)}

    @property
    def n_parameters(self) -> int:
        return sum((n_in + 1) * n_out for n_in, n_out in self.shapes().values())

    def views(self, parameters: np.ndarray) -> Weights:
        """Return each layer's weights as views into the flat parameter vector that the optimiser updates."""
        weights, start = {}, 0
        for name, (n_in, n_out) in self.shapes().items():
            layer = parameters[start : start + (n_in + 1) * n_out].reshape(
                n_in + 1, n_out
            )
            weights[name], start = (layer[:-1], layer[-1]), start + layer.size
        return weights

    def encode(
        self, chain: LayerChain, users: pa.RecordBatch, dropout: float = 0.0
    ) -> np.ndarray:
        """Return one vector per user: the input features unchanged, or the sequence encoder's output."""
        x, lengths = unpack_ragged(
            users["inputs"], self.n_inputs, _weights_dtype(chain)
        )
        if self.encoder == DENSE:
            if len(x) != len(users):
                raise ValueError(
                    f"inputs do not fit a layer that takes {self.n_inputs} values"
                )
            return x
        x = chain.dropout(x, dropout)
        if self.encoder == LSTM:
            for level in range(self.depth):
                x = chain.lstm(
                    x, lengths, f"lstm_{level}", last_only=level == self.depth - 1
                )
        else:
            x = chain.with_cls(x, lengths, "positions")
            x = chain.normalise(
                chain.attend_from_first(x, lengths + 1, "attention", self.heads)
            )
        return chain.dropout(x, dropout)

    def logits(
        self, chain: LayerChain, users: pa.RecordBatch, dropout: float = 0.0
    ) -> np.ndarray:
        x = self.encode(chain, users, dropout)
        if self.side_width:
            side, _ = unpack_ragged(
                users["side"], self.side_width, _weights_dtype(chain)
            )
            x = chain.beside(
                x,
                lambda branch: branch.dropout(
                    branch.dense(side, "side", self.activation), dropout
                ),
            )
        return self.head(chain, x, dropout)

    def head(
        self, chain: LayerChain, x: np.ndarray, dropout: float = 0.0
    ) -> np.ndarray:
        """Apply the hidden and output layers to one vector per user."""
        for level in range(len(self.hidden)):
            x = chain.dropout(chain.dense(x, f"fc_{level}", self.activation), dropout)
        return chain.dense(x, "logits")


def _weights_dtype(chain: LayerChain) -> type:
    kernel, _ = next(iter(chain.weights.values()))
    return kernel.dtype.type
