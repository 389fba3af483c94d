"""Network weights stored as a table: one row per layer, with the kernel flattened in row-major order."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from clickloom.models.layers import Weights
from clickloom.sources.tables import SCHEMAS

# Weights are broadcast to every task, so cap them at 128 MB in single precision.
MAX_PARAMETERS = 2**25


def read_weights(net_weights: DataFrame, net: str, dtype: type = np.float64) -> Weights:
    """Load one network's weights. Raises if it is too large or a layer has the wrong shape or non-finite values."""
    layers_df = net_weights.filter(col("net") == net)
    n_params = layers_df.agg(F.sum(size("kernel") + size("bias"))).first()[0] or 0
    if n_params > MAX_PARAMETERS:
        raise ValueError(
            f"net {net} has {n_params} parameters; at most {MAX_PARAMETERS} can be broadcast"
        )
    table, weights = layers_df.toArrow(), {}
    for i in range(len(table)):
        name, n_in, n_out = (
            table[column][i].as_py() for column in ("layer", "n_in", "n_out")
        )
        kernel, bias = (
            table[column][i].values.to_numpy(zero_copy_only=False)
            for column in ("kernel", "bias")
        )
        has_valid_shape = (len(kernel), len(bias)) == (n_in * n_out, n_out)
        if not (
            has_valid_shape and np.isfinite(kernel).all() and np.isfinite(bias).all()
        ):
            raise ValueError(
                f"layer {name} of net {net} is not a finite {n_in} x {n_out} layer"
            )
        weights[name] = (kernel.astype(dtype).reshape(n_in, n_out), bias.astype(dtype))
    return weights


def weights_table(
    spark: SparkSession, weights_by_net: Mapping[str, Weights]
) -> DataFrame:
    """Build a weights table from any number of named networks. This is the inverse of ``read_weights``."""
    rows = [
        {
            "net": net,
            "layer": name,
            "n_in": len(kernel),
            "n_out": len(bias),
            "kernel": kernel.ravel(),
            "bias": bias,
        }
        for net, weights in weights_by_net.items()
        for name, (kernel, bias) in weights.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), SCHEMAS["net_weights"])
