"""Logistic regression on a few hundred indicator features, trained with mini-batch gradient descent."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.arrow import to_list_array, to_matrix
from clickloom.functions.literals import double_array_literal
from clickloom.functions.values import sigmoid
from clickloom.functions.vectors import total
from clickloom.plans.blocks import BLOCK_COL, TOTALS_SCHEMA, Blocks

_PARALLEL_BLOCKS = 8


def run_sgd_on_indicators(
    examples: DataFrame,
    key: str,
    width: int,
    epochs: int = 30,
    rate: float = 0.01,
    batch_size: int = 32,
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the weights (intercept last) and the mean training loss after each epoch.

    Each example has a ``label`` and a fixed-length ``positions`` array of feature indices below ``width``. In each
    epoch, every block runs SGD on its own mini-batches and the resulting weights are averaged. Averaging acts like
    a larger batch size, so the learning rate is scaled with the number of blocks, up to a factor of eight.
    """
    num_rows = examples.count()
    if not num_rows:
        raise ValueError("there are no rows to fit")
    weights = np.zeros(width + 1)
    with Blocks(
        examples.select(key, "label", "positions"),
        [key],
        num_rows,
        multiple_of=_PARALLEL_BLOCKS,
    ) as blocks:
        for epoch in range(epochs):
            train_block = partial(
                _run_block_sgd, weights, rate * _PARALLEL_BLOCKS, batch_size, epoch
            )
            means = (
                blocks.total(blocks.map(train_block, TOTALS_SCHEMA), width + 2)
                / num_rows
            )
            weights = means[:-1]
            yield weights, float(means[-1])


def _run_block_sgd(
    weights: np.ndarray, rate: float, batch_size: int, epoch: int, block: pa.Table
) -> pa.Table:
    weights, loss = weights.copy(), 0.0
    order = np.random.default_rng([epoch, block[BLOCK_COL][0].as_py()]).permutation(
        len(block)
    )
    positions = np.insert(
        to_matrix(block["positions"], -1), 0, len(weights) - 1, axis=1
    )[order]
    labels = block["label"].to_numpy()[order]
    for start in range(0, len(block), batch_size):
        batch = slice(start, start + batch_size)
        logits = weights[positions[batch]].sum(axis=1)
        softplus = np.logaddexp(0, logits)
        loss += (softplus - labels[batch] * logits).sum()
        np.subtract.at(
            weights,
            positions[batch],
            (rate / len(logits) * (np.exp(logits - softplus) - labels[batch]))[:, None],
        )
    return pa.table(
        {"totals": to_list_array(np.append(weights * len(block), loss)[None])}
    )


def score_indicators(
    df: DataFrame, weights: Sequence[np.ndarray], num_fields: int
) -> DataFrame:
    """Return a row per input row and weight vector, adding its index (``model_no``) and probability (``prediction``)."""
    logit_expr = total(
        [
            "element_at(_weights, -1)",
            *(f"_weights[positions[{field}]]" for field in range(num_fields)),
        ]
    )
    exploded_df = df.selectExpr(
        "*", f"posexplode({double_array_literal(weights)}) AS (model_no, _weights)"
    )
    return exploded_df.selectExpr("*", f"{sigmoid(logit_expr)} AS prediction").drop(
        "_weights"
    )
