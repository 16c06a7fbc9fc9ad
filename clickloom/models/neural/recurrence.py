"""A GRU over variable-length sequences, packed to avoid computation on padding."""

from __future__ import annotations

import itertools

import numpy as np

from clickloom.models.neural.tensor import Tensor, fused_op, sigmoid


class PackedSequence:
    """A time-major layout of the non-padding positions in a ``(rows, positions)`` mask.

    Sequences are sorted longest first, so the active rows at each time step form a prefix. ``places`` holds the flat
    mask indices in packed order, ``ranks`` the packed index of each non-padding position, and ``last`` the packed
    index of each non-empty row's final position.
    """

    def __init__(self, mask: np.ndarray):
        lengths = mask.sum(1)
        time_steps = mask.cumsum(1)[mask] - 1
        offsets = np.append(0, np.bincount(time_steps).cumsum())
        self.rows = len(mask)
        self.spans = [slice(*span) for span in itertools.pairwise(offsets.tolist())]
        self.ranks = offsets[time_steps] + np.argsort(
            -lengths, kind="stable"
        ).argsort().repeat(lengths)
        self.places = np.flatnonzero(mask)[self.ranks.argsort()]
        self.last = self.ranks[lengths.cumsum()[lengths > 0] - 1]


def compute_gru_states(
    steps: PackedSequence,
    gate_input: Tensor,
    candidate_input: Tensor,
    gate_kernel: Tensor,
    candidate_kernel: Tensor,
    max_retention: Tensor,
    use_update_gate: bool,
) -> Tensor:
    """Return the hidden state after each time step.

    The fraction of the previous state retained is ``max_retention``, multiplied by the update gate if it is enabled.
    """
    count, width = candidate_input.shape
    gates, kernels = (
        np.stack(np.hsplit(tensor.value, 2)) for tensor in (gate_input, gate_kernel)
    )
    prev_states, candidate, retention, states = np.empty((4, count, width), gates.dtype)
    (reset, update), state = gates, np.zeros((steps.rows, width), gates.dtype)
    for t in steps.spans:
        prev_states[t] = state = state[: t.stop - t.start]
        gates[:, t] = sigmoid(Tensor(gates[:, t] + state @ kernels)).value
        if not use_update_gate:
            update[t] = 1
        candidate[t] = np.tanh(
            candidate_input.value[t] + (reset[t] * state) @ candidate_kernel.value
        )
        retention[t] = max_retention.value[t] * update[t]
        states[t] = state = state + (candidate[t] - state) * (1 - retention[t])

    def grad_fn(grad):
        d_states = grad.copy()
        d_carry = grad[:0]
        state_diff = prev_states - candidate
        d_candidate = (1 - retention) * (1 - candidate * candidate)
        d_reset = prev_states * reset * (1 - reset)
        d_update = state_diff * retention * (1 - update)
        w_reset, w_update, w_candidate = (
            kernel.T.copy() for kernel in (*kernels, candidate_kernel.value)
        )
        for t in reversed(steps.spans):
            d_state = d_states[t]
            d_state[: len(d_carry)] += d_carry
            d_candidate[t] *= d_state
            d_update[t] *= d_state
            d_gated_state = d_candidate[t] @ w_candidate
            d_reset[t] *= d_gated_state
            d_carry = (
                d_state * retention[t]
                + d_gated_state * reset[t]
                + d_reset[t] @ w_reset
                + d_update[t] @ w_update
            )
        d_gates = np.hstack([d_reset, d_update])
        d_max_retention = np.einsum("ij,ij->i", d_states, state_diff * update)[:, None]
        return (
            d_gates,
            d_candidate,
            prev_states.T @ d_gates,
            (reset * prev_states).T @ d_candidate,
            d_max_retention,
        )

    return fused_op(
        states,
        [gate_input, candidate_input, gate_kernel, candidate_kernel, max_retention],
        grad_fn,
    )
