"""Batched forward-backward algorithm for a linear-chain conditional random field.

Arrays have one row per label and one column per position. Sequences are concatenated, and
`start_mask` is true at the first position of each.
"""

from __future__ import annotations

import numpy as np

_CHUNK_LENGTH = 96


def _forward_messages(
    potentials: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each position's forward message: its label distribution given earlier positions in the sequence.

    The input is split into chunks that are processed as one vectorized batch. Each starts from a uniform
    message and is rerun with the previous chunk's outgoing message until these boundary messages converge.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % _CHUNK_LENGTH
    chunks = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _CHUNK_LENGTH
    )
    chunks = np.ascontiguousarray(chunks.transpose(2, 0, 1))
    reset_mask = np.pad(start_mask, (0, padding)).reshape(-1, _CHUNK_LENGTH).T
    messages = np.empty_like(chunks)
    boundary_messages = np.full(chunks.shape[1:], 1 / n_labels)
    while True:
        message = boundary_messages.copy()
        for step in range(_CHUNK_LENGTH):
            np.copyto(message, 1 / n_labels, where=reset_mask[step])
            messages[step] = message
            message = transitions.T @ (message * chunks[step])
            message /= message.sum(axis=0)
        if np.allclose(message[:, :-1], boundary_messages[:, 1:], rtol=1e-9, atol=0):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
        boundary_messages[:, 1:] = message[:, :-1]


class Posterior:
    """Posterior label distribution defined by log-space `emissions` and `transitions[from, to]`."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
    ):
        self._transitions = np.exp(transitions)
        self._follows = ~start_mask[1:]
        self._potentials = np.exp(emissions - emissions.max(axis=0))
        end_mask = np.roll(start_mask, -1)
        self._forward = self._potentials * _forward_messages(
            self._potentials, start_mask, self._transitions
        )
        self._backward = _forward_messages(
            self._potentials[:, ::-1], end_mask[::-1], self._transitions.T
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:, :-1][:, self._follows]
        backward = (self._potentials * self._backward)[:, 1:][:, self._follows]
        normalizers = ((self._transitions.T @ forward) * backward).sum(axis=0)
        return self._transitions * ((forward / normalizers) @ backward.T)
