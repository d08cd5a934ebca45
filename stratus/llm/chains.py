"""Linear-chain conditional random fields over many sequences at once.

All sequences of a block lie end to end: sequence i has the steps
``first[i]`` to ``first[i + 1]``. Each pass goes through the steps of all
sequences together, longest first, so its cost is that of the total
length plus one small step per element of the longest one.
"""

from __future__ import annotations

import numpy as np


def _steps(first: np.ndarray):
    """(starts, longest first; how many sequences have a step t, for every t)."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return first[:-1][order], active


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(marginal probability of each label at each step, expected number of each transition)."""
    starts, active = _steps(first)
    local = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf)) if len(scores) else scores
    move = np.exp(transitions - transitions.max())
    ahead = local / local.sum(1, keepdims=True) if len(scores) else local
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        reached = (ahead[at - 1] @ move) * local[at]
        ahead[at] = reached / reached.sum(1, keepdims=True)
    marginals = ahead.copy()
    expected = np.zeros_like(move)
    behind = np.ones((len(starts), scores.shape[1]), dtype=scores.dtype)
    for t in range(len(active) - 1, 0, -1):
        n = active[t]
        at = starts[:n] + t
        later = local[at] * behind[:n]
        arrived = ahead[at - 1] @ move
        later /= (arrived * later).sum(1, keepdims=True)
        expected += move * (ahead[at - 1].T @ later)
        behind[:n] = later @ move.T
        behind[:n] /= behind[:n].sum(1, keepdims=True)
        joint = ahead[at - 1] * behind[:n]
        marginals[at - 1] = joint / joint.sum(1, keepdims=True)
    return marginals, expected


def best_labels(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The likeliest label sequence of every sequence, by the Viterbi algorithm; ties go to the lower label."""
    starts, active = _steps(first)
    best = scores.copy()
    came_from = np.zeros(scores.shape, dtype=np.int8)
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        ways = best[at - 1][:, :, None] + transitions
        came_from[at] = ways.argmax(1)
        best[at] += ways.max(1)
    labels = best.argmax(1) if len(best) else np.zeros(0, dtype=np.int64)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def label_transitions(labels: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """How often each label follows each other within the sequences."""
    inner = np.ones(len(labels), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    return np.bincount(labels[at - 1] * count + labels[at], minlength=count * count).reshape(count, count).astype(float)
