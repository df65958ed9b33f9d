"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from batchwell.llm.texts import sizes_to_offsets

FeatureSequence = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF defined by per-feature emission weights for label 1 and a 2x2 matrix of transition scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: FeatureSequence) -> list[int]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to 0; unknown features are ignored."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        get_weight = self.weights.get
        emissions = [
            sum([get_weight(name, 0.0) for name in features]) for features in sequence
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [int(score_1 > score_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def fit_crf(
    sequences: Sequence[FeatureSequence],
    labels: Sequence[Sequence[int]],
    l2_penalty: float = 0.5,
    num_steps: int = 150,
) -> LinearChainCRF:
    """Fit a CRF with Adam, maximising the conditional log-likelihood minus ``l2_penalty * ||weights||^2 / 2``."""
    vocabulary: dict[str, int] = {}
    items = [features for sequence in sequences for features in sequence]
    feature_ids = np.array(
        [
            vocabulary.setdefault(name, len(vocabulary))
            for features in items
            for name in features
        ],
        int,
    )
    item_ids = np.repeat(np.arange(len(items)), [len(features) for features in items])
    targets = np.array([label for sequence in labels for label in sequence], int)
    timestep_indices = _get_timestep_indices(
        np.array([len(sequence) for sequence in sequences])
    )
    observed_counts = np.zeros((2, 2))
    for indices in timestep_indices:
        np.add.at(observed_counts, (targets[indices - 1], targets[indices]), 1)

    params, first_moment, second_moment = np.zeros((3, len(vocabulary) + 4))
    for step in range(1, num_steps + 1):
        emissions = np.bincount(item_ids, params[feature_ids], len(items))
        marginals, expected_counts = _compute_marginals(
            emissions, params[-4:].reshape(2, 2), timestep_indices
        )
        gradient = np.append(
            np.bincount(feature_ids, (targets - marginals)[item_ids], len(vocabulary)),
            observed_counts - expected_counts,
        )
        gradient -= l2_penalty * params
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.3 * (1 - step / (num_steps + 1))
        params += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return LinearChainCRF(
        dict(zip(vocabulary, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def _get_timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return indices into the concatenated sequences for each timestep after the first, to process them as a batch."""
    starts = sizes_to_offsets(lengths)[:-1]
    return [
        starts[lengths > timestep] + timestep for timestep in range(1, lengths.max())
    ]


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, timestep_indices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts, using forward-backward."""
    potentials = np.stack(
        [np.ones_like(emissions), np.exp(emissions.clip(-200, 200))], axis=1
    )
    transitions = np.exp(transitions)
    forward = _normalise_rows(potentials)
    backward = np.ones_like(potentials)
    expected_counts = np.zeros((2, 2))
    for indices in timestep_indices:
        forward[indices] = _normalise_rows(
            forward[indices - 1] @ transitions * potentials[indices]
        )
    for indices in reversed(timestep_indices):
        weighted_backward = potentials[indices] * backward[indices]
        message = weighted_backward @ transitions.T
        expected_counts += transitions * (
            (
                forward[indices - 1]
                / (forward[indices - 1] * message).sum(axis=1, keepdims=True)
            ).T
            @ weighted_backward
        )
        backward[indices - 1] = _normalise_rows(message)
    return _normalise_rows(forward * backward)[:, 1], expected_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
