"""Binary linear-chain conditional random field (CRF) with forward-backward training and Viterbi decoding."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tripmill.llm import arrays
from tripmill.llm.fitting import minimize


@dataclass(frozen=True)
class ChainCrf:
    """CRF with emission score `features @ weights` for label 1 and transition score `transitions[a, b]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence of feature rows as booleans. Ties resolve to label 1."""
        emissions = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        score_1 + trans_10 >= score_0 + trans_00,
                        score_1 + trans_11 >= score_0 + trans_01,
                    )
                )
                score_0, score_1 = (
                    max(score_0 + trans_00, score_1 + trans_10),
                    max(score_0 + trans_01, score_1 + trans_11) + emission,
                )
            labels[end - 1] = score_1 >= score_0
            for position in range(end - 1, start, -1):
                labels[position - 1] = backpointers.pop()[labels[position]]
        return np.array(labels, bool)


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCrf:
    """Fit a CRF by L2-regularised maximum likelihood.

    All sequence `lengths` must be positive. An empty training set produces zero weights.
    """
    labels = labels.astype(np.intp)
    offsets = arrays.sizes_to_offsets(lengths)
    num_features = features.shape[1]
    # Group row indices by time step to vectorise the recursions across all sequences.
    rows_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
    observed = np.append(
        labels @ features,
        np.bincount(2 * labels[non_initial - 1] + labels[non_initial], minlength=4),
    )

    def unpack_parameters(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(
            parameters[:num_features], parameters[num_features:].reshape(2, 2)
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack_parameters(parameters)
        emissions = np.outer(features @ crf.weights, [0, 1])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in rows_by_step:
            forward[rows] += np.logaddexp.reduce(
                forward[rows - 1, :, None] + crf.transitions, axis=1
            )
        for rows in reversed(rows_by_step):
            next_scores = emissions[rows] + backward[rows]
            backward[rows - 1] = np.logaddexp.reduce(
                crf.transitions + next_scores[:, None, :], axis=2
            )
        log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
        backward -= log_partition.repeat(lengths)[:, None]
        pair_marginals = np.exp(
            forward[non_initial - 1, :, None]
            + crf.transitions
            + (emissions + backward)[non_initial, None, :]
        )
        expected = np.append(
            np.exp(forward + backward)[:, 1] @ features, pair_marginals.sum(axis=0)
        )
        loss = (
            log_partition.sum()
            - observed @ parameters
            + l2_penalty / 2 * (parameters @ parameters)
        )
        return loss, expected - observed + l2_penalty * parameters

    return unpack_parameters(minimize(objective, np.zeros(num_features + 4)))
