"""A binary linear-chain conditional random field (Lafferty et al., ICML 2001).

The score of a label sequence is the sum of the feature weights at every step labeled 1, plus a
transition weight for each pair of adjacent labels. Transition weights depend on the type of edge
("joint") between the two steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ratemill.llm.ragged import lengths_to_bounds, parent_indices, concat_ranges


@dataclass(frozen=True)
class Chain:
    """An input sequence with the feature names and incoming edge type of each step."""

    features: list[list[str]]
    joints: list[int]


@dataclass(frozen=True)
class Crf:
    """A fitted CRF. `transitions` is indexed as `[edge_type][previous_label][current_label]`."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties go to label 0."""
        best_0 = best_1 = 0.0
        backpointers = []
        for step, (names, edge_type) in enumerate(zip(chain.features, chain.joints)):
            if step:
                (trans_00, trans_01), (trans_10, trans_11) = self.transitions[edge_type]
                scores_0 = best_0 + trans_00, best_1 + trans_10
                scores_1 = best_0 + trans_01, best_1 + trans_11
                backpointers.append(
                    (scores_0[1] > scores_0[0], scores_1[1] > scores_1[0])
                )
                best_0, best_1 = max(scores_0), max(scores_1)
            best_1 += sum(filter(None, map(self.weights.get, names)))
        labels = [best_1 > best_0] if chain.features else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    joint_kinds: int,
    l2_penalty: float = 0.3,
    iterations: int = 80,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with Rprop."""
    steps = [names for chain in chains for names in chain.features]
    vocab: dict[str, int] = {}
    feature_ids = np.array(
        [vocab.setdefault(name, len(vocab)) for step in steps for name in step]
    )
    step_indices = parent_indices(lengths_to_bounds([len(names) for names in steps]))
    edge_types = np.concatenate([chain.joints for chain in chains])
    y_true = np.concatenate(labels).astype(int)
    lengths = np.array([len(chain.joints) for chain in chains])
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    steps_by_position = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )[1:]
    non_initial_steps = np.flatnonzero(positions)
    observed_pairs = np.eye(4)[
        2 * y_true[non_initial_steps - 1] + y_true[non_initial_steps]
    ]
    edge_one_hot = np.eye(joint_kinds)[edge_types[non_initial_steps]].T

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, transitions = np.split(parameters, [len(vocab)])
        scores = np.bincount(step_indices, weights[feature_ids], len(steps))
        label_probs, pair_probs = marginals(
            scores, transitions.reshape(-1, 2, 2)[edge_types], steps_by_position
        )
        feature_grad = np.bincount(
            feature_ids, (y_true - label_probs)[step_indices], len(vocab)
        )
        transition_grad = edge_one_hot @ (
            observed_pairs - pair_probs[non_initial_steps].reshape(-1, 4)
        )
        return (
            np.concatenate([feature_grad, transition_grad.ravel()])
            - l2_penalty * parameters
        )

    parameters = np.zeros(len(vocab) + 4 * joint_kinds)
    step_sizes = np.full_like(parameters, 0.1)
    prev_sign = np.zeros_like(parameters)
    for _ in range(iterations):
        grad_sign = np.sign(compute_gradient(parameters))
        agreement = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_sign = np.where(agreement < 0, 0, grad_sign)
        parameters += step_sizes * prev_sign
    weights, transitions = np.split(parameters, [len(vocab)])
    return Crf(
        dict(zip(vocab, weights.tolist())), transitions.reshape(-1, 2, 2).tolist()
    )


def marginals(
    scores: np.ndarray, transitions: np.ndarray, steps_by_position: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's probability of label 1 and its pairwise marginals with the previous step.

    Runs the forward-backward algorithm vectorized over all chains: `steps_by_position` lists the
    indices of every chain's second step, then third step, and so on. Messages are represented as
    the odds of label 1 against label 0.
    """
    odds = np.exp(np.clip(scores, -100, 100))
    factors = np.exp(transitions)
    (trans_00, trans_01), (trans_10, trans_11) = factors.transpose(1, 2, 0)
    forward = odds.copy()
    backward = np.ones_like(odds)
    for idx in steps_by_position:
        prev_odds = forward[idx - 1]
        forward[idx] *= (trans_01[idx] + prev_odds * trans_11[idx]) / (
            trans_00[idx] + prev_odds * trans_10[idx]
        )
    for idx in reversed(steps_by_position):
        next_odds = odds[idx] * backward[idx]
        backward[idx - 1] = (trans_10[idx] + next_odds * trans_11[idx]) / (
            trans_00[idx] + next_odds * trans_01[idx]
        )
    pair_beliefs = factors.copy()
    pair_beliefs[:, 1, :] *= np.roll(forward, 1)[:, None]
    pair_beliefs[:, :, 1] *= (odds * backward)[:, None]
    return 1 - 1 / (1 + forward * backward), pair_beliefs / pair_beliefs.sum(
        axis=(1, 2), keepdims=True
    )
