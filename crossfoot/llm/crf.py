"""A linear-chain conditional random field with binary tags (negative and positive).

With two tags and sequences that begin and end in the negative state, the transition weights reduce
to one parameter: ``coupling``, the score added when two adjacent tokens are both positive.
Sequences are concatenated with a separator token that is always negative, so a whole batch is
processed in one vectorized pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from crossfoot.llm.arrays import offsets_to_parent_indices

_MAX_SCORE = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """Token sequences. ``features[k, t]`` is the index of token ``t``'s ``k``-th feature."""

    features: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF. A positive token's score is ``bias`` plus the ``weights`` of its features."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the probability that each token is positive, given its whole sequence."""
        return self.expectations(sequences)[0]

    def expectations(self, sequences: TokenSequences) -> tuple[np.ndarray, float]:
        """Run forward-backward; return marginals and the expected adjacent positive pair count."""
        scores = self.bias + self.weights[sequences.features].sum(
            axis=0, dtype=np.float64
        )
        positions = (
            np.arange(len(scores)) + offsets_to_parent_indices(sequences.offsets) + 1
        )
        odds = np.zeros(len(scores) + len(sequences.offsets))
        odds[positions] = np.exp(np.minimum(scores, _MAX_SCORE))
        pair_factor = np.exp(self.coupling)
        forward = _compute_forward_odds(odds, pair_factor)[positions]
        backward = _compute_forward_odds(odds[::-1], pair_factor)[::-1][positions + 1]
        pair_odds = pair_factor * forward * backward
        normalizer = 1 + forward + backward + pair_odds
        return (forward + pair_odds) / normalizer, float((pair_odds / normalizer).sum())


def fit_crf(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    n_features: int,
    steps: int = 400,
    learning_rate: float = 0.5,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with mini-batch AdaGrad."""
    if not any(tags.any() for _, tags in batches):
        return LinearChainCRF(np.zeros(n_features, np.float32), -_MAX_SCORE, 0.0)
    positive_rate = np.concatenate([tags for _, tags in batches]).mean()
    bias_idx = n_features
    coupling_idx = n_features + 1
    params = np.zeros(n_features + 2)
    grad_sq_sum = np.full(n_features + 2, 0.1)
    params[bias_idx] = np.log(positive_rate)
    for sequences, tags in islice(cycle(batches), max(steps, len(batches))):
        active_features, inverse = np.unique(sequences.features, return_inverse=True)
        marginals, expected_pairs = LinearChainCRF(
            params, params[bias_idx], params[coupling_idx]
        ).expectations(sequences)
        errors = marginals - tags
        same_sequence = np.diff(offsets_to_parent_indices(sequences.offsets)) == 0
        observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & same_sequence)
        feature_grad = np.bincount(
            inverse.ravel(), np.tile(errors, len(inverse)), len(active_features)
        )
        l2_grad = l2_penalty / len(batches) * params[active_features]
        gradient = np.append(
            feature_grad + l2_grad, [errors.sum(), expected_pairs - observed_pairs]
        )
        update_idx = np.append(active_features, [bias_idx, coupling_idx])
        grad_sq_sum[update_idx] += gradient**2
        params[update_idx] -= (
            learning_rate * gradient / np.sqrt(grad_sq_sum[update_idx])
        )
    weights = params[:n_features].astype(np.float32)
    return LinearChainCRF(weights, float(params[bias_idx]), float(params[coupling_idx]))


def _compute_forward_odds(odds: np.ndarray, pair_factor: float) -> np.ndarray:
    """Compute the forward odds ``x[t] = odds[t] * (pair_factor * x[t-1] + 1) / (x[t-1] + 1)``."""
    return _scan_mobius_transforms(pair_factor * odds, odds, np.ones_like(odds))


def _scan_mobius_transforms(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute the prefix scan of the transforms ``x -> (a x + b) / (c x + 1)``, starting from 0.

    These transforms are closed under composition, so the scan recursively combines adjacent pairs
    instead of looping over tokens.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odd_values = _scan_mobius_transforms(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = np.append(0.0, odd_values[: (len(a) - 1) // 2])
    values = np.empty(len(a))
    values[::2] = (a[::2] * prev_values + b[::2]) / (c[::2] * prev_values + 1)
    values[odd] = odd_values
    return values
