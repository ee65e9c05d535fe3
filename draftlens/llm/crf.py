"""A linear-chain conditional random field that tags each token as inside or outside a span."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Features are hashed into 2**FEATURE_BITS buckets, with one weight each.
FEATURE_BITS = 20

EPOCHS = 6
BATCH_SIZE = 128
MIN_STEPS = 200
LEARNING_RATE = 0.5

# L2 regularisation strength, i.e. the precision of the Gaussian prior on each weight.
L2_PENALTY = 0.2

# Token scores are clipped to this magnitude so that products of odds do not overflow.
_MAX_SCORE = 40.0


@dataclass
class ChainCrf:
    """A binary linear-chain CRF over hashed features.

    The score of a tag sequence is the sum of ``transitions[a, b]`` over adjacent tags, plus the feature weights
    of every token tagged as inside. ``features`` holds indices into ``weights``, with one row per feature
    template and one column per token. ``offsets`` marks the sequence boundaries.
    """

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(2**FEATURE_BITS, np.float32)
    )
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each token is inside a span, given its full sequence."""
        return self._forward_backward(features, offsets)[2]

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token marginals and the expected transition counts."""
        forward, backward, marginals = self._forward_backward(features, offsets)
        non_initial = np.flatnonzero(~_chain_starts(offsets))
        alpha, beta = (
            np.stack([np.ones(len(non_initial)), odds])
            for odds in (forward[non_initial - 1], backward[non_initial])
        )
        pair_scores = alpha[:, None] * np.exp(self.transitions)[:, :, None] * beta
        return marginals, (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's forward odds, backward odds and marginal probability of being inside a span.

        The forward odds condition on the sequence prefix and the backward odds on the suffix. Both include the token.
        """
        scores = self.weights[features].sum(axis=0, dtype=np.float64)
        odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        potentials = np.exp(self.transitions)
        is_start = _chain_starts(offsets)
        forward = _forward_pass(odds, is_start, potentials)
        backward = _forward_pass(odds[::-1], np.roll(is_start, -1)[::-1], potentials.T)[
            ::-1
        ]
        odds_product = forward * backward
        return forward, backward, odds_product / (odds_product + odds)


def fit_crf(features: np.ndarray, tags: np.ndarray, offsets: np.ndarray) -> ChainCrf:
    """Fit a CRF to binary ``tags`` by maximising the L2-regularised conditional likelihood with AdaGrad.

    The caller should shuffle the sequences first.
    """
    crf, batches = ChainCrf(), []
    for batch_start in range(0, len(offsets) - 1, BATCH_SIZE):
        batch_offsets = offsets[batch_start : batch_start + BATCH_SIZE + 1]
        token_slice = slice(batch_offsets[0], batch_offsets[-1])
        batches.append(
            (
                token_slice,
                batch_offsets - batch_offsets[0],
                *np.unique(features[:, token_slice].ravel(), return_inverse=True),
            )
        )
    feature_counts = np.bincount(features.ravel())
    weight_sq_grads = np.ones_like(crf.weights)
    transition_sq_grads = np.ones((2, 2))

    for step in range(max(EPOCHS * len(batches), MIN_STEPS) if batches else 0):
        token_slice, batch_offsets, feature_ids, inverse = batches[step % len(batches)]
        marginals, expected_transitions = crf.expectations(
            features[:, token_slice], batch_offsets
        )

        # Spread each weight's L2 penalty across the batches in which its feature occurs.
        penalty = (
            L2_PENALTY
            * crf.weights[feature_ids]
            * np.bincount(inverse)
            / feature_counts[feature_ids]
        )
        gradient = (
            np.bincount(inverse, np.tile(tags[token_slice] - marginals, len(features)))
            - penalty
        )
        weight_sq_grads[feature_ids] += gradient**2
        crf.weights[feature_ids] += (
            LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[feature_ids])
        )

        non_initial = token_slice.start + np.flatnonzero(~_chain_starts(batch_offsets))
        gradient = (
            np.bincount(
                2 * tags[non_initial - 1] + tags[non_initial], minlength=4
            ).reshape(2, 2)
            - expected_transitions
        )
        gradient -= L2_PENALTY * crf.transitions / len(batches)
        transition_sq_grads += gradient**2
        crf.transitions += LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
    return crf


def _chain_starts(offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def _forward_pass(
    odds: np.ndarray, is_start: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Run the forward recursion in odds space, resetting wherever ``is_start`` is true."""
    (_, out_to_in), (in_to_out, in_to_in) = potentials / potentials[0, 0]
    return _solve_recurrence(
        odds * in_to_in * ~is_start,
        odds * np.where(is_start, 1, out_to_in),
        in_to_out * ~is_start,
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` with ``x[0] = b[0]``.

    These linear fractional maps are closed under composition, which allows a prefix scan. Composing adjacent
    pairs halves the problem, so the total work is linear and needs no per-token loop at any sequence length.
    """
    if len(b) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (coeffs[:-1:2] for coeffs in (a, b, c)), (
        coeffs[1::2] for coeffs in (a, b, c)
    )
    scale = c1 * b0 + 1
    x = np.empty_like(b)
    x[0], x[1::2] = b[0], _solve_recurrence(
        (a1 * a0 + b1 * c0) / scale, (a1 * b0 + b1) / scale, (c1 * a0 + c0) / scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
