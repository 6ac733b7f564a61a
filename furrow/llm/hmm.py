"""A discrete hidden Markov model with forward-backward passes vectorized across sequences.

Long sequences are split into segments, so the number of steps does not depend on the longest one.
Per-segment transfer matrices propagate the state distribution exactly across segment boundaries.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from furrow.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

SEGMENT_SYMBOLS = 2048

# Weight, in symbols, of the prior that smooths each state's emissions towards global frequencies.
PRIOR_SYMBOLS = 2000.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``start[s]``, ``transition[s, next]`` and ``emission[symbol, s]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with high self-transition probabilities and randomly perturbed emissions.

        Training specializes the states into languages or topics.
        """
        noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), n_states))
        emission = frequencies[:, None] * noise
        transition = 0.98 * np.eye(n_states) + 0.02 / n_states
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step on summed :meth:`expected_counts`, smoothing to avoid zeros."""
        n_states = counts.shape[1]
        state_probs = counts[: 1 + n_states] + 0.1
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission = counts[1 + n_states :] + PRIOR_SYMBOLS * frequencies[:, None]
        return cls(state_probs[0], state_probs[1:], emission / emission.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalized over all state paths.

        ``symbols`` holds the concatenated sequences, which must be non-empty.
        """
        lattice = _ForwardLattice(self, symbols, lengths)
        return np.bincount(lattice.sequence, np.log10(lattice.scale), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected start (one row), transition and emission counts, stacked in order."""
        return _ForwardLattice(self, symbols, lengths).backward()


class _ForwardLattice:
    """The scaled forward pass, with one vector lane per segment and values in time-major order.

    Lanes are sorted by descending length, so the active lanes at any step form a prefix.
    """

    def __init__(
        self, model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
    ) -> None:
        n_segments = -(-lengths // SEGMENT_SYMBOLS)
        sequence = parent_indices(n_segments)
        offsets = concat_ranges(0, n_segments) * SEGMENT_SYMBOLS
        sizes = np.minimum(lengths[sequence] - offsets, SEGMENT_SYMBOLS)
        order = np.argsort(-sizes, kind="stable")
        segment_to_lane = np.argsort(order)
        continuations = np.flatnonzero(offsets)
        # Lane later[k] continues lane earlier[k]. The pairs are ordered within each sequence.
        self.earlier = segment_to_lane[continuations - 1]
        self.later = segment_to_lane[continuations]
        self.model, self.sizes = model, sizes[order]

        n_active = np.searchsorted(-self.sizes, -np.arange(self.sizes[0]))
        self.steps = lengths_to_offsets(n_active)
        segment = order[concat_ranges(0, n_active)]
        self.sequence = sequence[segment]
        self.symbols = symbols[
            (lengths_to_offsets(lengths)[sequence] + offsets)[segment]
            + parent_indices(n_active)
        ]
        self.emitted = model.emission.take(self.symbols, axis=0)
        self.transfer = self._transfer_matrices()
        self.alpha, self.scale = self._forward()

    def _transfer_matrices(self) -> dict[int, np.ndarray]:
        """Compute the state transfer matrix, up to scale, for each lane of a split sequence."""
        lanes = np.union1d(self.earlier, self.later)
        transition = self.model.transition
        sizes = self.sizes[lanes]
        n_states = len(transition)
        product = np.tile(np.eye(n_states), (len(lanes), 1, 1))
        for step, n in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            weighted = product[:n] * self.emitted[self.steps[step] + lanes[:n], None, :]
            product[:n] = (weighted.reshape(-1, n_states) @ transition).reshape(
                weighted.shape
            )
            if step % 8 == 0:
                product /= product.sum(axis=(1, 2), keepdims=True)
        return dict(zip(lanes, product))

    def _forward(self) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.tile(self.model.start, (len(self.sizes), 1))
        for prev_lane, next_lane in zip(self.earlier, self.later):
            propagated = predicted[prev_lane] @ self.transfer[prev_lane]
            predicted[next_lane] = propagated / propagated.sum()

        alpha = np.empty_like(self.emitted)
        scale = np.empty(len(self.emitted))
        ones = np.ones(alpha.shape[1])
        for start, end in pairwise(self.steps.tolist()):
            joint = np.multiply(
                predicted[: end - start], self.emitted[start:end], out=alpha[start:end]
            )
            joint /= np.dot(joint, ones, out=scale[start:end])[:, None]
            predicted = joint @ self.model.transition
        return alpha, scale

    def backward(self) -> np.ndarray:
        """Compute the expected counts, overwriting the forward values to save memory."""
        transition = self.model.transition
        lanes = np.arange(len(self.sizes))
        suffix_probs = np.ones((len(lanes), len(transition)))
        for prev_lane, next_lane in zip(self.earlier[::-1], self.later[::-1]):
            propagated = self.transfer[next_lane] @ suffix_probs[next_lane]
            suffix_probs[prev_lane] = propagated / propagated.sum()
        last_alpha = self.alpha[self.steps[self.sizes - 1] + lanes]
        beta = suffix_probs @ transition.T
        beta /= (last_alpha * beta).sum(axis=1, keepdims=True)

        posterior = self.alpha
        evidence = self.emitted
        steps = self.steps.tolist()
        evidence /= self.scale[:, None]
        transition_weights = np.zeros_like(transition)
        for step in reversed(range(len(steps) - 1)):
            start = steps[step]
            n = steps[step + 1] - steps[step]
            posterior[start : start + n] *= beta[:n]
            weighted_beta = evidence[start : start + n] * beta[:n]
            beta[:n] = weighted_beta @ transition.T
            if step:
                transition_weights += (
                    self.alpha[steps[step - 1] : steps[step - 1] + n].T @ weighted_beta
                )
            else:
                transition_weights += (
                    last_alpha[self.earlier].T @ weighted_beta[self.later]
                )

        start_counts = posterior[np.delete(lanes, self.later)].sum(axis=0)
        symbols = self.symbols.astype(np.intp)
        n_symbols = len(self.model.emission)
        emission_counts = [
            np.bincount(symbols, weights, n_symbols) for weights in posterior.T
        ]
        return np.vstack(
            [
                start_counts,
                transition_weights * transition,
                np.transpose(emission_counts),
            ]
        )
