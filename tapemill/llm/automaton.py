"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

Each state is a history seen in training, and state 0 is the empty history. An arc consumes a token and is weighted
by its smoothed probability. If a state has no arc for a token, its failure arc drops the oldest token of the history
and applies the backoff weight. Each task holds only the part of the automaton reachable from its block of texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tapemill.llm.arrays import search_sorted_keys

BOUNDARY_TOKEN = 0
"""The end-of-text token, which also serves as the initial history of the next text."""

_TOKENS_PER_LANE = 128


class DirichletSmoothing(NamedTuple):
    """Hierarchical Dirichlet smoothing (MacKay and Peto 1995) over additively smoothed unigrams.

    ``P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a)`` with ``a = strength * c(h) ** growth``. The prior
    grows like the number of distinct successors under Heaps' law, so only raw counts are required.
    """

    strength: float = 10.0
    growth: float = 0.7
    added_count: float = 0.5

    def unigram(self, counts: np.ndarray, n_tokens: int, vocab_size: int) -> np.ndarray:
        """Return smoothed unigram probabilities. All unseen tokens share one out-of-vocabulary entry."""
        return (counts + self.added_count) / (
            n_tokens + self.added_count * (vocab_size + 1)
        )


class Ngrams(NamedTuple):
    """The distinct n-grams of one order, sorted by ``history`` and then ``token``.

    ``history`` and ``suffix`` index the (n-1)-grams obtained by dropping the last and first token, respectively.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """A backoff automaton built from n-grams of each order (unigrams first) and their full training corpus counts."""

    def __init__(
        self,
        orders: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: DirichletSmoothing,
    ) -> None:
        self._n_tokens = len(unigram_probs)
        self._memory = len(orders) - 1
        state_offsets = np.cumsum([0, 1, *(len(ngrams.token) for ngrams in orders)])
        arcs = []
        failure_arcs = [(np.zeros(1, np.int64), np.zeros(1))]
        probs = unigram_probs
        targets = np.zeros(1, np.int64)
        for depth, (ngrams, ngram_counts) in enumerate(zip(orders, counts)):
            if depth:
                history_counts = np.maximum(counts[depth - 1], 1).astype(float)
                prior = smoothing.strength * history_counts**smoothing.growth
                failure_arcs.append(
                    (
                        state_offsets[depth - 1] + orders[depth - 1].suffix,
                        np.log10(prior / (history_counts + prior)),
                    )
                )
                probs = (
                    ngram_counts + prior[ngrams.history] * probs[ngrams.suffix]
                ) / (history_counts + prior)[ngrams.history]
            is_state = (
                (ngram_counts > 0)
                & (depth < self._memory)
                & ((ngrams.token != BOUNDARY_TOKEN) | (depth == 0))
            )
            targets = np.where(
                is_state,
                state_offsets[depth + 1] + np.arange(len(ngram_counts)),
                targets[ngrams.suffix],
            )
            has_arc = (ngram_counts > 0) | (depth == 0)
            keys = (
                state_offsets[depth] + ngrams.history[has_arc]
            ) * self._n_tokens + ngrams.token[has_arc]
            arcs.append((keys, targets[has_arc], np.log10(probs[has_arc])))
        self._arc_keys, self._arc_targets, self._arc_weights = map(
            np.concatenate, zip(*arcs)
        )
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, returning the next states and the summed log10 weights of the arcs taken."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current_states = states[pending]
            arc_indices, found = search_sorted_keys(
                self._arc_keys, current_states * self._n_tokens + tokens[pending]
            )
            weights[pending] += np.where(
                found,
                self._arc_weights[arc_indices],
                self._failure_weights[current_states],
            )
            states[pending] = np.where(
                found,
                self._arc_targets[arc_indices],
                self._failure_targets[current_states],
            )
            pending = pending[~found]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token in concatenated texts, each ending in ``BOUNDARY_TOKEN``.

        The stream is split into lanes that are scanned left to right in parallel. A state depends only on the last
        few tokens, so warming up each lane on the tokens before its start gives the same state as a sequential scan.
        """
        n_lanes = -(-len(tokens) // _TOKENS_PER_LANE)
        stream = np.pad(
            tokens,
            (self._memory, n_lanes * _TOKENS_PER_LANE - len(tokens)),
            constant_values=BOUNDARY_TOKEN,
        )
        states = np.zeros(n_lanes, np.int64)
        weights = np.empty((self._memory + _TOKENS_PER_LANE, n_lanes))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, stream[position::_TOKENS_PER_LANE][:n_lanes]
            )
        return weights[self._memory :].T.ravel()[: len(tokens)]
