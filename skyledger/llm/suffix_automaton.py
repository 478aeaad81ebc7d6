"""Suffix automaton (Blumer et al., 1985) for one shard of passages, pruned to the sequences that repeat."""

from itertools import chain
from typing import NamedTuple

import numpy as np

from skyledger.llm.words import TokenisedTexts, counts_to_offsets, ranges


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build the transitions, suffix link and maximum length of each state. State 0 is the initial state."""
    transitions, link, length = [{}], [-1], [0]
    last = 0
    for prefix_length, symbol in enumerate(symbols, 1):
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(prefix_length)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if length[next_state] == length[state] + 1:
            link[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        link.append(link[next_state])
        length.append(length[state] + 1)
        link[next_state] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == next_state:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, link, length


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


class RepeatAutomaton(NamedTuple):
    """Automaton that accepts the word sequences occurring at least twice in a shard.

    For ``n`` words it has under ``2n`` states and ``3n`` transitions, so these arrays take under ``60n`` bytes.
    Each edge packs its source state into the high 32 bits and a word's ``vocabulary`` index into the low 32 bits.
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray

    @classmethod
    def of(
        cls, passages: TokenisedTexts, occurrence_counts: np.ndarray
    ) -> "RepeatAutomaton":
        """Build the automaton from distinct passages and the number of times each occurs."""
        vocabulary, symbols = np.unique(passages.hashes, return_inverse=True)
        separators = len(vocabulary) + np.arange(len(occurrence_counts))
        transitions, link, length = _build_states(
            np.insert(symbols, passages.first[1:], separators).tolist()
        )
        link = np.array(link, np.int32)
        length = np.array(length, np.int32)

        # The target of a suffix link has multiple end positions. Any other state has just one, given by its length.
        is_repeated = np.repeat(occurrence_counts > 1, passages.counts + 1)[length - 1]
        is_repeated[link[1:]] = True
        states = np.flatnonzero(is_repeated)
        transitions = [transitions[state] for state in states.tolist()]
        edges = np.repeat(states << 32, list(map(len, transitions))) | np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        order = order[is_repeated[targets[order]]]
        return cls(vocabulary, edges[order], targets[order], link, length)

    def matching_statistics(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest accepted sequence ending at each word of the concatenated passages.

        Matching is vectorised across passages and advances one word per step, so it works best on many short passages.
        """
        symbols = find_sorted_indices(self.vocabulary, word_hashes)
        offsets = counts_to_offsets(word_counts)[:-1]
        states, match_lengths = np.zeros((2, len(word_counts)), np.int64)
        statistics = np.zeros(len(word_hashes), np.int64)
        for step in range(word_counts.max(initial=0)):
            pending = active = np.flatnonzero(word_counts > step)
            while len(pending):
                edge_indices = find_sorted_indices(
                    self.edges,
                    (states[pending] << 32) | symbols[offsets[pending] + step],
                )
                advancing = pending[edge_indices >= 0]
                pending = pending[(edge_indices < 0) & (states[pending] > 0)]
                states[advancing] = self.targets[edge_indices[edge_indices >= 0]]
                match_lengths[advancing] += 1
                states[pending] = self.link[states[pending]]
                match_lengths[pending] = self.length[states[pending]]
            statistics[offsets[active] + step] = match_lengths[active]
        return statistics

    def maximal_spans(
        self,
        words: TokenisedTexts,
        starts: np.ndarray,
        ends: np.ndarray,
        min_words: int,
    ) -> np.ndarray:
        """Return the passages' maximal matches of at least ``min_words`` words as a two-row array of starts and ends."""
        positions = ranges(starts, ends - starts)
        lengths = self.matching_statistics(words.hashes[positions], ends - starts)
        is_maximal = (lengths >= min_words) & (np.diff(lengths, append=0) != 1)
        return np.stack(
            [positions[is_maximal] + 1 - lengths[is_maximal], positions[is_maximal] + 1]
        )
