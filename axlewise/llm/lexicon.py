"""Fuzzy word matching by intersecting Levenshtein automata with a trie of terms.

Each word's automaton is stored as one bitmask per edit distance: bit ``i`` is set if the characters consumed so far are
within that distance of the word's first ``i`` characters. The automata of all words traverse the trie together, and
each is pruned from a branch as soon as it has no active state.

A term ending in ``*`` is a stem and matches its inflections: the stem followed by 1 to `MAX_ENDING_LETTERS` characters.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewise.functions import arrays
from axlewise.llm import blocks

MAX_EDITS = 2
MAX_TERM_LETTERS = 31 - MAX_EDITS
MAX_ENDING_LETTERS = 4
STEM_MARK = "*"
_MASKS_PER_STEP = 1 << 22


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a match with ``term``. It is lower for short terms, which match too easily."""
    return 0 if term.endswith(STEM_MARK) else (len(term) >= 4) + (len(term) >= 8)


class _TrieNode:
    def __init__(self):
        self.children: dict[int, _TrieNode] = defaultdict(_TrieNode)
        self.term: int | None = None
        self.stem: int | None = None
        self.most_edits = 0


class Lexicon:
    """A fuzzy matching index over distinct terms of up to `MAX_TERM_LETTERS` characters."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"A term must have 1 to {MAX_TERM_LETTERS} characters.")
        self.terms = list(terms)
        self._alphabet = sorted({ord(char) for term in terms for char in term})
        self._root = _TrieNode()
        alphabet_index = {
            code_point: char_idx for char_idx, code_point in enumerate(self._alphabet)
        }
        for term_idx, term in enumerate(terms):
            node = self._root
            for char in term.removesuffix(STEM_MARK):
                node = node.children[alphabet_index[ord(char)]]
                node.most_edits = max(node.most_edits, allowed_edits(term))
            if term.endswith(STEM_MARK):
                node.stem = term_idx
            else:
                node.term = term_idx

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest matching term (-1 if none) and the edit distance for each word.

        Ties are broken by the lowest term index.
        """
        num_terms = max(len(self.terms), 1)
        ranks = np.full(len(words), (MAX_EDITS + 1) * num_terms)
        lengths = pc.utf8_length(words).to_numpy()
        eligible = np.flatnonzero(lengths <= MAX_TERM_LETTERS + MAX_EDITS)
        for batch in arrays.slices_by_size(
            np.full(len(eligible), len(self._alphabet) + 1), _MASKS_PER_STEP
        ):
            word_idx = eligible[batch]
            for term_idx, edits, matches in self._walk(
                words.take(word_idx), lengths[word_idx]
            ):
                ranks[word_idx[matches]] = np.minimum(
                    ranks[word_idx[matches]], edits * num_terms + term_idx
                )
        edits, term_indices = np.divmod(ranks, num_terms)
        return np.where(edits <= MAX_EDITS, term_indices, -1), edits

    def _walk(
        self, words: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Traverse the trie, yielding (term index, edit distance, indices of the words within that distance)."""
        letter_masks = self._letter_masks(words, lengths)
        accept_bits = (1 << lengths.astype(np.int64)).astype(np.uint32)
        initial_states = [
            np.full(len(words), 2 ** (edits + 1) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = [(self._root, np.arange(len(words)), accept_bits, initial_states)]
        while stack:
            node, word_idx, accept_bits, states = stack.pop()
            if node.term is not None:
                for edits in range(allowed_edits(self.terms[node.term]) + 1):
                    yield node.term, edits, word_idx[states[edits] & accept_bits > 0]
            if node.stem is not None:
                yield node.stem, 0, word_idx[
                    (states[0] < accept_bits)
                    & (states[0] >= accept_bits / 2**MAX_ENDING_LETTERS)
                ]
            for char_idx, child in node.children.items():
                masks = (
                    letter_masks[char_idx]
                    if len(word_idx) == len(words)
                    else letter_masks[char_idx][word_idx]
                )
                next_states = _advance_states(states[: child.most_edits + 1], masks)
                active = next_states[-1] & (2 * accept_bits - 1) > 0
                if active.all():
                    stack.append((child, word_idx, accept_bits, next_states))
                elif len(active := np.flatnonzero(active)):
                    stack.append(
                        (
                            child,
                            word_idx[active],
                            accept_bits[active],
                            [state[active] for state in next_states],
                        )
                    )

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask per alphabet character and word of the states that character can reach without an edit."""
        code_points = np.frombuffer(
            blocks.flatten(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_idx = (
            pc.index_in(code_points, pa.array(self._alphabet, pa.uint32()))
            .fill_null(len(self._alphabet))
            .to_numpy()
        )
        masks = np.zeros((len(self._alphabet) + 1) * len(words), np.uint32)
        bits = (2 << arrays.concat_ranges(0, lengths)).astype(np.uint32)
        np.add.at(masks, char_idx * len(words) + arrays.parent_indices(lengths), bits)
        return masks.reshape(-1, len(words))


def _advance_states(states: list[np.ndarray], masks: np.ndarray) -> list[np.ndarray]:
    next_states = [states[0] << 1 & masks]
    for state, lower_state in zip(states[1:], states):
        next_states.append(
            state << 1 & masks | lower_state | (lower_state | next_states[-1]) << 1
        )
    return next_states
