"""Match lexicon terms in texts and weight each hit by its context."""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewise.functions import arrays
from axlewise.llm import blocks
from axlewise.llm.lexicon import Lexicon

# Cue words for reported speech or mentions of a word, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "called",
        "calling",
        "quoted",
        "wrote",
        "word",
        "words",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "nannte", "wort", "disait", "traité", "mot", "dijo", "llamó", "palabra"),
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "bist",
    "dich",
    "dein",
    "toi",
    "vous",
    "eres",
    "usted",
)

# Double quotation marks in several languages, and any other non-ASCII character that is not a letter, mark or digit.
_QUOTATION_MARK = "[“”„«»]"
_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_IS_LETTER = blocks.byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
# These symbols are treated as an obfuscated letter when they appear between two letters.
_IS_OBFUSCATION_CHAR = blocks.byte_lookup_table(b"*@$!")


@dataclass(frozen=True)
class ContextWeights:
    """Context-dependent multipliers applied to a hit's base weight of 1.

    A hit is ``quoted`` if it is between two quotation marks at most ``quotation_words`` apart. It is ``reported`` or
    ``addressed`` if a corresponding cue word occurs within ``window_words``. ``addressed`` is ignored for quoted hits.
    """

    window_words: int = 5
    quotation_words: int = 20
    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 2.0
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = ADDRESSING_WORDS


class Hits(NamedTuple):
    """Lexicon hits in a block, as parallel arrays of text index, matched word, term index, edit distance and weight."""

    text: np.ndarray
    word: pa.Array
    term: np.ndarray
    edits: np.ndarray
    weight: np.ndarray


class Words:
    """A block of texts tokenized into lowercase words. Texts must be valid UTF-8."""

    def __init__(self, texts: pa.Array):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string())), _QUOTATION_MARK, '"'
        )
        self._data, self._offsets = blocks.flatten(
            pc.replace_substring_regex(normalised, _OTHER_SEPARATOR, " ")
        )
        in_word = _IS_LETTER[self._data]
        symbol_offsets = (
            np.flatnonzero(
                _IS_OBFUSCATION_CHAR[self._data[1:-1]] & in_word[:-2] & in_word[2:]
            )
            + 1
        )
        in_word[
            np.setdiff1d(symbol_offsets, np.append(self._offsets, self._offsets - 1))
        ] = True
        self._starts, stops = blocks.find_true_runs(in_word, self._offsets)
        encoded = blocks.to_binary_array(
            self._data[in_word], arrays.lengths_to_offsets(stops - self._starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary.cast(pa.string())
        self.numbers = encoded.indices.to_numpy()
        self.first_words = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.first_words)

    def distinct(self) -> pa.Array:
        """Return a list of distinct words for each text."""
        stride = len(self.vocabulary) + 1
        text_indices, word_ids = np.divmod(
            np.unique(arrays.parent_indices(self.counts) * stride + self.numbers),
            stride,
        )
        return self.per_text(self.vocabulary.take(word_ids), text_indices)

    def per_text(self, values: pa.Array, text_indices: np.ndarray) -> pa.Array:
        """Group ``values`` into one list per text. ``text_indices`` must be sorted in ascending order."""
        return blocks.to_list_array(
            values, np.searchsorted(text_indices, np.arange(len(self.first_words)))
        )

    def hits(self, lexicon: Lexicon, context: ContextWeights) -> Hits:
        """Return the exact and fuzzy lexicon matches in order of occurrence."""
        term_ids, edits = lexicon.match(self.vocabulary)
        positions = np.flatnonzero((term_ids >= 0)[self.numbers])
        text_indices = np.searchsorted(self.first_words, positions, "right") - 1
        word_ids = self.numbers[positions]
        window_starts = np.maximum(
            positions - context.window_words, self.first_words[text_indices]
        )
        window_ends = np.minimum(
            positions + context.window_words + 1, self.first_words[text_indices + 1]
        )

        def has_cue_in_window(cues: tuple[str, ...]) -> np.ndarray:
            is_cue = pc.is_in(self.vocabulary, pa.array(cues, pa.string())).to_numpy(
                zero_copy_only=False
            )
            cue_positions = np.flatnonzero(is_cue[self.numbers])
            return np.searchsorted(cue_positions, window_starts) < np.searchsorted(
                cue_positions, window_ends
            )

        weights = np.where(
            has_cue_in_window(context.addressing_words), context.addressed, 1.0
        )
        weights[self._are_quoted(context.quotation_words)[positions]] = context.quoted
        weights[has_cue_in_window(context.reporting_words)] *= context.reported
        return Hits(
            text_indices,
            self.vocabulary.take(word_ids),
            term_ids[word_ids],
            edits[word_ids],
            weights,
        )

    def _are_quoted(self, max_words: int) -> np.ndarray:
        """Return a mask of words in quotations of at most ``max_words``. Quotes are paired in order within a text."""
        quote_offsets = np.flatnonzero(self._data == ord('"'))
        quote_counts = np.diff(np.searchsorted(quote_offsets, self._offsets))
        ordinals = arrays.concat_ranges(0, quote_counts)
        opening = np.flatnonzero(
            (ordinals % 2 == 0) & (ordinals + 1 < np.repeat(quote_counts, quote_counts))
        )
        starts, ends = np.searchsorted(
            self._starts, (quote_offsets[opening], quote_offsets[opening + 1])
        )
        is_short = ends - starts <= max_words
        return blocks.coverage_mask(len(self._starts), starts[is_short], ends[is_short])
