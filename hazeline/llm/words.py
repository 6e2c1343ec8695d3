"""Split batches of texts into a flat, dictionary-encoded array of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches a character from a script written without spaces, or a non-ASCII non-word character.
_UNSPACED_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\p{L}\p{M}\p{N}\x00-\x7f]"
)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets[token_lists.offsets.to_numpy()],
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, or characters for scripts without spaces."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_OR_SYMBOL, r" \1 "
    )
    validity, offsets, data = spaced.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_ASCII_SYMBOLS_TO_SPACES))
    return split_on_whitespace(
        pa.Array.from_buffers(spaced.type, len(spaced), [validity, offsets, cleaned])
    )


def normalized_word_spans(
    texts: pa.Array, words: Words, row: int
) -> list[tuple[int, int]]:
    """Return the code point spans of one text's words from :func:`split_normalized_words`."""
    # Unlike Python's str.lower(), Arrow's lowercasing preserves the number of code points.
    lowered = pc.utf8_lower(texts[row]).as_py()
    word_ids = words.ids[words.offsets[row] : words.offsets[row + 1]]
    spans, end = [], 0
    for word in words.vocabulary.take(word_ids).to_numpy(zero_copy_only=False):
        start = lowered.index(word, end)
        end = start + len(word)
        spans.append((start, end))
    return spans


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )
