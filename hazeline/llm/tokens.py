"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazeline.llm.words import Words, lookup_word_indices, split_on_whitespace

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Word cache capacity: about 60 MB per worker at roughly 30 bytes per word.
REMEMBERED_WORDS = 2_000_000

_WORDS_PER_CALL = 500
_SPACING_PROBE = " One  two\tthree,\n\n4 'tis\r\nÉté \x0b(5.0)\x0c ΟΔΟΣ e ́ "
_SPELLING_PROBE = [
    f"{letter}{letter.lower()}ing{suffix}"
    for letter in string.ascii_uppercase
    for suffix in ("", *".,")
]
_SPELLING_PROBE += [
    "The",
    "It's.",
    "I",
    "I,",
    "A.B.",
    "Café,",
    "Aİ.",
    "A\u030a,",
    "Of...",
    "N1.",
    "No!,",
]


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encodes texts as token ids without special tokens, truncation or padding.

    The vocabulary file is read at construction, so executors don't need a copy. A tokenizer that
    discards whitespace encodes each word independently, so ids are cached per worker and only
    cache misses are tokenized, which is about ten times faster. Other tokenizers get full texts.
    """

    def __init__(self, vocabulary_path: str) -> None:
        self._definition = Path(vocabulary_path).read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(ids, offsets)``, where text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        if not self._drops_white_space:
            token_ids = pa.array(
                map(self._ids, texts.to_pylist()), pa.list_(pa.int32())
            )
            return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()
        words = split_on_whitespace(texts)
        parts = split_on_whitespace(
            _normalize_words(words.vocabulary) if self._is_lenient else words.vocabulary
        )
        token_ids = _concat_word_ids(
            _concat_word_ids(self._recall(parts.vocabulary), parts), words
        )
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        word_ids = self._learn(_SPACING_PROBE.split()).flatten().to_pylist()
        return self._tokenizer.pre_tokenizer is not None and word_ids == self._ids(
            _SPACING_PROBE
        )

    @cached_property
    def _is_lenient(self) -> bool:
        """Whether normalizing words preserves their token ids, allowing fewer cache entries."""
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [*_SPELLING_PROBE, *added, *map(str.capitalize, added)]
        return self._learn(probe) == self._learn(
            _normalize_words(pa.array(probe)).to_pylist()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for ``words``, which must be distinct, using the cache where possible."""
        # Hashing the small input and scanning the cache is cheaper than hashing the cache.
        words = words.cast(self._words.type)
        input_indices = lookup_word_indices(words, self._words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._learn(new_words.to_numpy(zero_copy_only=False).tolist())
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        # Frequent words tend to be cached early, so nothing is evicted once the cache is full.
        if (
            len(word_ids) <= REMEMBERED_WORDS
            and word_ids.nbytes <= 32 * REMEMBERED_WORDS
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _learn(self, words: list[str]) -> pa.Array:
        ids, counts = [], [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return pa.ListArray.from_arrays(
            list(itertools.accumulate(counts)), pa.array(ids, pa.int32())
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase words made of Latin letters and split off their trailing period or comma."""
    normalized = pc.replace_substring_regex(pc.ascii_lower(words), "[.,]$", r" \0")
    return pc.if_else(
        pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"), normalized, words
    )


def _concat_word_ids(ids_by_word: pa.Array, words: Words) -> pa.Array:
    """Concatenate the token ids of each text's words."""
    ordered = ids_by_word.take(words.ids)
    return pa.ListArray.from_arrays(
        ordered.offsets.take(words.offsets), ordered.flatten()
    )
