"""Text tokenization using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from importlib import metadata
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim

from wardcast.llm.batches import to_binary_array, lengths_to_offsets, from_binary_array

TOKEN_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

_SLOTS, _SLOT_BYTES, _SLOT_IDS = 1 << 20, 22, 10
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 200, 16
_SEPARATOR = "\x01"
_BLANKS = " \t\n\v\f\r"
_PROBE_WORDS = ("word", "It's", "42", "...", "Ünïcode")


@dataclass(frozen=True)
class Tokenizer:
    """A wrapper for a ``tokenizers`` or SentencePiece vocabulary, with no special tokens, truncation or padding.

    Set ``word_by_word`` if whitespace only separates words and is not itself encoded. Token ids are
    then cached per word, which produces the same output several times faster.
    """

    library: str
    content: bytes = field(repr=False)
    word_by_word: bool = False

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, word_by_word: bool = False
    ) -> Tokenizer:
        """Load a ``.json`` or ``.model`` file. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        if path.suffix not in LIBRARY_BY_SUFFIX:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        tokenizer = cls(LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes(), word_by_word)
        if word_by_word and not tokenizer._ignores_white_space():
            raise ValueError(
                f"{name} encodes white space, so it cannot work word by word"
            )
        return tokenizer

    @property
    def version(self) -> str:
        """A digest of the library version, settings and vocabulary that determine a text's token ids."""
        settings = (
            f"{self.library} {metadata.version(self.library)} {self.word_by_word} "
        )
        return hashlib.sha256(settings.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace in ``word_by_word`` mode, where doing so cannot change the token ids."""
        if not self.word_by_word:
            return text
        return trim(regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets of each text within it."""
        if not self.word_by_word:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids, word_offsets = from_binary_array(
            self._encode_words(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def __reduce__(self):
        return type(self), (self.library, self.content, self.word_by_word)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as a binary value, reading and updating the word cache."""
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        keys = word_bytes.astype(f"S{_SLOT_BYTES}")
        sizes = pc.binary_length(words).to_numpy()
        slot_indices = (
            np.fromiter(map(hash, word_bytes), np.int64, len(word_bytes)) % _SLOTS
        )
        slots = self._slots.take(slot_indices)
        is_hit = (slots["size"] == sizes) & (slots["word"] == keys)
        hit_indices = np.flatnonzero(is_hit)
        miss_indices = np.flatnonzero(~is_hit)
        cached_ids = slots["ids"][np.arange(_SLOT_IDS) < (slots["n"] * is_hit)[:, None]]
        ids, offsets = self._encode_together(
            [word.decode() for word in word_bytes[miss_indices]]
        )

        is_cacheable = (sizes[miss_indices] <= _SLOT_BYTES) & (
            np.diff(offsets) <= _SLOT_IDS
        )
        new_entries = slots.take(new_indices := miss_indices[is_cacheable])
        new_entries["word"], new_entries["size"], new_entries["n"] = (
            keys[new_indices],
            sizes[new_indices],
            np.diff(offsets)[is_cacheable],
        )
        new_entries["ids"] = np.pad(ids, (0, _SLOT_IDS))[
            offsets[:-1][is_cacheable, None] + np.arange(_SLOT_IDS)
        ]
        self._slots.put(slot_indices[new_indices], new_entries)

        encoded_words = pa.concat_arrays(
            [
                to_binary_array(
                    cached_ids, lengths_to_offsets(slots["n"][hit_indices])
                ),
                to_binary_array(ids, offsets),
            ]
        )
        return encoded_words.take(
            np.where(is_hit, np.cumsum(is_hit), len(hit_indices) + np.cumsum(~is_hit))
            - 1
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches to amortise the library's per-text overhead.

        Falls back to encoding each word separately if the word boundaries are ambiguous.
        """
        word_batches = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        ids, _ = self._encode_each(
            [f" {_SEPARATOR} ".join([*batch, ""]) for batch in word_batches]
        )
        [separator_ids] = self._encoder([_SEPARATOR])
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return np.delete(ids, word_ends), np.concatenate(
            [[0], word_ends - np.arange(len(word_ends))]
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            for token_ids in self._encoder(texts[start : start + _TEXTS_PER_CALL]):
                ids.fromlist(token_ids)
                counts.append(len(token_ids))
        return np.array(ids, TOKEN_DTYPE), lengths_to_offsets(counts)

    def _ignores_white_space(self) -> bool:
        ids_by_word = dict(zip(_PROBE_WORDS, self._encoder(list(_PROBE_WORDS))))
        probes = list(product(_PROBE_WORDS, _BLANKS, _PROBE_WORDS))
        encoded_pairs = self._encoder(
            [
                f"{space}{first}{space * 2}{second}{space}"
                for first, space, second in probes
            ]
        )
        return encoded_pairs == [
            ids_by_word[first] + ids_by_word[second] for first, _, second in probes
        ]

    @cached_property
    def _slots(self) -> np.ndarray:
        """A 64 MB direct-mapped word cache. Each word hashes to one slot and evicts any existing entry."""
        return np.zeros(
            _SLOTS,
            [
                ("word", f"S{_SLOT_BYTES}"),
                ("size", "u1"),
                ("n", "u1"),
                ("ids", TOKEN_DTYPE, _SLOT_IDS),
            ],
        )

    @cached_property
    def _encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """The batch encoding function, single-threaded because Spark already runs one task per core."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
