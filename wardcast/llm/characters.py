"""Vectorised text normalisation, word splitting and hashing on flat arrays of code points."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

CODE_POINT_DTYPE = np.dtype("<u4")
END_OF_TEXT = ord("\n")
SPACE, LETTER, DIGIT, SYMBOL = range(4)

# Code points beyond the first two Unicode planes are rare ideographs or private use; treat them as letters, unchanged.
_FOLDING_TABLE_SIZE = 0x20000
_COMBINING_ACCENTS = range(0x300, 0x370)
_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 3 << 19


def fold(texts: pa.Array, keep_accents: bool = False) -> np.ndarray:
    """Normalise the texts into one array of code points, terminating each text with ``END_OF_TEXT``.

    Lowercases letters, maps styled Latin letters to their plain forms and strips their accents unless
    ``keep_accents`` is set. Replaces each whitespace character with a space and removes invisible characters.
    """
    strings = texts.to_pylist()
    code_points = _build_folding_table(keep_accents).take(
        encode(" ".join([*strings, ""]))
    )
    code_points[
        np.cumsum([len(string) + 1 for string in strings], dtype=np.int64) - 1
    ] = END_OF_TEXT
    return code_points if code_points.all() else code_points[code_points != 0]


def encode(string: str) -> np.ndarray:
    return np.frombuffer(string.encode("utf-32-le"), CODE_POINT_DTYPE)


def decode(code_points: np.ndarray | bytes) -> str:
    return str(code_points, "utf-32-le")


def strip_accents(code_points: np.ndarray | int) -> np.ndarray:
    return _build_folding_table(False).take(code_points)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as ``SPACE``, ``LETTER``, ``DIGIT`` or ``SYMBOL``."""
    return _build_char_class_table().take(code_points)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(32))


class Words:
    """Word spans in normalised texts, where a word is a run of letters and digits."""

    def __init__(self, code_points: np.ndarray):
        char_classes = classify_code_points(code_points)
        self.starts, self.ends = find_runs(
            (char_classes == LETTER) | (char_classes == DIGIT)
        )
        self.bounds = np.searchsorted(
            self.starts,
            np.concatenate([[0], np.flatnonzero(code_points == END_OF_TEXT)]),
        )
        powers, inverse_powers = (
            _get_cached_powers()
            if len(code_points) <= _POWER_CACHE_SIZE
            else _compute_powers(len(code_points))
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[: len(code_points)], out=self._sums[1:])
        self._before, self._scale = self._sums[self.starts], inverse_powers[self.starts]

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word, or of its first ``max_length`` characters."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        return mix64((self._sums[ends] - self._before) * self._scale)


def _compute_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


@cache
def _get_cached_powers() -> list[np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


@cache
def _build_folding_table(keep_accents: bool) -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=CODE_POINT_DTYPE)
    table[:_FOLDING_TABLE_SIZE] = [
        _fold_character(chr(code_point), keep_accents)
        for code_point in range(_FOLDING_TABLE_SIZE)
    ]
    return table


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, LETTER, np.uint8)
    table[:_FOLDING_TABLE_SIZE] = [
        _classify_character(chr(code_point))
        for code_point in range(_FOLDING_TABLE_SIZE)
    ]
    return table


def _fold_character(character: str, keep_accents: bool) -> int:
    if character.isspace():
        return ord(" ")
    if ord(character) in _COMBINING_ACCENTS or unicodedata.category(character) == "Cf":
        return 0
    base, *marks = unicodedata.normalize("NFKD", character)
    is_latin = (
        base.isascii() and base.isalnum() and all(map(unicodedata.combining, marks))
    )
    return ord(
        (base if is_latin and not (marks and keep_accents) else character).lower()[0]
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )
