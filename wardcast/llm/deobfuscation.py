"""Text deobfuscation with a noisy channel model.

Words are obfuscated by substituting look-alike characters (``1d1öt``), inserting separators (``i d i o t``,
``i.d.i.o.t``, ``id iot``) or repeating letters (``iiidiooot``). Each such character has several weighted candidate
decodings, which together form a lattice. Viterbi decoding finds the path that minimises the channel cost plus
the cost under a character language model trained on the corpus. Costs are negative natural log probabilities.

All paths converge after ``ORDER - 1`` unambiguous characters, so only the windows around ambiguous characters
are decoded, and each distinct window is decoded once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm import characters, corpus
from wardcast.llm.batches import Columns, to_binary_array, from_binary_array, map_slices

ORDER = 4

# Leetspeak characters, mapped to the letters they can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
}
# Leetspeak characters that are far more often ordinary punctuation.
PUNCTUATION_LEET = {"!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "ι": "i",
    "ν": "v",
    "ο": "o",
    "ρ": "p",
    "υ": "u",
}

LIKELY, PLAUSIBLE, UNLIKELY = 0.3, 1.5, 4.0

# The model's alphabet is the word break, a to z, and one symbol for all other letters.
_BREAK, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_NUM_STATES = _SYMBOLS ** (ORDER - 1)
_LETTER_TO_SYMBOL = {
    letter: symbol for symbol, letter in enumerate(string.ascii_lowercase, 1)
}
_SUBSTITUTE_CODES = characters.encode("".join([*LEET, *PUNCTUATION_LEET]))
_LEET_CODES = characters.encode("".join(sorted(LEET)))
_LEET_LETTERS = characters.encode(
    "".join(LEET[substitute][0] for substitute in sorted(LEET))
)
_UNLIKELY_READING_COST = 6.0
_MAX_CACHED_WINDOWS = 200_000
_MAX_CACHED_WINDOW_BYTES = 128


@dataclass(frozen=True)
class Deobfuscator:
    """Viterbi decoder with a language model built from character n-gram counts."""

    counts: np.ndarray = field(repr=False)

    @classmethod
    def train(cls, docs: DataFrame) -> Deobfuscator:
        """Count the n-grams of unobfuscated words in all documents. Model size is bounded by the alphabet."""
        partial_counts = map_slices(
            docs.select(corpus.text()), _count_ngrams, "gram long, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(_SYMBOLS**ORDER, np.int64)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
        return cls(counts)

    def restore(self, texts: pa.Array) -> np.ndarray:
        """Normalise texts with ``characters.fold`` and replace each ambiguous window with its best decoding.

        Accents distinguish words, so an accent is ambiguous only where the language model finds it unlikely.
        The same applies to whitespace, except between isolated single characters.
        """
        codes = characters.fold(texts, keep_accents=True)
        is_letter, is_ambiguous, _ = _find_ambiguous_characters(codes)
        accent_indices = np.flatnonzero(codes > ord("z"))
        accent_indices = accent_indices[
            characters.strip_accents(codes[accent_indices]) != codes[accent_indices]
        ]
        accent_ngrams = _encode_ngrams(codes, is_letter).take(
            accent_indices + np.arange(ORDER)[:, None], mode="clip"
        )
        is_ambiguous[accent_indices] |= (
            np.take(self.costs, accent_ngrams) > _UNLIKELY_READING_COST
        ).any(axis=0)
        is_ambiguous |= self._unlikely_breaks(codes, is_letter, is_ambiguous)
        for _ in range(ORDER - 1):
            is_ambiguous = (
                is_ambiguous
                | (_shift_left(is_ambiguous) | _before(is_ambiguous)) & is_letter
            )
        boundaries = np.flatnonzero(np.diff(is_ambiguous, prepend=False, append=False))
        segments = to_binary_array(
            codes, np.concatenate([[0], boundaries, [len(codes)]])
        )
        indices = np.arange(len(segments))
        windows = segments.take(indices[1::2]).dictionary_encode()
        decoded_windows = [
            (
                self._remembered
                if len(window) <= _MAX_CACHED_WINDOW_BYTES
                else self._read_codes
            )(window)
            for window in windows.dictionary.to_pylist()
        ]
        indices[1::2] = len(segments) + windows.indices.to_numpy()
        restored = pa.concat_arrays(
            [segments, pa.array(decoded_windows, segments.type)]
        ).take(indices)
        return from_binary_array(restored, characters.CODE_POINT_DTYPE)[0]

    def read(self, window: str) -> str:
        """Decode a window by finding the lowest-cost path through its lattice."""
        costs = self.costs
        paths: dict[int, tuple[float, tuple]] = {_BREAK: (0.0, ())}
        for candidates in chain(build_lattice(window), [[(" ", 0.0)]]):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_cost in candidates:
                symbol = _LETTER_TO_SYMBOL.get(
                    candidate, _OTHER_LETTER if candidate.isalpha() else _BREAK
                )
                for state, (cost, path) in paths.items():
                    cost += channel_cost
                    if candidate:
                        ngram = state * _SYMBOLS + symbol
                        state = _BREAK if symbol == _BREAK else ngram % _NUM_STATES
                        cost = cost + costs[ngram]
                        path = (path, candidate)
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, path
            paths = next_paths
        path, backtrace = paths[_BREAK][1], []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(backtrace[:0:-1])

    @cached_property
    def costs(self) -> memoryview:
        """The cost of each n-gram's last symbol, with Witten-Bell smoothing. Consecutive word breaks cost zero."""
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, ORDER + 1):
            counts = self.counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            n_continuations = np.maximum(
                np.count_nonzero(counts, axis=-1, keepdims=True), 1
            )
            probs = (counts + n_continuations * probs) / (
                counts.sum(axis=-1, keepdims=True) + n_continuations
            )
        costs = -np.log(probs).ravel()
        costs[_BREAK] = 0.0
        return memoryview(costs)

    def __reduce__(self):
        return type(self), (self.counts,)

    def _unlikely_breaks(
        self, codes: np.ndarray, is_letter: np.ndarray, is_ambiguous: np.ndarray
    ) -> np.ndarray:
        """Flag gaps whose sides are far more likely one word than two. Leet characters use their first mapping."""
        leet_indices = np.flatnonzero(~is_letter & (codes > ord(" ")))
        leet_indices = leet_indices[np.isin(codes[leet_indices], _LEET_CODES)]
        mapped, in_word = codes.copy(), is_letter.copy()
        mapped[leet_indices], in_word[leet_indices] = (
            _LEET_LETTERS[np.searchsorted(_LEET_CODES, codes[leet_indices])],
            True,
        )
        # Drop already ambiguous gaps so the end of a spaced-out word is not mistaken for part of the adjacent word.
        keep_mask = in_word | ~is_ambiguous
        mapped, in_word, leet_indices = (
            mapped[keep_mask],
            in_word[keep_mask],
            np.flatnonzero((in_word & ~is_letter)[keep_mask]),
        )
        starts, ends = characters.find_runs(in_word)
        gap_starts, gap_ends = ends[:-1], starts[1:]

        costs = np.asarray(self.costs)
        ngrams = _encode_ngrams(mapped, in_word)
        merge_gain = costs.take(ngrams.take(gap_starts))
        merged_ngrams = ngrams.take(gap_starts - 1)
        word_continues = True
        for offset in range(ORDER - 1):
            split_ngrams = ngrams.take(gap_ends + offset, mode="clip")
            symbols = split_ngrams % _SYMBOLS
            merged_ngrams = merged_ngrams % _NUM_STATES * _SYMBOLS + symbols
            merge_gain += (
                costs.take(split_ngrams) - costs.take(merged_ngrams)
            ) * word_continues
            word_continues &= symbols != _BREAK

        # Never merge a number into an adjacent word.
        has_letter = (
            np.bincount(
                np.searchsorted(ends, leet_indices, "right"), minlength=len(ends)
            )
            < ends - starts
        )
        can_merge = (
            (merge_gain > _UNLIKELY_READING_COST)
            & has_letter[:-1]
            & has_letter[1:]
            & _next_word_in_same_text(mapped, starts)
        )
        is_unlikely = np.zeros_like(keep_mask)
        is_unlikely[keep_mask] = _spans_to_mask(
            gap_starts[can_merge], gap_ends[can_merge], len(mapped)
        )
        return is_unlikely

    def _read_codes(self, window: bytes) -> bytes:
        text = characters.decode(window)
        return (
            characters.encode(self.read(text)).tobytes()
            if any(map(str.isalpha, text))
            else window
        )

    @cached_property
    def _remembered(self) -> Callable[[bytes], bytes]:
        return lru_cache(_MAX_CACHED_WINDOWS)(self._read_codes)


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return ``doc_id`` and the lowercased, deobfuscated text as ``restored`` for each row."""
    broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(deobfuscator)

    def deobfuscate_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "restored": characters.decode(
                broadcast_deobfuscator.value.restore(batch["text"])
            ).split("\n")[:-1]
        }

    return map_slices(
        docs.select(corpus.doc_id(), corpus.text()),
        deobfuscate_batch,
        "doc_id long, restored string",
    )


def build_lattice(window: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate decodings (a letter, word break or deletion) with their channel costs.

    A run of separators is collapsed into one position, so its deletion cost is independent of its length.
    """
    padded = f"\n\n{window}\n"
    positions = (
        _get_candidate_decodings(*padded[i : i + 4]) for i in range(len(window))
    )
    for may_be_letter, run in groupby(
        positions, lambda candidates: any(text.isalpha() for text, _ in candidates)
    ):
        if may_be_letter:
            yield from run
        else:
            yield [("".join(candidates[0][0] for candidates in run), 0.0), ("", LIKELY)]


def _get_candidate_decodings(
    prev_prev_char: str, prev_char: str, char: str, next_char: str
) -> list[tuple[str, float]]:
    if char.isalpha():
        candidates = [
            (char, 0.0),
            *((letter, LIKELY) for letter in HOMOGLYPHS.get(char, "")),
        ]
        if (
            not char.isascii()
            and (unaccented := chr(characters.strip_accents(ord(char)))) != char
        ):
            candidates.append((unaccented, PLAUSIBLE))
    elif char in LEET:
        candidates = [(" " if char.isdigit() else char, UNLIKELY)]
        candidates += [(letter, LIKELY) for letter in LEET[char]]
    else:
        letters = (
            "" if char in (prev_char, next_char) else PUNCTUATION_LEET.get(char, "")
        )
        cost = PLAUSIBLE if next_char.isalnum() else UNLIKELY
        return [(char, 0.0), ("", LIKELY), *((letter, cost) for letter in letters)]
    if char == prev_char:
        candidates.append(
            ("", LIKELY if char in (prev_prev_char, next_char) else UNLIKELY)
        )
    return candidates


def _before(mask: np.ndarray) -> np.ndarray:
    """Shift the mask right by one, so each position holds the previous character's value."""
    return np.concatenate([[False], mask[:-1]])


def _shift_left(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([mask[1:], [False]])


def _find_ambiguous_characters(
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks for letters, ambiguous characters, and ambiguous characters other than plain double letters."""
    char_class = characters.classify_code_points(codes)
    is_letter = char_class == characters.LETTER
    is_space = char_class == characters.SPACE
    other_indices = np.flatnonzero(~is_letter & ~is_space)
    is_substitute = np.zeros_like(is_letter)
    is_substitute[other_indices] = np.isin(codes[other_indices], _SUBSTITUTE_CODES)

    is_repeat = is_letter & (codes == np.roll(codes, 1))
    is_suspect = (
        is_substitute
        | is_repeat & _before(is_repeat)
        | _find_intraword_gaps(codes, is_letter | is_substitute, is_space)
    )
    is_latin = is_letter & (codes <= ord("z"))
    non_ascii_indices = np.flatnonzero(
        is_letter & ~is_latin & (_before(is_latin) | _shift_left(is_latin))
    )
    is_suspect[non_ascii_indices] |= np.isin(
        codes[non_ascii_indices], characters.encode("".join(HOMOGLYPHS))
    )
    return is_letter, is_suspect | is_repeat, is_suspect


def _find_intraword_gaps(
    codes: np.ndarray, in_word: np.ndarray, is_space: np.ndarray
) -> np.ndarray:
    """Flag gaps that may be inside a word: non-whitespace separators and gaps between isolated characters."""
    starts, ends = characters.find_runs(in_word)
    lengths = ends - starts
    pair_lengths = lengths[:-1] + lengths[1:]
    gap_starts = ends[:-1]
    gap_ends = starts[1:]
    in_same_text = _next_word_in_same_text(codes, starts)
    is_single_char_pair = (pair_lengths == 2) & in_same_text
    is_spaced_out = is_single_char_pair.copy()
    is_spaced_out[1:] |= is_single_char_pair[:-1] & (pair_lengths[1:] == 3)
    is_spaced_out[:-1] |= is_single_char_pair[1:] & (pair_lengths[:-1] == 3)
    is_intraword = (
        is_spaced_out | ~is_space[gap_starts] & ~is_space[gap_ends - 1]
    ) & in_same_text
    return _spans_to_mask(gap_starts[is_intraword], gap_ends[is_intraword], len(codes))


def _next_word_in_same_text(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return, for each word except the last, whether the next word belongs to the same text."""
    first_word_indices = np.searchsorted(
        starts, np.flatnonzero(codes == characters.END_OF_TEXT)
    )
    return np.bincount(first_word_indices, minlength=len(starts) + 1)[1:-1] == 0


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, non-overlapping spans to a boolean mask."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _encode_ngrams(codes: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each character. The context resets at every word break."""
    symbols = (
        np.minimum(codes - np.uint32(ord("a") - 1), _OTHER_LETTER).astype(np.uint8)
        * is_letter
    )
    ngrams = symbols.astype(np.uint32)
    context = symbols
    in_word = np.ones_like(is_letter)
    for distance in range(1, ORDER):
        context = np.roll(context, 1)
        in_word &= context != _BREAK
        ngrams += context * in_word * np.uint32(_SYMBOLS**distance)
    return ngrams


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    """Count n-grams, excluding those with a suspect character so the model does not learn obfuscated spellings."""
    codes = characters.fold(batch["text"], keep_accents=True)
    is_letter, _, is_excluded = _find_ambiguous_characters(codes)
    for _ in range(ORDER - 1):
        is_excluded |= _before(is_excluded)
    counts = np.bincount(_encode_ngrams(codes, is_letter) * ~is_excluded)
    counts[_BREAK] = 0
    observed_ngrams = np.flatnonzero(counts)
    return {"gram": observed_ngrams, "n": counts[observed_ngrams]}
