"""Secret detection using known regex patterns and a randomness model.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is reported if it is much more likely under the first model than the second.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    base64,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    reverse,
    right,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from wardcast.llm import corpus
from wardcast.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    slice_by_size,
)
from wardcast.runtime import distribute_library

MIN_TOKEN_LENGTH = 16
MIN_LOG_RATIO = 10.0
SAMPLE_DOCUMENTS = 2_000
MASK = "<secret>"


class Span(NamedTuple):
    """The location of a detected secret, from ``start`` to ``end`` (exclusive) in code points.

    ``match_start`` precedes ``start`` when the match includes a prefix such as ``password =``.
    """

    kind: str
    start: int
    end: int
    match_start: int
    log_ratio: float


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. Its last group is the secret, which needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, str]]:
        """Yield ``(text_idx, start, end, match_start, secret)`` for each leftmost non-overlapping match."""
        pattern = re.compile(self.pattern, re.ASCII)
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than Python can locate matches.
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).tolist():
            for match in pattern.finditer(texts[text_idx].as_py()):
                if len(secret := match[pattern.groups]) >= self.min_length:
                    yield text_idx, *match.span(pattern.groups), match.start(), secret


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(pattern.kind for pattern in KNOWN_PATTERNS), RANDOM_KIND)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_START_SYMBOL = len(_ALPHABET)
_NUM_SYMBOLS = _START_SYMBOL + 1
_BYTE_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(code)) % _NUM_SYMBOLS for code in range(256)]
)
_SYMBOL_TO_CLASS = np.append(
    offsets_to_segment_ids(lengths_to_offsets([len(chars) for chars in _CHAR_CLASSES])),
    len(_CHAR_CLASSES),
)
# Interpolation weights for the trigram, bigram and character-class bigram estimates.
_MIXTURE_WEIGHTS = (0.5, 0.25, 0.25)


@dataclass(frozen=True)
class RandomnessModel:
    """A character trigram model storing ln P(char | context, random) - ln P(char | context, ordinary)."""

    log_ratios: np.ndarray = field(repr=False)

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit both Markov models on all (``token``, ``is_secret``) samples, ignoring rows with nulls."""

        def count_trigrams(batch: pa.RecordBatch) -> Columns:
            trigram_ids, token_indices = _encode_trigrams(batch["token"].to_pylist())
            is_secret = batch["is_secret"].to_numpy(zero_copy_only=False)[token_indices]
            cells, counts = np.unique(
                is_secret * _NUM_SYMBOLS**3 + trigram_ids, return_counts=True
            )
            return {"cell": cells, "n": counts}

        samples = samples.select("token", col("is_secret").cast("boolean")).dropna()
        partial_counts_df = map_slices(
            samples, count_trigrams, "cell long, n long", sized_by="token"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(2 * _NUM_SYMBOLS**3)
        counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        ordinary_probs, random_probs = map(
            _estimate_transition_probabilities,
            counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
        )
        return cls(np.log(random_probs / ordinary_probs).ravel())

    def log_ratio(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio. Positive values favour the random-string model."""
        trigram_ids, token_indices = _encode_trigrams(tokens)
        return np.bincount(token_indices, self.log_ratios[trigram_ids], len(tokens))


def generate_labelled_samples(
    docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate training samples for an unlabelled corpus from ``sample_size`` hash-sampled document ids.

    Negatives: words from the documents, plus synthetic identifiers and file paths built from them.
    Positives: known-pattern matches, plus digests of the words in common key encodings.
    """
    sampled_ids_df = corpus.sample_ids(docs, sample_size).toDF("sampled_id")
    texts_df = docs.select(corpus.doc_id(), corpus.text()).join(
        sampled_ids_df, expr("doc_id <=> sampled_id"), "left_semi"
    )

    def extract_tokens(batch: pa.RecordBatch) -> Columns:
        secrets = [
            match[-1]
            for pattern in KNOWN_PATTERNS
            for match in pattern.find(batch["text"])
        ]
        words = pc.ascii_trim(
            pc.ascii_split_whitespace(batch["text"]).flatten(), string.punctuation
        ).unique()
        words = words.filter(pc.ascii_is_alpha(words)).to_pylist()
        return {
            "token": secrets + words,
            "is_secret": [True] * len(secrets) + [False] * len(words),
        }

    tokens_df = map_slices(texts_df, extract_tokens, "token string, is_secret boolean")
    tokens_df = tokens_df.groupBy("token").agg(F.max("is_secret").alias("is_secret"))
    word = col("token")
    digest = sha2("token", 256)
    number = pmod(xxhash64(word), lit(2100)).cast("string")
    base64_digest = base64(unhex(left(digest, lit(48))))
    identifier_variants = (
        upper(word),
        concat(lower(word), initcap(word), initcap(word)),
        concat_ws("_", lower(word), lower(word), number),
        concat_ws("_", upper(word), upper(word)),
        concat_ws("-", number, reverse(number), number, lower(word)),
        concat(
            lower(word),
            right(number, lit(2)),
            initcap(word),
            left(number, lit(1)),
            initcap(word),
        ),
        concat_ws("/", lit(""), left(lower(word), lit(3)), concat(lower(word), number)),
    )
    secret_variants = (
        left(digest, lit(32)),
        base64_digest,
        translate(base64_digest, "+/", "-_"),
        upper(translate(base64_digest, "+/", "")),
        lower(translate(base64_digest, "+/", "")),
    )

    def make_sample(token: Column, is_secret: bool) -> Column:
        return struct(token.alias("token"), lit(is_secret).alias("is_secret"))

    def pick_by_hash(variants: Sequence[Column]) -> Column:
        return array(*variants)[pmod(F.hash(word), lit(len(variants)))]

    word_samples = array(
        make_sample(word, False),
        make_sample(pick_by_hash(identifier_variants), False),
        make_sample(pick_by_hash(secret_variants), True),
    )
    return tokens_df.select(
        inline(
            when(col("is_secret"), array(make_sample(word, True))).otherwise(
                word_samples
            )
        )
    )


def scan(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Scan the full text of each document for secrets and return ``doc_id`` and ``spans``.

    Spans have the fields of ``Span`` and are sorted by start, then in ``SECRET_KINDS`` order. Known-pattern
    matches are always reported. The model adds tokens of kind ``random``, excluding plain numbers and tokens
    fully covered by a known-pattern match.

    Null and empty texts have no spans. Every row is scanned regardless of its id, and other columns are
    ignored. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def find_spans(batch: pa.RecordBatch) -> Columns:
        return {
            "spans": _find_secret_spans(
                batch["text"], broadcast_model.value, min_log_ratio, min_token_length
            )
        }

    span_schema = "struct<kind: string, start: long, end: long, match_start: long, log_ratio: double>"
    return map_slices(
        docs.select(corpus.doc_id(), corpus.text()),
        find_spans,
        f"doc_id long, spans array<{span_schema}>",
    )


def redact(
    docs: DataFrame,
    model: RandomnessModel,
    mask: str = MASK,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Replace each secret that ``scan`` detects with ``mask``. Overlapping secrets share a single mask.

    Preserves all rows, regardless of id, and all columns without a shuffle. ``n_chars`` is updated if present.
    Texts without secrets, including null and empty ones, are unchanged. Empty input produces empty output.
    """
    distribute_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted_texts = []
        for batch_slice in slice_by_size(texts):
            spans_by_text = _find_secret_spans(
                texts[batch_slice],
                broadcast_model.value,
                min_log_ratio,
                min_token_length,
            )
            redacted_texts += [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in zip(texts[batch_slice], spans_by_text)
            ]
        return pa.array(redacted_texts, pa.string())

    return corpus.replace_text(docs, redact_texts(corpus.text()))


def _find_secret_spans(
    texts: pa.Array, model: RandomnessModel, min_log_ratio: float, min_token_length: int
) -> list[list[Span]]:
    patterns = (
        *KNOWN_PATTERNS,
        SecretPattern(RANDOM_KIND, f"{_TOKEN_CHARACTER}{{{min_token_length},}}"),
    )
    matches = [
        (*match, pattern.kind) for pattern in patterns for match in pattern.find(texts)
    ]
    matches.sort(key=lambda match: match[:2])
    log_ratios = model.log_ratio([token for *_, token, _ in matches]).tolist()
    spans_by_text = [[] for _ in range(len(texts))]
    covered_ends = [0] * len(texts)
    for (text_idx, start, end, match_start, token, kind), log_ratio in zip(
        matches, log_ratios
    ):
        if kind != RANDOM_KIND:
            covered_ends[text_idx] = max(covered_ends[text_idx], end)
        elif (
            log_ratio < min_log_ratio
            or end <= covered_ends[text_idx]
            or not any(map(str.isalpha, token))
        ):
            continue
        spans_by_text[text_idx].append(Span(kind, start, end, match_start, log_ratio))
    return spans_by_text


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, covered_end = [], 0
    for span in spans:
        if span.start >= covered_end:
            unmasked_parts.append(text[covered_end : span.start])
        covered_end = max(covered_end, span.end)
    return mask.join([*unmasked_parts, text[covered_end:]])


def _encode_trigrams(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer id for each character trigram and the index of the token it belongs to."""
    padded_tokens = [f"  {token}".encode("ascii", "replace") for token in tokens]
    symbols = _BYTE_TO_SYMBOL[np.frombuffer(b"".join(padded_tokens), np.uint8)]
    positions = np.flatnonzero(symbols != _START_SYMBOL)
    trigram_ids = (
        symbols[positions - 2] * _NUM_SYMBOLS + symbols[positions - 1]
    ) * _NUM_SYMBOLS + symbols[positions]
    return (
        trigram_ids,
        offsets_to_segment_ids(
            lengths_to_offsets([len(token) for token in padded_tokens])
        )[positions],
    )


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate trigram, bigram and character-class estimates, each smoothed towards the next coarser one.

    The character-class estimate keeps unseen words from being scored as random.
    """

    def smooth(observed: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (observed + observed.shape[-1] * prior) / (
            observed.sum(axis=-1, keepdims=True) + observed.shape[-1]
        )

    membership = np.eye(len(_CHAR_CLASSES) + 1)[_SYMBOL_TO_CLASS]
    bigram_counts = counts.sum(axis=0)
    class_sizes = membership.sum(axis=0)
    class_probs = (
        smooth(membership.T @ bigram_counts @ membership, class_sizes / _NUM_SYMBOLS)
        / class_sizes
    )[_SYMBOL_TO_CLASS][:, _SYMBOL_TO_CLASS]
    bigram_probs = smooth(bigram_counts, class_probs)
    return sum(
        weight * probs
        for weight, probs in zip(
            _MIXTURE_WEIGHTS, (smooth(counts, bigram_probs), bigram_probs, class_probs)
        )
    )
