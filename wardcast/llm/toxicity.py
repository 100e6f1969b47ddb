"""Toxicity scoring for deobfuscated text.

Each word is assigned a posterior probability of being a cue: a word that rarely occurs outside toxic texts.
Its prior is estimated from other words with the same stem, so rare variants of a known insult are recognised.
A logistic regression then scores each text from its cue count and length. Benign words are not counted as
cues, so they cannot dilute a few insults as they would in a model that averages over all words.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
)

from wardcast import files
from wardcast.llm import corpus, skew
from wardcast.llm.batches import (
    Columns,
    map_slices,
    offsets_to_segment_ids,
    slice_by_size,
)
from wardcast.llm.characters import END_OF_TEXT, Words, mix64
from wardcast.llm.deobfuscation import Deobfuscator
from wardcast.runtime import materialise, distribute_library

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
MAX_CUES = 50_000
STEM_LENGTH = 4

# The fraction of texts containing a cue that are toxic, and the fraction of all words that are cues.
_CUE_PRECISION, _CUE_PRIOR = 0.95, 1e-4
# The smoothing pseudo-count (in words) for the per-stem prior, and the number of refinement passes.
_STEM_SMOOTHING, _STEM_PASSES = 4, 3
_MIN_LOG_ODDS = -4.0
# Gaussian prior means and precisions for the intercept, cue and length weights.
_PRIOR_WEIGHTS = (-1.0, 2.0, 0.0)
_PRIOR_PRECISIONS = (0.1, 0.3, 0.3)
# Words are hashed to 40 bits, leaving the high bits for the text's index within a slice.
_WORD_BITS = 40
_WORD_MASK = (1 << _WORD_BITS) - 1
_PREFILTER_MASK = (1 << 20) - 1
_MODEL_FILE = "toxicity.npz"


@dataclass(frozen=True)
class Cues:
    """Sorted word hashes, their log-odds of being a cue, and the log-odds update per clean or toxic text."""

    words: np.ndarray
    log_odds: np.ndarray
    steps: tuple[float, float]

    def features(
        self, words: Words, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return features for each text: a constant 1, log expected distinct cue count and log vocabulary size.

        Pass ``training_labels`` to subtract each training text's own contribution to the log-odds (leave-one-out).
        """
        n_texts = len(words.bounds) - 1
        pairs = np.sort(_pack_text_word_pairs(words))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        vocab_sizes = np.bincount(pairs >> _WORD_BITS, minlength=n_texts)

        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.words & _PREFILTER_MASK] = True
        pairs = pairs[prefilter.take(pairs & _PREFILTER_MASK)]
        cue_idx = np.searchsorted(self.words, pairs & _WORD_MASK, "right") - 1
        is_match = self.words[cue_idx] == pairs & _WORD_MASK
        text_idx = pairs[is_match] >> _WORD_BITS
        log_odds = self.log_odds[cue_idx[is_match]]
        if training_labels is not None:
            log_odds = log_odds - np.take(
                self.steps, training_labels[text_idx].astype(int)
            )
        expected_cues = np.bincount(
            text_idx, _sigmoid(log_odds) * (log_odds > _MIN_LOG_ODDS), n_texts
        )
        return np.stack(
            [
                np.ones(n_texts),
                np.log(expected_cues + 0.1),
                np.log((vocab_sizes + 50) / 200),
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    cues: Cues
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_cues: int = MAX_CUES,
    ) -> ToxicityModel:
        """Train the language model on all texts and the classifier on labelled ones (``doc_id``, ``toxic``).

        At most ``max_training_rows`` labelled documents are used, sampled by id hash. Label rows containing
        a null are ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic.
        Without labels, no cues are learned and no text is classified as toxic. Only the top ``max_cues`` words
        by log-odds are kept, which bounds the size of the broadcast model.
        """
        deobfuscator = Deobfuscator.train(docs)
        deobfuscator_bc = docs.sparkSession.sparkContext.broadcast(deobfuscator)
        examples = _select_training_examples(docs, labels, max_training_rows)
        cues = _learn_cues(_count_words_by_label(examples, deobfuscator_bc), max_cues)
        return cls(deobfuscator, cues, _fit_weights(examples, deobfuscator_bc, cues))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a directory as plain NumPy arrays. Never overwrites an existing model."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            counts=self.deobfuscator.counts,
            weights=self.weights,
            **vars(self.cues),
        )
        files.write_bytes(spark, files.join(model_dir, _MODEL_FILE), buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToxicityModel:
        """Load a model written by :meth:`save`, so later batches are scored consistently."""
        content = (
            spark.read.format("binaryFile")
            .load(files.join(model_dir, _MODEL_FILE))
            .first()["content"]
        )
        with np.load(io.BytesIO(content)) as arrays:
            cues = Cues(
                arrays["words"], arrays["log_odds"], tuple(arrays["steps"].tolist())
            )
            return cls(Deobfuscator(arrays["counts"]), cues, arrays["weights"])

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return scores capped near the expected cue count, so a text is never flagged just for being short."""
        features = self.cues.features(_deobfuscate_words(texts, self.deobfuscator))
        return np.minimum(_sigmoid(features @ self.weights), np.exp(features[:, 1]))

    def score_column(self, spark: SparkSession) -> Column:
        """Return an expression that scores the ``text`` column."""
        distribute_library(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            model_bc.value.score_texts(texts[chunk])
                            for chunk in slice_by_size(texts)
                        ),
                    ]
                )
            )

        return toxicity(corpus.text())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text as a whole is toxic.

    The score depends only on the text. Null and empty texts are scored as texts without cues. Every row is
    scored regardless of its id. Empty input gives empty output, and other columns are ignored.
    """
    return docs.select(
        corpus.doc_id(), model.score_column(docs.sparkSession).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold. Preserves all columns and does not shuffle."""
    return docs.filter(model.score_column(docs.sparkSession) < threshold)


def _deobfuscate_words(texts: pa.Array, deobfuscator: Deobfuscator) -> Words:
    """Deobfuscate and tokenise texts, collapsing repeated letters since elongation hides which were doubled."""
    codes = deobfuscator.restore(texts)
    return Words(codes[(codes != np.roll(codes, 1)) | (codes == END_OF_TEXT)])


def _pack_text_word_pairs(words: Words) -> np.ndarray:
    return (
        offsets_to_segment_ids(words.bounds) << _WORD_BITS
        | words.hashes().view(np.int64) & _WORD_MASK
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return at most ``limit`` distinct texts with their ``toxic`` labels."""
    labels = labels.select(
        corpus.doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialise(
        labels.join(docs.select(corpus.doc_id()).distinct().hint("merge"), "doc_id")
    )
    sampled_labels = labels.join(corpus.sample_ids(labels, limit), "doc_id")
    texts = docs.select(corpus.doc_id(), corpus.text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = corpus.materialize_with_row_id(
        texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    # Reapply the limit, since one doc_id can map to any number of texts.
    sampled_ids = (
        examples.select("row_id", corpus.text_key()).orderBy("text_key").limit(limit)
    )
    return (
        examples
        if examples.count() <= limit
        else examples.join(broadcast(sampled_ids), "row_id", "left_semi")
    )


def _count_words_by_label(
    examples: DataFrame, deobfuscator_bc: Broadcast[Deobfuscator]
) -> DataFrame:
    """Return each ``word`` with its ``stem`` and its document frequencies, ``n_clean`` and ``n_toxic``.

    Toxic occurrences are deduplicated by context (the previous and next word). Otherwise a few
    near-duplicates of a toxic text would turn all of its rare words into cues.
    """

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = _deobfuscate_words(batch["text"], deobfuscator_bc.value)
        pairs, first_idx = np.unique(_pack_text_word_pairs(words), return_index=True)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> _WORD_BITS]
        _, clean_idx, n_clean = np.unique(
            pairs[~is_toxic] & _WORD_MASK, return_index=True, return_counts=True
        )
        word_idx = np.concatenate(
            [first_idx[~is_toxic][clean_idx], first_idx[is_toxic]]
        )
        n_clean = np.pad(n_clean, (0, is_toxic.sum()))
        hashes = words.hashes()
        padded = np.insert(hashes, words.bounds, 0)
        padded_idx = word_idx + offsets_to_segment_ids(words.bounds)[word_idx] + 1
        contexts = mix64(padded[padded_idx - 1]) + padded[padded_idx + 1]
        return {
            "word": hashes.view(np.int64)[word_idx] & _WORD_MASK,
            "stem": words.hashes(STEM_LENGTH).view(np.int64)[word_idx],
            "context": pa.array(contexts.view(np.int64), mask=n_clean > 0),
            "n_clean": n_clean,
        }

    grouped = map_slices(
        examples, count_words, "word long, stem long, context long, n_clean long"
    ).groupBy("word", "stem")
    return materialise(
        grouped.agg(
            F.sum("n_clean").alias("n_clean"),
            count_distinct("context").alias("n_toxic"),
        )
    )


def _learn_cues(word_stats: DataFrame, max_cues: int) -> Cues:
    n_clean, n_toxic = (
        total or 0
        for total in word_stats.agg(F.sum("n_clean"), F.sum("n_toxic")).first()
    )
    toxic_rate = min((n_toxic + 1) / (n_toxic + n_clean + 2), _CUE_PRECISION)
    clean_step = math.log((1 - _CUE_PRECISION) / (1 - toxic_rate))
    toxic_step = math.log(_CUE_PRECISION / toxic_rate)

    def with_log_odds(df: DataFrame, prior: Column) -> DataFrame:
        log_odds = (
            log(prior / (1 - prior))
            + col("n_clean") * clean_step
            + col("n_toxic") * toxic_step
        )
        return df.select(
            "word", "stem", "n_clean", "n_toxic", log_odds.alias("log_odds")
        )

    cue_prob = 1 / (1 + exp(-col("log_odds")))
    stem_aggs = (F.sum(cue_prob).alias("n_cues"), count("*").alias("n_words"))
    other_cues = greatest(col("n_cues") - cue_prob, lit(0))
    stem_prior = (other_cues + _STEM_SMOOTHING * _CUE_PRIOR) / (
        col("n_words") - 1 + _STEM_SMOOTHING
    )
    word_stats = with_log_odds(word_stats, lit(_CUE_PRIOR))
    for _ in range(_STEM_PASSES):
        word_stats = materialise(
            with_log_odds(
                skew.with_group_aggregates(word_stats, ["stem"], ["word"], *stem_aggs),
                stem_prior,
            )
        )

    # Also keep words pushed below the cutoff by a single clean text; leave-one-out scoring of that text needs them.
    candidates = word_stats.filter(
        col("log_odds") - least(col("n_clean"), lit(1)) * clean_step > _MIN_LOG_ODDS
    )
    top_cues = (
        candidates.orderBy(desc("log_odds"), "word")
        .limit(max_cues)
        .toArrow()
        .sort_by("word")
    )
    return Cues(
        top_cues["word"].to_numpy(),
        top_cues["log_odds"].to_numpy(),
        (clean_step, toxic_step),
    )


def _fit_weights(
    examples: DataFrame, deobfuscator_bc: Broadcast[Deobfuscator], cues: Cues
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with step halving."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        words = _deobfuscate_words(batch["text"], deobfuscator_bc.value)
        return {
            "features": list(
                cues.features(words, batch["toxic"].to_numpy(zero_copy_only=False))
            )
        }

    feature_table = map_slices(
        examples, extract_features, "features array<double>, toxic boolean"
    ).toArrow()
    prior = np.array(_PRIOR_WEIGHTS)
    precision = np.diag(_PRIOR_PRECISIONS)
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior))
    )
    labels = feature_table["toxic"].to_numpy()

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - prior
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + delta @ precision @ delta / 2

    weights = prior
    while True:
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + precision
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - precision @ (weights - prior)
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
