"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wardcast.llm import (
    corpus,
    decontamination,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from wardcast.llm.corpus import read_documents, read_table
from wardcast.llm.exact_dedup import DigestIndex
from wardcast.llm.token_counts import TokenCountCache
from wardcast.llm.tokenizing import Tokenizer
from wardcast.llm.url_filter import ALLOW, BLOCK, Rule
from wardcast.runtime import create_scratch_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 2048
HOLDOUT_MODULUS = 5

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def load_production_tokenizer() -> Tokenizer:
    return Tokenizer.load(VOCABULARY_FILE, word_by_word=True)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set used to evaluate the toxicity model."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.ToxicityModel.train(docs, labels.filter(~is_held_out()))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing, with a CRC-32 checksum so readers can verify the token ids."""
    pieces_df = packing.cut(docs, load_production_tokenizer(), END_OF_DOCUMENT_ID)
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each document with its removed spans."""
    return substring_dedup.deduplicate_substrings(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.pack(
        build_checksummed_pieces(read_documents(spark, data_dir)).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the closest match."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(
        read_documents(spark, data_dir), benchmark_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    scores_df = toxicity.score(
        docs, train_toxicity(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts by kind, a digest of its known-pattern spans, and all spans as text.

    Each serialized span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_documents(spark, data_dir)
    findings_df = secret_scan.scan(
        docs,
        secret_scan.RandomnessModel.train(secret_scan.generate_labelled_samples(docs)),
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.match_start, span.end).alias("text")
        return struct(
            span.match_start,
            array_position(lit(list(secret_scan.SECRET_KINDS)), span.kind),
            text,
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    known_pattern_spans = F.filter(
        "spans", lambda span: span.kind != secret_scan.RANDOM_KIND
    )
    return findings_df.select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in secret_scan.KNOWN_PATTERNS),
        sha2(serialize_spans(known_pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens using a cold cache, and flag documents over the token limit."""
    cache = TokenCountCache(spark, create_scratch_dir(spark, "token-counts"))
    counts_df = cache.count(
        read_documents(spark, data_dir), load_production_tokenizer()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across the corpus, and count the dropped lines per document."""
    docs = read_documents(spark, data_dir).select(corpus.doc_id(), "text")
    return line_dedup.drop_recurring_lines(docs, count_as="n_dropped_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using its matching URL rule, falling back to host reputation."""
    pages_df = read_table(spark, data_dir, "pages")
    outcomes_df = url_filter.label_pages(
        pages_df, read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return url_filter.classify_urls(pages_df, outcomes_df, url_filter.Policy(URL_RULES))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all documents into a new digest index and map each to the document retained for its text."""
    index = DigestIndex(spark, create_scratch_dir(spark, "digest-index"))
    decisions_df = index.add(read_documents(spark, data_dir), delivery="initial")
    return decisions_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
