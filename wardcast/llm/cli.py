"""Command-line interface for the corpus operators. Commands read and write Parquet at any path Spark supports."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardcast.cli.common import OUTPUT_OPTION, build_parser, command, execute, option
from wardcast.llm import (
    decontamination,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from wardcast.llm.exact_dedup import DigestIndex
from wardcast.llm.token_counts import TokenCountCache
from wardcast.llm.tokenizing import Tokenizer
from wardcast.runtime import repartition_for_parsing

DOCUMENTS_OPTION = option(
    "--input", "the documents: doc_id, text and any other columns"
)
BUCKETS = option(
    "--buckets",
    "the buckets of a new table (default: the session's parallelism)",
    type=int,
    default=None,
)
TOKENIZER_OPTIONS = (
    option(
        "--tokenizer", "a .json or .model vocabulary file on this machine", type=Path
    ),
    option(
        "--word-by-word",
        "faster, for a vocabulary that ignores white space",
        action="store_true",
        default=False,
    ),
)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_for_parsing(spark.read.parquet(args.input))


def _load_tokenizer(args: Namespace) -> Tokenizer:
    return Tokenizer.load(
        args.tokenizer.name, str(args.tokenizer.parent), args.word_by_word
    )


def _write_output(df: DataFrame, args: Namespace) -> None:
    """Write Parquet in append mode: the output directory has been verified empty but may already exist."""
    df.write.mode("append").parquet(args.output)


@command(
    DOCUMENTS_OPTION,
    option("--index", "the folder of the index, which the first delivery creates"),
    option(
        "--delivery", "a name for these documents; give it again only to repeat a run"
    ),
    BUCKETS,
    OUTPUT_OPTION,
)
def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Drop exact duplicates within the input and against the index, and add new texts to the index."""
    _write_output(
        DigestIndex(spark, args.index, args.buckets).add_and_filter(
            _read_documents(spark, args), args.delivery
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--shingle-words",
        "the words in a shingle (default: %(default)s)",
        type=int,
        default=simhash.SHINGLE_WORDS,
    ),
    option(
        "--max-distance",
        "the bits that may differ (default: %(default)s)",
        type=int,
        default=simhash.MAX_DISTANCE,
    ),
    OUTPUT_OPTION,
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Drop near-duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    _write_output(
        simhash.drop_near_duplicates(
            _read_documents(spark, args), args.shingle_words, args.max_distance
        ),
        args,
    )


@command(DOCUMENTS_OPTION, OUTPUT_OPTION)
def cut_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove passages that occur earlier in the corpus and report the removed spans."""
    _write_output(
        substring_dedup.deduplicate_substrings(_read_documents(spark, args)), args
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--min-documents",
        "the different texts that must hold a line's template (default: %(default)s)",
        type=int,
        default=line_dedup.TemplateTree.min_documents,
    ),
    option(
        "--keep-first",
        "let the first document with a template keep it",
        action="store_true",
        default=False,
    ),
    OUTPUT_OPTION,
)
def cut_boilerplate(spark: SparkSession, args: Namespace) -> None:
    """Remove boilerplate lines whose template recurs across documents."""
    tree = line_dedup.TemplateTree(args.min_documents)
    _write_output(
        line_dedup.drop_recurring_lines(
            _read_documents(spark, args), tree, args.keep_first
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option("--benchmark", "the test items: item_id and text"),
    OUTPUT_OPTION,
)
def drop_contaminated(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a match for a benchmark item."""
    _write_output(
        decontamination.drop_contaminated(
            _read_documents(spark, args), spark.read.parquet(args.benchmark)
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option("--labels", "doc_id and toxic (0 or 1), for some of the documents"),
    OUTPUT_OPTION,
)
def train_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity model and save it."""
    toxicity.ToxicityModel.train(
        _read_documents(spark, args), spark.read.parquet(args.labels)
    ).save(spark, args.output)


@command(
    DOCUMENTS_OPTION,
    option("--model", "the output of train-toxicity"),
    option(
        "--threshold",
        "the lowest toxic score (default: %(default)s)",
        type=float,
        default=toxicity.TOXICITY_THRESHOLD,
    ),
    OUTPUT_OPTION,
)
def drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that a saved model classifies as toxic."""
    model = toxicity.ToxicityModel.load(spark, args.model)
    _write_output(
        toxicity.drop_toxic(_read_documents(spark, args), model, args.threshold), args
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--samples",
        "token and is_secret, to learn from (default: derived from the documents)",
        default=None,
    ),
    option(
        "--mask",
        "what stands in for a secret (default: %(default)s)",
        default=secret_scan.MASK,
    ),
    OUTPUT_OPTION,
)
def redact_secrets(spark: SparkSession, args: Namespace) -> None:
    """Mask passwords, keys and other random-looking tokens."""
    docs = _read_documents(spark, args)
    samples = (
        spark.read.parquet(args.samples)
        if args.samples
        else secret_scan.generate_labelled_samples(docs)
    )
    _write_output(
        secret_scan.redact(docs, secret_scan.RandomnessModel.train(samples), args.mask),
        args,
    )


@command(
    option("--input", "the pages: page_id and url"),
    option("--outcomes", "url and bad, for pages that have been labelled"),
    option("--rules", "verdict (allow or block), host and path", default=None),
    OUTPUT_OPTION,
)
def judge_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each page using the longest matching rule, falling back to host reputation."""
    pages = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.outcomes)
    _write_output(
        url_filter.classify_urls(
            pages,
            labels,
            rule_list=spark.read.parquet(args.rules) if args.rules else None,
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option("--cache", "the folder of the stored counts"),
    BUCKETS,
    *TOKENIZER_OPTIONS,
    OUTPUT_OPTION,
)
def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Count tokens per document, encoding only texts that are not already cached."""
    _write_output(
        TokenCountCache(spark, args.cache, args.buckets).count(
            _read_documents(spark, args), _load_tokenizer(args)
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    *TOKENIZER_OPTIONS,
    option("--end-id", "the id that ends each document", type=int),
    option(
        "--pad-id",
        "the id that fills a sequence (default: %(default)s)",
        type=int,
        default=0,
    ),
    option(
        "--capacity",
        "the ids in a sequence (default: %(default)s)",
        type=int,
        default=packing.SEQUENCE_CAPACITY,
    ),
    OUTPUT_OPTION,
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Encode the documents and pack them into training sequences."""
    chunks = packing.cut(
        _read_documents(spark, args), _load_tokenizer(args), args.end_id, args.capacity
    )
    _write_output(
        packing.sequences(
            packing.pack(chunks, args.capacity), args.pad_id, args.capacity
        ),
        args,
    )


COMMANDS = (
    drop_copies,
    drop_near_copies,
    cut_passages,
    cut_boilerplate,
    drop_contaminated,
    train_toxicity,
    drop_toxic,
    redact_secrets,
    judge_urls,
    count_tokens,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    execute(build_parser("wardcast.llm", __doc__, COMMANDS), argv)
