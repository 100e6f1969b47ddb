"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last return the retained documents with their
input columns, regardless of column names. Every stage processes texts of any length without truncation,
treats null ids and duplicate rows like any others, and returns an empty result for empty input.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast import files
from wardcast.llm import (
    corpus,
    decontamination,
    line_dedup,
    packing,
    queries,
    simhash,
    toxicity,
)
from wardcast.runtime import run_resumable_step, materialise_step

INPUT_TABLES = ("documents", "labels", "benchmark")

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts score as non-toxic."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity(docs, corpus.read_table(spark, sf_dir, "labels"))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that become blank as a result.

    Each line is retained in the first document that contains it: lines shared by many near-duplicates
    also recur, and one copy must reach the next stage intact. Documents with no lines removed pass
    through unchanged, including those with null or empty text.
    """
    dropped_count_col = corpus.temp_column_name()
    cleaned_df = line_dedup.drop_recurring_lines(
        docs, keep_first=True, count_as=dropped_count_col
    )
    return cleaned_df.filter(
        (col(dropped_count_col) == 0) | col("text").rlike(r"\S")
    ).drop(dropped_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the token id pieces with their positions in the training sequences."""
    return packing.pack(queries.build_checksummed_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to shared storage as Parquet and deleting the previous one."""
    docs = corpus.read_documents(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        table = materialise_step(partial(stage, spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
        log.info("%s leaves %d rows", name, docs.count())
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` so that a later call can resume from it.

    All stages are rerun if any input file has changed. Code changes are not detected, so use a new directory.
    """
    docs = corpus.read_documents(spark, sf_dir)
    source = " ".join(
        files.version(spark, corpus.table_location(sf_dir, table))
        for table in INPUT_TABLES
    )
    for name, stage in STAGES:
        source = run_resumable_step(
            spark,
            partial(stage, spark, docs, sf_dir),
            files.join(work_dir, name),
            source,
        )
        docs = spark.read.parquet(source)
        log.info("%s leaves %d rows in %s", name, docs.count(), source)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the id that fills a sequence (default: %(default)s)",
    )
    parser.add_argument(
        "--work-dir",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("wardcast corpus pipeline").getOrCreate()
    # Fail fast: the write would also fail, but only after the whole pipeline has run.
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists; earlier results are never replaced")
    pieces_df = (
        resume(spark, args.data_dir, args.work_dir)
        if args.work_dir
        else run(spark, args.data_dir)
    )
    packing.sequences(pieces_df, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    logging.basicConfig()
    log.setLevel(logging.INFO)
    main()
