"""Reassemble multiline CSV records from files that are read in blocks.

Whether a line starts inside quotes depends on all preceding lines. The quote state is computed within each block
for both initial states, then resolved across the file using one row per block, so no task reads or sorts a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from wardcast.functions.parsing import has_unclosed_quote
from wardcast.operators.joins import join_dimension
from wardcast.runtime import materialise

_FILE, _BLOCK = ["file"], ["file", "block"]


def read_records(
    spark: SparkSession, path: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read the given files under ``path`` into one row per record, with its ``file`` and its text as ``line``."""
    lines = materialise(
        _with_preceding_quote_state(_read_lines(spark, path, file_paths), _BLOCK)
    )
    blocks = lines.groupBy(*_BLOCK).agg(
        col("block").alias("order"),
        max_by(_ends_inside_quotes(lit(False)), "order").alias("opens"),
        max_by(_ends_inside_quotes(lit(True)), "order").alias("stays"),
    )
    initial_states = _with_preceding_quote_state(blocks, _FILE).select(
        *_BLOCK, _starts_inside_quotes(lit(False)).alias("start")
    )
    fragments = join_dimension(lines, initial_states, _BLOCK).withColumns(
        {
            "continues": _starts_inside_quotes(col("start")),
            "unfinished": _ends_inside_quotes(col("start")),
        }
    )

    is_partial = col("continues") | col("unfinished")
    merged_by_block = _merge_continuations(fragments.filter(is_partial), _BLOCK)
    boundary_fragments = merged_by_block.filter(is_partial).withColumn(
        "order", struct("block", "record")
    )
    record_dfs = (
        fragments.filter(~is_partial),
        merged_by_block.filter(~is_partial),
        _merge_continuations(boundary_fragments, _FILE),
    )
    line = rtrim("text", lit("\r\n")).alias("line")
    return reduce(DataFrame.union, (df.select("file", line) for df in record_dfs))


def _read_lines(spark: SparkSession, path: str, file_paths: Sequence[str]) -> DataFrame:
    """Read each line as ``text``, preserving its line terminator.

    ``opens`` and ``stays`` flag whether the line ends inside quotes when it starts outside or inside, respectively.
    """
    raw_lines = spark.read.text(path, lineSep="\n").filter(
        col("_metadata.file_path").isin(*file_paths)
    )
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        explode(split(concat("value", lit("\n")), r"(?<=\r)(?!\n)")).alias("text"),
    )
    numbered = lines.withColumn("order", monotonically_increasing_id())
    return numbered.repartition(raw_lines.rdd.getNumPartitions(), *_BLOCK).withColumns(
        {
            "opens": has_unclosed_quote(col("text")),
            "stays": has_unclosed_quote(concat(lit('"'), "text")),
        }
    )


def _with_preceding_quote_state(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the cumulative effect of the preceding lines or blocks on the quote state, partitioned by ``keys``.

    ``flipped`` is true if an odd number of them toggle the state. A row that ends in the same state either way
    overrides the initial state; ``settled`` is then the initial state that gives the same result by toggling alone.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_parity = df.withColumn(
        "flipped",
        count_if(col("opens") & ~col("stays")).over(preceding_window) % 2 == 1,
    )
    effective_initial_state = when(
        col("opens") == col("stays"), col("opens") != col("flipped")
    )
    return with_parity.withColumn(
        "settled",
        last(effective_initial_state, ignorenulls=True).over(preceding_window),
    )


def _starts_inside_quotes(initial_state: Column) -> Column:
    return coalesce("settled", initial_state) != col("flipped")


def _ends_inside_quotes(initial_state: Column) -> Column:
    return when(_starts_inside_quotes(initial_state), col("stays")).otherwise(
        col("opens")
    )


def _merge_continuations(fragments: DataFrame, keys: list[str]) -> DataFrame:
    """Append each fragment flagged ``continues`` to the preceding fragment with the same keys."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sorted_fragments = sort_array(collect_list(struct("order", "text")))
    return (
        fragments.withColumn("record", count_if(~col("continues")).over(running_window))
        .groupBy(*keys, "record")
        .agg(
            array_join(sorted_fragments["text"], "").alias("text"),
            bool_and("continues").alias("continues"),
            bool_and("unfinished").alias("unfinished"),
        )
    )
