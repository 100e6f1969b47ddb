"""Tests for helpers shared by several operators: salted joins, connected components and text normalisation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, count, spark_partition_id

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.invented import documents
from wardcast.llm import batches, characters, corpus, skew
from wardcast.llm.components import EDGE_SCHEMA, connected_components
from wardcast.llm.sketch import MaxSketch
from wardcast.runtime import materialise, create_small_df


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, and every other key has one or two rows."""
    return spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id div 2) AS key", "id")


def test_group_aggregates_match_window_function(lopsided):
    actual = skew.with_group_aggregates(
        lopsided, ["key"], ["id"], count("*").alias("n"), having=col("n") > 1
    )
    expected = lopsided.selectExpr("*", "count(*) OVER (PARTITION BY key) AS n").filter(
        "n > 1"
    )
    assert_same_rows(actual, expected.collect())


def test_hot_key_is_spread_across_partitions(spark, lopsided):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = materialise(session.createDataFrame(lopsided.toArrow()))
    partition_ids = skew.with_group_aggregates(df, ["key"], ["id"], count("*")).select(
        spark_partition_id()
    )
    assert max(Counter(partition_ids.collect()).values()) < 600


def test_salted_left_join_uses_salt_and_matches_plain_left_join(spark, lopsided):
    lookup_df = spark.range(1_000).selectExpr("id AS key", "-id AS detail")
    actual = skew.salted_left_join(lopsided, lookup_df, ["key"], ["id"])
    assert any(
        "key" in line and "_salt" in line
        for line in get_physical_plan(actual).splitlines()
        if "Left keys" in line
    )
    assert_same_rows(actual, lopsided.join(lookup_df, "key", "left").collect())


@pytest.mark.parametrize("links_per_block", [1, 1_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_block):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(-1, -leaf) for leaf in range(2, 80)]
        + [(0, 1), (1, 0)]
    )
    edges += [tuple(rng.sample(range(1_000, 1_200), 2)) for _ in range(120)]
    actual = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA), links_per_block
    )
    groups = (
        actual.groupBy("component").agg(collect_list("node").alias("nodes")).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(sorted(row.nodes) for row in groups) == sorted(map(sorted, expected))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_document_selection_matches_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    matched = [(1, "a"), (1, "a"), (None, "a"), (2, None)]
    unmatched = [(key, "b") for key in (None, *range(40))]
    docs = documents(spark, matched + unmatched)
    keys = documents(spark, matched).select("doc_id", corpus.text_key())
    for actual, expected in [
        (corpus.without(docs, keys), unmatched),
        (corpus.select_distinct_documents(docs, keys), matched[1:]),
    ]:
        assert ("Broadcast" in get_physical_plan(actual)) == (max_broadcast_rows > 0)
        assert_same_rows(actual, expected)


def test_max_sketch_has_no_false_negatives_or_underestimates(spark):
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS key", "1 + id % 255 AS value", "id < 10000 AS stored"
    )
    table = df.toArrow()
    hit_indices, values = MaxSketch(df.filter("stored"), col("key"), col("value")).find(
        table["key"].to_numpy()
    )
    assert (
        hit_indices[:10_000].tolist() == list(range(10_000))
        and len(hit_indices) < 10_005
    )
    assert (values[:10_000] >= table["value"].to_numpy()[:10_000]).all()


def test_slice_by_size_covers_each_text_once_without_splitting():
    texts = pa.array(["abc", "", "x" * 50, "de", "fgh", "ijkl", "m"])
    parts = [texts[part].to_pylist() for part in batches.slice_by_size(texts, 5)]
    assert parts == [["abc", "", "x" * 50], ["de"], ["fgh", "ijkl"], ["m"]]
    assert batches.slice_by_size(texts[:0]) == []


def test_folding_ignores_case_accents_styles_and_invisible_characters():
    texts = pa.array(["CAFÉ\nＢａｒ", "", "cafe\u0301, b\u200bar!", "한국 Straße"])
    codes = characters.fold(texts)
    assert characters.decode(codes) == "cafe bar\n\ncafe, bar!\n한국 straße\n"
    words = characters.Words(codes)
    assert words.bounds.tolist() == [0, 2, 2, 4, 6]
    assert (
        np.array_equal(words.hashes()[:2], words.hashes()[2:4])
        and len(set(words.hashes())) == 4
    )
