"""Tests for mining boilerplate line templates and removing the matching lines from synthetic texts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import length

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.invented import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm import corpus
from wardcast.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)

FOOTER = "All rights are reserved."


def make_boilerplate_lines(doc_id: int) -> list[str]:
    name = generate_text(doc_id + 500, 1) + generate_text(doc_id + 900, 1)
    day = ["Monday", "Tuesday", "Friday"][doc_id % 3]
    return [
        f"Posted by {name} on {day} in the general forum",
        f"Page {doc_id} of  x{doc_id * 7}\r",
        FOOTER,
    ]


def body(doc_id: int) -> list[str]:
    """Return lines that share a template tree leaf with the boilerplate or with each other, but little else."""
    return [
        generate_text(doc_id),
        "",
        f"Posted by {generate_text(doc_id + 100, 7)}",
        "Yes indeed",
        f"It is {generate_text(doc_id + 200, 1)}",
    ]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    make_boilerplate_lines(doc_id)[0],
                    *body(doc_id),
                    *make_boilerplate_lines(doc_id)[1:],
                ]
            ),
        )
        for doc_id in range(36)
    ]
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_variable_fields_become_wildcards(pages, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    templates = (
        find_recurring_lines(pages)
        .groupBy("template", "line_no", "n_documents", "first_id")
        .count()
    )
    expected = {
        "Posted by <*> on <*> in the general forum": 0,
        "Yes indeed": 4,
        "Page <*> of <*>": 6,
        FOOTER: 7,
    }
    assert_same_rows(
        templates,
        [(template, line_no, 36, 0, 36) for template, line_no in expected.items()],
    )


def test_drops_only_recurring_templates_without_python_udfs(pages):
    cleaned = drop_recurring_lines(pages, count_as="dropped")
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(cleaned))
    texts = [
        "\n".join(line for line in body(doc_id) if line != "Yes indeed")
        for doc_id in range(36)
    ]
    assert_same_rows(
        cleaned, [(doc_id, text, len(text), 4) for doc_id, text in enumerate(texts)]
    )


def test_keep_first_preserves_lines_in_first_document(pages):
    cleaned = drop_recurring_lines(pages, keep_first=True, count_as="dropped")
    assert_same_rows(
        cleaned.select("doc_id", "dropped"),
        [(doc_id, 4 * (doc_id > 0)) for doc_id in range(36)],
    )


@pytest.mark.parametrize(("n_variables", "dropped"), [(7, 12), (8, 12)])
def test_detects_long_template_with_scattered_variables(spark, n_variables, dropped):
    def render_template(doc_id: int) -> str:
        tokens = generate_text(1, 42).split()
        for position in range(3, 3 + 5 * n_variables, 5):
            tokens[position] = generate_text(100 * doc_id + position, 3).replace(
                " ", ""
            )
        return " ".join(tokens)

    assert (
        find_recurring_lines(
            documents(
                spark, [(doc_id, render_template(doc_id)) for doc_id in range(12)]
            )
        ).count()
        == dropped
    )


@pytest.mark.parametrize(("n_variables", "dropped"), [(40, 12), (41, 0)])
def test_variable_count_is_limited_only_by_similarity_threshold(
    spark, n_variables, dropped
):
    def render_template(doc_id: int) -> str:
        tokens = generate_text(1, 102).split()
        for position in (
            2 + 100 * variable // n_variables for variable in range(n_variables)
        ):
            tokens[position] = generate_text(1_000 * doc_id + position, 3).replace(
                " ", ""
            )
        return " ".join(tokens)

    assert (
        find_recurring_lines(
            documents(
                spark, [(doc_id, render_template(doc_id)) for doc_id in range(12)]
            )
        ).count()
        == dropped
    )


def test_very_long_line_is_split_without_overflow(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id)}\n{generate_text(9, 80_000)}")
        for doc_id in range(2)
    ]
    assert (
        find_recurring_lines(
            documents(spark, rows), TemplateTree(min_documents=2)
        ).count()
        == 2
    )


def test_min_documents_counts_distinct_texts(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id)}\nin three different texts")
        for doc_id in range(3)
    ]
    unchanged_rows = [
        (doc_id, f"{generate_text(doc_id)}\nonly in two texts") for doc_id in (3, 4)
    ]
    unchanged_rows += [
        (5, "again and again\n" * 9),
        *((doc_id, "copies of one text") for doc_id in range(10, 20)),
    ]
    cleaned = drop_recurring_lines(
        documents(spark, rows + unchanged_rows), TemplateTree(min_documents=3)
    )
    assert_same_rows(
        cleaned,
        [(doc_id, generate_text(doc_id)) for doc_id in range(3)] + unchanged_rows,
    )


def test_numeric_lines_are_dropped_only_on_exact_match(spark):
    expected = [
        (
            doc_id,
            f"{generate_text(doc_id)}\n{doc_id} {doc_id * 3}.5 {doc_id + 40}%\n| {doc_id} | {doc_id * 7} |",
        )
        for doc_id in range(12)
    ]
    docs = documents(
        spark, [(doc_id, f"{text}\n+1 555 0100") for doc_id, text in expected]
    )
    assert_same_rows(drop_recurring_lines(docs), expected)


def test_short_lines_are_dropped_on_exact_match_and_blank_lines_are_kept(spark):
    # The footers and the URL are synthetic test data.
    footers = "Advertisement\nRead more\nPage 3\nhttps://news.example/about\n版权所有，不得转载。"
    clean_rows = [
        (
            doc_id,
            f"{generate_text(doc_id)}\n\n \t\r\n\u3000\nChapter {doc_id}"
            + "\nNine times" * (doc_id < 9),
        )
        for doc_id in range(10)
    ]
    duplicate_rows = [(doc_id, "One text\nOne text") for doc_id in range(20, 32)]
    docs = documents(
        spark,
        [(doc_id, f"{text}\n{footers}") for doc_id, text in clean_rows]
        + duplicate_rows,
    )
    assert_same_rows(drop_recurring_lines(docs), clean_rows + duplicate_rows)


def test_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text}\n{FOOTER}") for doc_id, text in EDGE_CASE_ROWS
    ] + [(20, FOOTER)]
    cleaned = drop_recurring_lines(
        with_conflicting_columns(documents(spark, rows)), TemplateTree(min_documents=3)
    )
    assert cleaned.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        cleaned,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in [*EDGE_CASE_ROWS, (20, "")]],
    )


def test_empty_input(no_docs):
    assert drop_recurring_lines(no_docs).collect() == []


def test_leading_tokens_must_be_less_than_min_tokens():
    with pytest.raises(ValueError, match="leading_tokens"):
        TemplateTree(leading_tokens=3, min_tokens=3)
