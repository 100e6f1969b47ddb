"""Tests for URL filter rules and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.invented import documents, with_conflicting_columns
from wardcast.llm import url_filter
from wardcast.llm.queries import URL_RULES
from wardcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Policy,
    Rule,
    classify_urls,
    label_pages,
)
from wardcast.runtime import create_small_df

# Maps each host to its (good, bad) page counts.
HOST_HISTORY = {
    **{
        f"{sub}.site{number}.test": (19, 1)
        for number in range(20)
        for sub in ("www", "m")
    },
    **{f"shop{number}.junk.co.uk": (1, 19) for number in range(8)},
    "www.fine.co.uk": (200, 5),
    "unlucky.site1.test": (0, 2),
    "hijacked.site2.test": (5, 300),
    "a.hosting.test": (0, 100),
}


def pages(spark, urls: list[str | None]):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def outcomes(spark, history: dict):
    rows = [
        (f"https://{host}/", bad)
        for host, counts in history.items()
        for bad in (0, 1)
        for _ in range(counts[bad])
    ]
    return create_small_df(
        spark,
        [*rows, (None, 1), ("https://www.site1.test/", None)],
        "url string, bad int",
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?q=/en/": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/\n://b": ("com", "/de/\n://b", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "http://example.org?next=/es/": ("example.org", "", None, ALLOW),
        "http://É.org:80/": ("É.org:80", "/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        pages(spark, list(expected)), outcomes(spark, {}), Policy(URL_RULES)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))
    assert [row[1:5] for row in classified_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


def make_rules_df(spark, rules: list[tuple]):
    return create_small_df(spark, rules, "verdict string, host string, path string")


def test_rule_list_matches_brute_force_evaluation(spark):
    rng = random.Random(5)

    def make_random_address() -> tuple[str, str]:
        labels = rng.choices(
            ["a", "b", "ab", "c", "d", "e", "org", "com"], k=rng.randint(2, 4)
        )
        return ".".join(labels), "".join(
            f"/{part}"
            for part in rng.choices(["x", "xy", "de", ""], k=rng.randint(0, 3))
        )

    random_rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *make_random_address()) for _ in range(600)
    ]
    addresses = [make_random_address() for _ in range(1_000)]

    def classify_brute_force(host: str, path: str) -> tuple:
        rules = [
            rule
            for rule in (*random_rules, *URL_RULES)
            if f".{host}".endswith(f".{rule.host}")
        ]
        rules = [rule for rule in rules if path.startswith(rule.path)]
        rules.sort(key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name))
        return (rules[0].name, rules[0].verdict) if rules else (None, ALLOW)

    rows = [
        (verdict, host.upper(), path or None) for verdict, host, path in random_rules
    ]
    rules_df = with_conflicting_columns(
        make_rules_df(spark, [*rows, (BLOCK, None, None), (BLOCK, "", None)])
    )
    urls = [*(f"https://{host}{path}" for host, path in addresses), None]
    actual = (
        classify_urls(
            pages(spark, urls), outcomes(spark, {}), Policy(URL_RULES), rules_df
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        *(classify_brute_force(*address) for address in addresses),
        (None, ALLOW),
    ]


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rule_list_rejects_unknown_verdict(spark, verdict):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            pages(spark, []),
            outcomes(spark, {}),
            rule_list=make_rules_df(spark, [(verdict, "junk.test", "/")]),
        )


def test_host_reputation_shrinks_toward_domain_and_suffix(spark):
    expected = {
        "https://www.site3.test/": ALLOW,
        "https://unlucky.site1.test/": ALLOW,
        "https://me@hijacked.site2.test.:8080/": BLOCK,
        "https://hijacked.site2.test/about": ALLOW,
        "https://never-seen.junk.co.uk/": BLOCK,
        "https://never-seen.co.uk/": ALLOW,
        "https://a.hosting.test/": BLOCK,
        "https://b.hosting.test/": ALLOW,
        "https://192.0.2.1/": ALLOW,
    }
    policy = Policy([Rule(ALLOW, "site2.test", "/about")], suffixes=["hosting.test"])
    actual = (
        classify_urls(
            pages(spark, list(expected)), outcomes(spark, HOST_HISTORY), policy
        )
        .orderBy("page_id")
        .collect()
    )
    assert dict(zip(expected, (row.verdict for row in actual))) == expected
    assert all(0 <= row.bad_share_low < row.bad_share < 1 for row in actual)


def test_posterior_matches_manual_calculation(spark):
    """Without sibling groups, each prior has a strength of two pages and n pages count as 3n / (n + 2) at the parent level."""
    mean = 0.5
    for n in (9 / 7, 3 / 2, 2, 4):
        mean = (0.75 * n + 2 * mean) / (n + 2)
    [row] = classify_urls(
        pages(spark, ["https://a.b.test/"]), outcomes(spark, {"a.b.test": (1, 3)})
    ).collect()
    assert row.bad_share == pytest.approx(mean) and row.verdict == ALLOW


@pytest.mark.parametrize("strength", [5, 50])
def test_recovers_prior_strength_from_beta_binomial_samples(spark, strength):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(
        40, rng.beta(0.2 * strength, 0.8 * strength, 3_000)
    ).tolist()
    schema = "n long, n_bad long, prior_mean double, parent_n long"
    groups_df = create_small_df(
        spark, [(40, n_bad, 0.2, 120_000) for n_bad in bad_counts], schema
    )
    assert url_filter._estimate_prior_strength(groups_df) == pytest.approx(
        strength, rel=0.15
    )


def test_pages_inherit_labels_from_matching_documents(spark):
    htmls = [
        "<nav>menu</nav><article><h1>Title</h1><p>Good &amp; <b>plain</b><br>text</article>",
        '<BODY class="x"><script>var t = "</p>";</script>Rude text</BODY>',
        "<article>Unlabelled text</article>",
        "<article></article>",
        None,
    ]
    pages_df = create_small_df(
        spark,
        [(f"page {i}", html) for i, html in enumerate(htmls)],
        "url string, html string",
    )
    texts = {
        7: "Good & plain\ntext",
        8: "Rude text",
        9: "Rude text",
        2: "Unlabelled text",
        3: None,
    }
    docs_df = documents(spark, texts.items())
    labels = [(7, 1, None), (8, 1, 1), (9, 1, 0), (2, None, None), (3, 0, 1)]
    labelled_df = label_pages(
        pages_df,
        docs_df,
        create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
    )
    assert_same_rows(labelled_df, [("page 0", False), ("page 1", True)])


def test_many_unclosed_tags_do_not_stall_labelling(spark):
    htmls = ["<article>" * 50_000 + "<body>Rude text</body>", "<body " * 80_000]
    pages_df = create_small_df(
        spark,
        [(f"page {i}", html) for i, html in enumerate(htmls)],
        "url string, html string",
    )
    labels_df = create_small_df(
        spark, [(8, 1, 1)], "doc_id long, quality int, toxic int"
    )
    start_time = time.monotonic()
    assert_same_rows(
        label_pages(pages_df, documents(spark, [(8, "Rude text")]), labels_df),
        [("page 0", True)],
    )
    assert time.monotonic() - start_time < 30


def test_handles_duplicate_null_oversized_and_malformed_urls(spark):
    long_host = "a." * 50_000 + "junk.co.uk"
    rows = [(1, "http://shop1.junk.co.uk/")] * 2 + [
        (None, f"http://{long_host}/{'p' * 10**6}")
    ]
    rows += [(None, None), (2, "://..")]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )
    expected = [(1, "shop1.junk.co.uk", BLOCK)] * 2 + [
        (None, long_host, BLOCK),
        (None, "", ALLOW),
        (2, "..", ALLOW),
    ]
    assert_same_rows(
        classify_urls(pages_df, outcomes(spark, HOST_HISTORY)).select(
            "page_id", "host", "verdict"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert classify_urls(pages(spark, []), outcomes(spark, {}).limit(0)).collect() == []
