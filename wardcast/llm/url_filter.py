"""Judging URLs by explicit rules and by the reputation of their hosts, in built-in functions only.

Reputation is an empirical-Bayes estimate of a host's share of bad pages. The share of all pages is the
prior mean for each suffix, a suffix's posterior is that for its registered domains, and a domain's for its
hosts. How strongly each level's beta prior pulls is estimated from how much its groups really differ.
A host is blocked only if even the lower bound of its posterior is bad. So a few unlucky pages cannot condemn
it, nor one bad host its neighbours, while an unseen host of a domain with many bad ones is blocked at once.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardcast.llm import corpus, skew
from wardcast.runtime import materialise

ALLOW, BLOCK = "allow", "block"
LEVELS = ("web", "suffix", "domain", "site")

# Labels under which country registries commonly sell names, as in co.uk or gob.mx.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1_000.0
_RANKED_RULE = "struct<shortness: int, allows: boolean, name: string, verdict: string>"


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Policy:
    """A host is blocked if its share of bad pages exceeds ``max_bad_share`` with the given ``confidence``.

    ``rules``, a few written by hand, come before reputation. The longest that fits wins, and blocking wins a tie.
    ``suffixes`` adds public suffixes, such as those of hosting services, to top-level domains and ``REGISTRY_LABELS``.
    """

    rules: Sequence[Rule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = ()


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    policy: Policy = Policy(),
    rule_list: DataFrame | None = None,
) -> DataFrame:
    """A verdict on the ``url`` of each page, from the labelled ``outcomes`` (``url``, ``bad``) of any pages.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path
    runs on to ``?`` or ``#``. Both are empty for a null URL or one without ``://``; such pages have the
    reputation of the web at large. Outcomes with a null are ignored and repeated ones all count; without
    any, only rules block. Each row is judged, whatever its id; no rows give none; other columns are ignored.

    ``rule_list`` (``verdict``, ``host``, ``path``) adds any number of rules to the policy's, such as a published
    block list. There a null path fits all paths, rows without a host are ignored, and an unknown verdict is refused.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, and the posterior's
    mean ``bad_share`` and its lower bound ``bad_share_low``, by the normal approximation.
    """
    parsed = materialise(_parse_urls(pages.select("page_id", "url")).drop("url"))
    reputations = compute_site_reputations(
        parsed.select("site"), _parse_urls(outcomes.select("url", "bad")), policy
    )
    fitting = [_match_rule(rule) for rule in policy.rules]
    if rule_list is not None:
        parsed = materialise(
            skew.salted_left_join(
                parsed,
                _match_rule_list(parsed, rule_list),
                ["host", "path"],
                ["page_id"],
            )
        )
        fitting.append(col("listed"))
    judged = skew.salted_left_join(parsed, reputations, ["site"], ["page_id", "path"])
    judged = judged.withColumn(
        "rule", array_min(array(*fitting).cast(f"array<{_RANKED_RULE}>"))
    )
    by_reputation = when(col("bad_share_low") > policy.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return judged.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", by_reputation).alias("verdict"),
        "bad_share",
        "bad_share_low",
    )


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``bad`` for the pages whose article is a labelled document; bad is of low quality or toxic.

    Pages and documents have unrelated ids, so they are matched by the letters and digits of their text.
    A page's text is its ``article`` element without the headline, or else its body.
    """
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    verdicts = labels.filter(coalesce("quality", "toxic").isNotNull()).groupBy(
        corpus.doc_id()
    )
    verdicts = verdicts.agg(F.max(coalesce(is_bad, lit(False))).alias("bad"))
    contents = docs.select(corpus.doc_id(), _content_key(corpus.text())).join(
        verdicts.hint("merge"), "doc_id"
    )
    contents = contents.groupBy("content").agg(F.max("bad").alias("bad"))

    article = coalesce(
        *(nullif(_extract_element(tag), lit("")) for tag in ("article", "body"))
    )
    visible = regexp_replace(
        article, r"(?is)<(h1|script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;", ""
    )
    keyed = materialise(pages.select("url", _content_key(coalesce(visible, lit("")))))
    keyed = keyed.filter(col("content") != _content_key(lit("")))
    return (
        skew.salted_left_join(keyed, contents, ["content"], ["url"])
        .filter(col("bad").isNotNull())
        .select("url", "bad")
    )


def compute_site_reputations(
    sites: DataFrame, outcomes: DataFrame, policy: Policy
) -> DataFrame:
    """``bad_share`` and ``bad_share_low`` of each ``site``: a host without user, port or final dot."""
    labelled = outcomes.filter(col("site") != "").select(
        "site", col("bad").cast("boolean")
    )
    counts = labelled.unionByName(sites, allowMissingColumns=True).groupBy("site")
    counts = counts.agg(count("bad").alias("n"), count_if("bad").alias("n_bad"))
    groups = materialise(counts.withColumns(_get_ancestor_columns(policy.suffixes)))

    # Upwards, a group's pages count for its parent only as far as they are independent evidence of it.
    steps = []
    for level, parent in pairwise(reversed(LEVELS)):
        totals = (
            F.sum("n").alias("parent_n"),
            ((F.sum("n_bad") + 1) / (F.sum("n") + 2)).alias("prior_mean"),
        )
        strength = _estimate_prior_strength(
            skew.with_group_aggregates(groups, [parent], [level], *totals)
        )
        steps.append((level, parent, groups, strength))
        worth = (
            F.sum(col(name) * (strength + 1) / (col("n") + strength)).alias(name)
            for name in ("n", "n_bad")
        )
        groups = materialise(groups.groupBy(*LEVELS[: LEVELS.index(level)]).agg(*worth))

    posteriors = _compute_posteriors(
        groups.withColumns({"prior_mean": lit(0.5), "prior_variance": lit(0.0)}), 2.0
    )
    for level, parent, groups, strength in reversed(steps):
        priors = posteriors.selectExpr(
            parent, "mean AS prior_mean", "variance AS prior_variance"
        )
        posteriors = _compute_posteriors(
            skew.salted_left_join(groups, priors, [parent], [level]), strength
        )

    low = greatest(
        col("mean") - NormalDist().inv_cdf(policy.confidence) * sqrt("variance"),
        lit(0.0),
    )
    return posteriors.select(
        "site", col("mean").alias("bad_share"), low.alias("bad_share_low")
    )


def _get_ancestor_columns(suffixes: Sequence[str]) -> dict[str, Column]:
    """The ``suffix`` and registered ``domain`` of a site. Numeric addresses are domains under a suffix of their own."""
    suffix = "|".join(
        [
            *map(re.escape, suffixes),
            rf"(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}",
            r"[^.]*",
        ]
    )
    is_address = col("site").rlike(r"^([0-9.]+|\[.*\])\z")

    def tail(pattern: str) -> Column:
        return regexp_extract("site", rf"(?:^|\.)({pattern})\z", 1)

    return {
        "web": lit(0),
        "suffix": when(is_address, "[address]").otherwise(tail(suffix)),
        "domain": when(is_address, concat(lit("/"), "site")).otherwise(
            tail(rf"(?:[^.]*\.)?(?:{suffix})")
        ),
    }


def _estimate_prior_strength(groups: DataFrame) -> float:
    """The pages that a level's prior is worth, by the method of moments.

    Under a beta-binomial with correlation r = 1 / (strength + 1), a group's squared standard score has
    the expectation 1 + r (n - 1). That is scaled down by the group's own weight in its parent's mean; an
    only child says nothing about how siblings differ.
    """
    n, mean = col("n"), col("prior_mean")
    freedom = 1 - n / col("parent_n")
    deviation = (col("n_bad") - n * mean) ** 2 / (n * mean * (1 - mean))
    siblings = groups.filter((n > 0) & (n < col("parent_n")))
    excess, scale = siblings.agg(
        F.sum(deviation - freedom), F.sum((n - 1) * freedom)
    ).first()
    if not scale:
        return _MIN_STRENGTH
    return (
        _MAX_STRENGTH
        if excess <= 0
        else min(max(scale / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
    )


def _compute_posteriors(groups: DataFrame, strength: float) -> DataFrame:
    """The beta posterior's ``mean`` and ``variance``; the latter inherits the doubt about the prior's mean."""
    weight = col("n") + strength
    mean = (col("n_bad") + strength * col("prior_mean")) / weight
    variance = mean * (1 - mean) / (weight + 1) + (strength / weight) ** 2 * col(
        "prior_variance"
    )
    # Rounding must not make a mean certain, since the next level divides by its variance.
    return groups.withColumns(
        {"mean": least(mean, lit(1 - 1e-12)), "variance": variance}
    )


def _parse_urls(rows: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)", part)
        for part in (1, 2)
    )
    rows = rows.withColumns({"host": _ascii_lower(host), "path": path})
    return rows.withColumn(
        "site", regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_ranked_rule(name: Column, verdict: Column) -> Column:
    """A rule in such a form that the least of those that fit is the one that decides."""
    return struct(-F.length(name), verdict != BLOCK, name, verdict).cast(_RANKED_RULE)


def _match_rule(rule: Rule) -> Column:
    fits = concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )
    return when(fits, _build_ranked_rule(lit(rule.name), lit(rule.verdict)))


def _match_rule_list(pages: DataFrame, rule_list: DataFrame) -> DataFrame:
    """For each ``host`` and ``path`` that some rule of the list fits, the ``listed`` one that decides.

    Pages meet rules by equality alone. A host is cut to its parent domains, and a path to the lengths that
    their rules' paths have, so a page costs no more if its host has a million rules.
    """
    if unknown := rule_list.filter(
        ~coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    ).first():
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {unknown['verdict']!r}")
    rules = rule_list.filter(col("host") != "")
    rules = rules.groupBy(
        _ascii_lower("host").alias("domain"), coalesce("path", lit("")).alias("prefix")
    )
    rules = materialise(
        rules.agg(min_by("verdict", col("verdict") != BLOCK).alias("verdict"))
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    domains = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    hosts = materialise(
        pages.select("host")
        .distinct()
        .select("host", explode(expr(domains)).alias("domain"))
    )
    hosts = skew.salted_left_join(hosts, lengths, ["domain"], ["host"]).filter(
        col("lengths").isNotNull()
    )

    prefixes = array_distinct(transform("lengths", lambda length: left("path", length)))
    candidates = skew.salted_left_join(
        materialise(pages.select("host", "path").distinct()), hosts, ["host"], ["path"]
    )
    candidates = materialise(
        candidates.select("host", "path", "domain", explode(prefixes).alias("prefix"))
    )
    fitting = skew.salted_left_join(
        candidates, rules, ["domain", "prefix"], ["host", "path"]
    ).dropna(subset=["verdict"])
    ranked = _build_ranked_rule(concat("domain", "prefix"), col("verdict"))
    return fitting.groupBy("host", "path").agg(F.min(ranked).alias("listed"))


def _extract_element(tag: str) -> Column:
    """From a page's first opening tag to its last closing one. Trying later ones too would take quadratic time."""
    return regexp_extract("html", rf"(?is)\A(?>.*?<{tag}\b)[^>]*+>(.*)</{tag}>", 1)


def _content_key(text: Column) -> Column:
    return xxhash64(regexp_replace(text, r"[^\p{L}\p{N}]+", "")).alias("content")
