"""Dropping boilerplate lines through a fixed-depth tree of line templates, in built-in functions only.

As in the log parser of He et al. 2017 ("Drain"), tokens with a digit are variables from the start, and a
line is routed to a leaf by its number of tokens and its leading tokens. That parser then merges lines one
by one. Here a leaf's lines vote instead, so that the result does not depend on their order: a token is
constant if many lines of the leaf have it in the same place, and a variable otherwise.

Most lines are prose and must not cost a vote. A line with at most k variables, cut into k + 1 parts, has
a part without any. Only lines that share such a part with enough others of their leaf can have a recurring
template, and that is decided on hashes before a single token moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wardcast.functions.parsing import with_pushdown_barrier
from wardcast.llm import corpus, skew
from wardcast.runtime import materialise

WILDCARD_TOKEN = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """The shape of the tree, and what it takes for a template to be boilerplate.

    ``min_documents``: the different texts that must hold a template. Exact copies of a text count once.
    ``leading_tokens``: the tokens that route a line. Unless they hold a digit they are never variables.
    ``similarity``: the share of the other tokens that must be constant for a line to be generalised.
    ``min_tokens``: shorter lines are never generalised, and so must recur exactly. Blank lines always stay.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    similarity: float = 0.6
    min_tokens: int = 3

    def __post_init__(self):
        if (
            self.min_documents < 2
            or not 0 <= self.leading_tokens < self.min_tokens
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "need min_documents >= 2, leading_tokens < min_tokens and a similarity in (0, 1]"
            )

    def is_short(self, tokens: str) -> Column:
        """Whether a line has too few tokens to be generalised."""
        return size(tokens) < self.min_tokens

    def n_free(self, tokens: str) -> Column:
        """How many of a line's tokens follow the leading ones."""
        return size(tokens) - self.leading_tokens

    def n_constant(self, tokens: str) -> Column:
        """How many of those must be constant."""
        return ceil(self.n_free(tokens) * self.similarity).cast("int")


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Each line whose template recurs across documents.

    Returns the document's ``IDENTITY``, ``line_no`` from 0, ``template``, ``n_documents`` (the different
    texts that hold the template) and ``first_id``, the smallest id among them.
    """
    n_documents = count_distinct("text_key").alias("n_documents")
    recurs = col("n_documents") >= tree.min_documents
    lines = docs.select(corpus.doc_id(), corpus.text_key(), corpus.text())
    lines = lines.select(
        *corpus.IDENTITY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line_key", xxhash64("line"))

    places = materialise(_find_candidate_lines(lines, tree))
    templates = materialise(
        _extract_templates(
            materialise(_get_weighted_distinct_lines(lines, places)), tree
        )
    )

    places = skew.salted_left_join(
        places,
        templates.select("line_key", "template_key"),
        ["line_key"],
        corpus.IDENTITY,
    )
    places = materialise(places)
    counts = (
        places.groupBy("template_key")
        .agg(n_documents, F.min("doc_id").alias("first_id"))
        .filter(recurs)
    )
    counts = counts.join(
        templates.select("template_key", "template").distinct(), "template_key"
    )
    found = skew.salted_left_join(
        places, counts, ["template_key"], corpus.IDENTITY
    ).filter(recurs)
    return found.select(
        *corpus.IDENTITY, "line_no", "template", "n_documents", "first_id"
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """The documents without their recurring lines; lines end at a line feed.

    With ``keep_first``, the document with the smallest id keeps each template, so that the text of a
    large group of near copies is not lost altogether. ``count_as`` names a column for the number of
    lines dropped.

    Every row comes back with all its columns, and ``n_chars`` is updated if there is one. Null and empty
    texts stay as they are, and a text of boilerplate alone becomes empty. Null ids and repeated rows are
    treated like any others; no rows give none.
    """
    found = find_recurring_lines(docs, tree)
    if keep_first:
        found = found.filter(~col("doc_id").eqNullSafe(col("first_id")))
    drops = found.groupBy(*corpus.IDENTITY).agg(
        collect_set("line_no").alias("line_numbers")
    )

    facts = corpus.temp_column_name()
    lines = corpus.temp_column_name()
    numbers = col(facts)["line_numbers"]
    marked = corpus.join_document_attributes(docs, drops, facts).withColumn(
        lines, when(numbers.isNotNull(), split("text", "\n"))
    )
    kept_numbers = array_except(sequence(lit(0), size(lines) - 1), numbers)
    cleaned = corpus.replace_text(
        marked, array_join(transform(kept_numbers, lambda n: col(lines)[n]), "\n")
    )
    if count_as:
        cleaned = cleaned.withColumn(
            count_as, coalesce(array_size(numbers), lit(0)).cast("long")
        )
    return cleaned.drop(facts, lines)


def _assign_lines_to_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """The lines that are not blank, each with its ``tokens``, of which those with digits are masked, and ``leaf``.

    A short line shares its leaf with its exact copies only.
    """
    line = col("line")
    rewritten = regexp_replace(
        regexp_replace(line, r"\s+", " "), r"(?<![^ ])[^ \d]*+\d[^ ]*+", WILDCARD_TOKEN
    )
    masked = trim(
        when(line.contains("  ") | line.rlike(r"[\t-\r0-9]"), rewritten).otherwise(line)
    )
    lines = lines.filter(line.rlike(r"(?U)\S")).withColumn(
        "tokens", with_pushdown_barrier(split(masked, " "))
    )
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    return lines.withColumn(
        "leaf", when(tree.is_short("tokens"), col("line_key")).otherwise(leaf)
    )


def _find_candidate_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """The places and keys of the lines whose leaf recurs, and one of whose parts does too."""
    place = (*corpus.IDENTITY, "line_no")
    n_free = tree.n_free("tokens")
    n_parts = n_free - tree.n_constant("tokens") + 1

    def part(number: Column) -> Column:
        start, end = (
            (n_free.cast("long") * edge / n_parts).cast("int")
            for edge in (number - 1, number)
        )
        # A slice would copy all of the line's tokens for each part, which takes quadratic time.
        tokens = transform(
            sequence(start, end - 1), lambda at: col("tokens")[tree.leading_tokens + at]
        )
        return F.hash(number, tokens)

    def recurring(rows: DataFrame, *keys: str) -> DataFrame:
        often = col("n") >= tree.min_documents
        return skew.with_group_aggregates(
            rows, keys, place, count("*").alias("n"), having=often
        )

    parts = transform(sequence(lit(1), n_parts), part)
    parts = when(tree.is_short("tokens"), array(lit(0))).otherwise(parts).alias("parts")
    hashed = materialise(
        _assign_lines_to_leaves(lines, tree).select(*place, "line_key", "leaf", parts)
    )
    shared = materialise(recurring(hashed, "leaf")).select(
        *place, "line_key", "leaf", explode("parts").alias("part")
    )
    return recurring(shared, "leaf", "part").select(*place, "line_key").distinct()


def _get_weighted_distinct_lines(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct candidate ``line``, with the number of its texts as its ``weight``.

    Its text is fetched from one of its places, so that the copies of a hot line never meet in a task.
    """
    source = xxhash64(*corpus.IDENTITY, "line_no", "line_key").alias("source")
    weight = count_distinct("text_key").alias("weight")
    weights = materialise(
        places.groupBy("line_key").agg(weight, F.min(source).alias("source"))
    )
    weights = weights.hint(
        "broadcast" if weights.count() <= corpus.MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    return (
        lines.select("line_key", source, "line")
        .join(weights, ["line_key", "source"])
        .drop("source")
        .distinct()
    )


def _extract_templates(voters: DataFrame, tree: TemplateTree) -> DataFrame:
    """The ``template`` and ``template_key`` of each distinct line.

    A template without a letter, such as that of a row of figures, says nothing about what its lines mean.
    Each of those has a key of its own, and so must recur exactly as it is. A short line is its own template.
    """
    routed = _assign_lines_to_leaves(voters, tree)
    is_short = tree.is_short("tokens")
    exact = routed.filter(is_short).selectExpr(
        "line_key", "line AS template", "line_key AS template_key"
    )
    tokens = routed.filter(~is_short)
    tokens = tokens.select(
        "line_key", "leaf", "weight", posexplode("tokens").alias("place", "token")
    )
    tokens = skew.with_group_aggregates(
        tokens,
        ["leaf", "place", "token"],
        ["line_key"],
        F.sum("weight").alias("support"),
    )
    votes = sort_array(collect_list(struct("place", "token", "support")))
    voted = tokens.groupBy("line_key").agg(votes.alias("votes"))

    # The support that enough of a line's tokens reach estimates the size of its template's family.
    # Constants have about that much, and the values of a variable share it out among themselves.
    supports = sort_array(
        F.slice("votes.support", lit(tree.leading_tokens + 1), tree.n_free("votes")),
        asc=False,
    )
    family = element_at(supports, tree.n_constant("votes"))
    needed = when(
        family >= tree.min_documents, greatest(lit(tree.min_documents), family / 2)
    ).otherwise(0)
    voted = voted.withColumn("needed", with_pushdown_barrier(needed))
    tokens = transform(
        "votes",
        lambda vote: when(vote.support >= voted.needed, vote.token).otherwise(
            WILDCARD_TOKEN
        ),
    )
    templates = voted.select("line_key", array_join(tokens, " ").alias("template"))
    key = when(col("template").rlike(r"\p{L}"), xxhash64("template")).otherwise(
        col("line_key")
    )
    return templates.withColumn("template_key", key).unionByName(exact)
