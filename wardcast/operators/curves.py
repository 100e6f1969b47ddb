"""ROC and precision-recall curves, AUROC and threshold selection for tallies with a ``score`` column.

An exact curve is a cumulative sum ordered by score. One window partition per group would send all of
a large group's scores to a single task, so scores are range-partitioned into bands of roughly equal
size. Each band computes its own cumulative sums, offset by the totals of the higher-scoring bands.
A single band is used only when the row count is known to be small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    first,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    percentile,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from wardcast.functions import sql
from wardcast.functions.arithmetic import count_above
from wardcast.operators.joins import join_dimension
from wardcast.operators.tallies import aggregate_tally
from wardcast.runtime import get_shuffle_parallelism

BANDS_PER_TASK = 4
MAX_SINGLE_BAND_ROWS = 500_000

_SAMPLED_ROWS_PER_BAND = 100
# A KLL sketch of this size has a normalised rank error of about 0.0002.
_SKETCH_SIZE = 16_384
_AREA_QUANTILES = 2_000


def compute_threshold_counts(
    tally_df: DataFrame, by: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Count predicted positives per group, with one row for each distinct score used as the ``threshold``.

    ``point_no`` ranks thresholds from highest to lowest. ``n`` and ``events`` count cases at the threshold,
    ``tp`` and ``fp`` count those at or above it by label, and ``n_pos`` and ``n_neg`` are the group totals.
    Pass precomputed ``edges`` if the scores are cheaper to read than the tally, e.g. before a join.
    """
    edges = estimate_band_edges(tally_df) if edges is None else edges
    if edges:
        band = count_above(
            expr(sql.double_array_literal(edges)), col("score"), len(edges)
        )
        score_counts_df = _add_band_offsets(
            _aggregate_by_score(tally_df, by).withColumn("band", band), by
        )
        score_window = Window.partitionBy(*by, "band").orderBy(
            desc_nulls_first("score")
        )
        cumulative_window = score_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        label_totals = [
            first(name).over(cumulative_window).alias(name)
            for name in ("n_pos", "n_neg")
        ]
    else:
        # The groups are known to be small, so the aggregation and the window can share one shuffle.
        score_counts_df = _aggregate_by_score(
            tally_df.repartition(*by) if by else tally_df, by
        )
        score_window = Window.partitionBy(*by).orderBy(desc("score"))
        cumulative_window = score_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        label_totals = _label_totals(score_window)
    return score_counts_df.select(
        *by,
        F.sum("steps").over(cumulative_window).alias("point_no"),
        col("score").alias("threshold"),
        "n",
        "events",
        F.sum("events").over(cumulative_window).alias("tp"),
        expr("sum(n - events)").over(cumulative_window).alias("fp"),
        *label_totals,
    ).filter("threshold IS NOT NULL")


def _aggregate_by_score(tally_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and distinct score, with ``steps`` set to 1 for numbering curve points."""
    return aggregate_tally(tally_df, *by, "score").withColumn(
        "steps", lit(1).cast("long")
    )


def _add_band_offsets(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an offset row per band with the cumulative counts of higher-scoring bands and the group totals.

    Offset rows have a null score and sort first, so they initialise the band's cumulative sums.
    """
    count_columns = ("n", "events", "steps")
    window = Window.partitionBy(*by).orderBy("band")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        score_counts_df.groupBy(*by, "band")
        .agg(*(F.sum(c).alias(c) for c in count_columns))
        .select(
            *by,
            "band",
            *(F.sum(c).over(preceding).alias(c) for c in count_columns),
            *_label_totals(window),
        )
    )
    return score_counts_df.unionByName(offsets_df, allowMissingColumns=True)


def _label_totals(window: WindowSpec) -> list[Column]:
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return [
        F.sum("events").over(unbounded).alias("n_pos"),
        expr("sum(n - events)").over(unbounded).alias("n_neg"),
    ]


def estimate_band_edges(
    scored_df: DataFrame, max_group_rows: int | None = None
) -> list[float]:
    """Estimate descending score boundaries for roughly equal-sized bands. They affect only performance.

    As in a range-partitioned sort, they come from a sample that scales with the number of bands, not rows.
    ``max_group_rows`` is a known upper bound on the rows per curve; if omitted, all rows are counted.
    """
    n_bands = BANDS_PER_TASK * get_shuffle_parallelism(scored_df.sparkSession)
    n_rows = scored_df.count() if max_group_rows is None else max_group_rows
    if n_rows <= MAX_SINGLE_BAND_ROWS:
        return []
    sample_df = scored_df.select("score").sample(
        min(1.0, _SAMPLED_ROWS_PER_BAND * n_bands / n_rows), seed=0
    )
    probs = expr(sql.double_array_literal(i / n_bands for i in range(1, n_bands)))
    return sorted(
        set(sample_df.agg(percentile("score", probs)).first()[0] or ()), reverse=True
    )


def _estimate_score_quantiles(
    df: DataFrame, by: Sequence[str], probs: Iterable[float]
) -> DataFrame:
    """Return each group's ``size``, ``lowest`` score and approximate quantiles (``scores``) at ``probs``.

    Partial sketches are merged in two stages so that no single task merges all of a group's sketches.
    """
    shards = df.withColumn(
        "shard", spark_partition_id() % get_shuffle_parallelism(df.sparkSession)
    ).groupBy(*by, "shard")
    sketch = kll_sketch_agg_double("score", _SKETCH_SIZE).alias("sketch")
    sketches_df = shards.agg(
        count("*").alias("size"), F.min("score").alias("lowest"), sketch
    )
    scores = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), expr(sql.double_array_literal(probs))
    )
    return sketches_df.groupBy(*by).agg(
        expr("sum(size) size"), expr("min(lowest) lowest"), scores.alias("scores")
    )


def _add_start_point(points_df: DataFrame) -> DataFrame:
    """Prepend a point 0 with no predicted positives to each curve, copying its other columns from point 1."""
    is_start = col("is_start")
    expanded_df = points_df.selectExpr(
        "*", "explode(if(point_no = 1, array(true, false), array(false))) AS is_start"
    )
    zeroed_columns = {
        name: when(is_start, 0).otherwise(col(name))
        for name in ("point_no", "tp", "fp")
    }
    return expanded_df.withColumns(
        {**zeroed_columns, "threshold": when(~is_start, col("threshold"))}
    )


def _roc_rates() -> list[Column]:
    return [
        try_divide("fp", "n_neg").alias("fpr"),
        try_divide("tp", "n_pos").alias("tpr"),
    ]


def roc_curve(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the exact ROC curve from :func:`compute_threshold_counts` output, starting at the origin."""
    return _add_start_point(points_df).select(
        *by, "point_no", "threshold", "tp", "fp", *_roc_rates()
    )


def precision_recall_curve(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the exact precision-recall curve, starting at recall 0 with the precision of the top score."""
    recall = expr("if(is_start, 0, try_divide(tp, n_pos)) AS recall")
    curve_df = _add_start_point(
        points_df.selectExpr("*", "tp / (tp + fp) AS precision")
    )
    return curve_df.select(*by, "point_no", "threshold", recall, "precision")


def area_under_roc() -> Column:
    """Return an aggregate that computes AUROC from :func:`compute_threshold_counts` output.

    This is the probability that an event outscores a non-event, with ties counting half. Null if a label is absent.
    """
    return expr(
        "try_divide(sum((n - events) * (tp - events / 2)), double(max(n_pos)) * max(n_neg)) AS auroc"
    )


def find_best_f1_threshold(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximises F1 for each group with events; ties go to the higher threshold."""
    f1 = expr("2 * tp / (tp + fp + n_pos) AS f1")
    best_point = F.max(struct(f1, "threshold", "tp", "fp", expr("n_pos - tp AS fn")))
    best_points_df = (
        points_df.filter("n_pos > 0").groupBy(*by).agg(best_point.alias("best"))
    )
    return best_points_df.select(
        *by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
    )


def compute_percent_threshold_curve(tally_df: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall chart data at the thresholds 0%, 1%, ... 100%."""
    # Compare scores using the same division that defines the threshold, to avoid floating-point mismatches.
    nearest_pct = "int(round(100 * score))"
    threshold_pct = expr(
        f"{nearest_pct} - int(score < {nearest_pct} / 100) AS threshold_pct"
    )
    grid_df = tally_df.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L"
    )
    cumulative_window = "OVER (ORDER BY threshold_pct DESC)"
    return (
        aggregate_tally(
            tally_df.select(threshold_pct, "n", "events").union(grid_df),
            "threshold_pct",
        )
        .selectExpr(
            "threshold_pct",
            "sum(events) OVER () AS n_pos",
            "sum(n - events) OVER () AS n_neg",
            f"sum(events) {cumulative_window} AS tp",
            f"sum(n - events) {cumulative_window} AS fp",
        )
        .select(
            "*", *reversed(_roc_rates()), expr("try_divide(tp, tp + fp) AS precision")
        )
    )


def downsampled_roc_curve(
    labelled_df: DataFrame, by: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Build a ROC curve with ``n_points`` points per group, at roughly evenly spaced score quantiles.

    A quantile sketch selects the thresholds, and a second scan computes exact counts at each one.
    Neither pass sorts or shuffles the raw scores.
    """
    quantiles_df = _estimate_score_quantiles(
        labelled_df, by, (i / n_points for i in reversed(range(1, n_points)))
    )
    thresholds_df = quantiles_df.select(
        *by, array_append("scores", col("lowest")).alias("thresholds")
    )
    first_positive_step = count_above(col("thresholds"), col("score"), n_points) + 1
    steps_df = (
        join_dimension(
            labelled_df.select(*by, "score", "label"), thresholds_df, list(by)
        )
        .groupBy(*by, first_positive_step.alias("step"))
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("events"),
            F.min("score").alias("threshold"),
        )
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = Window.partitionBy(*by).orderBy("step")
    # Tied scores produce duplicate thresholds, so one step covers all points up to the next step.
    last_point = lead("step", default=n_points + 1).over(cumulative_window) - 1
    return steps_df.select(
        *by,
        sequence("step", last_point).alias("points"),
        F.sum("n").over(group_window).alias("n"),
        "threshold",
        F.sum("events").over(cumulative_window).alias("tp"),
        F.sum(col("n") - col("events")).over(cumulative_window).alias("fp"),
        *_label_totals(group_window),
    ).select(*by, explode("points").alias("point_no"), "n", "threshold", *_roc_rates())


def estimate_auroc(labelled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's AUROC to within 0.001 and compute its exact label counts in a single scan.

    Each label's scores are approximated by 2,000 evenly spaced quantiles. The error in each distribution
    is below 0.0005 regardless of clustering or ties, and the AUROC error is at most the sum of the two.
    """
    probs = ((i + 0.5) / _AREA_QUANTILES for i in range(_AREA_QUANTILES))
    quantiles_df = _estimate_score_quantiles(labelled_df, [*by, "label"], probs)
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    ties_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    events_ahead = (
        F.sum("label").over(score_window) - F.sum("label").over(ties_window) / 2
    )
    return (
        quantiles_df.select(*by, "label", "size", explode("scores").alias("score"))
        .withColumn("events_ahead", events_ahead)
        .groupBy(*by)
        .agg(
            expr("max(if(label = 1, size, 0)) AS n_pos"),
            expr("max(if(label = 0, size, 0)) AS n_neg"),
            expr(
                f"avg(if(label = 0, events_ahead, NULL)) / {_AREA_QUANTILES} AS auroc"
            ),
        )
        .withColumn("auroc", when(col("n_pos") > 0, col("auroc")))
    )
