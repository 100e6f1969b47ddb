"""DuckDB SQL for evaluating the triage scorers."""

from wardcast.plans.inputs_sql import USABLE_SCORES

_CURVE_POINTS_CTES = f"""{USABLE_SCORES},
points AS (
    SELECT DISTINCT scorer, dense_rank() OVER ranking AS point_no, score AS threshold,
        sum(label) OVER ranking::BIGINT AS tp, sum(1 - label) OVER ranking::BIGINT AS fp,
        sum(label) OVER (PARTITION BY scorer)::BIGINT AS n_pos,
        sum(1 - label) OVER (PARTITION BY scorer)::BIGINT AS n_neg
    FROM usable WINDOW ranking AS (PARTITION BY scorer ORDER BY score DESC))"""


def _rank_sum_metrics_sql(table: str, group_cols: str) -> str:
    """Build SQL for label counts, accuracy and AUROC per group, using the Mann-Whitney rank sum for AUROC."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
        avg((label = prediction)::INT) AS accuracy,
        (sum(label * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auroc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
              + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
          FROM {table})
    GROUP BY {group_cols}"""


ROC_POINTS_SQL = f"""
WITH {_CURVE_POINTS_CTES},
started AS (
    SELECT * FROM points UNION ALL SELECT scorer, 0, NULL, 0, 0, n_pos, n_neg FROM points WHERE point_no = 1)
SELECT scorer, point_no, threshold, tp, fp, fp / nullif(n_neg, 0) AS fpr, tp / nullif(n_pos, 0) AS tpr FROM started
"""

PRECISION_RECALL_POINTS_SQL = f"""
WITH {_CURVE_POINTS_CTES}
SELECT scorer, point_no, threshold, tp / nullif(n_pos, 0) AS recall, tp / (tp + fp) AS precision FROM points
UNION ALL SELECT scorer, 0, NULL, 0, tp / (tp + fp) FROM points WHERE point_no = 1
"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {_CURVE_POINTS_CTES}
SELECT scorer, threshold, tp, fp, n_pos - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM points WHERE n_pos > 0 QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold DESC) = 1
"""

AUROC_BY_SCORER_SQL = f"""
WITH {USABLE_SCORES}
SELECT scorer, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg,
    n_rows - coalesce(areas.n_pos + areas.n_neg, 0) AS n_unusable, auroc
FROM (SELECT scorer, count(*) AS n_rows FROM triage_scores GROUP BY 1)
LEFT JOIN ({_rank_sum_metrics_sql("usable", "scorer")}) AS areas USING (scorer)
"""

CONFUSION_TABLE_SQL = f"""
WITH {USABLE_SCORES}
SELECT scorer, target AS label, count(*) FILTER (label = target AND prediction = 0) AS pred_0,
    count(*) FILTER (label = target AND prediction = 1) AS pred_1
FROM (SELECT *, unnest([0, 1]) AS target FROM usable) GROUP BY scorer, target
"""

METRICS_BY_LABEL_SQL = f"""
WITH {USABLE_SCORES},
shares AS (
    SELECT *, 1 - count(*) OVER (PARTITION BY scorer, label) / count(*) OVER (PARTITION BY scorer) AS other_share
    FROM usable),
weighed AS (
    SELECT *, if(weighted, other_share, 1) AS w, unnest([0, 1]) AS target
    FROM (SELECT *, unnest([false, true]) AS weighted FROM shares)),
cells AS (
    SELECT scorer, weighted, target,
        sum(w * (label = target AND prediction = target)::INT) AS tp,
        sum(w * (label != target AND prediction = target)::INT) AS fp,
        sum(w * (label = target AND prediction != target)::INT) AS fn,
        sum(w * (label != target AND prediction != target)::INT) AS tn
    FROM weighed GROUP BY ALL)
SELECT scorer, weighted, target AS label, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(fp / nullif(fp + tn, 0), 0) AS fpr, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy
FROM cells
"""

EVALUATION_BY_STATE_SQL = f"""
WITH {USABLE_SCORES},
located AS (
    SELECT * FROM usable
    LEFT JOIN (SELECT DISTINCT id_registro, entidad_residencia AS entidad FROM case_records) USING (id_registro))
{_rank_sum_metrics_sql("located", "scorer, entidad")}
"""

CALIBRATION_BY_SCORER_SQL = f"""
WITH {USABLE_SCORES}
SELECT scorer, least(floor(score * 10), 9)::INT AS band, count(*) AS n, sum(label)::BIGINT AS n_hospitalised,
    avg(score) AS mean_score, avg(label) AS observed_rate, avg((score - label) ^ 2) AS brier
FROM usable GROUP BY 1, 2
"""
