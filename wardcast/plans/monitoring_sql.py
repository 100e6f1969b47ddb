"""DuckDB SQL for covariate drift in the scored subjects."""

from wardcast.plans.inputs_sql import COHORT, unpivot_sql
from wardcast.spec import HOSPITALISATION


def _unpivot_covariates_sql(table: str) -> str:
    return unpivot_sql(
        f"(SELECT * REPLACE (floor(edad / 10)::INT AS edad) FROM {table})",
        HOSPITALISATION.covariates,
    )


SUBJECT_COVARIATE_DRIFT_SQL = f"""
WITH {COHORT},
known AS (
    SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS known_share
    FROM {_unpivot_covariates_sql("cohort")} GROUP BY 1, 2),
asked AS (SELECT requested_at::DATE AS fecha, column_name, value FROM {_unpivot_covariates_sql("test_subjects")}),
days AS (SELECT fecha, column_name, count(*) AS n_subjects, count(value) AS n_filled FROM asked GROUP BY ALL),
seen AS (SELECT fecha, column_name, value, count(*) AS n FROM asked WHERE value IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT * FROM seen
    FULL JOIN (SELECT fecha, known.* FROM days JOIN known USING (column_name)) USING (fecha, column_name, value))
SELECT fecha, column_name, n_subjects, n_subjects - n_filled AS n_null,
    coalesce(sum(n) FILTER (known_share IS NULL), 0)::BIGINT AS n_unseen,
    CASE WHEN n_filled > 0 AND count(known_share) > 0
         THEN sum(abs(coalesce(n / n_filled, 0) - coalesce(known_share, 0))) / 2 END AS distance
FROM days LEFT JOIN cells USING (fecha, column_name) GROUP BY fecha, column_name, n_subjects, n_filled
"""
