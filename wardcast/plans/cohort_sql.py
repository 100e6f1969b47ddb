"""DuckDB reference SQL for the cohort and case file audit queries."""

from wardcast.plans.inputs_sql import (
    COHORT,
    IS_POSITIVE,
    MODEL_LIST,
    POSITIVES,
    unpivot_sql,
)
from wardcast.schema import CASE_COLUMNS, CASE_TEXT_COLUMNS

POSITIVE_COHORT_SQL = f"WITH {COHORT} SELECT id_registro, {MODEL_LIST} FROM cohort"

FIRST_CASES_PREVIEW_SQL = f"{POSITIVE_COHORT_SQL} ORDER BY id_registro LIMIT 10"

NULL_COUNTS_BY_COLUMN_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS n_null,
        count(*) FILTER ({IS_POSITIVE}) AS n_positive,
        count(*) FILTER ({IS_POSITIVE} AND {name} IS NULL) AS n_null_positive
    FROM case_records""" for name in CASE_COLUMNS)

COHORT_ATTRITION_SQL = f"""
WITH {POSITIVES}, {COHORT},
sizes AS (
    SELECT (SELECT count(*) FROM case_records) AS n_rows, (SELECT count(*) FROM positives) AS n_positive,
        (SELECT count(*) FROM cohort) AS n_cohort)
SELECT n_rows, n_rows - n_positive AS n_not_positive, n_positive - n_cohort AS n_removed, n_cohort,
    (n_positive - n_cohort) / nullif(n_positive, 0) AS removed_share
FROM sizes
"""

DISTINCT_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS n FROM {unpivot_sql("case_records", CASE_TEXT_COLUMNS)} GROUP BY 1, 2
"""

CASES_IN_STATE_LISTS_SQL = f"""
WITH {POSITIVES}
SELECT list_name, id_registro, entidad_residencia, fecha_sintomas, fecha_defuncion
FROM positives JOIN (SELECT DISTINCT * FROM state_lists) USING (entidad)
"""
