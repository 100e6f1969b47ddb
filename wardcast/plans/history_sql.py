"""DuckDB SQL for the expected results of the history table and case versioning queries."""

from wardcast.plans.ingest_sql import API_RECORDS
from wardcast.plans.inputs_sql import (
    CASE_LIST,
    IS_COMPLETE,
    IS_POSITIVE,
    MODEL_LIST,
    LATEST_PER_CASE,
)

_LAST_DAY = "(SELECT max(fecha_actualizacion) FROM case_updates)"
_VERSIONS = "versions AS (SELECT * FROM case_records UNION ALL BY NAME SELECT * FROM case_updates)"

DAILY_HISTORY_JOB_SQL = """
WITH runs AS (SELECT DISTINCT fecha_actualizacion AS run_date FROM case_updates ORDER BY 1 DESC LIMIT 3)
SELECT update_id, id_registro, resultado, tipo_paciente, fecha_actualizacion AS particion,
    greatest(fecha_actualizacion, (SELECT min(run_date) FROM runs)) AS loaded_on
FROM case_updates
"""

API_HISTORY_LOAD_SQL = f"""
WITH {API_RECORDS}
SELECT fetched_at::DATE AS particion, count(DISTINCT page_id) AS n_pages, count(*) AS n_records,
    count(DISTINCT id_registro) AS n_cases, count(*) FILTER ({IS_POSITIVE}) AS n_positive
FROM records GROUP BY 1
"""

HISTORY_DAY_OVERWRITE_SQL = """
WITH feed AS (
    SELECT *, fecha_actualizacion AS particion, received_at::DATE > fecha_actualizacion AS late FROM case_updates),
worst AS (SELECT particion FROM feed WHERE late GROUP BY 1 ORDER BY count(*) DESC, particion LIMIT 1)
SELECT particion, count(*) AS n_rows, count(DISTINCT id_registro) AS n_cases, count(*) FILTER (late) AS n_late
FROM feed WHERE NOT late OR particion IN (SELECT particion FROM worst) GROUP BY 1
"""

HISTORY_LATE_BACKFILL_SQL = f"""
WITH feed AS (SELECT *, received_at::DATE <= {_LAST_DAY} - 7 AS early FROM case_updates)
SELECT fecha_actualizacion AS particion, count(DISTINCT update_id) FILTER (early) AS n_before,
    count(DISTINCT update_id) FILTER (NOT early) AS n_added, count(DISTINCT update_id) AS n_after
FROM feed GROUP BY 1
"""

HISTORY_WINDOW_SLICE_SQL = f"""
SELECT slice_name, fecha_actualizacion AS particion, update_id, id_registro, resultado, tipo_paciente
FROM case_updates JOIN (VALUES ('day', 0), ('week', 6)) AS slices(slice_name, days_back)
    ON fecha_actualizacion >= {_LAST_DAY} - days_back
"""

CURRENT_CASES_UPSERT_SQL = (
    f"WITH {_VERSIONS} SELECT {CASE_LIST}, update_id FROM versions {LATEST_PER_CASE}"
)

COHORT_AS_OF_DAY_SQL = f"""
WITH {_VERSIONS},
known AS (
    SELECT * FROM versions
    WHERE update_id IS NULL OR greatest(fecha_actualizacion, received_at::DATE) <= {_LAST_DAY} - 14
    {LATEST_PER_CASE})
SELECT id_registro, update_id, {MODEL_LIST} FROM known WHERE {IS_POSITIVE} AND {IS_COMPLETE}
"""

PUBLISHED_POSITIVES_BY_DAY_SQL = f"""
WITH {_VERSIONS},
days AS (SELECT DISTINCT fecha_actualizacion AS fecha FROM case_updates),
standing AS (
    SELECT fecha, resultado, entidad_residencia, fecha_defuncion
    FROM days JOIN versions ON coalesce(fecha_actualizacion, DATE '0001-01-01') <= fecha
    QUALIFY row_number() OVER (
        PARTITION BY fecha, id_registro ORDER BY fecha_actualizacion DESC NULLS LAST, update_id DESC) = 1)
SELECT fecha, entidad_residencia AS entidad, count(*) AS n_positive, count(fecha_defuncion) AS n_deaths
FROM standing WHERE {IS_POSITIVE} AND entidad_residencia IS NOT NULL GROUP BY 1, 2
"""
