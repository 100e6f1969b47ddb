"""DuckDB SQL for the expected final results of the streaming queries, regardless of micro-batch boundaries."""

from wardcast.plans.ingest_sql import API_RECORDS, CHECKED_LINES
from wardcast.plans.inputs_sql import (
    IS_COMPLETE,
    IS_HOSPITALISED,
    IS_POSITIVE,
    LATEST_PER_CASE,
    POSITIVES,
    USABLE_SCORES,
)
from wardcast.plans.profile_sql import CONDITION_RATES

STREAM_CSV_INGEST_SQL = f"""
WITH {CHECKED_LINES}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (skipped) AS n_skipped,
    count(*) FILTER (NOT skipped AND reason IS NULL) AS n_accepted,
    count(*) FILTER (NOT skipped AND reason IS NOT NULL) AS n_rejected,
    count(*) FILTER (NOT skipped AND reason IS NULL AND NOT ({IS_COMPLETE})) AS n_incomplete
FROM checked GROUP BY 1
"""

STREAM_API_INGEST_SQL = f"""
WITH {API_RECORDS},
found AS (SELECT page_id, count(*) AS n, count(*) FILTER ({IS_POSITIVE}) AS positives FROM records GROUP BY 1)
SELECT fetched_at::DATE AS fecha, count(*) AS n_pages, count(*) FILTER (elements IS NULL) AS n_failed,
    coalesce(sum(n), 0)::BIGINT AS n_records, coalesce(sum(positives), 0)::BIGINT AS n_positive
FROM opened LEFT JOIN found USING (page_id) GROUP BY 1
"""

STREAM_CURRENT_CASES_SQL = f"""
SELECT id_registro, update_id, fecha_actualizacion, resultado, tipo_paciente, entidad_residencia, fecha_defuncion,
    count(DISTINCT update_id) OVER (PARTITION BY id_registro) AS n_versions
FROM case_updates {LATEST_PER_CASE}
"""

STREAM_STATE_SERIES_SQL = f"""
WITH {POSITIVES},
happenings AS (
    SELECT entidad, fecha_sintomas AS fecha, false AS death FROM positives
    UNION ALL SELECT entidad, fecha_defuncion, true FROM positives),
daily AS (
    SELECT entidad, fecha, count(*) FILTER (NOT death) AS n_cases, count(*) FILTER (death) AS n_deaths
    FROM happenings WHERE entidad IS NOT NULL AND fecha IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(n_cases) OVER so_far::BIGINT AS cumulative_cases, sum(n_deaths) OVER so_far::BIGINT AS cumulative_deaths
FROM daily WINDOW so_far AS (PARTITION BY entidad ORDER BY fecha)
"""

STREAM_CONDITION_RATES_SQL = f"""
WITH cohort AS (
    SELECT *, ({IS_HOSPITALISED})::INT AS label FROM (SELECT * FROM case_updates {LATEST_PER_CASE})
    WHERE {IS_POSITIVE} AND {IS_COMPLETE}),
{CONDITION_RATES}
SELECT * FROM rates
"""

STREAM_DAILY_CONFUSION_SQL = f"""
WITH {USABLE_SCORES}
SELECT scorer, scored_at::DATE AS fecha,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    avg((label = prediction)::INT) AS accuracy
FROM (SELECT DISTINCT * FROM usable) GROUP BY 1, 2
"""
