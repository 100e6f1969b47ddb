"""DuckDB SQL for totals and time series by location."""

from wardcast.plans.inputs_sql import IS_HOSPITALISED, POSITIVES


def _top_series_sql(
    entity_col: str, date_col: str, within: str = "0", among: str = "true"
) -> str:
    """Build a time-series subquery for the top ten entities per `within` group, zero-filled across their dates."""
    return f"""(
    WITH counted AS (
        SELECT {within} AS scope, {entity_col} AS entity, {date_col} AS fecha
        FROM positives WHERE {within} IS NOT NULL AND {entity_col} IS NOT NULL AND {among}),
    leaders AS (
        SELECT scope, entity, row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, entity)::INT AS place
        FROM counted GROUP BY 1, 2 QUALIFY place <= 10),
    daily AS (
        SELECT scope, entity, fecha, count(*) AS n
        FROM counted JOIN leaders USING (scope, entity) WHERE fecha IS NOT NULL GROUP BY ALL)
    SELECT scope, entity, fecha, place, coalesce(n, 0) AS n,
        sum(coalesce(n, 0)) OVER (PARTITION BY scope, entity ORDER BY fecha)::BIGINT AS cumulative
    FROM leaders JOIN (SELECT DISTINCT scope, fecha FROM daily) USING (scope)
    LEFT JOIN daily USING (scope, entity, fecha))"""


def _top_states_wide_sql(date_col: str, measure: str) -> str:
    return f"""
    WITH {POSITIVES}
    SELECT fecha, list(entity ORDER BY place) AS states,
        {", ".join(f"max({measure}) FILTER (place = {rank}) AS top_{rank}" for rank in range(1, 11))}
    FROM {_top_series_sql("entidad", date_col)} GROUP BY 1"""


STATE_SERIES_JOB_SQL = f"""
WITH {POSITIVES}
SELECT 'cases' AS series, entity AS entidad, fecha, n, cumulative FROM {_top_series_sql("entidad", "fecha_sintomas")}
UNION ALL SELECT 'deaths', entity, fecha, n, cumulative FROM {_top_series_sql("entidad", "fecha_defuncion")}
"""

STATE_CASES_AND_DEATHS_SQL = f"""
WITH {POSITIVES}
SELECT entidad, count(*) AS n_cases, count(*) FILTER ({IS_HOSPITALISED}) AS n_hospitalised,
    count(fecha_defuncion) AS n_deaths, n_deaths / n_cases AS death_rate
FROM positives GROUP BY 1
"""

DATE_STATE_CONTINGENCY_SQL = f"""
WITH {POSITIVES},
cells AS (
    SELECT coalesce(fecha_sintomas::VARCHAR, 'null') AS fecha, coalesce(entidad, 'null') AS entidad, count(*) AS n
    FROM positives GROUP BY 1, 2),
grid AS (
    SELECT unnest((SELECT list(DISTINCT fecha) FROM cells)) AS fecha, entidad
    FROM (SELECT DISTINCT entidad FROM cells))
SELECT fecha, entidad, coalesce(n, 0) AS n FROM grid LEFT JOIN cells USING (fecha, entidad)
"""

TOP_MUNICIPALITIES_SQL = f"""
WITH {POSITIVES}
SELECT row_number() OVER (ORDER BY count(*) DESC, entidad, municipio)::INT AS place, entidad, municipio,
    count(*) AS n_cases
FROM positives WHERE entidad IS NOT NULL AND municipio IS NOT NULL GROUP BY entidad, municipio QUALIFY place <= 10
"""

TOP_STATES_WIDE_SERIES_SQL = _top_states_wide_sql("fecha_sintomas", "cumulative")

TOP_STATES_DAILY_DEATHS_SQL = _top_states_wide_sql("fecha_defuncion", "n")

TOP_DEATH_STATES_SERIES_SQL = f"""
WITH {POSITIVES}
SELECT entity AS entidad, fecha, place, n, cumulative
FROM {_top_series_sql("entidad", "fecha_defuncion", among="fecha_defuncion IS NOT NULL")}
"""

TOP_MUNICIPALITY_SERIES_SQL = f"""
WITH {POSITIVES}
SELECT scope AS entidad, entity AS municipio, fecha, n, cumulative
FROM {_top_series_sql("municipio", "fecha_sintomas", within="entidad")}
"""

WEEKLY_HOSPITALISATION_RATE_SQL = f"""
WITH {POSITIVES},
weeks AS (
    SELECT entidad, date_trunc('week', fecha_sintomas)::DATE AS week_start, count(*) AS n,
        count(*) FILTER ({IS_HOSPITALISED}) AS n_hospitalised
    FROM positives WHERE COLUMNS(['entidad', 'fecha_sintomas', 'tipo_paciente']) IS NOT NULL GROUP BY 1, 2)
SELECT *, n_hospitalised / n AS rate, sum(n_hospitalised) OVER so_far / sum(n) OVER so_far AS cumulative_rate
FROM weeks WINDOW so_far AS (PARTITION BY entidad ORDER BY week_start)
"""
