"""DuckDB SQL for the profiling queries on outcome class, age and pre-existing conditions."""

from itertools import combinations

from wardcast.plans.inputs_sql import (
    COHORT,
    FLAG_NAMES,
    IS_AMBULATORY,
    IS_HOSPITALISED,
    POSITIVES,
    unpivot_sql,
)
from wardcast.schema import FLAGS


def _round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression that rounds a ratio of integers to one decimal place using half-even rounding."""
    tenths = f"(10 * abs({numerator})) // {denominator}"
    twice_remainder = f"2 * ((10 * abs({numerator})) % {denominator})"
    rounds_up = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND ({tenths}) % 2 = 1)"
    return f"sign({numerator}) * ({tenths} + ({rounds_up})::INT) / 10"


_CLASS_COUNTS = f"""count(*) AS n, count(*) FILTER ({IS_HOSPITALISED}) AS n_hospitalised,
    count(*) FILTER ({IS_AMBULATORY}) AS n_ambulatory"""

_GROUPED = f"""{COHORT},
grouped AS (
    SELECT 'all' AS patient_group, id_registro, edad FROM cohort
    UNION ALL SELECT tipo_paciente, id_registro, edad FROM cohort WHERE {IS_HOSPITALISED} OR {IS_AMBULATORY})"""

_FENCED = f"""{_GROUPED},
quartiles AS (
    SELECT patient_group, quantile_cont(edad, 0.25) AS q1, quantile_cont(edad, 0.5) AS median,
        quantile_cont(edad, 0.75) AS q3
    FROM grouped GROUP BY 1),
fenced AS (
    SELECT *, CASE WHEN edad < q1 - 1.5 * (q3 - q1) THEN 'low'
                   WHEN edad > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM grouped JOIN quartiles USING (patient_group))"""

_RATE = """count(*) FILTER (value = 'SI') AS n_with,
    count(*) FILTER (value = 'SI' AND label = 1) AS n_hospitalised, avg(label) FILTER (value = 'SI') AS rate"""

CONDITION_RATES = f"""rates AS (
    SELECT flag, {_RATE} FROM {FLAG_NAMES} LEFT JOIN {unpivot_sql("cohort", FLAGS)} ON flag = column_name GROUP BY 1)"""

COHORT_PROFILE_JOB_SQL = f"""
WITH {COHORT},
long AS (
    SELECT * FROM {unpivot_sql("cohort", ("tipo_paciente", "sexo", *FLAGS))} UNION ALL SELECT *, 'all', 'all' FROM cohort)
SELECT column_name AS feature, value, {_CLASS_COUNTS},
    count(*) / (SELECT count(*) FROM cohort) AS share, avg(label) AS rate, avg(edad) AS mean_edad
FROM long GROUP BY 1, 2
"""

CLASS_BALANCE_SQL = f"""
WITH {COHORT}
SELECT tipo_paciente, count(*) AS n, count(*) / (SELECT count(*) FROM cohort) AS share, avg(edad) AS mean_edad,
    {_round_half_even_sql("sum(edad)", "count(*)")} AS mean_edad_rounded,
    (SELECT avg(1 - label) FROM cohort WHERE {IS_HOSPITALISED} OR {IS_AMBULATORY}) AS balancing_ratio
FROM cohort GROUP BY 1
"""

AGE_HISTOGRAMS_SQL = f"""
WITH {_GROUPED},
spans AS (
    SELECT patient_group, count(*) AS total, (min(edad) = max(edad))::INT / 2 AS margin,
        min(edad) - margin AS lo, max(edad) + margin AS hi, (hi - lo) / 10 AS width
    FROM grouped GROUP BY 1),
filled AS (
    SELECT patient_group, least((10 * (edad - lo))::BIGINT // (hi - lo)::BIGINT, 9) AS bin_no, count(*) AS n
    FROM grouped JOIN spans USING (patient_group) GROUP BY 1, 2)
SELECT patient_group, bin_no::INT AS bin_no, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high,
    coalesce(n, 0) AS n, coalesce(n, 0) / total / width AS density
FROM (SELECT *, unnest(range(10)) AS bin_no FROM spans) LEFT JOIN filled USING (patient_group, bin_no)
"""

AGE_DECADE_HISTOGRAM_SQL = f"""
WITH {COHORT},
bands AS (SELECT (floor(edad / 10) * 10)::INT AS age_from, {_CLASS_COUNTS} FROM cohort GROUP BY 1)
SELECT *, n_hospitalised / nullif(sum(n_hospitalised) OVER (), 0) AS share_hospitalised,
    n_ambulatory / nullif(sum(n_ambulatory) OVER (), 0) AS share_ambulatory, n = max(n) OVER () AS is_largest
FROM bands
"""

AGE_BOX_STATS_SQL = f"""
WITH {_FENCED}
SELECT patient_group, count(*) AS n, avg(edad) AS mean_edad, q1, median, q3,
    min(edad) FILTER (side IS NULL) AS whisker_low, max(edad) FILTER (side IS NULL) AS whisker_high,
    count(side) AS n_outliers
FROM fenced GROUP BY ALL
"""

AGE_OUTLIER_CASES_SQL = f"""
WITH {_FENCED} SELECT patient_group, id_registro, edad, side FROM fenced WHERE side IS NOT NULL
"""

APPROX_AGE_QUARTILES_SQL = f"""
WITH {POSITIVES},
ages AS (
    SELECT entidad, municipio, tipo_paciente, count(*) AS n, list(edad ORDER BY edad) AS sorted
    FROM positives WHERE COLUMNS(['edad', 'tipo_paciente', 'entidad', 'municipio']) IS NOT NULL GROUP BY ALL)
SELECT entidad, municipio, tipo_paciente, n, sorted[ceil(n / 4)::INT] AS q1, sorted[ceil(n / 2)::INT] AS median,
    sorted[ceil(3 * n / 4)::INT] AS q3
FROM ages
"""

COVARIATE_CLASS_TABLES_SQL = f"""
WITH {COHORT}
SELECT column_name AS feature, value, nullif(count(*) FILTER ({IS_HOSPITALISED}), 0) AS hospitalizado,
    nullif(count(*) FILTER ({IS_AMBULATORY}), 0) AS ambulatorio
FROM {unpivot_sql("cohort", ("sexo", *FLAGS, "neumonia"))} WHERE value IS NOT NULL GROUP BY 1, 2
"""

CLASS_SHARE_BY_VALUE_SQL = f"""
WITH {COHORT},
cells AS (
    SELECT column_name AS flag, value, class, count(*) FILTER (tipo_paciente = class) AS n, count(*) AS total
    FROM (SELECT *, unnest((SELECT list(DISTINCT tipo_paciente) FROM cohort)) AS class
          FROM {unpivot_sql("cohort", FLAGS)})
    GROUP BY ALL)
SELECT flag, value, class AS tipo_paciente, n, total, {_round_half_even_sql("100 * n", "total")} AS pct FROM cells
"""

CONDITION_RATES_RANKED_SQL = f"""
WITH {COHORT}, {CONDITION_RATES}
SELECT *, row_number() OVER (ORDER BY rate DESC NULLS LAST, flag)::INT AS rate_rank FROM rates
"""

CONDITION_RATES_BY_STATE_SQL = f"""
WITH {COHORT}, {CONDITION_RATES},
states AS (
    SELECT entidad, column_name AS flag, {_RATE}
    FROM {unpivot_sql("cohort", FLAGS)} WHERE entidad IS NOT NULL GROUP BY 1, 2)
SELECT states.*,
    row_number() OVER (PARTITION BY entidad ORDER BY states.rate DESC NULLS LAST, flag)::INT AS rate_rank,
    rates.rate AS national_rate
FROM states JOIN rates USING (flag)
"""

CONDITION_RATES_BY_AGE_AND_SEX_SQL = f"""
WITH {COHORT}
SELECT (floor(edad / 10) * 10)::INT AS age_from, sexo, column_name AS flag,
    count(*) FILTER (value = 'SI') AS n_with, count(*) FILTER (value = 'NO') AS n_without,
    avg(label) FILTER (value = 'SI') AS rate_with, avg(label) FILTER (value = 'NO') AS rate_without,
    rate_with / nullif(rate_without, 0) AS risk_ratio
FROM {unpivot_sql("cohort", FLAGS)} GROUP BY 1, 2, 3
"""

CONDITION_PAIR_RATES_SQL = f"WITH {COHORT} " + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS flag_a, '{b}' AS flag_b, count(*) AS n_both, count(*) FILTER (label = 1) AS n_hospitalised,
        avg(label) AS rate
    FROM cohort WHERE {a} = 'SI' AND {b} = 'SI'"""
    for a, b in combinations(sorted(FLAGS), 2)
)
