"""DuckDB reference SQL for the encodings, splits, class weights and covariate tests."""

from wardcast.plans.inputs_sql import COHORT, unpivot_sql
from wardcast.spec import HOSPITALISATION

_CATEGORICAL = list(HOSPITALISATION.categorical)
_ROW_VALUES = f"[{', '.join(_CATEGORICAL)}]"


def _dictionary_cte(columns) -> str:
    return f"""dictionary AS (
    SELECT column_name, value, count(*) AS n, sum(label) AS events,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT AS code,
        code = count(*) OVER (PARTITION BY column_name) - 1 AS is_last
    FROM {unpivot_sql("cohort", columns)} WHERE value IS NOT NULL GROUP BY 1, 2)"""


_ENCODING = f"""{COHORT}, {_dictionary_cte(_CATEGORICAL)},
indicators AS (
    SELECT column_name, value, list_position({_CATEGORICAL}, column_name) AS column_no,
        (row_number() OVER (ORDER BY column_no, code) - 1)::INT AS slot
    FROM dictionary WHERE NOT is_last),
encoded AS (
    SELECT *, [({_ROW_VALUES}[i.column_no] = i.value)::DOUBLE FOR i IN layout] AS one_hot
    FROM (SELECT *, (SELECT coalesce(list(indicators ORDER BY slot), []) FROM indicators) AS layout FROM cohort))"""

_SCALED_AGE = """CASE WHEN edad IS NOT NULL AND EXISTS (FROM cohort) THEN coalesce(
    (edad::DOUBLE - (SELECT min(edad) FROM cohort)) / (SELECT nullif(max(edad::DOUBLE) - min(edad), 0) FROM cohort),
    0.5) END"""

# Requires an `observations(name, category, label)` CTE. The p-value is one minus the series expansion
# of the regularised lower incomplete gamma function.
_CHI_SQUARE = """cells AS (
    SELECT name, category, target, count(*) FILTER (label = target) AS observed,
        count(*) * sum(observed) OVER (PARTITION BY name, target) / (SELECT count(*) FROM cohort) AS expected
    FROM (SELECT *, unnest((SELECT list(DISTINCT label) FROM cohort)) AS target FROM observations)
    GROUP BY 1, 2, 3),
statistics AS (
    SELECT name, sum((observed - expected) ^ 2 / expected) AS statistic,
        ((count(DISTINCT category) - 1) * (count(DISTINCT target) - 1))::INT AS dof
    FROM cells GROUP BY 1),
tests AS (
    SELECT *, CASE WHEN dof = 0 OR statistic = 0 THEN 1 ELSE greatest(0, 1 - list_sum(
        [exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
         FOR k IN range(statistic::BIGINT + 200)])) END AS p
    FROM statistics)"""

CATEGORY_INDEX_SQL = f"""
WITH {COHORT}, {_dictionary_cte(["tipo_paciente", *_CATEGORICAL])}
SELECT column_name, value, n, code, is_last FROM dictionary
"""

SPARSE_FEATURE_VECTORS_SQL = f"""
WITH {_ENCODING}, dense AS (SELECT *, list_append(one_hot, edad::DOUBLE) AS features FROM encoded)
SELECT id_registro, label, len(features)::INT AS n_features,
    [slot::INT FOR slot IN range(len(features)) IF features[slot + 1] != 0] AS slots,
    [entry FOR entry IN features IF entry != 0] AS entries
FROM dense
"""

SCALED_FEATURE_VECTORS_SQL = f"""
WITH {_ENCODING} SELECT id_registro, label, list_append(one_hot, {_SCALED_AGE}) AS features FROM encoded
"""

SUBJECT_ENCODING_SQL = f"""
WITH {_ENCODING},
coded AS (
    SELECT subject_id, count(*) FILTER (code IS NULL)::INT AS n_unknown,
        list(coalesce(code, n_levels, 0)::INT ORDER BY list_position({_CATEGORICAL}, column_name)) AS codes
    FROM {unpivot_sql("test_subjects", _CATEGORICAL)}
    LEFT JOIN dictionary USING (column_name, value)
    LEFT JOIN (SELECT column_name, count(*) AS n_levels FROM dictionary GROUP BY 1) USING (column_name)
    GROUP BY 1)
SELECT subject_id, codes, n_unknown, {_SCALED_AGE} AS edad_scaled FROM test_subjects JOIN coded USING (subject_id)
"""

KEYED_HOLDOUT_SPLIT_SQL = f"""
WITH {COHORT}
SELECT id_registro, label,
    if((id_registro % 1000003 + 1000003) % 1000003 * 2654435761 % 1000 < 700, 'train', 'test') AS side
FROM cohort
"""

CLASS_WEIGHTS_SQL = f"""
WITH {COHORT}
SELECT id_registro, label, 1 - count(*) OVER (PARTITION BY label) / count(*) OVER () AS class_weight FROM cohort
"""

CHISQ_VARIABLE_TESTS_SQL = f"""
WITH {COHORT},
observations AS (
    SELECT column_name AS name, value AS category, label FROM {unpivot_sql("cohort", HOSPITALISATION.covariates)}),
{_CHI_SQUARE}
SELECT name AS column_name, statistic, dof, round(p, 6) AS p_value, p < 0.05 AS significant FROM tests
"""

CHISQ_FEATURE_SELECTION_SQL = f"""
WITH {_ENCODING},
observations AS (
    SELECT unnest(range(len(one_hot) + 1)) AS name, unnest(list_append(one_hot, edad)) AS category, label
    FROM encoded),
{_CHI_SQUARE}
SELECT coalesce(column_name || '=' || value, 'edad') AS feature, name::INT AS slot, statistic, dof,
    p < 0.05 AS selected,
    CASE WHEN p < 0.05 THEN (count(*) FILTER (p < 0.05) OVER (ORDER BY name) - 1)::INT END AS new_slot
FROM tests LEFT JOIN indicators ON name = indicators.slot
"""

CHISQ_TOP_FEATURES_SQL = f"""
WITH {COHORT}, {_dictionary_cte([*_CATEGORICAL, "sector", "entidad_residencia", "municipio_residencia"])},
fourfold AS (
    SELECT column_name || '=' || value AS feature, n AS n_with, events::DOUBLE AS a, n - a AS b,
        (SELECT sum(label) FROM cohort) - a AS c, (SELECT sum(1 - label) FROM cohort) - b AS d
    FROM dictionary WHERE NOT is_last),
tested AS (
    SELECT *, coalesce((a + b + c + d) * (a * d - b * c) ^ 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0)
        AS statistic
    FROM fourfold)
SELECT feature, row_number() OVER (ORDER BY round(statistic, 6) DESC, feature)::INT AS place, n_with, statistic
FROM tested QUALIFY place <= 50
"""

# The p-value is one minus the power series of the regularised incomplete beta function.
AGE_ANOVA_TEST_SQL = f"""
WITH {COHORT},
centred AS (SELECT *, avg(edad) OVER (PARTITION BY label) AS own, avg(edad) OVER () AS overall FROM cohort),
squares AS (
    SELECT count(*) FILTER (label = 0) AS n_0, count(*) FILTER (label = 1) AS n_1,
        avg(edad) FILTER (label = 0) AS mean_0, avg(edad) FILTER (label = 1) AS mean_1, count(*) - 2 AS dof,
        CASE WHEN n_0 * n_1 > 0 THEN dof * sum((own - overall) ^ 2) / nullif(sum((edad - own) ^ 2), 0) END AS f
    FROM centred),
tested AS (
    SELECT *, CASE WHEN f = 0 THEN 1 WHEN f > 0 THEN greatest(0, 1 - list_sum(
        [exp(lgamma(dof / 2 + k + 0.5) - lgamma(dof / 2) - lgamma(k + 1.5)
             + (k + 0.5) * ln(f / (dof + f)) + dof / 2 * ln(dof / (dof + f)))
         FOR k IN range((f + 40 * f / dof)::BIGINT + 200)])) END AS p
    FROM squares)
SELECT n_0, n_1, mean_0, mean_1, f AS f_statistic, round(p, 6) AS p_value, coalesce(p < 0.05, false) AS selected
FROM tested
"""
