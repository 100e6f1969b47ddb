"""DuckDB SQL for the input CTEs and predicates shared across queries."""

from wardcast.schema import CASE_COLUMNS, FLAGS, MODEL_COLUMNS

CASE_LIST = ", ".join(CASE_COLUMNS)
MODEL_LIST = ", ".join(MODEL_COLUMNS)
FLAG_NAMES = f"(SELECT unnest({list(FLAGS)}) AS flag)"

IS_POSITIVE = "resultado = 'Positivo SARS-CoV-2'"
IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in MODEL_COLUMNS)
IS_HOSPITALISED = "tipo_paciente = 'HOSPITALIZADO'"
IS_AMBULATORY = "tipo_paciente = 'AMBULATORIO'"

POSITIVES = f"""positives AS (
    SELECT *, entidad_residencia AS entidad, municipio_residencia AS municipio
    FROM case_records WHERE {IS_POSITIVE})"""

COHORT = f"""cohort AS (
    SELECT *, entidad_residencia AS entidad, ({IS_HOSPITALISED})::INT AS label
    FROM case_records WHERE {IS_POSITIVE} AND {IS_COMPLETE})"""

USABLE_SCORES = f"""usable AS (
    SELECT *, ({IS_HOSPITALISED})::INT AS label, (score > 0.5)::INT AS prediction
    FROM triage_scores WHERE tipo_paciente IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score))"""

LATEST_PER_CASE = """QUALIFY row_number() OVER (
    PARTITION BY id_registro ORDER BY fecha_actualizacion DESC NULLS LAST, update_id DESC) = 1"""


def unpivot_sql(table: str, columns) -> str:
    """Build a subquery that unpivots columns into `column_name` and string `value`, keeping the original columns."""
    selects = (
        f"SELECT *, '{name}' AS column_name, {name}::VARCHAR AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"
