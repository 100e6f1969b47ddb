"""DuckDB SQL for the queries over raw CSV lines and API responses."""

from wardcast.jobs.ingest import API_COHORT_FIELDS
from wardcast.plans.inputs_sql import CASE_LIST, IS_POSITIVE
from wardcast.schema import CASE_COLUMNS, CASE_SCHEMA, FULL_NAMES, SHORT_NAMES


def _parse_date_sql(expr: str) -> str:
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def _json_field_sql(name: str, data_type: str) -> str:
    path = f"'$.fields.{SHORT_NAMES.get(name, name)}'"
    expr = f"json_extract_string(record, {path})"
    json_type = f"json_type(record, {path})"
    if data_type == "string":
        return expr
    if data_type == "date":
        return _parse_date_sql(expr)
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT')
        OR ({json_type} = 'VARCHAR' AND regexp_full_match({expr}, '[0-9]+')) THEN try_cast({expr} AS {data_type}) END"""


_TYPED_FIELDS = ", ".join(
    f"try_cast(f[{position}] AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(CASE_SCHEMA, start=1)
)

CHECKED_LINES = f"""split AS (
    SELECT *, line_no = 1 OR line = '' AS skipped,
        [nullif(CASE WHEN raw LIKE '"%'
                     THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE raw END, '')
         FOR raw IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM case_csv_lines),
checked AS (
    SELECT *, {_TYPED_FIELDS},
        CASE WHEN len(f) != 23 THEN 'field_count'
             WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'id_registro'
             WHEN NOT regexp_full_match(f[4], '-?[0-9]{{1,9}}') THEN 'edad'
             WHEN f[21] IS NOT NULL AND {_parse_date_sql("f[21]")} IS NULL THEN 'fecha_sintomas'
             WHEN f[22] IS NOT NULL AND {_parse_date_sql("f[22]")} IS NULL THEN 'fecha_ingreso'
             WHEN f[23] IS NOT NULL AND {_parse_date_sql("f[23]")} IS NULL THEN 'fecha_defuncion' END AS reason
    FROM split)"""

_TYPED_JSON_FIELDS = ", ".join(
    f"{_json_field_sql(field.name, field.dataType.simpleString())} AS {field.name}"
    for field in CASE_SCHEMA
)

API_RECORDS = f"""valid AS (
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document FROM api_pages),
opened AS (
    SELECT *, CASE WHEN json_type(document, '$.records') = 'ARRAY'
                   THEN json_extract(document, '$.records[*]') END AS elements
    FROM valid),
records AS (
    SELECT page_id, fetched_at, record_no::INT AS record_no, {_TYPED_JSON_FIELDS}
    FROM (SELECT page_id, fetched_at, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS record
          FROM opened))"""

CSV_CASE_INGEST_SQL = f"""
WITH {CHECKED_LINES}
SELECT line_id, {CASE_LIST} FROM checked WHERE NOT skipped AND reason IS NULL
"""

CSV_REJECTED_LINES_SQL = f"""
WITH {CHECKED_LINES}
SELECT line_id, file_id, line_no, line, reason FROM checked WHERE NOT skipped AND reason IS NOT NULL
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {CHECKED_LINES},
cells AS (
    SELECT file_id, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS v
    FROM split WHERE NOT skipped AND len(f) = 23)
SELECT file_id, field_no, count(v) AS n_values,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '-?[0-9]+')) THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '-?[0-9]+')) THEN 'bigint'
        WHEN count(v) FILTER (regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN count({_parse_date_sql("v")}) THEN 'date'
        ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_id, field_no
"""

API_RECORDS_FLATTEN_SQL = (
    f"WITH {API_RECORDS} SELECT page_id, record_no, {CASE_LIST} FROM records"
)

API_PAGE_AUDIT_SQL = f"""
WITH {API_RECORDS},
sized AS (
    SELECT page_id, status_code, len(elements) AS n_records,
        CASE WHEN elements IS NOT NULL AND json_type(document, '$.nhits') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(document, '$.nhits') AS BIGINT) END AS nhits
    FROM opened)
SELECT page_id,
    CASE WHEN status_code IS NULL THEN 'no_connection' WHEN status_code != 200 THEN 'http_error'
         WHEN n_records IS NULL THEN 'malformed' WHEN n_records = 0 THEN 'empty'
         WHEN n_records < nhits THEN 'incomplete' ELSE 'complete' END AS outcome,
    nhits, n_records, CASE WHEN nhits IS NOT NULL THEN greatest(nhits - n_records, 0) END AS n_missing
FROM sized
"""

API_COHORT_JOB_SQL = f"""
WITH {API_RECORDS},
chosen AS (
    SELECT page_id, record_no, {", ".join(f"{FULL_NAMES.get(name, name)} AS {name}" for name in API_COHORT_FIELDS)}
    FROM records WHERE {IS_POSITIVE})
SELECT * FROM chosen WHERE COLUMNS(*) IS NOT NULL
"""

API_CASE_RECONCILIATION_SQL = f"""
WITH {API_RECORDS},
paired AS MATERIALIZED (
    SELECT fetched, filed, filed.id_registro IS NOT NULL AS found
    FROM records AS fetched
    LEFT JOIN (SELECT DISTINCT * FROM case_records) AS filed ON fetched.id_registro = filed.id_registro)
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (found AND fetched.{name} IS NOT DISTINCT FROM filed.{name}) AS n_equal,
        count(*) FILTER (found AND fetched.{name} != filed.{name}) AS n_different,
        count(*) FILTER (found AND fetched.{name} IS NOT NULL AND filed.{name} IS NULL) AS n_only_api,
        count(*) FILTER (found AND fetched.{name} IS NULL AND filed.{name} IS NOT NULL) AS n_only_file,
        count(*) FILTER (NOT found) AS n_unmatched
    FROM paired""" for name in CASE_COLUMNS[1:]
)
