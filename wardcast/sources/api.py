"""Parse raw responses from the open-data API: ``{"nhits": N, "records": [{"fields": {...}}, ...]}``.

A page is valid if its status is 200 and its body is a single complete JSON object with a records array.
A malformed record on a valid page yields nulls without affecting the other records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType, DateType, IntegralType

from wardcast.functions.parsing import (
    with_pushdown_barrier,
    iso_date_sql,
    strict_cast_sql,
    bind_once,
)
from wardcast.schema import CASE_SCHEMA, FULL_NAMES, SHORT_NAMES, SchemaMismatch

# Target data type of each record field, keyed by its API field name.
RECORD_FIELD_TYPES = {
    SHORT_NAMES.get(field.name, field.name): field.dataType for field in CASE_SCHEMA
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one page per JSON response file, using the file modification time as ``fetched_at``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "200 AS status_code",
        "value AS body",
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``outcome`` and its hit, record and missing-record counts, without decoding records."""
    return _add_audit_columns(pages, _parse_page("string")).drop("records")


def explode_audited_records(pages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per record with its ``record_no``, the requested fields and the page's ``outcome``.

    A page without records yields one row with a null ``record_no``. Values that cannot be cast become
    null. Unknown field names raise ``SchemaMismatch`` before any data is read.
    """
    if unknown := [name for name in field_names if name not in RECORD_FIELD_TYPES]:
        raise SchemaMismatch(f"records have no such fields: {unknown}")
    page_columns = ("page_id", "fetched_at", "status_code", "outcome")
    return (
        _add_audit_columns(pages, _decode_page(field_names))
        .select(*page_columns, posexplode_outer("records").alias("position", "record"))
        .selectExpr(
            *page_columns, "position + 1 AS record_no", *_cast_fields_sql(field_names)
        )
    )


def flatten_cases(pages: DataFrame) -> DataFrame:
    """Flatten valid pages into one row per record, with all case columns named as in the case file."""
    records = explode_audited_records(pages, list(RECORD_FIELD_TYPES)).filter(
        "record_no IS NOT NULL"
    )
    return records.drop("status_code", "outcome").withColumnsRenamed(FULL_NAMES)


def parse_pages_and_cases(pages: DataFrame) -> DataFrame:
    """Parse each page once into an audit row followed by its records, as in :func:`flatten_cases`.

    The audit row has a null ``record_no`` and retains the ``body`` only if the page is invalid.
    """
    audited = _add_audit_columns(pages, _decode_page(list(RECORD_FIELD_TYPES)))
    page_columns = (
        "page_id",
        "fetched_at",
        "status_code",
        "body",
        "outcome",
        "n_records",
    )
    exploded = posexplode(concat(array(lit(None)), coalesce("records", array()))).alias(
        "position", "record"
    )
    return (
        audited.withColumn("body", when(col("n_records").isNull(), col("body")))
        .select(*page_columns, exploded)
        .selectExpr(
            *page_columns,
            "nullif(position, 0) AS record_no",
            *_cast_fields_sql(list(RECORD_FIELD_TYPES)),
        )
        .withColumnsRenamed(FULL_NAMES)
    )


def fetched_date() -> Column:
    return col("fetched_at").cast("date")


def _parse_page(record_type: str) -> Column:
    """Parse ``nhits`` and ``records``; return null if the page is invalid or a record is not a ``record_type``."""
    # Spark stops parsing after the first JSON value. Wrapping the body in an envelope forces it to read to
    # the end, which exposes trailing text and extra documents. A body could close the envelope and open
    # another, but it cannot forge the surrounding sentinels, since they hold its own hash.
    body_hash = xxhash64("body")
    envelope = concat(
        lit('{"pages":[{"_seal":'),
        body_hash,
        lit("},"),
        "body",
        lit(',{"_seal":'),
        body_hash,
        lit("}]}"),
    )
    payload = when(col("status_code") == 200, envelope)
    schema = f"pages array<struct<nhits: variant, records: array<{record_type}>, _seal: string>>, corrupt string"

    def extract_page(parsed: Column) -> Column:
        opening, page, closing = (get(parsed["pages"], index) for index in range(3))
        sentinels_match = (opening["_seal"] == closing["_seal"]) & (
            closing["_seal"] == body_hash.cast("string")
        )
        is_single_document = (
            parsed["corrupt"].isNull() & (size(parsed["pages"]) == 3) & sentinels_match
        )
        return when(is_single_document & page["records"].isNotNull(), page)

    return bind_once(from_json(payload, schema, _STRICT_JSON_OPTIONS), extract_page)


def _decode_page(field_names: Sequence[str]) -> Column:
    """Decode a valid page in one pass, falling back to per-record decoding if any record is not an object."""
    fields_ddl = ", ".join(
        f"{name}: {_raw_type(RECORD_FIELD_TYPES[name])}" for name in field_names
    )
    record_type = f"struct<fields: struct<{fields_ddl}>>"

    def decode_record(text: Column, variant: Column) -> Column:
        return when(
            ~schema_of_variant(variant).eqNullSafe("STRING"),
            from_json(text, record_type, _STRICT_JSON_OPTIONS),
        )

    def decode_each_record(page: Column) -> Column:
        # Variants distinguish an object from a string containing one; as text they look identical.
        variants = try_variant_get(
            try_parse_json("body"), "$.records", "array<variant>"
        )
        return page.withField(
            "records",
            zip_with(page["records"], coalesce(variants, array()), decode_record),
        )

    return coalesce(
        _parse_page(record_type), bind_once(_parse_page("string"), decode_each_record)
    )


def _add_audit_columns(pages: DataFrame, parsed_page: Column) -> DataFrame:
    return pages.withColumn("page", with_pushdown_barrier(parsed_page)).selectExpr(
        "* EXCEPT (page)",
        "page.records",
        "if(schema_of_variant(page.nhits) = 'BIGINT', try_cast(page.nhits AS bigint), NULL) AS nhits",
        "bigint(array_size(page.records)) AS n_records",
        "CASE WHEN nhits > n_records THEN nhits - n_records WHEN nhits IS NOT NULL THEN 0 END AS n_missing",
        """CASE WHEN status_code IS NULL THEN 'no_connection'
                WHEN status_code != 200 THEN 'http_error'
                WHEN n_records IS NULL THEN 'malformed'
                WHEN n_records = 0 THEN 'empty'
                WHEN n_records < nhits THEN 'incomplete'
                ELSE 'complete' END AS outcome""",
    )


def _raw_type(data_type: DataType) -> str:
    """Return the type to parse a field as. Integers use variant to distinguish JSON numbers from strings."""
    return "variant" if isinstance(data_type, IntegralType) else "string"


def _cast_fields_sql(field_names: Sequence[str]) -> list[str]:
    return [
        f"{_cast_field_sql(f'record.fields.{name}', RECORD_FIELD_TYPES[name])} AS {name}"
        for name in field_names
    ]


def _cast_field_sql(raw_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return iso_date_sql(raw_expr)
    if isinstance(data_type, IntegralType):
        return f"""
            CASE schema_of_variant({raw_expr})
                WHEN 'BIGINT' THEN try_cast({raw_expr} AS {data_type.simpleString()})
                WHEN 'STRING' THEN {strict_cast_sql(f"string({raw_expr})", "[0-9]+", data_type.simpleString())}
            END"""
    return raw_expr
