"""Column names, coded values and declared schemas of the case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CASE_ID = "id_registro"
OUTCOME = "tipo_paciente"
SEX = "sexo"
AGE = "edad"
PNEUMONIA = "neumonia"
RESULT = "resultado"
STATE = "entidad_residencia"
MUNICIPALITY = "municipio_residencia"
SECTOR = "sector"
SYMPTOM_DATE = "fecha_sintomas"
VISIT_DATE = "fecha_ingreso"
DEATH_DATE = "fecha_defuncion"

UPDATE_ID = "update_id"
PUBLISHED_ON = "fecha_actualizacion"
RECEIVED_AT = "received_at"

# Pre-existing conditions, in table order.
FLAGS = (
    "embarazo",
    "diabetes",
    "epoc",
    "asma",
    "inmunosupresion",
    "hipertension",
    "otra_complicacion",
    "cardiovascular",
    "obesidad",
    "renal_cronica",
    "tabaquismo",
)

# The outcome and the covariates of the standard model, in table order.
MODEL_COLUMNS = (OUTCOME, SEX, AGE, *FLAGS)

# The columns that the open-data service publishes under a shorter name.
SHORT_NAMES = {
    "inmunosupresion": "inmusupr",
    "otra_complicacion": "otra_com",
    STATE: "entidad_res",
    MUNICIPALITY: "municipio_res",
    DEATH_DATE: "fecha_def",
}
FULL_NAMES = {short: full for full, short in SHORT_NAMES.items()}

# Coded values as they appear in the case file. Comparisons always use an exact match.
POSITIVE_RESULT = "Positivo SARS-CoV-2"
HOSPITALISED = "HOSPITALIZADO"
AMBULATORY = "AMBULATORIO"
MALE = "HOMBRE"
YES = "SI"
NO = "NO"


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


CASE_SCHEMA = StructType(
    _fields(LongType(), CASE_ID)
    + _fields(StringType(), OUTCOME, SEX)
    + _fields(IntegerType(), AGE)
    + _fields(StringType(), *FLAGS, PNEUMONIA, RESULT, STATE, MUNICIPALITY, SECTOR)
    + _fields(DateType(), SYMPTOM_DATE, VISIT_DATE, DEATH_DATE)
)
CASE_COLUMNS = tuple(CASE_SCHEMA.names)
CASE_TEXT_COLUMNS = tuple(
    field.name for field in CASE_SCHEMA if field.dataType == StringType()
)

UPDATE_SCHEMA = StructType(
    _fields(LongType(), UPDATE_ID)
    + _fields(DateType(), PUBLISHED_ON)
    + _fields(TimestampNTZType(), RECEIVED_AT)
    + CASE_SCHEMA.fields
)

CSV_LINE_SCHEMA = StructType(
    _fields(LongType(), "line_id", "file_id")
    + _fields(IntegerType(), "line_no")
    + _fields(StringType(), "line")
)

API_PAGE_SCHEMA = StructType(
    _fields(LongType(), "page_id")
    + _fields(TimestampNTZType(), "fetched_at")
    + _fields(IntegerType(), "status_code")
    + _fields(StringType(), "body")
)

SUBJECT_SCHEMA = StructType(
    _fields(LongType(), "subject_id")
    + _fields(TimestampNTZType(), "requested_at")
    + _fields(StringType(), SEX)
    + _fields(IntegerType(), AGE)
    + _fields(StringType(), *FLAGS)
)

TRIAGE_SCORE_SCHEMA = StructType(
    _fields(LongType(), "score_id", CASE_ID)
    + _fields(StringType(), "scorer")
    + _fields(TimestampNTZType(), "scored_at")
    + _fields(DoubleType(), "score")
    + _fields(StringType(), OUTCOME)
)

STATE_LIST_SCHEMA = StructType(_fields(StringType(), "list_name", "entidad"))


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, raising :class:`SchemaMismatch` if any is missing or has the wrong type.

    Columns are never cast, as that would hide upstream errors such as an age arriving as a string.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(*schema.names)
