"""Jobs that load raw CSV and landed API responses into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardcast import files
from wardcast.operators.cohort import attrition, positives, register_temp_view
from wardcast.runtime import materialise
from wardcast.schema import RESULT
from wardcast.sinks.report import Report, write_report
from wardcast.sources import api, case_csv
from wardcast.sources.tables import read_or_empty

API_COHORT_VIEW = "api_cohort"

# API field names used by the study, in table column order.
API_COHORT_FIELDS = (
    "inmusupr",
    "tipo_paciente",
    "cardiovascular",
    "neumonia",
    "hipertension",
    "otra_com",
    "epoc",
    "asma",
    "tabaquismo",
    "embarazo",
    "sexo",
    "obesidad",
    "fecha_sintomas",
    "diabetes",
    "edad",
    "fecha_ingreso",
    "renal_cronica",
    "resultado",
)


def load_case_csv(validated_df: DataFrame, output: str) -> Report:
    """Store validated CSV lines as typed ``cases`` and a ``quarantine`` of rejected lines with their raw text.

    They are the partitions ``status=accepted`` and ``status=rejected`` of ``output/lines``, so one
    pass over the input writes both.
    """
    records = case_csv.prepare_for_storage(case_csv.records(validated_df))
    location = files.join(output, "lines")
    records.write.partitionBy("status").parquet(location)
    stored_df = read_or_empty(validated_df.sparkSession, location, records.schema)
    return {
        "cases": case_csv.accepted(stored_df),
        "quarantine": case_csv.rejected(stored_df),
    }


def build_api_cohort(
    pages: DataFrame, output: str, fields: Sequence[str] = API_COHORT_FIELDS
) -> Report:
    """Write the ``cohort`` of positive cases with no null fields, and register it as the temp view ``api_cohort``.

    ``attrition`` counts the records dropped for nulls; ``unusable_pages`` lists the failed,
    malformed and empty responses.
    """
    required_fields = list(dict.fromkeys((*fields, RESULT)))
    audited_df = materialise(api.explode_audited_records(pages, required_fields))
    records = audited_df.filter("record_no IS NOT NULL")
    tables = {
        "cohort": positives(records).select("page_id", "record_no", *fields).dropna(),
        "attrition": attrition(records.withColumn("n", lit(1)), fields),
        "unusable_pages": audited_df.filter("record_no IS NULL").drop(
            "record_no", *required_fields
        ),
    }
    report = write_report(tables, output)
    return report | {"cohort": register_temp_view(report["cohort"], API_COHORT_VIEW)}
