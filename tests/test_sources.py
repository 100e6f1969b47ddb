"""Tests for the CSV and JSON API sources. All cases and malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.invented import (
    CSV_HEADER,
    make_case,
    csv_line,
    make_dataframe,
    page,
    record,
    subject,
)
from wardcast.jobs.ingest import API_COHORT_FIELDS, build_api_cohort, load_case_csv
from wardcast.jobs.modelling import report_inference_on_csv
from wardcast.runtime import CHECKPOINT_SETTING
from wardcast.schema import CASE_COLUMNS, SUBJECT_SCHEMA, SchemaMismatch, enforce_schema
from wardcast.sources import api, case_csv, csv_files


def test_reads_csv_directory_without_altering_values(spark, tmp_path):
    cases = [
        make_case(1, entidad_residencia='RÍO "A", B'),
        make_case(2, edad=None, sector=" x "),
        make_case(3),
        make_case(3),
    ]
    crlf_csv = "\r\n".join([CSV_HEADER, csv_line(cases[0]), "", csv_line(cases[1])])
    (tmp_path / "a.csv").write_bytes(crlf_csv.encode("utf-8-sig"))
    concatenated_csv = "\n".join(
        [CSV_HEADER, csv_line(cases[2], csv.QUOTE_ALL), CSV_HEADER, csv_line(cases[3])]
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(concatenated_csv.encode()))

    validated_df = csv_files.read_case_csv(spark, tmp_path.as_uri())
    assert_same_rows(
        case_csv.accepted(validated_df).select(*CASE_COLUMNS),
        make_dataframe(spark, "case_records", cases).collect(),
    )
    assert case_csv.rejected(validated_df).isEmpty()


def test_maps_columns_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ORIGEN,EDAD,OTRA COM,TIPO PACIENTE\nx,61,SI,HOSPITALIZADO\n"
    )
    validated_df = csv_files.read_case_csv(spark, str(tmp_path), required=["edad"])
    actual_df = case_csv.accepted(validated_df).select(
        "edad", "otra_complicacion", "tipo_paciente", "sexo"
    )
    assert_same_rows(actual_df, [(61, "SI", "HOSPITALIZADO", None)])


def test_missing_required_column_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER.replace("DIABETES", "OTHER"))
    with pytest.raises(SchemaMismatch, match="diabetes"):
        csv_files.read_case_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [False, True])
def test_parses_each_file_with_its_own_header(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("EDAD,DIABETES,ASMA,ORIGEN\n1,SI,NO,x\n4,SI\n")
    (tmp_path / "b b.csv").write_text(
        '\n"EDAD",ASMA,DIABETES,FUENTE\n2,NO,SI,y\n', encoding="utf-8-sig"
    )
    (tmp_path / "c.csv").write_text(
        "STATUS,DIABETES,EDAD\nz,SI,3\nSTATUS,DIABETES,EDAD\nz,SI,5,\n"
    )
    (tmp_path / "empty.csv").touch()
    validated_df = csv_files.read_case_csv(
        spark, str(tmp_path), ["diabetes"], multiline
    )
    actual_df = case_csv.accepted(validated_df).select(
        "edad", "diabetes", "asma", "origen", "fuente", "status_"
    )
    expected = [
        (1, "SI", "NO", "x", None, None),
        (2, "SI", "NO", None, "y", None),
        (3, "SI", None, None, None, "z"),
    ]
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        case_csv.rejected(validated_df).select("reason"), [("field_count",)] * 2
    )


def test_codegen_for_mixed_headers_stays_under_jit_limit(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        f"{CSV_HEADER}\n{csv_line(make_case(1))}\n{csv_line(make_case(None))}"
    )
    lines_without_id = (
        ",".join(line.split(",")[:0:-1])
        for line in (CSV_HEADER, csv_line(make_case(2)))
    )
    (tmp_path / "b.csv").write_text("\n".join(lines_without_id))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    records_df = case_csv.records(
        csv_files.read_case_csv(session, str(tmp_path), multiline=True)
    )
    assert_same_rows(
        records_df.select("id_registro", "reason"),
        [(1, None), (None, "id_registro"), (None, None)],
    )
    records_df.explain("codegen")
    jit_method_size_limit = 8_000
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < jit_method_size_limit
    )


def test_duplicate_column_error_includes_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("EDAD,ASMA")
    (tmp_path / "b.csv").write_text("EDAD,ASMA,asma")
    with pytest.raises(SchemaMismatch, match=r"b.csv repeats \['asma'\]"):
        csv_files.read_case_csv(spark, str(tmp_path), ["edad"])


def test_column_order_change_within_file_raises(spark, tmp_path):
    lines = [
        CSV_HEADER,
        csv_line(make_case()),
        CSV_HEADER.replace("EPOC,ASMA", "ASMA,EPOC"),
        csv_line(make_case()),
    ]
    (tmp_path / "joined.csv").write_text("\n".join(lines))
    with pytest.raises(PySparkException, match="change their order"):
        case_csv.accepted(csv_files.read_case_csv(spark, str(tmp_path))).collect()


def test_multiline_preserves_quoted_line_breaks(spark, tmp_path):
    municipalities = ["two\nlines", 'a "b",\r\n\nc\rd', " #e\\ ", "\n"]
    cases = [
        make_case(case_id, municipio_residencia=name)
        for case_id, name in enumerate(municipalities)
    ]
    (tmp_path / "a.csv").write_bytes(
        "\n".join(
            [CSV_HEADER, *(csv_line(row, csv.QUOTE_ALL) for row in cases)]
        ).encode()
    )
    validated_df = csv_files.read_case_csv(spark, str(tmp_path), multiline=True)
    assert_same_rows(
        case_csv.records(validated_df).select(*CASE_COLUMNS),
        make_dataframe(spark, "case_records", cases).collect(),
    )


def session_with_block_size(spark, n_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    return session


@pytest.mark.parametrize("place", ["one line", "two\nlines"])
def test_splits_large_multiline_file_across_partitions(spark, tmp_path, place):
    cases = [
        make_case(case_id, municipio_residencia="x" if case_id % 50 else place)
        for case_id in range(2_000)
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *(csv_line(row, csv.QUOTE_ALL) for row in cases)])
    )
    actual_df = case_csv.accepted(
        csv_files.read_case_csv(
            session_with_block_size(spark, 16_000), str(tmp_path), multiline=True
        )
    )
    rows = actual_df.select(*CASE_COLUMNS, spark_partition_id().alias("task")).collect()
    assert_same_rows(
        make_dataframe(spark, "case_records", cases), [row[:-1] for row in rows]
    )
    assert max(Counter(row.task for row in rows).values()) < len(cases) / 2


def test_preserves_records_spanning_split_boundaries(spark, tmp_path):
    single_line_fields = [
        "",
        "a",
        '5" tall',
        '""',
        '" #b\\ "',
        '"c""d"',
        '","',
        '"\uffff"',
        f'"{"," * 40}"',
    ]
    multiline_fields = [
        '"\n"',
        '"\r"',
        '"e,\r\n""f"",\n\n"',
        '"\n,"',
        '"""\n"""',
        '"' + "longer than a block\n" * 30 + '"',
    ]
    rng, expected = random.Random(0), []
    for file_name, line_ending in {
        "a a.csv": "\n",
        "b%.csv": "\r\n",
        "c.csv": "\r",
        "d.csv": "\r\n",
    }.items():
        fields = (
            single_line_fields
            if file_name == "d.csv"
            else single_line_fields + multiline_fields
        )
        records = [",".join([str(age), *rng.choices(fields, k=2)]) for age in range(40)]
        content = line_ending.join(["EDAD,SEXO,SECTOR", *records])
        (tmp_path / file_name).write_bytes(content.encode())
        _, *rows = csv.reader(io.StringIO(content, newline=""))
        expected += [
            (int(age), sex or None, sector or None) for age, sex, sector in rows
        ]
    validated_df = csv_files.read_case_csv(
        session_with_block_size(spark, 200), str(tmp_path), ["edad"], multiline=True
    )
    assert_same_rows(
        case_csv.records(validated_df).select("edad", "sexo", "sector"), expected
    )


def test_rejected_multiline_records_keep_raw_text(spark, tmp_path):
    reason_by_record = {'"N/D","a\r\nb"': "edad", '"3,unclosed\n4,d': "field_count"}
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(["EDAD,SEXO", "1,c", *reason_by_record]).encode())
    )
    validated_df = csv_files.read_case_csv(
        spark, str(tmp_path), ["edad"], multiline=True
    )
    assert_same_rows(
        case_csv.records(validated_df).select("line", "reason"),
        [("1,c", None), *reason_by_record.items()],
    )


def test_infers_extra_column_types_across_files_for_modelling(spark, tmp_path):
    dose_outcomes = (
        [(0, "AMBULATORIO")] * 4
        + [(0, "HOSPITALIZADO")]
        + [(2, "AMBULATORIO"), (2, "HOSPITALIZADO")] * 2
    )
    (tmp_path / "in").mkdir()
    lines = [
        f"{outcome},40,{dose},1,2020-01-01,7" for dose, outcome in dose_outcomes
    ] + ["AMBULATORIO,N/D,many,,,"]
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join(["TIPO PACIENTE,EDAD,DOSIS 1,PESO,ALTA,CLAVE", *lines])
    )
    (tmp_path / "in" / "b.csv").write_text(
        "CLAVE,PESO,DOSIS 1,TIPO PACIENTE\n7b,1.5E-4,,AMBULATORIO"
    )
    report = report_inference_on_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), "tipo_paciente ~ dosis_1"
    )
    expected_types = {
        "dosis_1": "int",
        "peso": "double",
        "alta": "date",
        "clave": "string",
    }
    assert_same_rows(report["column_types"], expected_types.items())
    assert_same_rows(report["input"], [(11, 1, 1, 9)])
    expected_terms = [
        ("intercept", math.log(1 / 4), math.sqrt(1 / 4 + 1)),
        ("dosis_1", math.log(4) / 2, math.sqrt(9 / 4) / 2),
    ]
    assert_same_rows(
        report["terms"].select("term", "estimate", "std_error"), expected_terms
    )


def test_non_formula_columns_are_validated_but_not_checkpointed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path / "shared"))
    cases = [
        make_case(edad=age, tipo_paciente=outcome)
        for age in (30, 60)
        for outcome in ("AMBULATORIO", "HOSPITALIZADO")
    ]
    lines = [
        f"{csv_line(row)},7"
        for row in (*cases, make_case(fecha_defuncion="9999-99-99"))
    ]
    (tmp_path / "a.csv").write_text("\n".join([f"{CSV_HEADER},DOSIS", *lines]))
    report = report_inference_on_csv(
        session, str(tmp_path / "a.csv"), str(tmp_path / "out"), "tipo_paciente ~ edad"
    )
    assert_same_rows(report["input"], [(5, 1, 0, 4)])
    assert_same_rows(report["column_types"], [("dosis", "int")])
    checkpointed_columns = {
        name
        for file in (tmp_path / "shared").rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert checkpointed_columns.intersection(CASE_COLUMNS) == {"tipo_paciente", "edad"}


def test_quarantines_invalid_lines_with_raw_text_and_first_error(spark, tmp_path):
    reason_by_line = {
        csv_line(make_case())[:25]: "field_count",
        csv_line(make_case(None, edad="N/D")): "id_registro",
        csv_line(make_case(edad="45.5", fecha_sintomas="15/06/2020")): "edad",
        csv_line(make_case(fecha_defuncion="9999-99-99")): "fecha_defuncion",
    }
    (tmp_path / "cases.csv").write_text(
        "\n".join([CSV_HEADER, *reason_by_line, csv_line(make_case(7))])
    )
    report = load_case_csv(
        csv_files.read_case_csv(spark, str(tmp_path / "cases.csv")),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        report["quarantine"].select("line", "reason"), reason_by_line.items()
    )
    assert_same_rows(report["cases"].select("id_registro"), [(7,)])


def test_reads_response_files_as_pages(spark, tmp_path):
    body = page(1, [record(make_case(5, entidad_residencia="RÍO"))])["body"].replace(
        ", ", ",\n"
    )
    (tmp_path / "whole.json").write_text(body)
    (tmp_path / "cut.json").write_text(body[:-9])
    pages_df = api.read_response_files(spark, str(tmp_path))
    assert_same_rows(
        api.audit_pages(pages_df).select("outcome"), [("complete",), ("malformed",)]
    )
    assert_same_rows(
        api.flatten_cases(pages_df).select("id_registro", "entidad_residencia"),
        [(5, "RÍO")],
    )


def test_rejects_json_injection_and_does_not_parse_strings_as_records(spark):
    malformed_bodies = [
        '{"records":[]}],"x":[1',
        '{"records":[{"fields":{"edad":3}}]}],"closed":true} junk',
        '{"records":[]}],"pages":[{},{"records":[]}',
        '{"records":[]},{}]}',
    ]
    pages = [
        page(page_id, body)
        for page_id, body in enumerate(
            [['{"fields":{"edad":3}}', record(make_case())], *malformed_bodies]
        )
    ]
    pages = make_dataframe(spark, "api_pages", pages)
    assert_same_rows(
        api.audit_pages(pages).select("outcome"), [("complete",)] + [("malformed",)] * 4
    )
    assert_same_rows(
        api.flatten_cases(pages).select("record_no", "edad"), [(1, None), (2, 40)]
    )


def test_api_cohort_accounts_for_every_page_and_record(spark, tmp_path):
    records = [
        record(make_case()),
        record(make_case(edad=None)),
        record(make_case(resultado="Pendiente")),
        record(make_case(sector=None)),
    ]
    pages = [
        page(1, records),
        page(2, records, 503),
        page(3, None, None),
        page(4, "{"),
        page(5, []),
    ]
    report = build_api_cohort(make_dataframe(spark, "api_pages", pages), str(tmp_path))
    assert_same_rows(
        spark.sql("SELECT page_id, record_no FROM api_cohort"), [(1, 1), (1, 4)]
    )
    assert report["cohort"].columns == ["page_id", "record_no", *API_COHORT_FIELDS]
    assert_same_rows(report["attrition"], [(4, 1, 1, 2, 1 / 3)])
    expected_outcomes = [
        (2, "http_error"),
        (3, "no_connection"),
        (4, "malformed"),
        (5, "empty"),
    ]
    assert_same_rows(
        report["unusable_pages"].select("page_id", "outcome"), expected_outcomes
    )


def test_unknown_api_field_raises_before_writing_output(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="peso"):
        build_api_cohort(
            make_dataframe(spark, "api_pages", []), str(tmp_path), ["edad", "peso"]
        )
    assert not list(tmp_path.iterdir())


def test_enforce_schema_reports_all_mismatches(spark):
    subjects_df = make_dataframe(spark, "test_subjects", [subject(1)])
    with pytest.raises(
        SchemaMismatch, match="edad is string, not int; asma is missing"
    ):
        enforce_schema(
            subjects_df.drop("asma").withColumn(
                "edad", subjects_df.edad.cast("string")
            ),
            SUBJECT_SCHEMA,
        )
