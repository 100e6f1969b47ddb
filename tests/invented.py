"""Builders for small test tables. All people, places and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardcast.schema import (
    AMBULATORY,
    CASE_COLUMNS,
    FLAGS,
    HOSPITALISED,
    POSITIVE_RESULT,
    SHORT_NAMES,
)
from wardcast.sources.tables import TABLE_SCHEMAS

CSV_HEADER = ",".join(column.upper().replace("_", " ") for column in CASE_COLUMNS)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PLACE_NAMES = [
    "NORTE",
    "norte",
    "NORTE ",
    "RÍO",
    "RÍO",
    "null",
    "",
    "A, B",
    'C "D"',
    "E'\\F",
    "${x}",
    "～",
    "\U0001f3e5",
]


def november_date(day: int) -> date:
    return date(2020, 11, 1) + timedelta(days=day - 1)


def make_case(id_registro: int = 1, **overrides) -> dict:
    """Build a complete case record for an outpatient who tested positive, with optional field overrides."""
    return {
        "id_registro": id_registro,
        "tipo_paciente": AMBULATORY,
        "sexo": "MUJER",
        "edad": 40,
        **dict.fromkeys((*FLAGS, "neumonia"), "NO"),
        "resultado": POSITIVE_RESULT,
        "entidad_residencia": "NORTE",
        "municipio_residencia": "VILLA",
        "sector": "MUTUAL",
        "fecha_sintomas": date(2020, 6, 1),
        "fecha_ingreso": date(2020, 6, 3),
        "fecha_defuncion": None,
    } | overrides


def update(
    update_id: int, id_registro: int, day: int, days_late: int = 0, **overrides
) -> dict:
    return make_case(id_registro, **overrides) | {
        "update_id": update_id,
        "fecha_actualizacion": november_date(day),
        "received_at": datetime.combine(november_date(day + days_late), time(23, 59)),
    }


def csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[column] for column in CASE_COLUMNS
    )
    return buffer.getvalue()


def make_csv_file_rows(file_id: int, lines: list[str]) -> list[dict]:
    return [
        {
            "line_id": 10_000 * file_id + line_no,
            "file_id": file_id,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate([CSV_HEADER, *lines], start=1)
    ]


def record(row: dict) -> dict:
    return {
        "fields": {
            SHORT_NAMES.get(name, name): value
            for name, value in row.items()
            if value is not None
        }
    }


def page(
    page_id: int, body: str | list | None, status_code: int | None = 200, day: int = 1
) -> dict:
    if isinstance(body, list):
        body = json.dumps({"nhits": len(body), "records": body}, default=str)
    fetched_at = datetime.combine(november_date(day), time(23, 59))
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "status_code": status_code,
        "body": body,
    }


def score(
    score_id: int,
    value: float | None,
    outcome: str | None,
    scorer: str = "tool",
    **overrides,
) -> dict:
    return {
        "score_id": score_id,
        "id_registro": score_id,
        "scorer": scorer,
        "scored_at": datetime(2020, 6, 1 + score_id % 3, 23, 59),
        "score": value,
        "tipo_paciente": outcome,
    } | overrides


def subject(subject_id: int, **overrides) -> dict:
    return make_case(**overrides) | {
        "subject_id": subject_id,
        "requested_at": datetime(2020, 11, 1 + subject_id % 3, 9),
    }


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def inject_task_failure(df: DataFrame, condition: str) -> DataFrame:
    """Pass rows through unchanged, but fail any task that evaluates a row matching ``condition``."""
    return df.where(f"assert_true(NOT ({condition}), 'lost on purpose') IS NULL")


def write_landing_file(landing_dir: Path, table: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        landing_dir / f"delivery-{len(list(landing_dir.iterdir())):03d}.parquet",
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_random_case(rng: random.Random, id_registro: int) -> dict:
    """Generate a case with dirty strings and occasional nulls. Hospitalisation risk rises with age and diabetes."""
    row = make_case(
        id_registro,
        sexo=rng.choice(["MUJER", "HOMBRE"]),
        edad=rng.choices([rng.randint(20, 70), 0, -7, 180], [30, 1, 1, 1])[0],
        **{
            flag: rng.choices(["NO", "SI", "SE IGNORA"], [5, 3, 2])[0] for flag in FLAGS
        },
        neumonia=rng.choice(["SI", "NO", None]),
        resultado=rng.choices(
            [POSITIVE_RESULT, POSITIVE_RESULT + " ", "Pendiente"], [8, 1, 1]
        )[0],
        entidad_residencia=rng.choice([*PLACE_NAMES, None, *["NORTE"] * 7]),
        municipio_residencia=rng.choice([*PLACE_NAMES, None, "x" * 3000]),
        fecha_sintomas=rng.choices(
            [date(2020, 6, rng.randint(1, 20)), date(1900, 1, 1), None], [20, 1, 2]
        )[0],
        fecha_defuncion=rng.choices([date(2020, 6, rng.randint(1, 30)), None], [1, 9])[
            0
        ],
    )
    row["asma"] = rng.choice(
        ["NO", "SI", "si", "", "it's \\ ${odd}", "～", "\U0001f3e5"]
    )
    row["epoc"] = "NO"
    risk = 1 / (
        1 + math.exp(1.8 - 0.02 * row["edad"] - 1.2 * (row["diabetes"] == "SI"))
    )
    row["tipo_paciente"] = (
        HOSPITALISED
        if rng.random() < risk
        else rng.choices([AMBULATORY, "all"], [20, 1])[0]
    )
    if rng.random() < 0.1:
        row[rng.choice(CASE_COLUMNS[1:])] = None
    return row


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, duplicates, ties, extreme ids, late updates and malformed CSV lines and API pages."""
    rng = random.Random(7)
    ids = [-(2**63), 2**63 - 1, *range(-20, 1500)]
    cases = [make_random_case(rng, id_registro) for id_registro in ids]
    cases += rng.choices(cases, k=40) + [make_case(9_999, diabetes="SI")] * 60

    updates = []
    for update_id in rng.sample(range(-50, 1000), 700):
        updated_case = make_random_case(
            rng, rng.choices([rng.randint(1400, 1600), 5], [4, 1])[0]
        )
        day = rng.choice([1, 2, 9, 15, 16, 17, 22, 23, 24, 28, 30])
        days_late = rng.choice([0, 0, 0, -2, 1, 9])
        updates.append(update(update_id, day=day, days_late=days_late, **updated_case))
    updates += rng.choices(updates, k=60)

    samplers = {
        "fine": rng.random,
        "steps": lambda: rng.choice([0.0, 0.25, 0.5, 0.75, 1.0]),
        "bunched": lambda: 0.5 + rng.randint(-200, 200) * 1e-12,
        "broken": lambda: rng.choice([None, math.nan, -1.0, 99.0, math.inf]),
    }
    outcomes = [
        HOSPITALISED,
        HOSPITALISED,
        AMBULATORY,
        AMBULATORY,
        "hospitalizado",
        None,
    ]
    scores = [
        score(
            score_id,
            samplers[scorer](),
            rng.choice(outcomes),
            scorer,
            id_registro=rng.choice([5, rng.randint(0, 1700)]),
        )
        for score_id, scorer in enumerate(rng.choices(list(samplers), k=900))
    ]
    scores += [
        score(1000, 0.9, HOSPITALISED, "wards"),
        score(1001, 0.5, AMBULATORY, "homes"),
        *scores[:30],
    ]

    subjects = [
        subject(subject_id, **make_random_case(rng, subject_id))
        for subject_id in range(150)
    ]
    subjects += [
        subject(200, sexo="OTRO"),
        subject(201, edad=999),
        subject(202, sexo="OTRO", edad=None),
    ]
    memberships = [
        ("a", "NORTE"),
        ("a", "NORTE"),
        ("a", "RÍO"),
        ("b", "NORTE"),
        ("b", None),
        ("b", ""),
        ("c", "SUR"),
    ]
    return {
        "case_records": cases,
        "case_updates": updates,
        "case_csv_lines": _make_edge_case_lines(cases),
        "api_pages": _make_edge_case_pages(rng, cases),
        "test_subjects": subjects,
        "triage_scores": scores,
        "state_lists": [
            {"list_name": name, "entidad": state} for name, state in memberships
        ],
    }


def _make_edge_case_lines(cases: list[dict]) -> list[dict]:
    edge_values = {
        "id_registro": [None, "007", "9" * 18, "9" * 19, "9" * 20, "+1", " 1", "١"],
        "edad": ["-3", "45.5", "N/D", "1" * 9, "1" * 10, "4 ", "-"],
        "fecha_sintomas": [
            "2020-02-30",
            "2020-2-3",
            "15/06/2020",
            "2020-02-29",
            "0000-01-01",
            "1500-03-01",
        ],
        "fecha_ingreso": ["9999-99-99", "2020-06-01T00:00"],
        "fecha_defuncion": ["2020-06-01 ", "9999-12-31"],
    }
    edge_lines = [
        csv_line(make_case() | {column: value})
        for column, values in edge_values.items()
        for value in values
    ]
    valid = csv_line(make_case())
    edge_lines += [
        "",
        " ",
        CSV_HEADER,
        valid,
        valid,
        valid + ",",
        valid[:30],
        valid + '"',
        valid + '"2020-07-01',
        "," * 30_000,
    ]
    return [
        *make_csv_file_rows(1, [csv_line(row) for row in cases[:800]]),
        *make_csv_file_rows(2, [csv_line(row, csv.QUOTE_ALL) for row in cases[800:]]),
        *make_csv_file_rows(3, edge_lines),
        *make_csv_file_rows(4, []),
        *make_csv_file_rows(
            5,
            [
                csv_line(
                    make_case(
                        2**31 - 1, edad="1.5", sector=-(2**31), sexo=2**31, asma=2**63
                    )
                )
            ],
        ),
    ]


def _make_edge_case_pages(rng: random.Random, cases: list[dict]) -> list[dict]:
    edge_values = {
        "id_registro": [None, "12", "-12", 2**63, 1.0, True],
        "edad": [-3, "-3", "045", 45.0, 45.5, "N/D", "", 2**31, [1]],
        "fecha_sintomas": ["2020-02-30", "15/06/2020", 20200601, ""],
        "sexo": [""],
    }
    edge_records = [
        record(make_case() | {column: value})
        for column, values in edge_values.items()
        for value in values
    ]
    valid_body = page(0, [record(make_case())])["body"]
    bodies = [
        [
            *edge_records,
            {},
            {"fields": None},
            {"fields": "text"},
            None,
            7,
            [record(make_case())],
            record(make_case(other={"a": [1]})),
        ],
        *(
            [],
            None,
            "",
            "null",
            "<html></html>",
            "{}",
            '{"records": null}',
            '{"nhits": 1, "records": {}}',
        ),
        *(
            valid_body[:-1],
            valid_body[:60],
            valid_body + "x",
            valid_body + valid_body,
            f"{valid_body},{valid_body}",
            f"[{valid_body}]",
            f"\n {valid_body} \n",
        ),
        valid_body.replace('"', "'"),
        *(
            valid_body.replace('"nhits": 1', f'"nhits": {nhits}')
            for nhits in ("0", "9", '"9"', "9.0", "null", "-1")
        ),
    ]
    malformed_records = [
        7,
        "",
        "text",
        [],
        [record(make_case())],
        {"fields": ""},
        {"fields": [1]},
        {"fields": 2, "more": {}},
    ]
    bodies += [
        [record(make_case(1)), malformed, record(make_case(2))]
        for malformed in malformed_records
    ] + [edge_records]
    for _ in range(30):
        page_cases = [
            rng.choice([row, row, make_random_case(rng, row["id_registro"])])
            for row in rng.choices(cases, k=8)
        ]
        bodies.append([record(row) for row in (*page_cases, make_case(77_777))])
    pages = [
        page(page_id, body, day=rng.randint(1, 4))
        for page_id, body in enumerate(bodies)
    ]
    return [
        *pages,
        page(100, valid_body, 500),
        page(101, valid_body, None),
        page(102, None, None, day=6),
    ]


def make_uniform_tables() -> dict[str, list[dict]]:
    """Build zero-variance tables with a single label, age, date and score."""
    cases = [make_case(case_id, tipo_paciente=HOSPITALISED) for case_id in range(12)]
    return {
        "case_records": cases,
        "case_updates": [update(1, 1, day=1, tipo_paciente=HOSPITALISED)],
        "case_csv_lines": make_csv_file_rows(1, [csv_line(row) for row in cases]),
        "api_pages": [page(1, [record(make_case())])],
        "test_subjects": [
            subject(1),
            subject(2, edad=None),
            subject(3, sexo="HOMBRE", edad=7),
        ],
        "triage_scores": [score(1, 0.5, HOSPITALISED)],
        "state_lists": [{"list_name": "a", "entidad": None}],
    }
