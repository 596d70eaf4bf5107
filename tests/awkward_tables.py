"""Small input tables in which nearly every row is an edge case.

All data is synthetic, and the malformed JSON is intentional. Values are drawn from small pools
so that ties, duplicate keys, nulls and type mismatches occur in many combinations.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import timedelta

from grantlake.sources.catalog import TABLES
from grantlake.sources.records import DATE_FIELDS, RECORD_SCHEMA
from tests.support import (
    day,
    make_extract_filename,
    make_landing_lines,
    utc_datetime,
    make_api_page_row,
)

PROJECT_NUMBERS = ["P1", "p1", " P1 ", "", "NULL", "7", "é", "Ａ", "\U0001f52c"]
PROJECT_NUMBERS += [f"Q{n}" for n in range(14)]
YEARS = [2024, 2024, 2024, 2023, 2023, 2021, 2019]
TEXTS = [
    "a",
    "A",
    "a ",
    "b",
    "",
    "NULL",
    "null",
    "[]",
    "{x}",
    "true",
    'say "b"\n',
    "é",
    "é",
]
ORG_NAMES = ["UNIVERSITY OF VELMORRAN", "University of Velmorran", "A_B", "A"]
AMOUNTS = [0, 1, 2, 2, 3, 5, -5, 3_000_000_000]
DATE_STRINGS = [
    *(
        "2024-03-01T00:00:00",
        "2024-03-10T02:30:00.5",
        "2024-03-01T23:59:59.1234567",
        "2024-03-01",
    ),
    *(
        "2024-03-01T23:00:00Z",
        "2024-03-01T23:00:00-05:00",
        "2024-03-01 12:00:00",
        " 2024-1-2 ",
    ),
    *(
        "2024",
        "2024-01",
        "2024-01T00",
        "202401",
        "01/02/2024",
        "2024-02-30",
        "1500-01-02",
        "",
    ),
    *("2024-03-01T24:00:00", "2024-03-01T10:00:60", "+2024-03-01", "0000-01-01", 2024),
]
WRONG_TYPE_VALUES = [
    "12",
    12.5,
    99999999999999999999,
    True,
    "Y",
    [],
    [1, {"a": None}],
    {},
    {"name": "x"},
]
INVALID_RECORDS = [
    "",
    " \t ",
    "null",
    "42",
    '"text"',
    "{bad",
    "{}",
    "<html>502</html>",
    "1,2",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, with unique keys wherever the stored tables have them."""
    rng = random.Random(seed)
    silver_entities = (
        "projects project_orgs principal_investigators publications clinical_trials"
    )
    return {
        "api_pages": _generate_api_pages(rng),
        "landing_lines": _generate_landing_lines(rng),
        "bronze_projects": _generate_bronze_rows(rng),
        **{
            f"silver_{name}": _generate_silver_rows(rng, f"silver_{name}")
            for name in f"{silver_entities} agencies_admin terms".split()
        },
        "grant_ids": _generate_grant_ids(rng),
        "control_files": _generate_control_files(rng),
        "funder_awards": _generate_funder_awards(rng),
    }


def _generate_json_value(rng: random.Random, name: str, schema):
    draw = rng.random()
    if draw < 0.08:
        return None
    if draw < 0.16:
        return rng.choice(WRONG_TYPE_VALUES)
    if name == "terms" and draw < 0.35:
        return rng.choice(["<a><b><a>", "<><a<b>c>", "plain", "", "<>", '["a"]'])
    if isinstance(schema, dict):
        return {
            n: _generate_json_value(rng, n, s)
            for n, s in schema.items()
            if rng.random() < 0.9
        }
    if isinstance(schema, list):
        return [
            _generate_json_value(rng, "element", schema[0])
            for _ in range(rng.randrange(5))
        ]
    if name in DATE_FIELDS:
        return rng.choice(DATE_STRINGS)
    return 7 if schema == "string" and draw < 0.2 else _value(rng, name, schema)


def _value(rng: random.Random, name: str, dtype: str):
    by_name = {
        "project_num": PROJECT_NUMBERS,
        "fiscal_year": YEARS,
        "org_name": ORG_NAMES,
    }
    by_name |= {
        "org_city": ["C", "B_C"],
        "org_state": ["", "S"],
        "profile_id": range(90),
    }
    by_name |= dict.fromkeys(
        ["org_duns", "org_uei", "org_ipf_code"], ["", *map(str, range(900))]
    )
    by_dtype = {
        "string": TEXTS,
        "bigint": AMOUNTS,
        "int": [0, 1, 2],
        "boolean": [True, False],
    }
    by_dtype |= {
        "date": [day(1), day(2), day(3)],
        "timestamp": [utc_datetime(1), utc_datetime(2)],
    }
    return rng.choice(by_name.get(name) or by_dtype[dtype])


def _generate_record(rng: random.Random) -> str:
    fields = {
        n: _generate_json_value(rng, n, s)
        for n, s in RECORD_SCHEMA.items()
        if rng.random() < 0.95
    }
    if rng.random() < 0.2:
        fields[' odd "name" '] = {
            "a.b": [{"c": 1.5}, [{"d": 1}], {"c": {"e": None}}],
            "": False,
        }
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def _generate_line(rng: random.Random) -> str:
    text = _generate_record(rng)
    if rng.random() < 0.8:
        return text
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [
            truncated,
            truncated,
            f"[{text}]",
            f"{text} x",
            text + text,
            f" {text} ",
            *INVALID_RECORDS,
        ]
    )


def _generate_api_pages(rng: random.Random) -> list[dict]:
    rows = {}
    for _ in range(90):
        results = [
            rng.choice([_generate_record(rng)] * 9 + ["null", '"x"', "5", "[1]"])
            for _ in range(4)
        ]
        total = rng.choice(
            ["0", "3", "4", "500", "501", "15000", "15001", '"4"', "null", "-1"]
        )
        body = f'{{"meta":{{"total":{total}}},"results":[{",".join(results)}]}}'
        malformed_bodies = [body[:-9], f"[{body}]", f"{body}]", None]
        malformed_bodies += ["{}", '{"results":[]}', '{"results":{}}']
        key = (
            rng.randrange(3) * 70_000,
            rng.randrange(14),
            rng.choice(YEARS),
            rng.randint(1, 3),
        )
        rows[key] = make_api_page_row(
            key[0],
            rng.choice([body] * 25 + malformed_bodies),
            *key[1:],
            status=rng.choice([200] * 15 + [429, None]),
            at=utc_datetime(rng.randint(1, 3), rng.choice([0, 23])),
        )
    return [*rows.values(), *rng.sample(list(rows.values()), 10)]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    filenames = [
        make_extract_filename(rng.choice([1, 2, 3, None]), rng.choice(YEARS), n)
        for n in range(30)
    ]
    filenames += [
        "year=2024/month=11/day=03/projects_FY2024_batch12.jsonl",
        "year=2024/month=02/day=30/projects_FY2023_2024-02-30_2024-11-01_batch00071.jsonl",
        "_2024-11-02_/projects_FY2024_.jsonl",
        "projects_FY2024_2024-11-01_x.jsonl/notes.txt",
        f"{make_extract_filename(3)}.tmp",
        make_extract_filename(3).upper(),
    ]
    rows = []
    for filename in filenames:
        base_time = utc_datetime(rng.choice([1, 9, 10]), 0, rng.choice([10, 11, 12]))
        lines = [_generate_line(rng) for _ in range(rng.randint(1, 12))]
        landed_at = base_time - timedelta(microseconds=rng.randrange(2))
        rows += make_landing_lines(
            filename, lines + lines[:1], landed_at, rng.choice([None, 5])
        )
    return rows


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "project_num": rng.choice([*PROJECT_NUMBERS, *["P1"] * 10, None]),
            "fiscal_year": rng.choice(YEARS),
            "data_object": _generate_line(rng),
            "source_date": day(rng.choice([1, 2, 3, None])),
            "ingestion_datetime": utc_datetime(1),
        }
        for _ in range(220)
    ]
    return (
        rows
        + rows[:10]
        + [{**row, "ingestion_datetime": utc_datetime(2)} for row in rows[:40]]
    )


def _generate_silver_rows(rng: random.Random, table: str) -> list[dict]:
    spec = TABLES[table]
    non_null_columns = {"ingestion_datetime", "org_name", "ic_code", *spec.keys} - {
        *RECORD_SCHEMA
    }
    rows = {}
    for _ in range(300 if table == "silver_terms" else 110):
        row = {
            name: (
                None
                if name not in non_null_columns and rng.random() < 0.1
                else _value(rng, name, dtype)
            )
            for name, dtype in spec.columns.items()
        }
        if "org_key" in row:
            natural_key = "_".join(
                row[name] or "" for name in ("org_name", "org_city", "org_state")
            )
            row["org_key"] = hashlib.md5(natural_key.encode()).hexdigest()
        rows[tuple(row[key] for key in spec.keys)] = row
    return list(rows.values())


def _generate_funder_awards(rng: random.Random) -> list[dict]:
    words = "Cell cell-growth of the heart Study 2 étude STRESS in mice lung".split()
    org_names = [
        *ORG_NAMES,
        "Univ. of Velmorran",
        "UNIVERSITY OF VELMORAN",
        "university-of velmorrans 2",
    ]
    org_names += ["é"]
    rows = []
    for record_id in range(400):
        row = {
            name: _value(rng, name, dtype)
            for name, dtype in TABLES["funder_awards"].columns.items()
        }
        row["project_title"] = " ".join(rng.choices(words, k=rng.randrange(12)))
        row["org_name"] = rng.choice(org_names)
        row = {name: value for name, value in row.items() if rng.random() > 0.1}
        rows.append(
            row | {"record_id": record_id, "funder": rng.choice(["HOME", "a", "B", ""])}
        )
    return rows + rows[:20]


def _generate_grant_ids(rng: random.Random) -> list[dict]:
    return [
        {
            "id_number": id_number,
            "grant_id": f"RID-GR-{id_number:013d}-1.0-1",
            "project_num": rng.choice([*PROJECT_NUMBERS, "gone"]),
            "fiscal_year": rng.choice(YEARS),
        }
        for id_number in [
            *rng.sample(range(1, 200), 30),
            100_000_000_000,
            100_000_000_007,
        ]
    ]


def _generate_control_files(rng: random.Random) -> list[dict]:
    files = []
    for _ in range(40):
        job = f"job {rng.randrange(12)}"
        sources = {f"bronze_{job}": "1", "other": None}
        flag = {
            "batch_to_process": rng.choice([[2020, 2022, 2021], [], None]),
            "last_updated_at": rng.choice(
                ["2024-11-01T02:00:00", "yesterday", "", None]
            ),
            "sources_last_updated_at": rng.choice([{}, None, sources]),
        }
        path = f"control_flags/{rng.choice(['bronze', 'silver', 'silver', 'gold'])}/{job}/flag.json"
        text = rng.choice(
            [json.dumps(flag)] * 7 + [json.dumps(flag)[:-1], f"[{json.dumps(flag)}]"]
        )
        files.append((path + rng.choice([""] * 9 + [".bak"]), text))
    for _ in range(60):
        month = rng.choice(["02", "12"])
        partition_dir = f"control_files/{rng.choice(['grants', 'grants', 'a/b'])}/year=2024/month={month}"
        dated_names = [
            f"control_2024-{month}-{day_of_month}.json"
            for day_of_month in ("01", "29", "30")
        ]
        filename = rng.choice(
            [
                *dated_names,
                *dated_names,
                "control_0.json",
                "notes.json",
                "old/control_9.json",
            ]
        )
        value = rng.choice(["5", "6", "7", '"8"', "1.5", "null", "9,"])
        text = rng.choice([f'{{"max_part_id": {value}, "a": 1}}'] * 9 + [""])
        files.append((f"{partition_dir}/{filename}", text))
    return [
        {
            "file_path": path,
            "file_text": text,
            "written_at": utc_datetime(1) - timedelta(seconds=n),
        }
        for n, (path, text) in enumerate(files)
    ]
