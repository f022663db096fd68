"""Generate small test tables made up mostly of edge cases. All rows and data errors are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripmill.schema import DELIVERY_SCHEMA, TIME_COLUMNS, TRIP_COLUMNS

_TIME = pa.timestamp("us")
SCHEMAS = {
    "trips": to_arrow_schema(DELIVERY_SCHEMA),
    "trip_texts": pa.schema(dict.fromkeys([*TRIP_COLUMNS, "note"], pa.string())),
    "landing_files": pa.schema(
        {
            "file_id": pa.int64(),
            "folder": pa.string(),
            "file_name": pa.string(),
            "landed_at": _TIME,
            "replaced_at": _TIME,
            "header": pa.string(),
        }
    ),
    "landing_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "load_requests": pa.schema(
        {"request_id": pa.int64(), "fired_at": _TIME, "payload": pa.string()}
    ),
}

EDGE_CASE_DATES = """1969-12-31 1970-01-01 2023-01-20 2023-12-31 2024-01-01 2024-01-13 2024-01-20 2024-01-27 2024-01-31
2024-02-10 2024-02-27 2024-02-29 2024-03-10 2024-07-01 2024-11-03 2024-11-26 2024-12-03 2036-02-07""".split()
EDGE_CASE_TIMES = "00:00:00 00:15:00 00:30:00.000001 01:30:00 02:30:00 04:59:59.9 05:30:00 06:59:59 23:59:59.5".split()
DURATION_SECONDS = [
    -60,
    -0.5,
    0,
    0.5,
    5,
    5.9,
    6,
    6.1,
    61,
    900,
    900,
    1800,
    3600,
    86_400,
    86_400.9,
    86_401,
]
DELAY_SECONDS = [
    -3600,
    -0.5,
    0,
    60,
    600,
    3600,
    86_400,
    86_400.000001,
    86_401,
    30 * 86_400,
]
LATITUDES = [
    40.4,
    41.0,
    40.75,
    40.75,
    40.752,
    40.754,
    40.76,
    40.64,
    40.3999,
    41.0001,
    0.0,
]
LONGITUDES = [
    -74.3,
    -73.7,
    -73.99,
    -73.99,
    -73.992,
    -73.994,
    -74.0,
    -73.78,
    -74.3001,
    73.99,
    -0.0,
]
AMOUNTS = [
    0.0,
    -0.0,
    0.005,
    -0.004,
    -0.005,
    1.005,
    2.675,
    10.0,
    10.0,
    12.5,
    -12.5,
    1e4,
    10000.004,
    10000.005,
]
NON_FINITE = [math.nan, math.inf, -math.inf]

TIMESTAMP_STRINGS = [
    *(
        "2024-1-5 8:3:0",
        "2024-01-05",
        "2024-1-5",
        " 2024-01-05 08:09:10  ",
        "2024-01-05T08:09:10",
    ),
    *(
        "2024-01-05 08:09:10.123456789",
        "2024-01-05 08:09:10.",
        "2024-01-05 08:09",
        "2024-01-05 24:00:00",
    ),
    *(
        "2024-01-05 08:09:60",
        "2023-02-29 00:00:00",
        "2024-02-29 00:00:00",
        "2024-01-05 08:09:10Z",
        "2024",
    ),
    *(
        "2024-01-05  08:09:10",
        "\t2024-01-05",
        "0000-01-01",
        "01/05/2024",
        "now",
        "",
        " ",
    ),
]
NUMERIC_STRINGS = [
    *(
        "2.5",
        "3.5",
        "-2.7",
        "+7",
        "5.",
        ".5",
        ".",
        "1e2",
        "1E-2",
        "1e",
        "1e999",
        "NaN",
        "nan",
        "-NaN",
        "Inf",
    ),
    *(
        "-INFINITY",
        "infinit",
        "1f",
        "1d",
        "0x1p3",
        "1_000",
        "1 2",
        " 12.50 ",
        "\t1",
        "$5",
        "5,60",
        "null",
        "",
        "  ",
    ),
    *(
        "2147483647.4",
        "2147483647.6",
        "-2147483648.9",
        "99999999999999999999",
        "10000.004",
        "-0.004",
        "-0.005",
    ),
    *("\N{MINUS SIGN}9", "\N{ARABIC-INDIC DIGIT THREE}", "9" * 400 + "x", "#1"),
]
NOTES = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\r\nlines",
    "null",
    "\ttab",
    "é",
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",",
    '"',
    'a,"b,c',
    "a;b;c",
    "226 Transfer complete",
    "," * 10,
    '"x""y",' * 2000,
]
PAYLOADS = [
    *(
        "{}",
        ' {"month": "02"} ',
        '{"year": "2024", "month": "03"}',
        '{"month": "04"}',
        '{"month": "05"}',
    ),
    *(
        '{"month": "2"}',
        '{"month": "*"}',
        '{"year": "..", "month": ".."}',
        '{"month": ""}',
        '{"Month": "02"}',
    ),
    *(
        '{"month": null}',
        '{"month": 2}',
        '{"month": ["02"]}',
        '{"detail": {"month": "02"}}',
        '{"a": 1, "a": 2}',
    ),
    *(
        '{"month": "\\u0030\\u0032"}',
        "{'month': '02'}",
        "{} x",
        "{}] x",
        "{},{}",
        "[{}]",
        '"2024/01"',
        "null",
        "{",
        "",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    files, lines = _generate_landing_archive(rng)
    requests = [
        (request_id, datetime(2024, 6, 1), payload)
        for request_id, payload in enumerate(PAYLOADS)
    ]
    texts = [[*_texts(rng).values(), rng.choice(NOTES)] for _ in range(600)]
    texts += [[None] * 12, [None] * 12, ["12\n"] * 12, [*TRIP_COLUMNS, "note"]]
    tables = {
        "trips": _generate_trips(rng),
        "trip_texts": texts,
        "landing_files": files,
        "landing_lines": lines,
    }
    return _write_tables(
        output_dir, {**tables, "load_requests": requests + requests[:3]}
    )


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, ()))


def _write_tables(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_trip(rng: random.Random) -> dict:
    def sample_number(finite_values: list) -> float:
        return rng.choice(NON_FINITE if rng.random() < 0.01 else finite_values)

    pickup = datetime.fromisoformat(
        f"{rng.choice(EDGE_CASE_DATES)} {rng.choice(EDGE_CASE_TIMES)}"
    )
    values = [
        pickup,
        pickup + timedelta(seconds=rng.choice(DURATION_SECONDS)),
        *(sample_number(coordinates) for coordinates in (LONGITUDES, LATITUDES) * 2),
        rng.choice([0, 1, 1, 2, -1, 2**31 - 1]),
        sample_number([0.0, -1.0, 0.5, 1.0, 1.005, 1.5, 1.9, 29.999, 30.0, 1e12]),
        *(sample_number(AMOUNTS) for _ in range(3)),
    ]
    return dict(zip(TRIP_COLUMNS, values, strict=True))


def _generate_trips(rng: random.Random) -> list[list]:
    rows = []
    for _ in range(900):
        trip = _generate_trip(rng)
        pickup = max(trip["pickup_datetime"], datetime(2023, 1, 1))
        values = [None if rng.random() < 0.03 else value for value in trip.values()]
        values = [None] * len(values) if rng.random() < 0.01 else values
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            landed_at = pickup + timedelta(seconds=rng.choice(DELAY_SECONDS))
            folder = rng.choice(
                [
                    "2024/1",
                    "flat",
                    "",
                    "a=b%20c",
                    "2024/01 ",
                    *[f"{landed_at:%Y/%m}"] * 30,
                ]
            )
            total = (
                -values[-1]
                if values[-1] is not None and rng.random() < 0.2
                else values[-1]
            )
            rows.append([*values[:-1], total, folder, landed_at])
    return rows


def _texts(rng: random.Random, fault_rate: float = 0.25) -> dict:
    def format_or_corrupt(column: str, value: object) -> str:
        edge_cases = TIMESTAMP_STRINGS if column in TIME_COLUMNS else NUMERIC_STRINGS
        return rng.choice(edge_cases) if rng.random() < fault_rate else str(value)

    return {
        column: format_or_corrupt(column, value)
        for column, value in _generate_trip(rng).items()
    }


def _generate_landing_archive(rng: random.Random) -> tuple[list, list]:
    base_columns = list(TRIP_COLUMNS)
    file_versions = [
        ("2024/01", "plain.csv", True, base_columns, 150),
        (
            "2024/01",
            "a [1] (copy) 100%.csv",
            True,
            ["cab", *reversed(base_columns), "cab", "fare_amount", ""],
            100,
        ),
        (
            "2024/01",
            "quoted.csv",
            True,
            ['"a,b"', *(f'"{column}"' for column in base_columns)],
            40,
        ),
        ("2024/01", "no lines.csv", True, base_columns, 0),
        ("2024/02", "fixed.csv", False, base_columns[:9], 60),
        ("2024/02", "fixed.csv", False, base_columns, 60),
        ("2024/02", "fixed.csv", True, base_columns, 90),
        ("2024/03", "broken.csv", False, base_columns, 90),
        (
            "2024/03",
            "broken.csv",
            True,
            [*base_columns[:8], "Fare_Amount", " tip_amount", "total_amount"],
            30,
        ),
        ("2024/04", "no lines.csv", True, base_columns, 0),
        ("2024/07", "withdrawn.csv", False, base_columns, 90),
        ("2024/2", "misfiled.csv", True, base_columns, 20),
    ]
    files, lines = [], []
    for file_id, (folder, name, is_current, columns, num_rows) in enumerate(
        file_versions
    ):
        landed_at = datetime(2024, 1 + file_id, 5)
        header = ",".join(columns)
        files.append(
            (
                file_id,
                folder,
                name,
                landed_at,
                None if is_current else landed_at + timedelta(days=9),
                header,
            )
        )
        body = [*MALFORMED_LINES, header, header] if num_rows else []
        for _ in range(num_rows):
            record = {
                "cab": str(rng.choice([7, 2**40])),
                **_texts(rng, fault_rate=0.05 * (file_id % 3)),
            }
            fields = [record.get(column.strip('"'), "") for column in columns]
            body.append(
                ",".join(
                    f'"{field}"' if "," in field or rng.random() < 0.05 else field
                    for field in fields
                )
            )
        rng.shuffle(body)
        lines += [
            (file_id, line_no, line) for line_no, line in enumerate(body, start=2)
        ]
    return files, lines
