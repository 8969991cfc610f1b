"""Small edge-case tables that satisfy the same data contracts as the real tables.

All content is synthetic test data. Values have low cardinality, so ties, duplicates, nulls and
nested intervals are common. Keys are skewed: one hot key holds about a third of every table.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimtide import CUSTOMER, OPEN_END
from dimtide.queries.inputs import RUN_TIME, SCHEMAS

HEADER = ",".join(CUSTOMER.columns)

_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2021, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 7, 1, 0, 0, 0, 1),
    datetime(2024, 1, 15),
    datetime(2024, 1, 15, 0, 1, 0, 900000),
    datetime(2024, 2, 1),
    datetime(2024, 2, 20, 12),
    RUN_TIME,
    datetime(2024, 6, 1),
]
_TEXTS = [None, None, "", "b", "A", " a", "a ", "é", "e\u0301", "\uff5e", "\U0001f600"]
_EMAILS = [None, "", " ", "X@a.invalid ", "x@a.invalid", "É@a.test", "é@a.test"]
_COUNTRIES = [None, "", "Velmora", "Velmora", "velmora", "Tarquel"]
_FILES = [
    "customer_20240101000000.csv",
    "s1/customer_20240102000000.csv",
    "s1/again_customer_20240102000000.csv",
    "s1/customer_20240103000000.csv",
    "s1/customer_20240230000000.csv",
    "s1/customer_20240101240000.csv",
    "s1/customer_20240101000060.csv",
    "s1/customer_00000101000000.csv",
    "s1/customer_old/batch.csv",
    "s1/Customer_20240104000000.CSV",
    "s1/customer_20240104000000.csv.tmp",
    "../_s 2/.customer_%2F+[1]*:é.csv",
]
_HEADERS = [
    HEADER,
    "\ufeff" + HEADER.upper(),
    HEADER.replace("s", "\u017f"),
    "5,a,,,,,,",
]
_EDGE_CASE_LINES = ["", HEADER, ",,,,,,,", "1,a", "2,,,,,,,\r", "\ufeff3,,,,,,,"]
_ID_FIELDS = [
    "",
    " 1",
    "+1",
    "-",
    "-0",
    "007",
    "1.0",
    "\u0661",
    "9" * 18,
    "9" * 19,
    '"2"',
    '""',
]
_EDGE_CASE_FIELDS = [
    '"a,b"',
    '"a""b"',
    '""',
    '""""',
    'a"b',
    '"a"b',
    '"a\\"',
    "a\nb",
    "a,b",
    "null",
]


class _RandomDataGenerator(Random):
    def key(self) -> int | None:
        rare_key = self.randrange(1, 40)
        return self.choices(
            [0, None, rare_key, 73, 223136, -(2**62)], [33, 14, 47, 2, 2, 2]
        )[0]

    def time(self) -> datetime:
        if self.random() < 0.7:
            return self.choice(_TIMES)
        return datetime(2020, 12, 1) + timedelta(days=self.uniform(0, 1200))

    def record(self) -> dict:
        record = {name: self.rarely(_TEXTS, "a") for name in CUSTOMER.attributes}
        record["email"] = self.rarely(_EMAILS, "a", 0.25)
        record["country"] = self.rarely(_COUNTRIES, "a", 0.4)
        return {CUSTOMER.key: self.key(), **record}

    def row(self) -> dict:
        return self.record() | {"update_timestamp": self.time()}

    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 9


def _generate_lines(rng: _RandomDataGenerator) -> list[dict]:
    def generate_csv_line(well_formed: bool) -> str:
        key, *values = (
            "" if value is None else str(value) for value in rng.record().values()
        )
        if well_formed:
            return ",".join([key, *values])
        fields = [rng.rarely(_ID_FIELDS, key, 0.2)]
        fields += [rng.rarely(_EDGE_CASE_FIELDS, value, 0.05) for value in values]
        return rng.rarely(_EDGE_CASE_LINES, ",".join(fields), 0.25)

    lines = []
    for index, path in enumerate(_FILES):
        landed_at = rng.time()
        line_numbers = [
            *rng.rarely([[]], [1], 0.2),
            *rng.sample(range(2, 40), index * 7 % 30),
        ]
        for line_no in line_numbers:
            line = (
                rng.choice(_HEADERS)
                if line_no == 1
                else generate_csv_line(well_formed=index % 3 == 1)
            )
            lines.append(
                {
                    "file_path": path,
                    "line_no": line_no,
                    "line_text": line,
                    "landed_at": rng.rarely(_TIMES, landed_at, 0.03),
                }
            )
    return lines


def _version(rng: _RandomDataGenerator) -> dict:
    start, end = sorted([rng.time(), rng.rarely([OPEN_END], rng.time(), 0.3)])
    if end != OPEN_END and rng.random() < 0.1:
        start, end = end, start
    is_current = rng.rarely([True, False], end == OPEN_END, 0.2)
    return rng.record() | {
        "start_time": start,
        "end_time": end,
        "is_current": is_current,
    }


def _generate_feed(rng: _RandomDataGenerator, dim_rows: list[dict]) -> list[dict]:
    new_rows = [rng.row() for _ in range(50)]
    feed = []
    for row_id in range(90):
        actions = rng.choice(
            [["INSERT"], ["DELETE"], ["DELETE", "INSERT"], ["DELETE", "INSERT"]]
        )
        preimage = rng.rarely(new_rows, rng.choice(dim_rows))
        postimage = rng.choice(new_rows) | (
            {CUSTOMER.key: preimage[CUSTOMER.key]} if len(actions) == 2 else {}
        )
        for action in rng.rarely([["insert"]], actions, 0.05):
            change = {
                "change_action": action,
                "change_is_update": rng.rarely([True, False], len(actions) == 2),
                "change_row_id": row_id,
            }
            feed.append((preimage if action == "DELETE" else postimage) | change)
    return feed


def _run(rng: _RandomDataGenerator, run_id: int) -> dict:
    def sample_near_run_time() -> datetime:
        return RUN_TIME + timedelta(
            seconds=30 * rng.randrange(-40, 3) - rng.rarely([0.25], 0)
        )

    started_time = sample_near_run_time()
    duration = timedelta(seconds=rng.choice([-30, 0, 30, 30, 60, 60.000001, 600]))
    counts = "updated=3 inserted=04"
    return {
        "run_id": run_id,
        "deployment": rng.choice(["a", "a", "A", ""]),
        "task_name": rng.choice(
            ["scd1_merge", "scd3_merge", "scd4_current", "scd2_history"]
        ),
        "run_state": rng.choice(
            ["SCHEDULED", "SUCCEEDED", "SUCCEEDED", "FAILED", "SKIPPED", "?"]
        ),
        "scheduled_time": sample_near_run_time(),
        "started_time": rng.rarely([None], started_time),
        "completed_time": rng.rarely([None], started_time + duration, 0.2),
        "message": rng.choice(
            [
                None,
                counts,
                counts + "\n",
                "updated=1234567890 inserted=1",
                "error: x",
                "Error: x",
            ]
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    dim_rows = rng.with_copies([rng.row() for _ in range(70)])
    edits = [
        rng.row()
        | {"edit_id": n, "dml_type": rng.choice("IUUUDDx"), "received_at": rng.time()}
        for n in range(200)
    ]
    purchases = [
        {
            "purchase_id": n,
            "customer_id": rng.key(),
            "purchased_at": rng.rarely([None], rng.time()),
            "amount": rng.rarely(
                [None, Decimal("9999999999.99")], Decimal(n - 50) / 4, 0.2
            ),
        }
        for n in range(300)
    ]
    events = [
        {
            "event_id": rng.randrange(5),
            "ts": rng.rarely([None], rng.time()),
            "user_id": rng.key(),
            "event_type": rng.choice([None, "", "view", "view"]),
        }
        for _ in range(200)
    ]
    tables = {
        "landing_lines": rng.with_copies(_generate_lines(rng)),
        "customer_raw": [
            rng.record() | {"row_seq": n, "load_time": rng.choice(_TIMES[5:])}
            for n in range(-20, 480, 2)
        ],
        "customer_dim": dim_rows,
        "customer_snapshot": rng.choices(dim_rows, k=60)
        + [rng.row() for _ in range(40)],
        "customer_scd3": [
            row | {"previous_email": rng.choice(_EMAILS)} for row in dim_rows
        ],
        "customer_history": rng.with_copies([_version(rng) for _ in range(220)]),
        "customer_changes": _generate_feed(rng, dim_rows),
        "customer_edits": rng.with_copies(edits),
        "purchases": rng.with_copies(purchases),
        "task_runs": [_run(rng, n) for n in range(150)],
        "events": rng.with_copies(events),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet, leaving omitted ones empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
