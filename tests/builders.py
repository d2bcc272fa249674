"""Builders for small test tables. All tickets, messages, requests and corrupted records are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskwatch.functions.features import CATEGORICAL_FEATURES, FEATURES, SCALED_FEATURES
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.schema import (
    ACCEPTED_VALUES,
    HOURS_COLUMN,
    TABLE_SCHEMAS,
    TICKET_COLUMNS,
    TICKET_SCHEMA,
)

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
INT = pa.int32()
VECTOR = pa.list_(pa.float32())
FITTED_FEATURE_TYPE = pa.struct(
    {"name": TEXT, "classes": pa.list_(TEXT), "mean": DOUBLE, "std": DOUBLE}
)
NODE_TYPE = pa.struct(
    {
        "feature": TEXT,
        "threshold": DOUBLE,
        "left_child": INT,
        "right_child": INT,
        "leaf_value": DOUBLE,
        "cover": LONG,
    }
)
ARROW_SCHEMAS = {
    "tickets": to_arrow_schema(TICKET_SCHEMA),
    "upload_records": pa.schema(
        {"file_name": TEXT, "record_no": LONG, "csv_text": TEXT}
    ),
    "api_requests": pa.schema(
        {
            "request_id": LONG,
            "received_at": pa.timestamp("us"),
            "ticket_id": TEXT,
            "body": TEXT,
        }
    ),
    "ticket_vectors": pa.schema({"ticket_id": TEXT, "embedding": VECTOR}),
    "model_scores": pa.schema(
        {"ticket_id": TEXT, "trial": TEXT, "model": TEXT, "score": DOUBLE}
    ),
    "token_vectors": pa.schema({"token": TEXT, "embedding": VECTOR}),
    "model_runs": pa.schema(
        {
            "run_name": TEXT,
            "model_name": TEXT,
            "base_margin": DOUBLE,
            "features": pa.list_(FITTED_FEATURE_TYPE),
        }
    ),
    "model_trees": pa.schema(
        {
            "tree_id": LONG,
            "run_name": TEXT,
            "round_no": INT,
            "nodes": pa.list_(NODE_TYPE),
        }
    ),
}

MODEL_INPUTS = (*FEATURES, *(f"emb_{i}" for i in range(16)))
OLDER_RUN = "31_01_2025_09_00_00"
NEWEST_RUN = "01_02_2025_08_00_00"

# The in-memory database that ships with Spark.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:tests;create=true"

ESCALATED_FIELDS = {"customer_sentiment": "negative", "csat_score": 2, "status": "open"}

INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01T24:00:00",
    "2024-01-01T23:59:60",
    "0000-01-01T00:00:00",
    "2024-01-01T10:00:00\n",
    " 2024-01-01T10:00:00",
    "2024-01-01t10:00:00",
    "2024-01-01T10:00:00Z",
    "2024-01-01T10:00:00.5",
    "2024-1-01T10:00:00",
    "2024-01-01",
    "٢٠٢٤-01-01T10:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "0001-01-01T00:00:00",
    "1582-10-10 12:00:00",
    "1970-01-01T00:00:00",
    "2024-09-29T02:30:00",
    "9999-12-31 23:59:59",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    '"quoted", she said',
    "back\\slash\\",
    'slash before quote \\"',
    "line\nbreak",
    "return\rhere",
    "windows\r\nline\r\n",
    "\ttab and trailing blank ",
    "#not a comment",
    "\N{NO-BREAK SPACE}Invoice\N{IDEOGRAPHIC SPACE}LATE\N{LINE SEPARATOR}again\x85",
    "zero\N{ZERO WIDTH SPACE}width\x1cseparator",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "\N{KELVIN SIGN}elvin İstanbul café 请求 🙏 login2fails",
    "refund " * 127 + "login slow",
    "unknown " * 128 + "refund",
    "log line, " * 6000,
]
VOCABULARY = [
    "invoice",
    "late",
    "login",
    "refund",
    "slow",
    "thanks",
    "unresolved",
    "again",
    "elvin",
    "kelvin",
    "caf",
    "no",
]


def make_ticket(number: int = 0, **overrides) -> dict:
    """Build a valid, non-escalated ticket, with optional field overrides."""
    return {
        "ticket_id": f"T{number:05d}",
        "created_at": (datetime(2024, 1, 1) + timedelta(hours=number)).isoformat(),
        "customer_id": "C1",
        "customer_segment": "individual",
        "channel": "email",
        "product_area": "billing",
        "issue_type": "bug",
        "priority": "low",
        "status": "resolved",
        "sla_plan": "gold",
        "initial_message": "The invoice is late",
        "agent_first_reply": "Thanks",
        "resolution_summary": "Refund sent",
        HOURS_COLUMN: 1.5,
        "reopened": 0,
        "customer_sentiment": "neutral",
        "csat_score": 4,
        "has_attachment": 0,
        "platform": "web",
        "region": "NA",
    } | overrides


def make_logged_request(
    request_id: int, body: str | None, ticket_id: str | None = "T1", hours: float = 0
) -> dict:
    received_at = datetime(2026, 1, 1) + timedelta(hours=hours)
    return {
        "request_id": request_id,
        "received_at": received_at,
        "ticket_id": ticket_id,
        "body": body,
    }


def format_csv_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_upload_records(
    file_name: str, rows: list[dict | str], header=TICKET_COLUMNS
) -> list[dict]:
    """Build the upload records for a CSV file. String rows are used verbatim."""
    lines = [
        (
            row
            if isinstance(row, str)
            else format_csv_record(row.get(column) for column in header)
        )
        for row in rows
    ]
    records = enumerate([format_csv_record(header), *lines])
    return [
        {"file_name": file_name, "record_no": record_no, "csv_text": text}
        for record_no, text in records
    ]


def make_dirty_ticket(rng: random.Random, number: int) -> dict:
    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)

    def make_sentence():
        return " ".join(
            rng.choices(VOCABULARY + ["Other", "WORDS"], k=rng.randint(1, 9))
        )

    timestamp = datetime(2024, 1, 24) + timedelta(minutes=rng.randrange(16 * 24 * 60))
    values = {
        name: sample_value(
            accepted,
            (
                [None, -1, 7]
                if isinstance(accepted[0], int)
                else [None, "", accepted[0].title(), "é", "ｚ", "😀"]
            ),
        )
        for name, accepted in ACCEPTED_VALUES.items()
    }
    return make_ticket(
        number,
        **values,
        ticket_id=sample_value([f"T{number:05d}"], ["T00001", "t00001", ""]),
        created_at=sample_value(
            [timestamp.isoformat(), timestamp.isoformat(" ")],
            INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS,
        ),
        customer_id=sample_value(["C1", f"C{rng.randrange(40)}"], [None, "", "c1"]),
        initial_message=sample_value([make_sentence()], EDGE_CASE_TEXTS),
        agent_first_reply=sample_value([make_sentence()], EDGE_CASE_TEXTS[:-1]),
        resolution_summary=sample_value([make_sentence(), None], EDGE_CASE_TEXTS[:-1]),
        resolution_time_hours=sample_value(
            [round(rng.expovariate(0.05), 2)],
            [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 5e4],
        ),
    )


def make_random_tree(rng: random.Random, features, depth: int) -> list[dict]:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node = dict.fromkeys(NODE_TYPE.names)
        nodes.append(node)
        node_index = len(nodes) - 1
        if remaining_depth == 0 or (node_index and rng.random() < 0.2):
            node.update(leaf_value=rng.gauss(0, 0.6), cover=rng.randint(1, 50))
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node.update(
                feature=rng.choice(features),
                threshold=rng.choice([0.0, 1.0, rng.gauss(0, 0.5)]),
            )
            node.update(
                left_child=left,
                right_child=right,
                cover=nodes[left]["cover"] + nodes[right]["cover"],
            )
        return node_index

    build_subtree(depth)
    return nodes


def make_model_tables() -> dict[str, list[dict]]:
    """Build two model runs and their token vectors. The latest run does not sort last by name."""
    rng = random.Random(1)
    runs, trees = [], []
    for version, run_name in enumerate([OLDER_RUN, NEWEST_RUN], 1):
        classes = {
            name: sorted(ACCEPTED_VALUES.get(name, "123456789"))[version - 1 :]
            for name in CATEGORICAL_FEATURES
        }
        features = [
            {
                "name": name,
                "classes": classes.get(name),
                "mean": (
                    {"created_year": 2024.0}.get(name, rng.random())
                    if name in SCALED_FEATURES
                    else None
                ),
                "std": (
                    {"created_year": 0.0}.get(name, 1 + rng.random())
                    if name in SCALED_FEATURES
                    else None
                ),
            }
            for name in FEATURES
        ]
        runs.append(
            {
                "run_name": run_name,
                "model_name": f"v{version}",
                "base_margin": -0.1 * version,
                "features": features,
            }
        )
        for round_no, depth in enumerate([3, 0, 3, 3, 2, 3, 3, 1, 3, 3], 1):
            nodes = make_random_tree(rng, MODEL_INPUTS[:-1], depth)
            trees.append(
                {
                    "tree_id": len(trees),
                    "run_name": run_name,
                    "round_no": round_no,
                    "nodes": nodes,
                }
            )
    token_vectors = [
        {"token": token, "embedding": [rng.gauss(0, 1) for _ in range(16)]}
        for token in VOCABULARY
    ]
    return {
        "model_runs": runs,
        "model_trees": trees[::-1],
        "token_vectors": token_vectors,
    }


def _make_edge_case_uploads(rng: random.Random) -> list[dict]:
    def make_rows(count):
        return [make_dirty_ticket(rng, rng.randrange(150, 400)) for _ in range(count)]

    numeric_cases = [
        "3.0",
        "3.5",
        "3,5",
        " 3",
        "+3",
        "3.",
        ".5",
        "1e3",
        "n/a",
        "-0",
        "9" * 15,
        "9" * 16,
        "3\n",
    ]
    valid_line = format_csv_record(make_ticket(7).values())
    malformed_lines = [
        "",
        ",",
        valid_line + ",",
        valid_line[:-3],
        valid_line + '"',
        valid_line.replace("email", '"email"x'),
        valid_line.replace("email", '"open'),
    ]
    numeric_rows = [
        make_ticket(5, **{name: text})
        for text in numeric_cases
        for name in (HOURS_COLUMN, "csat_score")
    ]
    return [
        *make_upload_records(
            "a.csv",
            [
                *make_rows(60),
                *malformed_lines,
                *numeric_rows,
                format_csv_record(TICKET_COLUMNS),
                make_ticket(ticket_id=None),
                valid_line,
                valid_line,
            ],
        ),
        *make_upload_records(
            "b.csv",
            make_rows(20),
            header=("note", *reversed(TICKET_COLUMNS), "note", ""),
        ),
        *make_upload_records(
            "c.csv",
            make_rows(5),
            header=[
                name for name in TICKET_COLUMNS if name not in ("csat_score", "status")
            ],
        ),
        *make_upload_records("d.csv", make_rows(5), header=(*TICKET_COLUMNS, "region")),
        *make_upload_records(
            "e.csv",
            [row | {"platform": None, "reopened": None} for row in make_rows(5)],
        ),
        *make_upload_records("header_only.csv", []),
        *make_upload_records("no_header.csv", make_rows(3))[1:],
        *make_upload_records(
            "spaced_header.csv",
            make_rows(2),
            header=[f" {name}" for name in TICKET_COLUMNS],
        ),
        {
            "file_name": "open_header.csv",
            "record_no": 0,
            "csv_text": format_csv_record(TICKET_COLUMNS) + ',"x',
        },
        {"file_name": "open_header.csv", "record_no": 1, "csv_text": valid_line + ",x"},
    ]


def _make_edge_case_vectors(rng: random.Random) -> list[dict]:
    def make_vector():
        return [rng.gauss(0, 1) for _ in range(31)] + [0.1]

    rows = []
    for number in range(20, 300):
        valid = make_vector()
        invalid = rng.choice(
            [
                None,
                [],
                valid[1:],
                valid + [0.0],
                *([bad_value, *valid[1:]] for bad_value in (None, math.nan, -math.inf)),
            ]
        )
        embeddings = rng.choice(
            [[valid]] * 6
            + [[valid, valid], [valid, make_vector()], [invalid], [invalid, valid]]
        )
        rows += [
            {"ticket_id": f"T{number:05d}", "embedding": embedding}
            for embedding in embeddings
        ]
    return rows


def _make_edge_case_scores(rng: random.Random, tickets: list[dict]) -> list[dict]:
    ticket_ids = [row["ticket_id"] for row in tickets] + ["unknown"]
    edge_cases = [None, math.nan, -0.1, 1.1, 0.0, 0.2, 0.5, 0.75, 1.0]
    samplers = {
        ("first", "spread"): lambda: rng.choice([rng.random(), rng.choice(edge_cases)]),
        ("first", "tied"): lambda: rng.choice([0.2, 0.5, 0.75]),
        ("first", "crowded"): lambda: 0.5 + rng.random() * 1e-12,
        ("second", "constant"): lambda: 0.4,
    }
    rows = [
        (rng.choice(ticket_ids), *model_key, sampler())
        for model_key, sampler in samplers.items()
        for _ in range(200)
    ]
    rows += [
        ("calm", "second", "no_positives", 0.9),
        ("angry", "third", "a", 0.9),
        ("angry", "third", "B", 0.9),
    ]
    rows += [("unknown", "fourth", "no_cases", 0.5)]
    return [dict(zip(ARROW_SCHEMAS["model_scores"].names, row)) for row in rows]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_dataframe(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    values = [
        [row[column] for column in ARROW_SCHEMAS[table_name].names] for row in rows
    ]
    return create_local_dataframe(spark, values, TABLE_SCHEMAS[table_name])
