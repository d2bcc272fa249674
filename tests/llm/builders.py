"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from deskwatch.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "\n\nafter blank lines\n\n",
    "tab\tvertical\x0btab\x0cfeed\rreturn",
    "no\N{NO-BREAK SPACE}break\x1cseparator\x00nul",
    "İstanbul É ß 请求 🙏 e\N{COMBINING ACUTE ACCENT} ▁",
    "x" * 200_000,
    "again and " * 50_000,
]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "Row",
        "removed",
        "stays",
        "node",
        "key",
        "size",
        "count",
        "seed",
        "id",
        "step",
        "word",
        "others",
    ),
    *("owner", "chunk", "documents", "poor", "rare_words", "dotted.name", "back`tick"),
)


def make_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def make_random_lines(rng: random.Random, count: int) -> list[str]:
    return [" ".join(make_random_words(rng, 8)) for _ in range(count)]


def make_documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts with ids assigned from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
