"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "re", "su", "té", "ñu", "Za", "ße", "on", "it", "er")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "key",
    "start",
    "end",
    "spans",
    "hash",
    "rank",
    "score",
    "ids",
    "n_tokens",
    "kept",
    "row",
    "_salt",
)
EDGE_CASE_TEXTS = {
    -(2**63): "the very first text",
    -5: None,
    -4: "",
    -3: " \t\r\n\x0b\x0c ",
    -2: "\x00 nul \x00\x00 and 🙂🙂 and 漢字 and no break",
    -1: "<|endoftext|> 12 345 !!!",
    2**63 - 1: "the very last text",
}


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    parts = text.split(" ")
    for pos in rng.sample(range(len(parts)), n_edits):
        parts[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(parts)


def make_overlapping_texts(seed: int, count: int = 60) -> dict[int, str]:
    """Generate texts with shared passages, plus duplicates, periodic texts and edge cases, sorted by ID."""
    rng = random.Random(seed)
    passages = [words(rng, 70) for _ in range(4)]
    texts = dict(EDGE_CASE_TEXTS)
    for doc_id in rng.sample(range(1000), count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(40)
            parts += [
                *words(rng, rng.randrange(12)),
                *rng.choice(passages)[start : start + rng.randint(4, 40)],
            ]
        texts[doc_id] = rng.choice((" ", " ", " ", " \n")).join(parts)
    base = random_text(rng, 90)
    texts |= {
        1001: base,
        1002: base,
        1003: f"{base} {base}",
        1004: "a " * 400,
        1005: "a " * 90 + "b",
        1006: "ab" * 999,
    }
    texts |= {
        1007: f"{base[:120]} {'z' * 40} " * 9,
        1008: f"{random_text(rng, 30)} " * 3,
    }
    return dict(sorted(texts.items()))


def make_documents_df(spark, texts) -> DataFrame:
    """Create a multi-partition documents DataFrame from a dict or ``(doc_id, text)`` rows."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "text"]))


def make_dirty_documents_df(spark, texts: dict) -> DataFrame:
    """Create documents in random order with duplicate rows, duplicate IDs, null IDs and conflicting column names."""
    sample = list(texts.items())[::3]
    rows = [
        *texts.items(),
        *sample,
        *((doc_id, None) for doc_id, _ in sample),
        *((None, text) for _, text in sample),
    ]
    random.Random(0).shuffle(rows)
    return make_documents_df(spark, rows).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def span_pairs(row: dict) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in row["spans"]]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
