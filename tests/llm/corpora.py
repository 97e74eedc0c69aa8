"""Small test corpora. All texts, insults, labels and addresses in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ré", "so", "tü", "va", "wen", "zi", "ba"]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "rank",
    "number",
    "found",
    "first",
    "node",
    "origin",
    "place",
    "a.b",
]


def words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random pseudo-words, split into sentences and lines."""
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and huge texts, null, extreme and reused IDs, and duplicates."""
    rng = random.Random(99)
    text = generate_text(rng, 40)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r"),
        (1004, "ONE"),
        (1005, "É\xa0é \x00 \x1c 😀 漢字。▁ İ"),
        (1006, generate_text(rng, 30_000)),
        (1007, "x" * 100_000),
        (1008, text),
        (1008, text),
        (1008, generate_text(rng, 40)),
        (None, text),
        (None, None),
        (-(2**63), generate_text(rng, 20)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text) pairs."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(3)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, label) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS`, plus `output_columns` that the operator should overwrite."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def conflicting_columns_preserved(rows: list) -> bool:
    """Return whether `rows` is non-empty and all `CONFLICTING_COLUMNS` values are unchanged."""
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
