"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from skyledger.session import create_small_dataframe

# Names that could collide with the operators' intermediate columns, plus one that needs quoting.
EXTRA_COLUMNS = ("node", "count", "id_key", "weight", "document", "a.b")

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "Ünï cödé 😀 \0 nul", "y" * 5000]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_varied_words(seed: int, count: int) -> list[str]:
    """Generate random words that rarely repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_repetitive_words(
    seed: int, count: int, vocabulary: str = "ab"
) -> list[str]:
    """Sample words from a tiny vocabulary to produce many repeated and overlapping n-grams."""
    return random.Random(seed).choices(vocabulary, k=count)


def with_edge_case_rows(texts: Iterable[Sequence[str]]) -> list[tuple]:
    """Return (id, text) rows, followed by edge-case texts, a duplicate row, a duplicate ID and rows with null IDs."""
    rows = list(
        enumerate(
            [
                *(text if isinstance(text, str) else " ".join(text) for text in texts),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    return [
        *rows,
        rows[0],
        (1, "another text under a known id"),
        (None, rows[2][1]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows and add ``EXTRA_COLUMNS``."""
    return (
        create_small_dataframe(spark, rows, schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in EXTRA_COLUMNS})
    )


def validate_and_collect(
    result_df: DataFrame, input_rows: Sequence[tuple]
) -> list[Row]:
    """Collect an operator's output in input order, asserting that no rows were dropped, added or modified."""
    unmatched_rows = {}
    for row in result_df.collect():
        assert all(row[name] == name for name in EXTRA_COLUMNS)
        unmatched_rows.setdefault(tuple(row)[: len(input_rows[0])], []).append(row)
    ordered_rows = [unmatched_rows[row].pop() for row in input_rows]
    assert not any(unmatched_rows.values()) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    return ordered_rows


def expand_spans(spans: Iterable[Row]) -> list[int]:
    return [position for span in spans for position in range(span.start, span.end)]
