"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu né ñu ßa".split()
_STOP_WORDS = "the of and a to in is".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate `count` words of sentence-like text, with negligible phrase overlap between seeds."""
    rng = random.Random(str(seed))
    words = []
    for _ in range(count):
        is_stop_word = rng.random() < 0.25
        word = (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return words


def text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def words_of(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


# Edge-case (doc_id, text, lang, source) rows that every operator must handle.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\n", "en", None),
    (9004, "one", "de", "a"),
    (9005, "no break spaces \x00 😀 <|endoftext|> ΟΔΟΣ İ é", "fr", "é"),
    (9006, text("very long", 30_000), "en", "b"),
    (9007, "x" * 70_000, "en", "b"),
    (9008, text("repeated row", 80), "en", "a"),
    (9008, text("repeated row", 80), "en", "a"),
    (9009, "a smaller text under a repeated id", "en", "a"),
    (9009, "the greater text under a repeated id", "en", "a"),
    (None, text("no id", 80), "en", "a"),
    (-(2**63), text("smallest id", 20), "en", "a"),
    (2**63 - 1, text("greatest id", 20), "en", "a"),
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column types, padding short rows with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, with extra columns to test for collisions with an operator's column names."""
    docs = create_df(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )
    return docs.coalesce(2).select(
        "*", *(lit("extra").alias(name) for name in extra_columns)
    )


def rows_by_id(rows: Iterable[Sequence]) -> dict[int, Sequence]:
    """Map each non-null doc_id, in ascending order, to its row with the lexicographically greatest text."""
    rows_with_id = (row for row in rows if row[0] is not None)
    return {
        row[0]: row
        for row in sorted(rows_with_id, key=lambda row: (row[0], row[1] or ""))
    }


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    return {doc_id: row[1] or "" for doc_id, row in rows_by_id(rows).items()}


def collect_by_id(result: DataFrame) -> dict:
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def runs_python(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow|ExistingRDD", plan))
