"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from threatsift.llm.words import WORD_PATTERN
from threatsift.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "nul\x00byte \x00 \x00\x00",
    "no\u00a0break\u2003spaces\u3000here \u0085 x",
    "Ünï 日本語のテキスト 😀👍🏽 e\u0301",
    "12 34 !!! #*$%&|<>",
    "w" * 5000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(2)


def collect_sorted_records(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts sorted by `key`, nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
