"""Helpers for building small synthetic corpora to test the text operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.toolkit.frames import create_local_df

SYLLABLES = "ba be bi ko ku la le lo mi mu na ne ra ri sa so ta te vé ñu zö".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "a\x00b\xa0c d\x85e",
    "İß 😀😀 漢字 ǅ",
    "\n\n\nx\n\n\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc key count group matches measures survivor removed_lines label fingerprint ids score row".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_paragraphs(
    rng: random.Random, num_paragraphs: int, words_per_paragraph: int = 40
) -> str:
    return "\n".join(
        generate_text(rng, words_per_paragraph).capitalize() + "."
        for _ in range(num_paragraphs)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test for name collisions."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
