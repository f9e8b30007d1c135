"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "_held _id _key _spans key n_words score rate fingerprint source_size licences n_tokens start tree".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(n_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate reproducible text from random words that rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace, duplicate rows and a duplicate ID."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (-4, "one"),
        (-5, "Ünï\u00a0cödé\u2003 😀\x00 \x1c İ <|endoftext|>"),
        (-6, random_text(200_000, seed=-6)),
        (None, random_text(50, seed=-7)),
        (None, random_text(50, seed=-8)),
        (None, None),
        *[(-9, random_text(50, seed=-9))] * 2,
        (-9, random_text(50, seed=-10)),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
