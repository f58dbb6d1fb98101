"""Small made-up documents, odd rows included, for the corpus operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> str:
    """Invented words; different seeds share almost no run of two words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Texts by id: copies, near copies, shared passages, null, empty, blank, one word, and a long one."""
    base, passage = words(1, 120), words(2, 60)
    near = base.split()
    near[60] = "changed"
    return {
        1: base,
        2: base,
        3: " ".join(near),
        4: f"{words(3, 30)} {passage} {words(4, 30)}",
        5: f"{words(5, 50)}\n{passage}",
        6: None,
        7: "",
        8: " \n\t ",
        9: "word",
        10: "Été ñandú 東京 " * 40,
        11: "ab " * 200,
        12: words(6, 40_000),
        13: words(7, 34),
        14: base.upper(),
        15: words(8, 4),
        16: words(8, 4),
    }


def frame(spark: SparkSession, texts: dict[int | None, str | None]) -> DataFrame:
    """A documents table over these texts, over several partitions."""
    rows = [(key, text, "en", f"s{(key or 0) % 3}", len(text or "")) for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession, odd_texts: dict[int, str | None]) -> DataFrame:
    return frame(spark, odd_texts)
