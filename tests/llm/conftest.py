"""Small corpora for the tests. All their texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and to in is that river stone window garden été über niño paper light under table morning".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


#: Odd texts: null, empty, blank, one word, copies, markup, unusual characters, and a very long one.
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "two words",
    "A copy of a text.",
    "A copy of a text.",
    "a\x1cb c² d_e 'll <|endoftext|> <s> ▁▁ 😀 é 一\x00",
    "=" * 500 + "\n" + "- " * 500,
    prose(random.Random(1), 30_000),
]
#: Names that operators use inside: input columns of these names must not disturb them.
CLASHING = ["ids", "words", "lines", "key", "spans", "base", "start", "score", "fingerprint", "row", "part", "kept"]


def odd_documents(spark: SparkSession, texts: list[str | None] = ODD_TEXTS) -> DataFrame:
    """A null doc_id, a repeated row, and columns with clashing names."""
    keys = [None, *range(1, len(texts))]
    rows = [(k, x, *("clash" for _ in CLASHING)) for k, x in zip(keys, texts, strict=True)]
    schema = "doc_id long, text string, " + ", ".join(f"{x} string" for x in CLASHING)
    return spark.createDataFrame([*rows, *rows[-3:-2]], schema)


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return odd_documents(spark)


@pytest.fixture(scope="session")
def prose_rows() -> list[tuple[int, str]]:
    rng = random.Random(2)
    return [(k, prose(rng, rng.randrange(1, 400))) for k in range(200)]


@pytest.fixture(scope="session")
def corpus(spark, prose_rows) -> DataFrame:
    return spark.createDataFrame(prose_rows, "doc_id long, text string").repartition(5)
