"""The corpus tables, and the settings that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.tables import table_path

#: White space between words, as a character class for Python and Java patterns.
SPACE = r"\x20\x09-\x0D"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()
#: For str.translate: lower-cases A-Z and leaves every other letter as it is.
LOWER_ASCII = str.maketrans(ASCII_UPPER, ASCII_LOWER)


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Characters of text that a Python worker takes apart at a time.
SLICE_CHARS = 1_000_000


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in short lists, null ones empty: as words they take many times their memory."""
    found, chars = [], 0
    for x in texts:
        found.append(x.as_py() or "")
        chars += len(found[-1])
        if chars >= SLICE_CHARS:
            yield found
            found, chars = [], 0
    if found:
        yield found


