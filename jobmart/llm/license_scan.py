"""Find license notices in documents, exact ones and ones with typing errors.

Texts are read as words in lower case with single spaces between them. A notice
that may have k errors is cut into k + 1 seeds: however k errors fall, one seed
stays whole, so plain searches for the seeds find every place worth a look. The
regex library then matches the notice there with a bounded number of errors and
gives its exact span. Names of licenses often differ by less than that: what tells
them apart, such as a version number, must stand without errors. Each document is one row's own work, without a shuffle.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus


@dataclass(frozen=True)
class Notice:
    """A license's label and the words of a notice; up to ``errors`` characters may differ.

    None of them may be in the ``telling`` parts, which tell the license from
    others (with spaces, they are whole words), or in a number. Where one of the
    ``others`` follows, the words belong to another license that shares them.
    """

    label: str
    words: str
    errors: int = 2
    telling: tuple[str, ...] = ()
    others: tuple[str, ...] = ()


#: Wordings that name a license wherever they stand, exactly.
PHRASES = (
    Notice("mit", "under the mit license", 0),
    Notice("apache-2", "apache license version 2", 0),
    Notice("cc-by-nc", "cc by nc", 0),
)
#: The same wordings and longer notices, in which errors still leave no doubt.
NOTICES = (
    Notice("mit", "under the mit license", telling=(" mit ",)),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", 1, (" cc", " nc ")),
    Notice("mit", "released under the mit license", telling=(" mit ",)),
    # Font, data and other licenses begin alike, but grant a copy of something else or other rights.
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        8,
        (" this software ", " deal in "),
    ),
    Notice("apache-2", "licensed under the apache license version 2", 3),
    Notice("cc-by-nc", "licensed under cc by nc", telling=(" nc ",)),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3, ("non",)),
    Notice("gpl-3", "gnu general public license version 3", 3, (" gnu ",)),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
        6,
        others=(" may not be called ", " must include the following acknowledgment "),
    ),
)

# A-Z become a-z; other ASCII characters than letters and digits become spaces.
_WORD_BYTES = bytes(
    k + 32 if 65 <= k <= 90 else k if k >= 128 or chr(k).isalnum() else 32 for k in range(256)
)
SPAN_TYPE = "array<struct<label string, first_word long, last_word long, errors int>>"
RESULT_TYPE = f"n_words long, spans {SPAN_TYPE}, base {SPAN_TYPE}, score double"


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


@functools.cache
def seeds(notice: Notice) -> tuple[tuple[int, bytes], ...]:
    """(place, characters) of the parts of a notice, one more than it may have errors."""
    words, count = notice.words.encode(), notice.errors + 1
    cuts = [len(words) * k // count for k in range(count + 1)]
    return tuple((a, words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


@functools.cache
def _pattern(notice: Notice) -> regex.Pattern:
    return regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(notice.words.encode()), notice.errors))


_NUMBER = re.compile(rb"[0-9]+")
#: Characters after a notice in which its license goes on.
LICENSE_CHARS = 2_500


def _tells(text: bytes, start: int, end: int, notice: Notice) -> bool:
    """Whether the whole words around a match have the notice's telling parts and numbers, and no other license follows."""
    if any(text.find(x.encode(), end, end + LICENSE_CHARS) >= 0 for x in notice.others):
        return False
    found = text[text.rfind(b" ", 0, start + 1) : text.find(b" ", end - 1) + 1]
    return all(x.encode() in found for x in notice.telling) and _NUMBER.findall(found) == _NUMBER.findall(
        notice.words.encode()
    )


def fuzzy_matches(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """(start, end, errors) of a notice in a text of words, from left to right without overlap.

    The text has a space before and after each word.
    """
    if not all(x.encode() in text for x in notice.telling):
        return
    size, slack = len(notice.words), notice.errors
    windows = sorted({max(0, at - place - slack) for place, seed in seeds(notice) for at in _places(text, seed)})
    done = 0
    for start in windows:
        if start + slack < done:
            continue
        found = _pattern(notice).search(text, max(start, done), start + size + 3 * slack)
        if found and _tells(text, found.start(), found.end(), notice):
            yield found.start(), found.end(), sum(found.fuzzy_counts)
            done = found.end()


def scan(text: str, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> dict:
    """Words, exact phrases (``base``), all spans and the best likeness (0 to 1) of a whole text."""
    words = text.encode().translate(_WORD_BYTES).split()
    joined = b" %s " % b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)  # one before each word, and the last

    def span(label: str, start: int, end: int, errors: int) -> dict:
        return {
            "label": label,
            "first_word": int(np.searchsorted(spaces, start, "right")) - 1,
            "last_word": int(np.searchsorted(spaces, end, "left")) - 1,
            "errors": errors,
        }

    base = [
        span(x.label, at + 1, at + 1 + len(x.words), 0)
        for x in phrases
        for at in _places(joined, b" %s " % x.words.encode())
    ]
    exact, near, score = {(x["label"], x["first_word"], x["last_word"]) for x in base}, [], float(bool(base))
    for x in notices:
        for start, end, errors in fuzzy_matches(joined, x):
            start, end = start + (joined[start] == 32), end - (joined[end - 1] == 32)
            found = span(x.label, start, end, errors)
            if errors or (x.label, found["first_word"], found["last_word"]) not in exact:
                near.append(found)
            score = max(score, 1 - errors / len(x.words))
    spans = sorted(base + near, key=lambda x: (x["first_word"], x["last_word"], x["label"], x["errors"]))
    return {"n_words": len(words), "spans": spans, "base": base, "score": score}


def license_spans(text: Column) -> Column:
    """Struct column with the result of ``scan`` for each text; a null text counts as an empty one."""

    @F.arrow_udf(RESULT_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        span = pa.list_(
            pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())]
            )
        )
        kind = pa.struct([("n_words", pa.int64()), ("spans", span), ("base", span), ("score", pa.float64())])
        return pa.array([scan(x.as_py() or "") for x in texts], kind)

    return scanned(text)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, spans, base, score) of every row.

    ``spans`` has each notice with its label, first and last word (from 0)
    and number of errors; ``base`` the exact phrases among them. Repeated rows
    are kept, a null doc_id stays null, other columns are left out, and an
    empty table gives no rows.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), license_spans(F.col(text)).alias("x")).select("doc_id", "x.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, with the places of exact phrases."""

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")

    return scan_licenses(read_corpus(spark, root)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("spans").alias("labels"),
        "score",
        "spans",
    )
