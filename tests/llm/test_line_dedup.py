"""Dropping repeated lines, compared with a version in plain Python. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobmart.llm import line_dedup as d
from tests.llm.conftest import prose

SHARED = ["  This line is shared by many. ", "this LINE is shared by many.\r", "x" * 19, "Ü" * 20, "ü" * 20, "A long line of two documents", ""]


def brute(rows: list[tuple], least: int = 3) -> dict:
    holders: dict[str, set] = {}
    documents = {(k is not None, k or 0, text or "") for k, text, *_ in rows}

    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(d.ENDS))

    for document in documents:
        for line in document[2].split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(document)
    found = {}
    for document in documents:
        lines = document[2].split("\n")
        kept = [x for x in lines if len(h := holders.get(key(x), ())) < least or max(h)[:2] == document[:2]]
        found[document[1:]] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return found


def documents(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(k, "\n".join([prose(rng, 8), *rng.choices(SHARED, k=rng.randrange(6)), prose(rng, 5)])) for k in range(count)]


def test_lines_match_brute_force(spark):
    rows = [*documents(120, 1), (900, None), (901, ""), (None, SHARED[0]), (5000, "\n".join(SHARED * 3000))]
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, rows[3]]], "doc_id long, text string, keys string").repartition(4)
    got = d.drop_repeated_lines(table).collect()
    want = brute(rows)
    assert len(got) == len(rows) + 1  # a repeated row comes back as often as it is there
    texts = {k: text or "" for k, text in rows}
    assert all((r.text, r.n_lines, r.n_dropped) == want[r.doc_id or 0, texts[r.doc_id]] for r in got)
    assert sum(r.n_dropped for r in got) > 50


def test_runs_form_levels_and_skip_settled_keys(spark, scratch):
    runs = d.LineRuns(spark, scratch)
    for top in (90, 60, 30, 0):  # batches in falling order, each with one key of all documents and one of its own
        keys = [((k, 0), x) for k in range(top, top + 30) for x in (b"all", b"own%d" % top)]
        runs.add(spark.createDataFrame(keys, "document struct<doc_id: long, text_hash: long>, key binary"))
    assert [len(x) for x in runs.levels] == [1, 1]
    assert spark.read.parquet(*runs.levels[0]).where(F.col("key") == b"all").count() == 0  # known before that batch
    found = {bytes(r.key): r.keeper.doc_id for r in runs.frequent().collect()}
    assert found == {b"all": 119, b"own90": 119, b"own60": 89, b"own30": 59, b"own0": 29}


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert d.documents_without_repeated_lines(spark, scratch).count() == 0
