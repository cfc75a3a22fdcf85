"""Collocations compared with counts in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from jobmart.llm import collocations as c

WORDS = ["the", "Of", "river", "stone", "été", "x=1", "-", "a\x1cb", "\xa0", "night"]


def brute(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        held = counts.setdefault(lang or "und", Counter())
        lower = "".join(x.lower() if x.isascii() else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            held.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(a for g, a in f.items() if len(g) == 1)
        candidates = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        covered = {
            g[i : i + k]
            for g, a in candidates.items() for k in range(2, len(g)) for i in range(len(g) - k + 1)
            if 100 * a >= 80 * f[g[i : i + k]]
        }
        rows = []
        for g, a in candidates.items():
            if g not in covered:
                score, _, l, r = min((2_000_000 * a // (f[g[:k]] + f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
                rows.append((-score, -a, " ".join(g).encode(), l, r))
        found += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def texts(count: int) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for _ in range(count):
        words = [rng.choice(WORDS[: rng.choice([3, 10])]) + rng.choice(["", "", "", "", ",", ".\n", " \t"]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(words) + rng.choice(["", " Once upon a time", " new york city hall"])))
    return [*rows, ("en", None), ("en", ""), ("xx", "."), (None, " ".join(WORDS * 500))]


@pytest.mark.parametrize("limits", [c.Limits(), c.Limits(leaf=2, tries=50), c.Limits(words=12)])
def test_phrases_match_brute_force(spark, limits):
    """Also with tries that burst and are written out all the time."""
    rows = texts(300)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, ids string").repartition(3)
    got = sorted(map(tuple, c.collocations(table, least=10, top=60, limits=limits).collect()))
    assert got == brute(rows, 10, 60)
    assert len(got) > 100


def test_trie_keeps_counts_when_leaves_burst():
    rng, trie, want = random.Random(4), c.PhraseTrie(), Counter()
    found = Counter()
    for step in range(20):
        phrases = [tuple(rng.randrange(1, 5) for _ in range(rng.choice([3, 4]))) for _ in range(100)]
        want.update(phrases)
        trie.add([p[0] for p in phrases], [sum(x << (c.BITS * k) for k, x in enumerate(p[1:])) for p in phrases])
        trie.burst(3)
        if step % 5 == 4:
            numbers, counts = trie.take(0.5 if step < 19 else 1.0)
            for row, count in zip(numbers.T.tolist(), counts.tolist(), strict=True):
                found[tuple(x for x in row if x)] += count
    assert found == want and not trie.root


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
