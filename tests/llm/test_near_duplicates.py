"""SimHash and embedding near-duplicates against comparisons of all pairs."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import xxhash

from jobmart.llm import embedding_dedup, simhash


def components(nodes: Iterable[int], links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node reaches."""
    root = {x: x for x in nodes}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(values: list[int]) -> list[tuple[int, int]]:
    found = np.array(values, np.uint64)
    return [
        (values[k], values[j]) for k in range(len(values)) for j in np.nonzero(np.bitwise_count(found ^ found[k]) <= 2)[0]
    ]


def test_segments_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 23, 20_000)
    other = one ^ (1 << rng.integers(0, 23, 20_000))
    a, b = simhash.nearby_codewords(one), simhash.nearby_codewords(other)
    assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2)).all()
    assert set((a >= 0).sum(axis=1)) == {1, 6}


def test_links_connect_all_close_fingerprints_even_in_a_crowd(spark):
    rng = random.Random(6)
    crowd = [rng.getrandbits(64)]
    while len(crowd) < 600:  # many fingerprints around a few centres
        value = rng.choice(crowd[:20]) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        crowd += [value] * (value not in crowd)
    pairs = [x ^ (1 << k) ^ (1 << j) for x, k, j in ((rng.getrandbits(64), rng.randrange(64), rng.randrange(64)) for _ in range(50))]
    values = list({*crowd, *pairs, *(x ^ 5 for x in pairs), *(rng.getrandbits(64) for _ in range(200)), 0})
    links = simhash.linked_fingerprints(spark.createDataFrame([(signed(x),) for x in values], "fingerprint long")).collect()
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert components(values, found) == components(values, close_pairs(values))


def test_documents_share_a_component_with_all_near_copies(spark, prose_rows):
    rng, rows = random.Random(7), [(k, x) for k, x in prose_rows if len(x) > 400][:60]
    rows += [(1000 + k, x.upper()) for k, x in rows[:10]]
    rows += [(2000 + k, x.replace("river", "lake", 1)) for k, x in rows[:40]]
    rows += [(3000, None), (3001, ""), (3002, " \n")]
    rng.shuffle(rows)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {k: plain_fingerprint(x) for k, x in rows}
    assert {r.doc_id: r.fingerprint for r in found} == {k: signed(x) for k, x in prints.items()}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in found} == components(prints, links)


def test_odd_and_no_documents(odd):
    found = simhash.near_duplicates(odd).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == odd.count() and by_id[1].fingerprint == 0
    assert {by_id[k].component_id for k in (None, 1, 2)} == {1} and by_id[6].component_id == 5
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def plain_links(rows: list[tuple], least: float) -> tuple[dict[int, int], list[tuple[int, int]]]:
    units = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if label is not None and v and any(v)}
    labels = {k: label for k, _, label in rows}
    links = [(a, b) for a in units for b in units if a != b and labels[a] == labels[b] and units[a] @ units[b] >= least]
    return {k: sum(a == k for a, _ in links) for k, *_ in rows}, links


def test_vectors_link_exactly_like_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 40)
    centres = rng.standard_normal((30, 16))
    crowd = centres[0] + rng.standard_normal((150, 16)) * 0.05  # one leaf holds more than a block of these
    near = np.concatenate([centres + rng.standard_normal((30, 16)) * s for s in (0.02, 0.05, 0.1, 0.15)])
    vectors = [*crowd.tolist(), *near.tolist(), *near[:20].tolist(), *rng.standard_normal((200, 16)).tolist()]
    rows = [(k, v, int(k % 7 == 0)) for k, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    counts, links = plain_links(rows, 0.98)
    roots = components(counts, links)
    assert {tuple(r) for r in found.collect()} == {(k, n, roots[k], roots[k] == k) for k, n in counts.items()}


def test_unusable_vectors_link_with_nothing(spark):
    one, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    odd_rows = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 0.0]]
    rows = [(k, v, 1, "x") for k, v in enumerate(odd_rows)] + [(10, one, None, "x"), (11, one, None, "x"), (None, one, 1, "x")]
    rows += [(20, one, 1, "x"), (21, [2.0, 4.0], 1, "x"), (22, one, 1, "x"), (22, one, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    found = embedding_dedup.near_duplicate_vectors(table).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.n_links} == {k: (3, 20) for k in (20, 21, 22)}
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0
