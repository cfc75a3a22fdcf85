"""Phrases whose words stand together more often than their parts do alone.

Words and word pairs are counted first. Longer phrases are then counted only
where each of their pairs is frequent, as a phrase is at most as frequent as its
parts. Which pairs are frequent is sent to the tasks as a bit table of fixed size;
a pair that shares another's bit costs time and changes no result.

A task counts in a trie over word ids with hash tables at its leaves, one trie for
each language. A leaf that grows too large bursts into a node with a leaf for
each next word. When a trie holds too many phrases, its largest subtrees are
written out as sorted runs, cut by prefix (the first two words). All runs of a
prefix partition meet in one task, which merges them and returns frequent phrases
only; a partition's size depends on how many different phrases it has, not on
how often they occur.

A null language is ``und``, a null text is empty, repeated rows count as often as
they are there, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus, text_slices
from jobmart.operators.ordering import top_n_per_key
from jobmart.session import new_run_dir

#: A candidate's words at most, and its occurrences at least.
MOST_WORDS, LEAST_COUNT = 4, 30
#: A phrase is dropped if a longer one has this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2_000
SCORE_SCALE = 2_000_000

#: Bits that a word's number in a trie takes, so that three fit a signed 64-bit number.
BITS = 21
MASK = (1 << BITS) - 1
#: Bits of the table of frequent pairs: 4 MB.
FILTER_BITS = 1 << 25
BITS_PER_ROW = 1 << 15  # of Spark's bitmap functions

#: Ends of pieces become full stops, which are no part of words.
PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


@dataclass(frozen=True)
class Limits:
    """What a counting task holds in memory at most."""

    #: Entries of a leaf before it bursts.
    leaf: int = 4_096
    #: Entries of all tries before their largest subtrees are written out.
    tries: int = 1_500_000
    #: Different words before everything is written out and words are numbered anew; under 2 ** 21.
    words: int = 1 << 20


RUNS = pa.schema(
    [("lang", pa.string()), ("size", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary())]
)
RUN_COLUMNS = "lang string, size int, part int, ids binary, counts binary"


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case, and a full stop wherever a piece ends."""
    return text.encode().lower().translate(PIECE_ENDS).replace(b".", b" . ").split()


def mixed(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash of several columns of hashes."""
    found = np.uint64(0)
    for column in columns:
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + column
    return found ^ (found >> np.uint64(32))


class Node(dict):
    """An inner node of a trie: next word to leaf."""


class PhraseTrie:
    """Counts of phrases, given as a first word and the packed rest: ``second | third << 21 | fourth << 42``."""

    def __init__(self):
        self.root: dict[int, dict] = {}
        self.added = 0

    def add(self, heads: list[int], rests: list[int]) -> None:
        root = self.root
        for head, rest in zip(heads, rests, strict=True):
            leaf = root.get(head)
            if leaf is None:
                leaf = root[head] = {}
            elif type(leaf) is Node:
                leaf = leaf.setdefault(rest & MASK, {})
                rest >>= BITS
            leaf[rest] = leaf.get(rest, 0) + 1
        self.added += len(heads)

    def burst(self, most: int) -> None:
        """Split leaves of over ``most`` entries whose phrases have words beyond the second."""
        for head, leaf in self.root.items():
            if type(leaf) is not Node and len(leaf) > most and next(iter(leaf)) > MASK:
                node = self.root[head] = Node()
                for rest, count in leaf.items():
                    node.setdefault(rest & MASK, {})[rest >> BITS] = count

    def entries(self, head: int) -> int:
        leaf = self.root[head]
        return sum(map(len, leaf.values())) if type(leaf) is Node else len(leaf)

    def take(self, share: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until ``share`` of all entries are out: word numbers (a row for each word), counts."""
        sizes = {head: self.entries(head) for head in self.root}
        order = sorted(sizes, key=sizes.get, reverse=True) if share < 1 else list(sizes)
        heads, rests, counts, left = [], [], [], share * sum(sizes.values())
        for head in order:
            if left <= 0:
                break
            leaf = self.root.pop(head)
            for second, part in leaf.items() if type(leaf) is Node else [(None, leaf)]:
                rests.append(part if second is None else [second | x << BITS for x in part])
                counts.append(part.values())
            heads.append(head)
            left -= sizes[head]
        self.added = sum(sizes[x] for x in self.root)
        total = sum(sizes[x] for x in heads)
        packed = np.fromiter(chain.from_iterable(rests), np.int64, total)
        numbers = [np.repeat(np.array(heads, np.int64), [sizes[x] for x in heads])]
        numbers += [(packed >> (BITS * k)) & MASK for k in range(MOST_WORDS - 1)]
        return np.array(numbers), np.fromiter(chain.from_iterable(counts), np.int64, total)


class Words:
    """The different words of a task by number, from 1; 0 ends a piece. ``ids`` holds their hashes, by number."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]
        self.ids = np.zeros(1, np.uint64)

    def read(self, texts: Iterable[str]) -> np.ndarray:
        """The numbers of all words of the texts, with an end after each text."""
        words = words_of(".".join(texts) + ".")
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > len(self.ids):
            new = list(self.numbers)[len(self.ids) :]
            self.ids = np.concatenate([self.ids, np.array([xxhash.xxh3_64_intdigest(x) for x in new], np.uint64)])
        return found


def _phrase_runs(lang: str, numbers: np.ndarray, counts: np.ndarray, words: Words, parts: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrases: a row for each number of words and prefix partition."""
    sizes = (numbers != 0).sum(axis=0)
    for size in np.unique(sizes).tolist():
        own = sizes == size
        ids, own_counts = words.ids[numbers[:size, own]], counts[own]
        part = (mixed(ids[:2]) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((mixed(ids), part))
        ids, own_counts, part = ids[:, order], own_counts[order], part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*starts[1:].tolist(), len(part)]
        cuts = [slice(a, b) for a, b in zip(starts.tolist(), ends, strict=True)]
        columns = [
            [lang] * len(cuts),
            [size] * len(cuts),
            part[starts],
            [np.ascontiguousarray(ids[:, x].T).tobytes() for x in cuts],
            [own_counts[x].tobytes() for x in cuts],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, RUNS.types, strict=True)], schema=RUNS)


def _word_runs(lang: str, counts: np.ndarray, words: Words, parts: int) -> Iterator[pa.RecordBatch]:
    """Runs of words like those of phrases, with ``size`` 1 and the words themselves as ``ids``."""
    found = defaultdict(lambda: ([], []))
    part = (words.ids[: len(counts)] % np.uint64(parts)).tolist()
    for word, own, count in zip(words.numbers, part, counts.tolist(), strict=False):
        if count and word != b".":
            found[own][0].append(word)
            found[own][1].append(count)
    columns = [
        [lang] * len(found), [1] * len(found), list(found),
        [b" ".join(x) for x, _ in found.values()], [np.array(x, np.int64).tobytes() for _, x in found.values()],
    ]
    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, RUNS.types, strict=True)], schema=RUNS)


def _counter(parts: int, frequent: np.ndarray | None, limits: Limits):
    """Count words and pairs; with a bit table of frequent pairs, count phrases of three and four words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries, totals = Words(), defaultdict(PhraseTrie), {}

        def phrases(lang: str, found: np.ndarray) -> None:
            pairs = (found[:-1] != 0) & (found[1:] != 0)
            if frequent is None:
                tries[lang].add(found[:-1][pairs].tolist(), found[1:][pairs].tolist())
                held = np.bincount(found, minlength=len(words.ids))
                held[: len(totals.get(lang, ()))] += totals.get(lang, 0)
                totals[lang] = held
                return
            place = filter_place(lang, words.ids[found[:-1]], words.ids[found[1:]])
            pairs &= (frequent[place >> 3] >> (place & 7) & 1).astype(bool)
            for size in range(3, MOST_WORDS + 1):
                at = np.flatnonzero(np.logical_and.reduce([pairs[k : len(pairs) - size + 2 + k] for k in range(size - 1)]))
                rest = sum(found[at + k] << (BITS * (k - 1)) for k in range(1, size))
                tries[lang].add(found[at].tolist(), rest.tolist())

        def written(share: float) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                yield from _phrase_runs(lang, *trie.take(share), words, parts)

        def words_written() -> Iterator[pa.RecordBatch]:
            for lang, held in totals.items():
                yield from _word_runs(lang, held, words, parts)

        for batch in batches:
            langs = batch.column(0).to_pylist()
            at = 0
            for texts in text_slices(batch.column(1)):
                by_lang = defaultdict(list)
                for lang, text in zip(langs[at : at + len(texts)], texts, strict=True):
                    by_lang[lang].append(text)
                at += len(texts)
                for lang, own in by_lang.items():
                    found = words.read(own)
                    phrases(lang, found)
                    tries[lang].burst(limits.leaf)
                if len(words.numbers) > limits.words:  # numbers start again
                    yield from written(1.0)
                    yield from words_written()
                    words, totals = Words(), {}
                    tries.clear()
                elif sum(x.added for x in tries.values()) > limits.tries:
                    for trie in tries.values():  # what was added is an upper bound
                        trie.added = sum(map(trie.entries, trie.root))
                    if sum(x.added for x in tries.values()) > limits.tries / 2:
                        yield from written(0.5)
        yield from written(1.0)
        yield from words_written()

    return count


def filter_place(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of a pair in the table of frequent pairs."""
    seed = np.full(1, xxhash.xxh3_64_intdigest(lang), np.uint64)
    return (mixed([seed, first, second]) % np.uint64(FILTER_BITS)).astype(np.int64)


def _merger(least: int):
    """Merge the runs of a prefix partition; ``place`` is a pair's bit in the table of frequent pairs."""
    kinds = pa.schema([("lang", pa.string()), ("ids", pa.list_(pa.int64())), ("word", pa.binary()), ("count", pa.int64()), ("place", pa.int64())])

    def merge(runs: pa.Table) -> pa.Table:
        lang, size = runs["lang"][0].as_py(), runs["size"][0].as_py()
        counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64)
        if size == 1:
            held: dict[bytes, int] = defaultdict(int)
            for word, count in zip(b" ".join(runs["ids"].to_pylist()).split(b" "), counts.tolist(), strict=True):
                held[word] += count
            words = [x for x, count in held.items() if count >= least]
            ids = np.array([xxhash.xxh3_64_intdigest(x) for x in words], np.uint64).reshape(-1, 1)
            if len(np.unique(ids)) < len(ids):
                raise ValueError(f"two frequent words of language {lang} have one hash")
            # All occurrences of the partition's words stand in a row without a word.
            words, sums = [*words, None], [*(held[x] for x in words), int(counts.sum())]
            ids = [*ids.view(np.int64).tolist(), None]
            columns = [[lang] * len(words), ids, words, sums, [None] * len(words)]
        else:
            ids = np.frombuffer(b"".join(runs["ids"].to_pylist()), np.uint64).reshape(-1, size)
            hashes = mixed(ids.T)
            order = np.argsort(hashes, kind="stable")  # quick, as the runs are sorted
            other = (np.diff(ids[order], axis=0) != 0).any(axis=1)
            if (other & (np.diff(hashes[order]) == 0)).any():  # different phrases with one hash
                order = np.lexsort((*ids.T,))
                other = (np.diff(ids[order], axis=0) != 0).any(axis=1)
            starts = np.flatnonzero(np.concatenate([[True], other]))
            sums = np.add.reduceat(counts[order], starts)
            ids, sums = ids[order[starts[sums >= least]]], sums[sums >= least]
            place = filter_place(lang, ids[:, 0], ids[:, 1]) if size == 2 else [None] * len(sums)
            columns = [[lang] * len(sums), ids.view(np.int64).tolist(), [None] * len(sums), sums, place]
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds.types, strict=True)], schema=kinds)

    return merge


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, limits: Limits = Limits()) -> DataFrame:
    """(lang, ids, word, count): words and phrases of up to four words with ``least`` occurrences.

    ``ids`` are hashes of the words. Rows without ids hold occurrences of all words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    # Clusters set more shuffle partitions for more data; prefix partitions follow.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "phrases")
    schema = "lang string, ids array<bigint>, word binary, count bigint, place bigint"

    def counted(name: str, table: np.ndarray | None) -> None:
        runs = texts.mapInArrow(_counter(parts, table, limits), RUN_COLUMNS)
        merged = runs.groupBy("lang", "size", "part").applyInArrow(_merger(least), schema)
        merged.write.parquet(f"{path}/{name}")

    counted("short", None)
    short = spark.read.schema(schema).parquet(f"{path}/short")
    bits = (
        short.where(F.col("place").isNotNull())
        .groupBy(F.expr(f"place div {BITS_PER_ROW}").alias("row"))
        .agg(F.bitmap_construct_agg(F.col("place") % BITS_PER_ROW).alias("bits"))
    )
    table = np.zeros((FILTER_BITS // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for row in bits.toLocalIterator():  # FILTER_BITS in all, whatever the input
        table[row.row] = np.frombuffer(row.bits, np.uint8)
    counted("long", table.reshape(-1))
    return spark.read.schema(schema).parquet(f"{path}/short", f"{path}/long").drop("place")


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
    limits: Limits = Limits(),
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase is cut where that scores least: ``a`` occurrences against ``l`` of the
    part before the cut and ``r`` of the part after it. Phrases within a longer one that
    has nearly all their occurrences are left out.
    """
    counts = frequent_phrases(docs, least, limits)
    totals = counts.where("ids IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counts.where("ids IS NOT NULL").select("lang", "ids", F.col("count").alias("a"))
    phrases = known.where(F.size("ids") > 1)

    inner = F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), k -> transform(sequence(1, size(ids) - k + 1), i -> slice(ids, i, k))))"
    )
    longer = phrases.where(F.size("ids") > 2).select("lang", F.explode(inner).alias("ids"), F.col("a").alias("outer_a"))
    cover = longer.groupBy("lang", "ids").agg(F.max("outer_a").alias("outer_a"))
    covered = F.lit(100).cast("decimal(38,0)") * F.col("outer_a") >= F.col("a") * F.lit(covered_percent)
    kept = phrases.join(cover, ["lang", "ids"], "left").where(F.col("outer_a").isNull() | ~covered).drop("outer_a")

    cut = kept.select("*", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    for name, part in (("l", F.slice("ids", F.lit(1), F.col("k"))), ("r", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))):
        side = known.select("lang", F.col("ids").alias("part"), F.col("a").alias(name))
        cut = cut.withColumn("part", part).join(side, ["lang", "part"]).drop("part")
    score = F.expr(f"CAST(CAST({SCORE_SCALE} AS decimal(20,0)) * a AS decimal(38,0)) div CAST(l + r AS decimal(38,0))")
    lowest = cut.groupBy("lang", "ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = counts.where("word IS NOT NULL").select("lang", F.get("ids", F.lit(0)).alias("id"), F.col("word").cast("string").alias("word"))
    texts = (
        lowest.select("lang", "ids", F.posexplode("ids").alias("place", "id"))
        .join(words, ["lang", "id"])
        .groupBy("lang", "ids")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    )
    ranked = lowest.join(texts, ["lang", "ids"]).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_n_per_key(ranked, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_corpus(spark, root))
