"""Text quality classifier with learned subword embeddings.

A document is the average of vectors: one for each word, for each of its
character n-grams and for each pair of neighbouring words, all looked up by
hash. A softmax layer on the average gives the probability of good quality.
Vectors and layer are trained together by stochastic gradient descent in numpy.

Training takes a bounded sample of labelled documents in one task. As the layer
is linear in the average, the trained model shrinks to one number for each
hash, a megabyte that goes to every task; scoring has no shuffle and reads
every text whole.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus, text_slices

#: Labelled documents to learn from, at most; those with the smallest hashed ids are taken.
SAMPLE_DOCS = 6_000
BUCKETS = 1 << 18
DIMENSIONS = 16
NGRAM_CHARS = (2, 3, 4)
EPOCHS = 5
RATE = 0.5
#: Documents that score this much or more are predicted to be good.
THRESHOLD = 0.7
#: Words that a task remembers, about 200 bytes each; a full memo starts anew.
MEMO_WORDS = 400_000
#: Words whose n-grams are hashed together, which takes many times the words' memory.
SLICE_WORDS = 20_000
#: The bucket of a word that repeats the one before it.
_REPEAT = 0


def word_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every word and of its character n-grams, with marks for its start and end."""
    marked = [f"<{x.decode()}>" for x in words]
    sizes = np.array([len(x) for x in marked], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(owner))  # characters up to the word's end
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owners, hashes = [np.arange(len(words))], [np.array([zlib.crc32(x) for x in words], np.uint64)]
    for n in NGRAM_CHARS:
        grams = np.full(len(letters), n, np.uint64)
        for k in range(n):
            grams = (grams ^ np.roll(letters, -k)) * np.uint64(0x9E3779B97F4A7C15)
        owners.append(owner[left >= n])
        hashes.append(grams[left >= n] >> np.uint64(32))
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def word_slices(words: list[bytes]) -> Iterator[list[bytes]]:
    """The words in lists that are short enough for ``word_buckets``."""
    return (words[k : k + SLICE_WORDS] for k in range(0, len(words), SLICE_WORDS))


def _pair_buckets(heads: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words from the words' own hashes."""
    pairs = (heads[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ heads[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)
    return np.where(heads[:-1] == heads[1:], _REPEAT, pairs.astype(np.int64) % BUCKETS)


class Words:
    """The distinct words of some texts by number."""

    def __init__(self):
        self.number: dict[bytes, int] = {}

    def read(self, texts: Iterable[str]) -> tuple[list[np.ndarray], list[bytes]]:
        """The numbers of each text's words, and the words not seen before, in the order of their numbers."""
        rows, new = [], []
        for text in texts:
            words = text.encode().split()
            for word in words:
                if word not in self.number:
                    self.number[word] = len(self.number)
                    new.append(word)
            rows.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        return rows, new


def features(texts: Iterable[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets, each once, and the share of all its features that fall in them."""
    rows, words = Words().read(texts)
    flat, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in word_slices(words):
        owners, buckets = word_buckets(part)
        flat.append(buckets[np.argsort(owners, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(owners, minlength=len(part)))
    flat, sizes = np.concatenate(flat), np.concatenate(sizes)
    starts, heads = np.cumsum(sizes) - sizes, np.array([zlib.crc32(x) for x in words], np.uint64)
    found = []
    for row in rows:
        distinct, counts = np.unique(row, return_counts=True)
        own = sizes[distinct]
        places = np.repeat(starts[distinct] - np.cumsum(own) + own, own) + np.arange(own.sum())
        weights = np.bincount(flat[places], np.repeat(counts, own), BUCKETS)
        np.add.at(weights, _pair_buckets(heads[row]), 1)
        used = np.flatnonzero(weights)
        found.append((used.astype(np.int32), (weights[used] / max(1, weights.sum())).astype(np.float32)))
    return found


def train(texts: Iterable[str], good: Iterable[int], seed: int = 11) -> tuple[np.ndarray, float]:
    """(weight of each bucket, bias): their sum over a text's shares is its log-odds of being good."""
    rng = np.random.default_rng(seed)
    docs, labels = features(texts), np.array(list(good), int)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(docs), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(docs)):
            rate = RATE * (1 - step / steps)
            step += 1
            buckets, shares = docs[k]
            mean = shares @ vectors[buckets]
            logits = layer @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= rate * error
            vectors[buckets] -= rate * shares[:, None] * back * len(buckets) ** 0.5
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: a little-endian float per bucket, and the log-odds of a text without words."""

    weights: bytes
    bias: float


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), rows with nulls aside.

    Without any labelled document the model gives every text a score of 0.5.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_docs)
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["quality"], r["text"]) for x in batches for r in x.to_pylist())
        if rows:
            weights, bias = train([r[2] for r in rows], [r[1] for r in rows])
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    found = (
        docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # sample_docs rows of two numbers
        .repartition(1)
        .mapInArrow(learn, "weights binary, bias double")
        .first()
    )
    return QualityModel(bytes(found.weights), found.bias) if found else QualityModel(bytes(4 * BUCKETS), 0.0)


class Scorer:
    """Applies a model; remembers the words it has seen."""

    def __init__(self, model: QualityModel, memo_words: int = MEMO_WORDS):
        self._weights, self._bias, self._memo_words = np.frombuffer(model.weights, "<f4"), model.bias, memo_words
        self._forget()

    def _forget(self) -> None:
        self._words = Words()
        self._sums, self._sizes, self._heads = array("d"), array("q"), array("Q")

    def log_odds(self, texts: list[str]) -> list[float]:
        """Of good quality, for each whole text."""
        if len(self._sizes) > self._memo_words:
            self._forget()
        rows, new = self._words.read(texts)
        for part in word_slices(new):
            owners, buckets = word_buckets(part)
            self._sums.extend(np.bincount(owners, self._weights[buckets], len(part)))
            self._sizes.extend(np.bincount(owners, minlength=len(part)))
            self._heads.extend(map(zlib.crc32, part))
        sums, sizes, heads = np.array(self._sums), np.array(self._sizes), np.array(self._heads)
        found = []
        for row in rows:
            total = sums[row].sum() + self._weights[_pair_buckets(heads[row])].sum()
            found.append(self._bias + total / max(1, sizes[row].sum() + len(row) - 1))
        return found


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that each text is of good quality; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)  # one for each task, so that no words outlive it
        for texts in batches:
            found = [x for part in text_slices(texts) for x in scorer.log_odds(part)]
            yield pa.array(1 / (1 + np.exp(-np.array(found, float))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that are kept from training, to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_documents(spark: SparkSession, root: str) -> QualityModel:
    """A model from the labelled documents that are not held out."""
    labels = read_corpus(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return fit(read_corpus(spark, root), labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction for every document, with a mark on those that no model has learned from."""
    score = quality_score(F.col("text"), fit_documents(spark, root))
    return (
        read_corpus(spark, root)
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
        .withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
    )
