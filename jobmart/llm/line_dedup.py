"""Lines that many documents share, kept in one document only.

A line's key is the line without white space at both ends and with A-Z in lower
case. Keys are stored as 128-bit hashes in sorted runs, each with the number of
documents that hold it. Runs form levels: a batch adds one to the lowest, and a
full level is merged into one run of the next, so a store of any size has few
runs. A new batch is merge-joined with the runs first, to leave out keys that are
known to be frequent; a line of every document costs a row per task only until
then.

Rows with the same doc_id and text are one document. A null text is empty, an
empty text is one empty line, and a null doc_id is smaller than any other. An empty
table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from jobmart.llm.corpus import read_corpus
from jobmart.session import cut_lineage, new_run_dir

#: Shorter lines are never dropped.
LEAST_CHARS = 20
#: Documents that make a line frequent.
LEAST_DOCS = 3
#: Batches that a table is taken in, and runs of one level that are merged.
BATCHES, RUNS_PER_LEVEL = 6, 3
ENDS = " \t\n\x0b\x0c\r"


def line_key(line: str, least_chars: int = LEAST_CHARS) -> bytes | None:
    """The hash of a line's key; None for keys of fewer characters."""
    bare = line.strip(ENDS)
    return xxhash.xxh3_128_digest(bare.encode().lower()) if len(bare) >= least_chars else None


def document() -> Column:
    """What tells documents apart, ordered by doc_id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def keys_of_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(document, key) for each different line key of a row of ``docs`` (doc_id, text)."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for k, text in enumerate(batch.column(1)):
                found = {line_key(x, least_chars) for x in text.as_py().split("\n")} - {None}
                rows += [k] * len(found)
                keys += found
            own = batch.column(0).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([own, pa.array(keys, pa.binary())], ["document", "key"])

    texts = docs.select(document().alias("document"), "text").where(F.length("text") >= least_chars)
    kind = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(split, f"document {kind}, key binary")


class LineRuns:
    """Levelled sorted runs of line keys: (key, docs, keeper), in folders under ``path``.

    Batches come in falling order of documents, so the first batch with a key has
    its largest document, the keeper. All rows of a document belong to one batch.
    """

    def __init__(self, spark: SparkSession, path: str, least_docs: int = LEAST_DOCS):
        self.spark, self.path, self.least_docs = spark, path, least_docs
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path, self.written = f"{self.path}/run-{self.written}", self.written + 1
        rows.sortWithinPartitions("key").write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, map(self.spark.read.parquet, paths))
        return rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (document, key), then merge full levels."""
        held = keys.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("document").alias("keeper"))
        for path in sum(self.levels, []):
            settled = self.spark.read.parquet(path).where(F.col("docs") >= self.least_docs).select("key")
            held = held.join(settled.hint("merge"), "key", "left_anti")
        self._write(held, 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= RUNS_PER_LEVEL:
                full, self.levels[level] = self.levels[level], []
                self._write(self._merged(full), level + 1)

    def frequent(self) -> DataFrame:
        """(key, keeper) of keys that at least ``least_docs`` documents hold."""
        return self._merged(sum(self.levels, [])).where(F.col("docs") >= self.least_docs).select("key", "keeper")


@F.udf(StructType([StructField("text", StringType()), StructField("n_dropped", LongType())]), useArrow=True)
def without_lines(text: str | None, keys: list[bytes] | None):
    """The text without lines of the given keys, and their number."""
    if text is None:
        return None
    dropped, lines = set(map(bytes, keys)), text.split("\n")
    kept = [x for x in lines if line_key(x, 0) not in dropped]
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(
    docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS, batches: int = BATCHES
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): each text without the frequent lines that a larger document keeps."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = docs.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    batch = sum((F.coalesce(F.col("document.doc_id") <= x, F.lit(True)).cast("int") for x in sorted(set(cuts))), F.lit(0))
    path = new_run_dir(spark, "line-dedup")
    keys_of_lines(docs, least_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{path}/keys")
    schema = docs.select(document().alias("document")).withColumns({"key": F.lit(b""), "batch": F.lit(0)}).schema
    keys = spark.read.schema(schema).parquet(f"{path}/keys")
    runs = LineRuns(spark, f"{path}/runs", least_docs)
    for k in range(len(set(cuts)) + 1):
        runs.add(keys.where(F.col("batch") == k).select("document", "key"))
    frequent = cut_lineage(runs.frequent())
    drops = (
        keys.join(frequent, "key")
        .where(~F.col("document").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("key").alias("keys"))
        .select("keys", F.col("document.doc_id").alias("own_id"), F.col("document.text_hash").alias("own_hash"))
    )
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.xxhash64("text"))
    joined = docs.join(drops, same, "left")
    # Only texts that lose a line go through Python.
    changed = joined.withColumn("changed", without_lines(F.when(F.col("keys").isNotNull(), F.col("text")), "keys"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return changed.select(
        "doc_id",
        F.when(F.col("keys").isNull(), F.col("text")).otherwise(F.col("changed.text")).alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        F.coalesce("changed.n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of lines, how many were dropped, and a checksum of what stays."""
    found = drop_repeated_lines(read_corpus(spark, root))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
