"""Token ids on disk as compressed bit or byte planes, in document order.

A stored corpus is a folder with two Parquet tables:

* ``chunks``: each row holds the ids of some whole documents. The ids are cut
  into blocks of a fixed size; a block is transposed into planes (the lowest
  bytes of all its ids, then the next bytes, ..., or the same by bits) and each
  plane is compressed with zstandard. High planes are almost constant and
  nearly vanish, which plain id arrays don't.
* ``index``: a row per chunk with its place among all ids and its range of
  documents, to find a document or a position without reading any ids.

Spark's Parquet writer commits the rows, so any store that Spark can write
will do, and lost executors or repeated tasks leave no partial files. Every
task streams one range of documents and holds one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmart.llm.bpe import encoder
from jobmart.llm.corpus import read_corpus, vocabulary
from jobmart.session import new_run_dir

END_ID = 2
BLOCK_IDS = 65_536
#: A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 262_144
LEVEL = 3

CHUNK_SCHEMA = (
    "part int, chunk int, part_start long, n_ids long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_tokens array<long>, bits boolean, block_ids int, planes array<binary>"
)


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """A block of unsigned 32-bit ids as 4 byte planes or 32 bit planes, lowest first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [octets[:, k].tobytes() for k in range(4)]
    digits = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(digits[:, k], bitorder="little").tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The block that ``to_planes`` transposed."""
    rows = np.stack([np.frombuffer(x, np.uint8) for x in planes])
    if len(planes) == 32:
        digits = np.unpackbits(rows, axis=1, count=n_ids, bitorder="little")
        octets = np.packbits(digits.T, axis=1, bitorder="little")
    else:
        octets = rows.T
    return np.ascontiguousarray(octets).view("<u4").ravel()


def _chunk_writer(vocabulary_path: str, end_id: int, bits: bool, block_ids: int, chunk_ids: int) -> Callable:
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, pack = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=LEVEL).compress
        chunk = start = size = 0
        docs: list[tuple[int | None, bytes]] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in docs), "<u4")
            keys = [k for k, _ in docs]
            known = [k for k in keys if k is not None] or [None]
            planes = [pack(x) for i in range(0, size, block_ids) for x in to_planes(ids[i : i + block_ids], bits)]
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "chunk": chunk,
                        "part_start": start,
                        "n_ids": size,
                        "first_doc_id": known[0],
                        "last_doc_id": known[-1],
                        "doc_ids": keys,
                        "doc_tokens": [len(x) // 4 for _, x in docs],
                        "bits": bits,
                        "block_ids": block_ids,
                        "planes": planes,
                    }
                ],
                _CHUNK_ARROW,
            )

        for batch in batches:
            texts = (x.as_py() for x in batch["text"])
            for key, ids in zip(batch["doc_id"].to_pylist(), encoder(vocabulary_path).encode(texts), strict=True):
                docs.append((key, ids + end))
                size += len(ids) // 4 + 1
                if size >= chunk_ids:
                    yield row()
                    chunk, start, size, docs = chunk + 1, start + size, 0, []
        if docs:
            yield row()

    return write


_CHUNK_ARROW = pa.schema(
    [(k, pa.int32()) for k in ("part", "chunk")]
    + [(k, pa.int64()) for k in ("part_start", "n_ids", "first_doc_id", "last_doc_id")]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("bits", pa.bool_())]
    + [("block_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int = END_ID,
    bits: bool = False,
    block_ids: int = BLOCK_IDS,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Encode ``docs`` (doc_id, text) and store their ids in ascending doc_id order under ``path``.

    ``end_id`` ends each document; a null or empty text is that id alone.
    A null doc_id comes first, repeated rows are stored once each, other
    columns are left out, and an empty table is stored as tables without rows.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    writer = _chunk_writer(vocabulary_path, end_id, bits, block_ids, chunk_ids)
    # Parquet's own compression would only cost time on planes.
    ordered.mapInArrow(writer, CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/chunks")
    heads = docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    parts = heads.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))  # one row per writing task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("before"))
    heads.join(F.broadcast(parts), "part").select(
        "part",
        "chunk",
        (F.col("before") + F.col("part_start")).alias("start"),
        "n_ids",
        "first_doc_id",
        "last_doc_id",
    ).write.parquet(f"{path}/index")


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k in range(batch.num_rows):  # one chunk in memory at a time
            row = batch.slice(k, 1).to_pylist()[0]
            width, planes = 32 if row["bits"] else 4, row["planes"]
            blocks = [
                from_planes([unpack(x) for x in planes[i : i + width]], min(row["block_ids"], row["n_ids"] - at))
                for i, at in zip(range(0, len(planes), width), range(0, row["n_ids"], row["block_ids"]), strict=True)
            ]
            ids, ends = np.concatenate(blocks).tobytes(), np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["part_start"] + starts, pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ],
                ["part", "doc_id", "part_start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document; ``start`` counts the ids of all documents before it."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    index = spark.read.schema("part int, start long").parquet(f"{path}/index")
    parts = index.groupBy("part").agg(F.min("start").alias("before"))  # one row per writing task
    documents = chunks.select("part", "part_start", "n_ids", "doc_ids", "doc_tokens", "bits", "block_ids", "planes")
    return (
        documents.mapInArrow(_read_chunks, "part int, doc_id long, part_start long, ids binary")
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids")
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents' ids, read them back, and return each document's place, size and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, root), path, vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
