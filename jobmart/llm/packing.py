"""Pack documents into training sequences by powers of two.

Each document's token count is written in binary: it is cut into as many whole
sequences as fit, then into one piece for each binary digit of the rest. Every
piece is a sequence of its own, so no sequence crosses documents, attention
never reaches another text, and nothing is padded. Pieces of equal length form
a bucket; a training batch is read from one bucket.

Documents are cut where they stand: there is no shuffle, and a source or a
document of any size costs no task more than its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.bpe import token_ids
from jobmart.llm.corpus import read_corpus, vocabulary

SEQUENCE_TOKENS = 1024
END_ID = 0


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket).

    ``ids`` holds little-endian unsigned 32-bit ids, ``start`` counts the
    document's ids before the piece, and ``bucket`` is the binary logarithm of
    ``length``. ``end_id`` ends every document, so a null or empty text is one
    piece of one id. Repeated rows are packed once each, a null doc_id stays
    null, other columns are left out, and an empty table gives no rows.
    ``sequence_id`` is unique; a rerun of a task numbers its rows alike.
    """
    top = sequence_tokens.bit_length() - 1
    if sequence_tokens != 1 << top:
        raise ValueError(f"sequence_tokens must be a power of two, not {sequence_tokens}")
    end = F.lit(end_id.to_bytes(4, "little"))
    encoded = docs.select(
        F.col(doc_id).alias("doc_id"), F.concat(token_ids(F.col(text), vocabulary_path), end).alias("doc_ids")
    ).withColumn("doc_tokens", F.expr("length(doc_ids) div 4"))
    # The piece of binary digit b starts where all digits above b end. Ids are cut
    # inside the list of pieces, so that no piece's row carries its whole document, and
    # from a variable: a column would be copied out of its row for each piece.
    pieces = F.expr(
        f"""flatten(transform(array(doc_ids), ids -> transform(
          concat(
            transform(
              slice(sequence(0L, doc_tokens div {sequence_tokens}), 1, int(doc_tokens div {sequence_tokens})),
              k -> struct(k * {sequence_tokens} AS start, {top} AS bucket)),
            transform(
              filter(sequence({top}, 0, -1), b -> b < {top} AND (shiftright(doc_tokens, b) & 1) = 1),
              b -> struct(shiftleft(shiftright(doc_tokens, b + 1), b + 1) AS start, b AS bucket))),
          x -> struct(x.start, x.bucket, substring(ids, int(4 * x.start + 1), int(shiftleft(4, x.bucket))) AS ids))))"""
    )
    return encoded.select("doc_id", "doc_tokens", F.inline(pieces)).select(
        "doc_id",
        "start",
        F.expr("shiftleft(1L, bucket)").alias("length"),
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        "bucket",
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed pieces with a folder for each length, from which batches of equal length are read."""
    pieces.write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    return pack(read_corpus(spark, root), vocabulary("byte_bpe_50k.json")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )
