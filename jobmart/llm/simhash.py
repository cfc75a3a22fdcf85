"""Near-duplicate documents by SimHash fingerprints, found with a Golay code.

A fingerprint has 64 bits, and texts whose fingerprints differ in at most two
bits are linked. To find the links without comparing all pairs, a fingerprint
is cut into three segments. Of two linked fingerprints at least one segment is
equal, and going round from it there is a next segment with at most one error.
That next segment is decoded with the binary Golay code: its key is a codeword
within four bits, of which there are one or six, and two segments that differ
in one bit always share a key. So equal segment plus codeword is a join key of
33 bits or more that no linked pair misses; candidates are then verified.

Copies of one text share a fingerprint and are one row from the start. A key
that many different fingerprints share (a text with thousands of small edits)
is not joined pair by pair: its fingerprints meet in the values one bit away
from them. Two values within one bit of a common value are within two bits of
each other, and all such pairs have one, so this is exact too, and each meeting
point has at most 65 members, however large the group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus
from jobmart.operators.components import roots
from jobmart.session import cut_lineage

SHINGLE_WORDS = 3
#: The segments and meeting points below find all links of up to this many differing bits.
MAX_BITS = 2
SEED = 42
#: A key shared by more fingerprints than this is resolved at meeting points.
CROWDED = 32

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the 23-bit Golay code.
GENERATOR = 0b110001110101
#: (first bit, bits) of the segments, none longer than a codeword.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text in UTF-8: a bit is 1 if over half of the shingles' hashes have it."""
    words = text.lower().split()  # of bytes: A-Z only, and white space as in ASCII
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = b"".join([xxhash.xxh64_digest(x, SEED) for x in shingles])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):  # 65,536 hashes at a time
        octets = np.frombuffer(hashes[at : at + (1 << 19)], np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes())


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Long column with the SimHash of each text; a null text has the fingerprint of an empty one, 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint((x.as_py() or "").encode(), shingle_words) for x in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def _syndromes() -> np.ndarray:
    """Remainder of every 23-bit unit vector when divided by the generator."""
    found, rest = [], 1
    for _ in range(23):
        found.append(rest)
        rest <<= 1
        if rest >> 11:
            rest ^= GENERATOR
    return np.array(found)


UNIT_SYNDROMES = _syndromes()


def _error_table() -> np.ndarray:
    """For every syndrome, the one or six error patterns of up to four bits; the rest of a row is -1."""
    table: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            table[int(np.bitwise_xor.reduce(UNIT_SYNDROMES[list(places)], initial=0))].append(sum(1 << k for k in places))
    return np.array([row + [-1] * (6 - len(row)) for row in table])


ERRORS = _error_table()


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of all codewords within four bits of each segment, six columns, -1 where there are fewer."""
    syndrome = np.zeros(len(segments), np.int64)
    for k, unit in enumerate(UNIT_SYNDROMES):
        syndrome ^= ((segments >> k) & 1) * unit
    errors = ERRORS[syndrome]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def _search_keys(values: pa.Array) -> pa.Array:
    values = values.to_numpy(zero_copy_only=False).view(np.uint64)
    parts = [((values >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    keys = []
    for k, equal in enumerate(parts):
        near = nearby_codewords(parts[(k + 1) % 3])
        keys.append(np.where(near < 0, -1, (k << 34) | (equal[:, None] << 12) | near))
    keys = np.concatenate(keys, axis=1)
    used = keys >= 0
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[used]))


def linked_fingerprints(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``values`` (fingerprint, distinct) within two bits.

    Every pair of linked fingerprints is connected, directly or through
    others, and no row joins fingerprints that are further apart.
    """
    search_keys = F.arrow_udf(_search_keys, "array<long>")
    keys = cut_lineage(values.select("fingerprint", F.explode(search_keys("fingerprint")).alias("key")))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = cut_lineage(keys.join(sizes, "key"))
    few = shared.where(F.col("members") <= CROWDED)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
        .select("a", "b")
    )
    crowded = shared.where(F.col("members") > CROWDED).select("fingerprint").distinct()
    meeting = F.expr("concat(array(fingerprint), transform(sequence(0, 63), k -> fingerprint ^ shiftleft(1L, k)))")
    met = (
        crowded.select("fingerprint", F.explode(meeting).alias("point"))
        .groupBy("point")
        .agg(F.collect_list("fingerprint").alias("members"))  # 65 at most
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .where("a != b")
    )
    return pairs.unionByName(met)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest doc_id that links reach. Null and empty
    texts share fingerprint 0 and are linked like others. A row with a null
    doc_id takes part and keeps its null; repeated rows share a component;
    other columns are left out; an empty table gives no rows.
    """
    hashed = cut_lineage(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fingerprint"))
    )
    values = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = roots(linked_fingerprints(values.select("fingerprint")), "a", "b")
    named = values.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return hashed.join(named.join(components, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_corpus(spark, root)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
