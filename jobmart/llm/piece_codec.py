"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A text starts as single characters. An agenda holds every adjacent pair whose
union is a piece, best score first and leftmost first among equals; the best
pair is merged and its new neighbours join the agenda until it is empty.
Characters that no piece covers become byte pieces.

No piece of such a vocabulary has white space after another character, so
merges never cross the start of a word: the agenda runs once for each distinct
word of a Python worker, and texts are put together from a memo of words. The
sentencepiece library encodes every Arrow batch of whole texts as well, and
each row says whether both agree.
"""

from __future__ import annotations

import functools
import heapq
import re
from array import array
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus, text_slices, vocabulary

#: How the vocabulary writes a space.
BLANK = "▁"
#: Words kept per Python worker, about 200 bytes each; a full memo starts anew.
MEMO_WORDS = 800_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,;:!?|$%&*#)"
_AFTER_LETTER = re.compile(rf"(?<=[{_LETTERS}])[^{_LETTERS}]")


class PieceCodec:
    """Encodes with a score-ordered agenda, without begin or end ids; decodes with the library."""

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        from sentencepiece import SentencePieceProcessor

        self.library = vocab = SentencePieceProcessor(model_file=path)
        self._packed: dict[str, bytes] = {}  # ids of pieces
        self._ranks: dict[str, float] = {}  # the lower, the sooner two parts become this piece
        self._bytes: dict[int, int] = {}
        for k in range(vocab.get_piece_size()):
            piece = vocab.id_to_piece(k)
            if vocab.is_byte(k):
                self._bytes[int(piece[1:-1], 16)] = k
            elif not (vocab.is_control(k) or vocab.is_unknown(k) or vocab.is_unused(k)):
                self._packed[piece], self._ranks[piece] = np.int32(k).tobytes(), -vocab.get_score(k)
        if any(BLANK in piece.lstrip(BLANK) for piece in self._packed):
            self._split = re.compile(r"(?s).+")  # merges may cross words
        else:
            # Marks that no piece has after a letter end a word too, and so do line ends that are in no piece.
            joined = {mark for piece in self._packed for mark in _AFTER_LETTER.findall(piece)}
            ends = re.escape("".join(sorted(set(_MARKS) - joined)) or BLANK)
            wall = "" if any("\n" in piece for piece in self._packed) else r"\n"
            self._split = re.compile(
                rf"{BLANK}*[{_LETTERS}]+(?=[{ends}])|{BLANK}*[^{BLANK}{wall}]+|{BLANK}+|\n"
            )
        self._memo: dict[str, bytes] = {}
        self._memo_words = memo_words

    def merge(self, word: str) -> bytes:
        """The ids of one normalised word as 32-bit integers, by the agenda."""
        ranks, parts = self._ranks, list(word)
        end = len(parts)
        unions = list(map(add, word, word[1:]))
        agenda = [(ranks[x], k, k + 1, x) for k, x in enumerate(unions) if x in ranks]
        heapq.heapify(agenda)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        while agenda:
            _, left, right, union = heapq.heappop(agenda)
            if len(parts[left]) + len(parts[right]) != len(union) or not parts[left] or not parts[right]:
                continue  # one of the two has been merged since
            parts[left], parts[right] = union, ""
            far, near = after[right], before[left]
            after[left], before[far] = far, left
            if far < end and (longer := union + parts[far]) in ranks:
                heapq.heappush(agenda, (ranks[longer], left, far, longer))
            if near >= 0 and (longer := parts[near] + union) in ranks:
                heapq.heappush(agenda, (ranks[longer], near, left, longer))
        try:
            return b"".join([self._packed[x] for x in parts if x])
        except KeyError:  # a character that no piece covers
            return b"".join(map(self._ids, parts))

    def _ids(self, piece: str) -> bytes:
        if piece in self._packed or not piece:
            return self._packed.get(piece, b"")
        return np.array([self._bytes.get(x, self.library.unk_id()) for x in piece.encode()], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        if len(self._memo) > self._memo_words:
            self._memo = {}
        words = [self._split.findall(x) for x in self.library.normalize(texts)]
        for word in set().union(*words).difference(self._memo):
            self._memo[word] = self.merge(word)
        return [np.frombuffer(b"".join(map(self._memo.__getitem__, x)), np.int32) for x in words]


@functools.cache
def codec(path: str) -> PieceCodec:
    """One codec per vocabulary and Python worker."""
    return PieceCodec(path)


def piece_ids(text: Column, path: str) -> Column:
    """(ids, decoded, matches_library) of each whole text; a null text counts as an empty one."""

    @F.arrow_udf("ids array<int>, decoded string, matches_library boolean")
    def encode(texts: pa.Array) -> pa.Array:
        use, ids, decoded, same = codec(path), [], [], []
        for part in text_slices(texts):
            own, theirs = use.encode(part), use.library.encode(part, num_threads=1)
            same += [len(a) == len(b) and a.tobytes() == array("i", b).tobytes() for a, b in zip(own, theirs, strict=True)]
            # Equal ids needn't become Python's numbers again.
            decoded += use.library.decode([b if x else a.tolist() for a, b, x in zip(own, theirs, same[-len(own) :])], num_threads=1)
            ends = np.cumsum([0, *map(len, own)])
            ids.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own))))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *ids]), pa.array(decoded, pa.string()), pa.array(same, pa.bool_())],
            names=["ids", "decoded", "matches_library"],
        )

    return encode(text)


def encode_pieces(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded, matches_library) of every row.

    A null or empty text has no ids and decodes to an empty text. Repeated
    rows are kept, other columns are left out, an empty table gives no rows.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), piece_ids(F.col(text), vocabulary_path).alias("x")).select(
        "doc_id", "x.ids", "x.decoded", "x.matches_library"
    )


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of all documents' ids and decoded texts, with the outcome of the library's check."""
    return encode_pieces(read_corpus(spark, root), vocabulary("piece_bpe_32k.model")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "matches_library",
    )
