"""Token ids of whole texts, by a byte-level vocabulary of the tokenizers library.

A byte-level BPE vocabulary splits a text before it merges anything, and never
merges across a split. A word therefore has the same ids wherever it stands,
so each distinct word is encoded once per Python worker and texts are put
together from a memo of words. Words of letters need merges only. If the
vocabulary numbers its pieces in the order of its merges, as most do, tiktoken
applies these several times faster, with the same outcome. Texts that contain an added token, such as
<|endoftext|>, are handed to the library whole, as are all texts for vocabularies
that normalise texts or split them in another way.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space. Python's \s also takes the separators U+001C to U+001F.
_WHITE = "\t-\r \x85\xa0  -     　"
# Parts that the vocabulary's own split always separates: letters and digits up to
# a comma, a full stop or white space; other runs without white space; white
# space, of which the last character stays apart and a last space goes to the next word.
_WORDS = re.compile(
    rf" ?[^\W_]+(?![^,.{_WHITE}])| ?[^{_WHITE}]+|[{_WHITE}]+(?=[{_WHITE}][^{_WHITE}])|[{_WHITE}]+"
)
#: Words kept per Python worker, about 200 bytes each; a full memo starts anew.
MEMO_WORDS = 500_000
#: Characters of text whose words are looked up together.
_SLICE_CHARS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The characters for which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (k for k in range(256) if k not in plain)
    return {k: chr(k) for k in plain} | {k: chr(256 + n) for n, k in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    No special tokens are added. Those that a text contains get their own ids,
    as the library does by default.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        spec = json.loads(self._library.to_str())
        split = spec["pre_tokenizer"] or {}
        self._by_word = (
            spec["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        self._added = [token["content"] for token in spec["added_tokens"]]
        size = self._library.get_vocab_size()
        self._packed = [k.to_bytes(4, "little") for k in range(size)]
        self._ranked = self._ranked_merges(spec["model"])
        self._memo: dict[str, bytes] = {}
        self._memo_words = memo_words

    @staticmethod
    def _ranked_merges(model: dict) -> Callable[[str], list[int]] | None:
        """The vocabulary's merges in tiktoken, if its ids tell their order."""
        ids = model["vocab"]
        merged = [ids["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
        letters = {letter: k for k, letter in _BYTE_LETTERS.items()}
        ranks = {bytes(map(letters.get, x)): k for x, k in ids.items() if letters.keys() >= set(x)}
        plain = not model.get("ignore_merges") and all(bytes([k]) in ranks for k in range(256))
        if not plain or merged != sorted(set(merged)) or len(ranks) != 256 + len(merged):
            return None
        import tiktoken

        whole = tiktoken.Encoding("merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        return whole.encode_ordinary

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _merge(self, word: str) -> bytes:
        """The ids of a word of letters, which the vocabulary never splits: its merges apply at once."""
        if self._ranked:
            return b"".join([self._packed[k] for k in self._ranked(word)])
        letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return b"".join([self._packed[x.id] for x in self._library.model.tokenize(letters)])

    def _parts(self, text: str) -> list[str] | str:
        """The words of a text, or the text itself if the library has to see it whole."""
        if not self._by_word or any(x in text for x in self._added):
            return text
        return _WORDS.findall(text)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        waiting: list[list[str] | str] = []
        chars = 0
        for text in texts:
            waiting.append(self._parts(text or ""))
            chars += len(text or "")
            if chars >= _SLICE_CHARS:
                yield from self._join(waiting)
                waiting, chars = [], 0
        yield from self._join(waiting)

    def _join(self, texts: list[list[str] | str]) -> Iterator[bytes]:
        whole = iter(self._encode([x for x in texts if isinstance(x, str)]))
        if len(self._memo) > self._memo_words:
            self._memo = {}
        mixed = []
        for word in set().union(*(x for x in texts if not isinstance(x, str))).difference(self._memo):
            if word.removeprefix(" ").isalpha():
                self._memo[word] = self._merge(word)
            else:
                mixed.append(word)
        self._memo.update(zip(mixed, self._encode(mixed), strict=True))
        for words in texts:
            yield next(whole) if isinstance(words, str) else b"".join(map(self._memo.__getitem__, words))


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary and Python worker."""
    return TextEncoder(path)


def token_ids(text: Column, path: str) -> Column:
    """Binary column with the ids of each text, four bytes each, lowest byte first."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(path).encode(x.as_py() for x in texts), pa.binary())

    return encode(text)
