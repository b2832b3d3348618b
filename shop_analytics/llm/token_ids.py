"""Token ids of whole texts by a byte-level BPE vocabulary.

The ``tokenizers`` library does the encoding. Its merges stay inside a part of
a text (a word, a number, a run of punctuation), so a text's ids are its parts'
ids in a row; parts that a worker has met before, whatever stood beside them,
come from a bounded cache instead of being merged again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

#: Distinct parts whose ids one Python worker keeps (about 120 MB).
CACHED_PARTS = 600_000

#: How byte-level BPE vocabularies of this kind divide a text before merging.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


# A space that does not start a word: the pieces around it depend on each other.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def _ends(lengths: pa.Array) -> np.ndarray:
    return np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)


class _Pieces:
    """Many short id sequences in one array: number ``i`` ends at ``ends[i]``."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ids, self.ends = ids, ends

    def take(self, at: np.ndarray) -> _Pieces:
        """The sequences with the given numbers, in a row."""
        starts = np.concatenate([[0], self.ends])[at]
        lengths = self.ends[at] - starts
        ends = np.cumsum(lengths)
        places = np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)
        return _Pieces(self.ids[places], ends)

    def add(self, other: _Pieces) -> None:
        self.ends = np.concatenate([self.ends, other.ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, other.ids])


class IdEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False).ids``.
    """

    def __init__(self, definition: str) -> None:
        # Spark's tasks share the machine already; more threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize  # takes a part, not a text
        self.to_characters = byte_characters() | {0: " "}
        # Texts with these go whole to the library; a zero byte separates parts below.
        self.apart = ["\0", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self.id_bytes[token_id] = len(token)  # one character stands for each byte
        self.numbers: dict[str, int] = {}  # number of each known part in ``known``, ascending
        self.known = _Pieces(np.zeros(0, "<u4"), np.zeros(0, np.int64))
        self.uses = np.zeros(0, np.int64)  # how many calls needed each known part

    def _forget(self) -> None:
        """Keeps only parts that were needed again, the most used ones, and at most half of the cache."""
        most_used = np.argsort(-self.uses, kind="stable")[: CACHED_PARTS // 2]
        kept = np.sort(most_used[self.uses[most_used] > 1])
        parts = list(self.numbers)
        self.numbers = {parts[i]: number for number, i in enumerate(kept.tolist())}
        self.known, self.uses = self.known.take(kept), self.uses[kept] // 2

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none, like an empty one."""
        texts = [t or "" for t in texts]
        whole = [bool(_LOOSE_SPACE.search(t)) or any(a in t for a in self.apart) for t in texts]
        # The first word has no space before it, so it is encoded apart.
        split = [(t, "", "") if w else t.partition(" ") for t, w in zip(texts, whole, strict=True)]
        heads = self._encode_apart([head for head, _, _ in split])
        tails = pa.array([tail if space else None for _, space, tail in split], pa.string())
        words = pc.split_pattern(tails, " ")
        found = self._encode_words(words.flatten().dictionary_encode())
        ends = (4 * np.concatenate([[0], found.ends])[_ends(pc.list_value_length(words))]).tolist()
        ids = found.ids.tobytes()
        return [head + ids[a:b] for head, a, b in zip(heads, [0, *ends[:-1]], ends, strict=True)]

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: pa.DictionaryArray) -> _Pieces:
        """Ids of words that each follow a space."""
        spaced = pc.binary_join_element_wise("", words.dictionary, " ")
        letters = pc.utf8_is_alpha(words.dictionary)  # such a word is one part
        mixed = spaced.filter(pc.invert(letters))
        split = pa.array(PARTS.findall("".join(mixed.to_numpy(zero_copy_only=False))), pa.string())
        last = np.searchsorted(_ends(pc.utf8_length(split)), _ends(pc.utf8_length(mixed)))
        whole = spaced.filter(letters)
        parts = pa.concat_arrays([whole, split]).dictionary_encode()
        found = self._encode_parts(parts.dictionary).take(parts.indices.to_numpy())
        found.ends = found.ends[np.concatenate([np.arange(len(whole)), len(whole) + last])]
        # Words of letters come first now, the others after them.
        place = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        return found.take(place[words.indices.to_numpy()])

    def _encode_parts(self, parts: pa.Array) -> _Pieces:
        """Ids of distinct parts."""
        texts = parts.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
        if len(self.numbers) > CACHED_PARTS:
            self._forget()
        numbers = np.fromiter(map(self.numbers.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            fresh = [texts[i] for i in new.tolist()]
            numbers[new] = np.arange(len(self.numbers), len(self.numbers) + len(fresh))
            self.numbers.update(zip(fresh, numbers[new].tolist(), strict=True))
            self.known.add(self._merge_parts(fresh))
            self.uses = np.concatenate([self.uses, np.zeros(len(fresh), np.int64)])
        self.uses[numbers] += 1
        return self.known.take(numbers)

    def _merge_parts(self, parts: list[str]) -> _Pieces:
        data = "\0".join(parts).encode()
        characters = data.decode("latin1").translate(self.to_characters).split(" ")
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(map(self.merge, characters))), "<u4")
        n_bytes = np.fromiter(map(len, characters), np.int64, len(characters))
        return _Pieces(ids, np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(n_bytes)) + 1)


_ENCODERS: dict[int, IdEncoder] = {}


def encoder_of(definition: str) -> IdEncoder:
    """This worker's encoder; tasks that follow in the same worker share its cache."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = IdEncoder(definition)
    return _ENCODERS[key]


def tokenizer_definition(spark: SparkSession, tokenizer_path: str):
    """A broadcast of the tokenizer file, so that executors need no copy of it.

    A vocabulary file has a fixed size of a few megabytes, whatever the data.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
