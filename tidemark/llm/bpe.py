"""Byte-level BPE encoding and decoding in batched merge rounds.

The symbols of all distinct words of a slice of text lie in one flat array. In
each round a binary search over the sorted pair keys ranks every neighbouring
pair, and each word merges its lowest-ranked pair wherever it occurs. Words
without a known pair are done and leave the array.

Null and empty texts encode to no ids, which decode to the empty text. Repeated
rows are encoded alike. Bytes that are not valid UTF-8 after decoding become
the replacement character.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.arrow import add_columns, utf8_texts

# The split of byte-level BPE vocabularies: contractions, letters, digits,
# other signs, and white space, of which the last one joins the word after it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SLICE_CHARS = 1 << 21
SLICE_WORDS = 1 << 19
SLICE_BYTES = 1 << 20
UNRANKED = np.iinfo(np.int64).max


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the others are numbered
    from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Merge rules as sorted pair keys, and the bytes of every id."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    token_bytes: np.ndarray
    token_ends: np.ndarray
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a vocabulary in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, special = data["model"]["vocab"], {t["content"]: t["id"] for t in data["added_tokens"]}
        known = printable_bytes()
        tokens = {i: bytes(known[c] for c in token) for token, i in ids.items()}
        tokens |= {i: text.encode() for text, i in special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        in_order = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return cls(keys[order], order, np.array([ids[a + b] for a, b in merges], np.int64)[order],
                   np.array([ids[c] for c, _ in sorted(known.items(), key=lambda x: x[1])], np.int64),
                   np.frombuffer(b"".join(in_order), np.uint8), np.cumsum([0, *map(len, in_order)]), special)


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in one array, and where each word's ids begin and end in it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ids = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    done_ids, done_words = [], []
    while len(ids):
        keys = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
        known = (vocabulary.keys[at] == keys) & (word[:-1] == word[1:])
        rank = np.r_[np.where(known, vocabulary.ranks[at], UNRANKED), UNRANKED]
        start = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        size = np.diff(np.r_[start, len(word)])
        lowest = np.minimum.reduceat(rank, start)
        open_words = np.repeat(lowest != UNRANKED, size)
        hit = open_words & (rank == np.repeat(lowest, size))
        # Of overlapping pairs, as in "aaa", every second one merges, from the left.
        places = np.flatnonzero(hit)
        if len(places):
            run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
            inner = np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))
            places = places[inner % 2 == 0]
        done_ids.append(ids[~open_words])
        done_words.append(word[~open_words])
        ids = ids.copy()
        ids[places] = vocabulary.merged[at[places]]
        open_words[places + 1] = False
        ids, word = ids[open_words], word[open_words]
    if not done_ids:
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    word = np.concatenate(done_words)
    counts = np.bincount(word, minlength=len(words))
    return (np.concatenate(done_ids)[np.argsort(word, kind="stable")].astype(np.int32),
            np.r_[0, np.cumsum(counts)])


def _gather(flat: np.ndarray, ends: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces ``picked`` of ``flat``, one after another, and the length of each."""
    size = ends[picked + 1] - ends[picked]
    shift = np.repeat(ends[picked] - np.cumsum(size) + size, size)
    return flat[shift + np.arange(len(shift))], size


class Encoder:
    """Encodes texts slice by slice; only distinct words of a slice go through the merges."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT)
        marks = "|".join(regex.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({marks})") if marks else None

    def _words(self, text: str):
        """The words of a text; special tokens come as their ids."""
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocabulary.special:
                yield self.vocabulary.special[part]
            else:
                yield from (m.group() for m in self.split.finditer(part))

    def _slice(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        index: dict = {}
        picked = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
        ids, ends = encode_words([b"" if isinstance(w, int) else w.encode() for w in index], self.vocabulary)
        whole = [(k, w) for w, k in index.items() if isinstance(w, int)]
        if whole:
            at = np.array([k for k, _ in whole])
            ids = np.insert(ids, ends[at], [w for _, w in whole])
            ends = ends + np.r_[0, np.cumsum(np.bincount(at, minlength=len(index)))]
        return _gather(ids, ends, picked)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        parts, counts, words, owners = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64), [], []

        def flush() -> None:
            ids, size = self._slice(words)
            parts.append(ids)
            first = np.cumsum([0, *(n for _, n in owners)])[:-1]
            np.add.at(counts, [k for k, _ in owners], np.add.reduceat(size, first))
            words.clear()
            owners.clear()

        for k, text in enumerate(texts):
            if len(text) < SLICE_CHARS and not (self.special and self.special.search(text)):
                more = self.split.findall(text)
                if more:
                    words += more
                    owners.append((k, len(more)))
            else:
                stream = self._words(text)
                while more := list(islice(stream, SLICE_WORDS)):
                    words += more
                    owners.append((k, len(more)))
                    if len(words) >= SLICE_WORDS:
                        flush()
            if len(words) >= SLICE_WORDS:
                flush()
        if words:
            flush()
        return np.concatenate(parts), counts


def decode(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The text of each run of ``counts`` ids."""
    ends = np.cumsum(counts)
    texts = []
    for a, b in zip(ends - counts, ends, strict=True):
        flat, _ = _gather(vocabulary.token_bytes, vocabulary.token_ends, ids[a:b].astype(np.int64))
        texts.append(flat.tobytes().decode("utf-8", "replace"))
    return texts


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, counts = Encoder(shared.value).encode([t.decode("utf-8", "replace") for t in utf8_texts(batch)])
        return [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))]
    return add_columns(docs, "ids array<int>", compute, SLICE_BYTES)


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column("ids")
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return [pa.array(decode(lists.flatten().to_numpy(), counts, shared.value), pa.string())]
    return add_columns(encoded, "decoded string", compute, SLICE_BYTES)
