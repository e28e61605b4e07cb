"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Pieces are dealt into random
groups, and each group is packed on its own by first-fit decreasing: largest piece
first, each into the first sequence with room. A tournament tree over the free room
finds that sequence in a logarithmic number of steps.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus, stored

LENGTH = 2048
END_ID = 1
GROUP = 4096
TOKENIZER = "word_bpe_49k.json"
# str.split() also cuts at these four, which the tokenizer keeps as symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")


# Letters that have one lower-case form and never join what follows, then ASCII punctuation.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\\[-`{-~]*)")


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of each word.

    For tokenizers that lower-case, never join text across white space and mark the last
    token of a word with ``</w>``. A plain word shares its ids with its capitalised and
    punctuated forms, and new plain words are encoded many at a time. At most ``limit`` words
    are remembered: the first ones, which hold nearly all common words. Strings of
    special tokens get their own ids and part the text, as in the tokenizer itself.
    """

    def __init__(self, path: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {s: np.array([i], dtype="<u4").tobytes() for s, i in special.items()}
        self.between = re.compile("|".join(f"({re.escape(s)})" for s in sorted(special, key=len, reverse=True)) or "(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.limit = limit

    def _encode(self, text: str) -> np.ndarray:
        # The fast form leaves out character offsets.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        if len(self.parts) > self.limit:
            self.parts = {"": b""}
        parts, plain, whole = self.parts, [], {}
        for w in words:
            m = _PLAIN.fullmatch(w)
            if m:
                plain.append((w, m[1].lower(), m[2]))
            else:
                whole[w] = self._encode(w).tobytes()
        stems = list({stem for _, stem, _ in plain if stem not in parts})
        for at in range(0, len(stems), 32):  # the tokenizer's time grows with the square of a text's length
            some = stems[at : at + 32]
            ids = self._encode(" ".join(some))
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
            ids = ids.tobytes()
            parts.update(zip(some, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends))))
        for tail in {tail for _, _, tail in plain if tail not in parts}:
            parts[tail] = self._encode(tail).tobytes()
        whole.update([(w, parts[stem] + parts[tail] if tail else parts[stem]) for w, stem, tail in plain])
        return whole

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(map(text.__contains__, self.special)):
            parts = [p for p in self.between.split(text) if p]
            return b"".join([self.special[p] if p in self.special else self.ids(p) for p in parts])
        if _SEPARATORS.search(text):
            return self._encode(text).tobytes()
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            learned = self._learn(new)
            if len(self.known) + len(new) > self.limit:
                return b"".join([learned[w] if w in learned else self.known[w] for w in words])
            self.known.update(learned)
        return b"".join(map(self.known.__getitem__, words))


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` per piece of each tokenized text.

    Every document ends with ``end_id``; null texts hold nothing else. All pieces but a
    document's last are ``length`` tokens long.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokenizer(tokenizer)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                ids = words.ids(text or "") + end
                n = len(ids) // 4
                rows += [(doc_id, s, min(length, n - s), zlib.crc32(ids[4 * s : 4 * (s + length)]), n) for s in range(0, n, length)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, schema)


def first_fit(sizes: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken in the given order, each into the first bin with room.

    ``room`` is a tournament tree: a node holds the larger free room of its two children.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for k, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[k], offsets[k] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def packed(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, group: int = GROUP) -> DataFrame:
    """Where each piece of each row of ``docs`` (``doc_id, text``) goes: ``sequence_id`` and ``offset``.

    Groups hold about ``group`` pieces and are drawn by a hash of the piece, so reruns
    agree. Full pieces fill a sequence by themselves. Repeated rows are packed each.
    """
    p = stored(pieces(docs, tokenizer, length, end_id))
    groups = max(1, round(p.count() / group))
    p = p.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = first_fit(rows["length"].to_numpy(), length)
        return rows.drop(columns="group").assign(sequence_id=(rows["group"].to_numpy() << 32) + bins, offset=offsets)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return p.groupBy("group").applyInPandas(pack, schema)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus in sequences of 2048 tokens; the tokenizer lies in ``TOKENIZER_DIR``."""
    return packed(read_corpus(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
