"""Token counts that survive edits.

Counting a document keeps a segment tree: its pre-tokens in leaves of ``LEAF`` each, with
the characters and tokens below every node. An edit then re-encodes only the leaves it
touches, with as much context as the tokenizer looks at across their borders, and adds
the difference up the tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = 64
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<chars:array<int>,tokens:array<int>>"


class PieceCounter:
    """Splits text into pre-tokens and counts the tokens of each, remembering up to ``limit`` of them."""

    def __init__(self, path: str, limit: int = 200_000):
        import regex
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}
        self.limit = limit

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= self.limit:
                self.known.clear()
            n = self.known[piece] = len(self.encode(piece))
        return n


class CountTree:
    """Segment tree over a text: node ``i`` holds the sums of nodes ``2 i`` and ``2 i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, pieces: PieceCounter, leaf: int = LEAF) -> CountTree:
        parts = pieces.split.findall(text)
        groups = [parts[i : i + leaf] for i in range(0, len(parts), leaf)]
        room = 1 << max(0, len(groups) - 1).bit_length()
        pad = [0] * (room - len(groups))
        tree = cls([0] * room + [sum(map(len, g)) for g in groups] + pad, [0] * room + [sum(map(pieces.count, g)) for g in groups] + pad)
        for i in range(room - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, stop: int, new: str, pieces: PieceCounter) -> tuple[str, int]:
        """Replace ``text[start:stop]`` by ``new``; returns the new text and how many characters were encoded.

        A pre-token depends on at most two characters after its end, so the leaves before
        ``start - 2`` stand. Splitting looks at nothing before its position, so as soon as it
        meets an old border behind the edit, the rest stands too.
        """
        total = self.chars[1]
        start, stop = min(start, total), min(max(start, stop), total)
        first, begin = self._leaf_at(max(0, min(start - 2, total - 1)))
        text, shift = text[:start] + new + text[stop:], len(new) - (stop - start)
        last, border, at, tokens = first, begin + self.chars[first], begin, 0
        for m in pieces.split.finditer(text, begin):
            at = m.end()
            tokens += pieces.count(m[0])
            while last < 2 * self.leaves - 1 and (border < stop or border + shift < at):
                last += 1
                border += self.chars[last]
            if border >= stop and border + shift == at:
                break
        else:
            last = 2 * self.leaves - 1
        touched = range(first, last + 1)
        for i in touched:
            self.chars[i] = self.tokens[i] = 0
        self.chars[first], self.tokens[first] = at - begin, tokens
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._add_up(i)
            low, high = low // 2, high // 2
        return text, at - begin


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def with_token_tree(docs: DataFrame, ranks: str | None = None, name: str = "token_tree") -> DataFrame:
    """``docs`` with the segment tree of ``text`` as column ``name``; ``token_total`` reads the count from it.

    ``ranks`` is the path of a rank file; by default one in the folder ``TOKENIZER_DIR``.
    Null and empty texts have no tokens.
    """
    path = _ranks(ranks)

    @F.pandas_udf(TREE)
    def grow(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = PieceCounter(path)
        for texts in batches:
            trees = [CountTree.of(t or "", pieces) for t in texts]
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn(name, grow("text"))


def token_total(tree: Column) -> Column:
    """Number of tokens of the text a tree was made of."""
    return F.get(tree["tokens"], F.lit(1)).cast("long")


def recounted(text: Column, tree: Column, edits: Column, ranks: str | None = None) -> Column:
    """Apply ``edits`` (``array<struct<start:int,stop:int,text:string>>``) in order and update the tree.

    Positions count characters of the text as it stands when the edit's turn comes.
    Returns a struct of the new ``text``, its ``tree`` and the number of characters
    ``encoded`` anew. No edits change nothing.
    """
    path = _ranks(ranks)

    @F.pandas_udf("struct<text:string,chars:array<int>,tokens:array<int>,encoded:long>")
    def apply(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        pieces = PieceCounter(path)
        for texts, trees, changes in batches:
            rows = []
            for t, chars, tokens, todo in zip(texts, trees["chars"], trees["tokens"], changes):
                t, node, encoded = t or "", CountTree(list(map(int, chars)), list(map(int, tokens))), 0
                for e in todo if todo is not None else ():
                    t, n = node.edit(t, e["start"], e["stop"], e["text"] or "", pieces)
                    encoded += n
                rows.append((t, node.chars, node.tokens, encoded))
            yield pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded"])

    return apply(text, tree, edits)
