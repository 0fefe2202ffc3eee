"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For a fixed merge order, every prefix of a byte string has exactly one encoding,
and that encoding is fully described by its last token: the tokens before it
encode the shorter prefix. So an encoder only stores one token per prefix. The
last token of a prefix is the one that may follow the last token of the rest,
which a look at the two tokens alone decides. Appending bytes extends the table,
and an edit keeps the table up to the edit and picks up the old one again once both
agree over a whole token length.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import kept_in_worker

# How these vocabularies split a text before merging; no token crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Stands before the first token of a text.
NOTHING = -1

# Words whose ids a task keeps for the next time they occur, and pairs of tokens it keeps an answer for.
# Longer words are forgotten with their texts: in scripts without spaces whole paragraphs are words.
KEPT_WORDS = 250_000
LONGEST_KEPT_WORD = 64
KEPT_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a rank file: base64 token and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """What the merge order says about tokens and pairs of tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}

    def merged(self, piece: bytes, parts: int = 1) -> list[bytes]:
        """``piece`` after merging the lowest-ranked neighbours, leftmost first, down to ``parts``."""
        found = [piece[i : i + 1] for i in range(len(piece))]
        while len(found) > parts:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(found, found[1:])))
            if rank == 1 << 62:
                break
            found[at : at + 2] = [found[at] + found[at + 1]]
        return found

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for one byte."""
        if token not in self.halves:
            parts = self.merged(self.tokens[token], 2)
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of both tokens gives these two tokens again.

        Undoes the merges of both sides from the last one back. Before each undone merge,
        the two tokens at the border stood side by side; had their own merge come
        first, the border would be gone. At the start of a text (``left`` is NOTHING), a
        token must be what its own bytes merge to.
        """
        key = (left, right)
        if key not in self.follows:
            if len(self.follows) >= KEPT_PAIRS:
                self.follows.clear()
            first = left == NOTHING
            self.follows[key] = len(self.merged(self.tokens[right])) == 1 if first else self._border_holds(left, right)
        return self.follows[key]

    def _border_holds(self, left: int, right: int) -> bool:
        ranks, tokens = self.ranks, self.tokens
        before = 1 << 62  # merges from this one on came after the state looked at
        from_left = True
        while True:
            joint = ranks.get(tokens[left] + tokens[right], 1 << 62)
            # Equal ranks merge from the left: the left token's own merge came first.
            if joint < before or joint == before and not from_left:
                return False
            a, b = self.split(left), self.split(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                before, from_left, left = left, True, a[1]
            else:
                before, from_left, right = right, False, b[0]


class PrefixEncoding:
    """The encoding of one piece of text, extendable and editable at byte level."""

    def __init__(self, merges: Merges, data: bytes = b"") -> None:
        self.merges = merges
        self.data = b""
        self.last: list[int] = []  # last token of each non-empty prefix
        self.append(data)

    def _extend(self, stop: int) -> None:
        """Fill the table up to prefix length ``stop``."""
        merges, data, last = self.merges, self.data, self.last
        get, follows, tokens = merges.ranks.get, merges.follows, merges.tokens
        for end in range(len(last) + 1, stop + 1):
            # Exactly one start fits: mostly that of the token before, which grows, else one near the end.
            grown = end - 1 - len(tokens[last[-1]]) if last else 0
            for start in itertools.chain((grown,), range(end - 1, max(0, end - merges.longest) - 1, -1)):
                token = get(data[start:end])
                if token is None:
                    continue
                left = last[start - 1] if start else NOTHING
                fits = follows.get((left, token))
                if fits or fits is None and merges.may_follow(left, token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        self.data += more
        self._extend(len(self.data))

    def become(self, data: bytes) -> None:
        """Encode other bytes, keeping the table of the prefix that both share."""
        shared = 0
        for a, b in zip(self.data, data):
            if a != b:
                break
            shared += 1
        self.data = data
        del self.last[shared:]
        self._extend(len(data))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Exchange the bytes from ``start`` to ``end`` for ``new``.

        Past the edit, a token depends on the last tokens of the ``longest``
        prefixes before it, so once that many agree with the old table, the rest does.
        """
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start]
        agreed = 0
        while len(self.last) < len(self.data) and agreed < self.merges.longest:
            at = len(self.last)
            self._extend(at + 1)
            same = at >= start + len(new) and old[at - shift] == self.last[at]
            agreed = agreed + 1 if same else 0
        self.last += old[len(self.last) - shift :]

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.merges.tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Whole texts to packed ids; remembers the ids of words that recur.

    A split always falls just before a single space that a visible character follows, so
    texts are cut at their spaces and the pattern runs only on words not seen before. A text with
    longer runs of white space is split by the pattern as a whole.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.merges = Merges(ranks)
        self.pieces = regex.compile(pattern).findall
        self.simple = pattern == SPLIT_PATTERN
        self.words: dict[str, bytes] = {}  # ids of words that stand after a space
        self.table = PrefixEncoding(self.merges)

    def _packed(self, piece: str) -> bytes:
        data, packed = piece.encode("utf-8", "replace"), self.merges.packed
        whole = self.merges.ranks.get(data)
        if whole is not None:
            return packed[whole]
        self.table.become(data)
        return b"".join(map(packed.__getitem__, self.table.ids()))

    def _split(self, word: str) -> list[str]:
        """Pieces of a space and ``word``; plain letters, alone or before one mark, need no pattern."""
        if word.isalpha():
            return [" " + word]
        if word[-1] in ".,;:" and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return self.pieces(" " + word)

    def _learn(self, words: set[str]) -> None:
        """Encode new words in sorted order, so that each starts from its neighbour's table."""
        if len(self.words) > KEPT_WORDS:  # words in use now are likely to be used again
            self.words = {word: self.words[word] for word in words.intersection(self.words)}
        for word in sorted(words.difference(self.words)):
            if word and not word[0].isspace():
                self.words[word] = b"".join(map(self._packed, self._split(word)))

    def _by_pattern(self, text: str) -> bytes:
        pieces = self.pieces(text)
        ids = {piece: self._packed(piece) for piece in sorted(set(pieces))}
        return b"".join(map(ids.__getitem__, pieces))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        if not self.simple:
            return [self._by_pattern(text) for text in texts]
        cut = [text.split(" ") for text in texts]
        heads = [words.pop(0) for words in cut]
        self._learn(set().union(*cut))
        found = []
        for text, head, words in zip(texts, heads, cut):
            try:
                rest = b"".join(map(self.words.__getitem__, words))
            except KeyError:  # white space follows a space
                found.append(self._by_pattern(text))
            else:
                found.append(self._by_pattern(head) + rest)
        for word in {word for words in cut for word in words if len(word) > LONGEST_KEPT_WORD}:
            self.words.pop(word, None)
        return found


def _groups(texts: pd.Series, chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts, cut into groups of about ``chars`` characters."""
    for _, group in texts.groupby(texts.str.len().cumsum() // chars):
        yield group.tolist()


def encode(spark: SparkSession, text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. NULL and empty texts have no ids. The vocabulary is
    read on the driver and broadcast: its size is that of the rank file, whatever
    the corpus.
    """
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept_in_worker(shared.value, "encoder", lambda: TextEncoder(shared.value["ranks"], pattern))
        for batch in texts:
            for group in _groups(batch.fillna("")):
                yield pd.Series(encoder.encode_all(group), dtype=object)

    return ids(text)


def unpacked(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that packed ids stand for; NULL ids give NULL."""
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    @F.pandas_udf("binary")
    def text(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = kept_in_worker(shared.value, "tokens", lambda: {i: t for t, i in shared.value["ranks"].items()})
        for batch in packed:
            yield pd.Series([None if p is None else unpacked(p, tokens) for p in batch], dtype=object)

    return text(ids)


def encode_and_decode(spark: SparkSession, text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """``token_ids`` of a text column and the bytes ``decoded`` from them, as a struct.

    The same as :func:`encode` and then :func:`decode`, but in one Python worker.
    """
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    @F.pandas_udf("token_ids binary, decoded binary")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(shared.value, "encoder", lambda: TextEncoder(shared.value["ranks"], pattern))
        for batch in texts:
            for group in _groups(batch.fillna("")):
                ids = encoder.encode_all(group)
                yield pd.DataFrame({"token_ids": ids, "decoded": [unpacked(i, encoder.merges.tokens) for i in ids]}, dtype=object)

    return both(text)


def tokenised(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` of every row of ``docs (doc_id, text)``.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = ranks_path or default_ranks_path()
    packed = docs.select("doc_id", encode(docs.sparkSession, F.col("text"), path).alias("token_ids"))
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
