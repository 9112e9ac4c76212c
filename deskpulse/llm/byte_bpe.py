"""Byte-level BPE encoding and decoding from a file of token ranks.

A text is split by the tokenizer's pattern.  A part that is not a token itself
is encoded from left to right: take the longest tokens, and where one can't follow
the one before it, go back to shorter ones.  A token can follow another when
merging the bytes of both gives just these two; this is remembered for each pair
of tokens.  A list of tokens whose neighbours all fit is what merging the whole
part by ranks gives, and there is only one such list, so a place that was left
once is never tried again and the time grows with the length of the part.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.llm.common import whole_text

# Letters and numbers younger than Unicode 16. The rank files' own library takes them for symbols.
YOUNG = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    r"\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
MAY_BE_YOUNG = re.compile("[\u0558-\U0010ffff]")
# How the tokenizer splits a text into parts.
PATTERN = r" ?{letter}+| ?{number}+|'(?:[stmd]|re|ve|ll)| ?{symbol}+|\s+(?!\S)|\s+"
ASCII = re.compile(PATTERN.format(letter="[A-Za-z]", number="[0-9]", symbol=r"[^\sA-Za-z0-9]"), re.ASCII)
PLAIN = regex.compile(PATTERN.format(letter=r"\p{L}", number=r"\p{N}", symbol=r"[^\s\p{L}\p{N}]"))
CAREFUL = regex.compile(PATTERN.format(letter=rf"(?:(?![{YOUNG}])\p{{L}})", number=rf"(?:(?![{YOUNG}])\p{{N}})", symbol=rf"(?:[{YOUNG}]|[^\s\p{{L}}\p{{N}}])"))
CACHED_CHARACTERS = 40  # longer parts hardly ever come again
CACHED_PARTS = 1 << 19
LISTED_CHARACTERS = 1 << 20  # the parts of a longer text are taken one by one


def byte_letters(data: bytes) -> str:
    """Each byte as the Latin-1 character of its number."""
    return data.decode("latin-1")


def read_ranks(path: str) -> dict[str, int]:
    """Tokens, in ``byte_letters``, and their ranks, which are also their ids; a line holds a token in Base64 and a number."""
    return {byte_letters(base64.b64decode(token)): int(rank) for token, rank in map(str.split, Path(path).read_text(encoding="ascii").splitlines())}


class PartIds(dict):
    """The ids of parts, as the bytes of an int32 array, encoded when first asked for; short parts are remembered."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.encode(part)).tobytes()
        if len(part) <= CACHED_CHARACTERS:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids


class Encoder:
    """Encodes texts with the tokens of a rank file."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self.ranks = ranks
        self.trie = ahocorasick.Automaton()
        for token in ranks:
            self.trie.add_word(token, token)
        self.trie.make_automaton()
        self.reach = max(map(len, ranks))
        self.halves = lru_cache(None)(self._halves)
        self.fits = lru_cache(1 << 20)(self._fits)
        self.longest = lru_cache(None)(self._longest)  # of the trie's own paths and their beginnings only
        self.part_ids = PartIds(self.encode_part)

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge gives ``token``; None if merging its bytes by rank never gets there."""
        parts, ranks = list(token), self.ranks
        while len(parts) > 2:
            found = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(found)
            if lowest == len(ranks):
                return None
            i = found.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both leaves them apart.

        The merges are undone, the last one first.  The tokens that then meet in
        the middle would have merged before the undone step if their rank is lower,
        or equal and further left.
        """
        limit, ranks = len(self.ranks), self.ranks
        while ranks.get(left + right, limit) >= limit:
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]:
                limit, halves = ranks[left], self.halves(left)
                left = halves and halves[1]
            else:
                limit, halves = ranks[right] + 1, self.halves(right)
                right = halves and halves[0]
            if not halves:
                return False
        return False

    def _longest(self, path: str) -> str:
        """The longest token that ``path`` starts with; empty if there is none."""
        return next((path[:size] for size in range(len(path), 0, -1) if path[:size] in self.ranks), "")

    def encode_part(self, part: str) -> list[int]:
        """Ids of one part of a split text."""
        data, ranks = part if part.isascii() else byte_letters(part.encode()), self.ranks
        if data in ranks:
            return [ranks[data]]
        fits, longest, known, reach = self.fits, self.longest, self.trie.longest_prefix, self.reach
        tokens = [token for _, token in self.trie.iter_long(data)]
        misfit = next((i for i, fit in enumerate(map(fits, tokens, tokens[1:]), 1) if not fit), None)
        if misfit is None:
            return [ranks[token] for token in tokens]
        token, tokens = tokens[misfit], tokens[:misfit]
        last, at, left = tokens[-1], sum(map(len, tokens)), set()
        while at < len(data):
            if not token:
                left.add(at)
                token = tokens.pop()
                last = tokens[-1] if tokens else ""
                at -= len(token)
            elif (not last or fits(last, token)) and at + len(token) not in left:
                tokens.append(token)
                last = token
                at += len(token)
                token = longest(data[at : at + known(data[at : at + reach])])
                continue
            token = longest(token[:-1])
        return [ranks[token] for token in tokens]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        pattern = ASCII if text.isascii() else CAREFUL if MAY_BE_YOUNG.search(text) else PLAIN
        parts = pattern.findall(text) if len(text) < LISTED_CHARACTERS else (match[0] for match in pattern.finditer(text))
        return np.frombuffer(b"".join(map(self.part_ids.__getitem__, parts)), dtype=np.int32)


@lru_cache(2)
def _encoder(tokens: tuple[str, ...]) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder({token: rank for rank, token in enumerate(tokens) if token})


def _in_order(ranks: dict[str, int]) -> tuple[str, ...]:
    """The tokens by rank, with empty ones where no token has the rank."""
    tokens = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tuple(tokens)


def encode_texts(text: Column, ranks_path: str) -> Column:
    """The ids of each whole text, an array of int; a null text has none, like the empty one.

    The file of ranks is read by the calling process.  Every text can be encoded,
    runs of a million equal characters included.
    """
    tokens = _in_order(read_ranks(ranks_path))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tokens)
        return pd.Series([encoder.encode(text) for text in texts], dtype=object)

    # Marked so that Spark keeps the ids; else decoding them in the same query would encode every text again.
    return encode.asNondeterministic()(whole_text(text))


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that each array of ids stands for; null for null, and for ids that no token has."""
    tokens = [token.encode("latin-1") for token in _in_order(read_ranks(ranks_path))]

    @F.pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        def joined(found: np.ndarray | None) -> bytes | None:
            if found is None or len(found) and not 0 <= found.min() <= found.max() < len(tokens):
                return None
            parts = [tokens[i] for i in found.tolist()]
            return b"".join(parts) if all(parts) else None

        return pd.Series([joined(found) for found in arrays], dtype=object)

    return decode(ids)
