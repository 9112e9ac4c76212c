"""Language identification by prediction by partial matching.

For each language a context tree over bytes holds how often each byte followed
each context of up to three bytes.  The code length of a text under a language
is the sum over its bytes of -log2 of their probability in the longest known
context; a byte unseen there pays the escape probability and is predicted from
the next shorter context, down to a uniform distribution.  The statistics are
frozen after training, so the trees can be flattened into tables that hold every
code length, and scoring is two lookups a byte.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import text_groups

UNKNOWN = "und"
START = b"   "  # context before the first byte and end of text
CHUNK = 1 << 18


def _byte_classes() -> np.ndarray:
    """Bytes as the trees see them: A-Z in lower case, everything else in ASCII but letters as a space."""
    classes = np.full(256, ord(" "), dtype=np.uint8)
    letters = np.arange(ord("a"), ord("z") + 1)
    classes[letters], classes[letters - 32], classes[128:] = letters, letters, np.arange(128, 256)
    return classes


BYTE_CLASSES = _byte_classes()


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts' bytes, each text between spaces, and where each text starts."""
    parts = [text.encode() for text in texts]
    starts = np.cumsum([len(START), *[len(part) + len(START) for part in parts]])[:-1]
    return BYTE_CLASSES[np.frombuffer(START + START.join(parts) + START, dtype=np.uint8)], starts


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of four-byte sequences, as big-endian numbers, by language."""
    for batch in batches:
        for lang, texts in ((lang, texts) for lang, rows in batch.groupby("lang") for texts in text_groups(rows["text"].tolist())):
            data = _joined(texts)[0].astype(np.int64)
            grams, counts = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


@dataclass(frozen=True)
class LanguageModel:
    """Flattened context trees.

    ``symbols`` maps byte classes to symbols, ``nodes`` three symbols to a row of
    ``bits``, and ``bits[row, symbol]`` holds the code length under each language.
    """

    languages: list[str]
    symbols: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text under each language, in stretches of a fixed size whatever the length of the texts."""
        data, starts = _joined(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(len(START), len(data), CHUNK):
            part = self.symbols[data[begin - len(START) : begin + CHUNK]]
            bits = self.bits[self.nodes[part[:-3], part[1:-2], part[2:-1]], part[3:]]
            inside = starts[(starts > begin) & (starts < begin + len(bits))]
            cuts = np.r_[begin, inside]
            total[np.searchsorted(starts, cuts, side="right") - 1] += np.add.reduceat(bits, cuts - begin, axis=0, dtype=np.float64)
        return total


def _with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in a context: seen symbols share 1 - escape, the others get the escape's share of the shorter context."""
    total, kinds = counts.sum(axis=-2, keepdims=True), (counts > 0).sum(axis=-2, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * shorter)


def fit_languages(training: DataFrame, docs_per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Context trees of every language in ``training``; None when no row has both a language and a text.

    About ``docs_per_language`` documents of each language are read whole, chosen
    by a hash of their id; the byte sequences are counted on the executors.
    """
    rows = training.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    sizes = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    found = chosen.select("lang", "text").mapInPandas(_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return None
    grams = found["gram"].to_numpy()
    parts = np.stack([grams >> shift & 255 for shift in (24, 16, 8, 0)])
    known = np.unique(np.r_[parts.ravel(), ord(" ")])
    size = len(known) + 1  # the last symbol stands for bytes never seen
    symbols = np.full(256, size - 1, dtype=np.int64)
    symbols[known] = np.arange(len(known))
    a, b, c, d = symbols[parts]
    lang, n = np.searchsorted(languages, found["lang"].to_numpy(dtype=str)), found["n"].to_numpy()
    contexts, row = np.unique((a * size + b) * size + c, return_inverse=True)
    third = np.zeros((len(contexts), size, len(languages)))
    np.add.at(third, (row, d, lang), n)
    second = np.zeros((size, size, size, len(languages)))
    np.add.at(second, (b, c, d, lang), n)
    after0 = _with_escape(second.sum(axis=(0, 1)), np.full((size, len(languages)), 1 / 256))
    after1 = _with_escape(second.sum(axis=0), after0)
    after2 = _with_escape(second, after1)
    after3 = _with_escape(third, after2[contexts // size % size, contexts % size])
    nodes = np.broadcast_to(np.arange(size * size).reshape(size, size), (size, size, size)).astype(np.int32)
    nodes.reshape(-1)[contexts] = size * size + np.arange(len(contexts))
    bits = -np.log2(np.concatenate([after2.reshape(size * size, size, -1), after3])).astype(np.float32)
    return LanguageModel(list(languages), symbols, nodes, bits)


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1, the language's posterior probability) for each text.

    A text that is null or has no letter gives ``und`` with score 0, and so does
    every text when there is no model.  The model travels once to each executor.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf("lang string, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        lengths = np.vstack([model.code_lengths(group) for group in text_groups(texts.fillna("").tolist())])
        best = lengths.argmin(axis=1)
        odds = np.exp2(lengths.min(axis=1, keepdims=True) - lengths)
        return pd.DataFrame({"lang": np.array(model.languages, dtype=object)[best], "score": 1 / odds.sum(axis=1)})

    return F.when(text.rlike(r"\p{L}"), score(text)).otherwise(unknown)
