"""Finds secrets in texts: known forms by pattern, others by how random they look.

Two character Markov models, one of random strings and one of ordinary identifiers
and words, are trained from labelled samples.  A long token that no pattern
covers counts as a secret when the log-likelihood ratio of the two models is
above a limit for each character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")  # the order of spans that start together
MIN_ASSIGNED = 8
MIN_TOKEN = 20
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}")
SPANS = "array<struct<kind: string, start: int, end: int>>"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
EDGE = len(ALPHABET)
PRIOR = 20  # how many pairs the single characters' frequencies count for


def _codes(token: str) -> np.ndarray:
    """A token's characters as numbers, between two edges."""
    return np.array([EDGE, *map(ALPHABET.index, token), EDGE])


def random_strings(spark: SparkSession, n: int = 20_000) -> DataFrame:
    """``token`` of ``n`` digests written as hexadecimal, base64 and URL-safe base64 digits, the same on each run."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    packed = F.base64(F.unhex(digest))
    forms = F.array(F.substring(digest, 1, 40), F.upper(F.substring(digest, 1, 32)), F.substring(packed, 1, 40), F.translate(packed, "+/=", "-_"))
    return spark.range(n).select(F.get(forms, (F.col("id") % 4).cast("int")).alias("token"))


# Words that identifiers are made of; the labelled sample of ordinary identifiers joins them.
IDENTIFIER_WORDS = (
    "access account action active address admin agent alert all api app archive array async audit auth base batch block body buffer build "
    "button byte cache call cancel channel char check child class clean client close code column command common config connect content "
    "context control copy count create current data date default delete detail device disk document domain download driver edit element "
    "email enable end engine entry error event export factory failed field file filter first folder font form format frame from function "
    "get global group handler has hash header height host icon id image import index info init input insert install int is item job json "
    "key label language last layout length level library limit line link list load local lock log main manager map max menu message method "
    "min mode model module name native new next node not number object of offset old on open option order output owner page parent parse "
    "path pattern percent phone plugin point port position post prefix print process product profile project proxy public query queue read "
    "record region register remote remove render replace report request reset response result return role root row run save scale schema "
    "screen script search section select send server service session set share size sort source src stack start state status step storage "
    "stream string style submit system table target task test text thread time title to token total type update upload user utils value "
    "version view visible wait warning width window with worker write xml year zone"
).split()


def ordinary_identifiers(spark: SparkSession, words: list[str] = IDENTIFIER_WORDS, n: int = 40_000) -> DataFrame:
    """``token`` of ``n`` identifiers, the same on each run: constants, snake, camel and kebab case, paths, and ruled lines."""
    pool = F.array(*map(F.lit, words))
    chosen = F.transform(F.sequence(F.lit(0), 2 + (F.col("id") % 4).cast("int")), lambda i: F.get(pool, F.pmod(F.xxhash64("id", i), F.lit(len(words))).cast("int")))
    titled = F.transform("words", F.initcap)
    forms = F.array(
        F.upper(F.array_join("words", "_")),
        F.array_join("words", "_"),
        F.concat(F.get("words", F.lit(0)), F.array_join(F.slice(titled, 2, 9), "")),
        F.array_join(titled, ""),
        F.array_join("words", "-"),
        F.concat(F.lit("/"), F.array_join("words", "/")),
        F.concat(F.array_join("words", "/"), F.lit("_"), (F.col("id") % 1000).cast("string")),
        F.repeat(F.get(F.array(*map(F.lit, "-=_+")), F.size("words") - 3), F.lit(25)),
    )
    return spark.range(n).select("id", chosen.alias("words")).select(F.get(forms, F.pmod(F.xxhash64("id"), F.lit(8)).cast("int")).alias("token"))


def ordinary_tokens(docs: DataFrame, n_docs: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``token`` of every word and identifier of about ``n_docs`` whole documents, chosen by a hash of their id."""
    share = min(1.0, n_docs / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    return chosen.select(F.explode(F.regexp_extract_all(text_col, F.lit(r"([A-Za-z0-9+/_=-]{4,})"))).alias("token"))


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            codes = np.concatenate([_codes(token) for token in batch["token"]])
            pairs, counts = np.unique(codes[:-1] * (EDGE + 1) + codes[1:], return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": counts})


def fit_markov(tokens: DataFrame) -> np.ndarray:
    """Log2 probabilities of each character after each other one.

    Rare pairs lean on how frequent their second character is anywhere, which is counted from one.
    """
    found = tokens.mapInPandas(_pair_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((EDGE + 1) ** 2)
    counts[found["pair"].to_numpy(dtype=np.int64)] += found["n"].to_numpy(dtype=np.int64)
    counts = counts.reshape(EDGE + 1, EDGE + 1)
    anywhere = (counts.sum(axis=0) + 1) / (counts.sum() + EDGE + 1)
    return np.log2((counts + PRIOR * anywhere) / (counts.sum(axis=1, keepdims=True) + PRIOR))


def find_secrets(text: str, ratio: np.ndarray, limit: float) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of one text in code points, end exclusive, by start and then kind."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(spans, key=lambda span: span[1])
    passed = reach = 0  # known spans that start before the token's end, and where the last of them ends
    for m in TOKEN.finditer(text):
        while passed < len(known) and known[passed][1] < m.end():
            reach = max(reach, known[passed][2])
            passed += 1
        if reach > m.start():
            continue
        codes = _codes(m[0])
        if ratio[codes[:-1], codes[1:]].mean() > limit:
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column, random_model: np.ndarray, ordinary_model: np.ndarray, limit: float = 0.8) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in each whole text; empty for a null or empty text.

    Kinds: ``assign`` (a value of 8 or more characters given to a password, token
    or key), ``access`` (access-key ids), ``hex`` (32 or more digits) and
    ``random`` (tokens of 20 or more characters apart from those, by the models).
    ``limit`` is the least mean log-likelihood ratio in bits a character, chosen on
    labelled strings that the models had not seen.
    """
    ratio = random_model - ordinary_model

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "", ratio, limit)] for t in texts], dtype=object)

    return spans(text)
