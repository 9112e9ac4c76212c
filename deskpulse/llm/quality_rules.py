"""Quality rules for documents, and for the lines that a site repeats across its documents.

Lines are hashed after normalisation and counted by the distinct documents of
their host that have them.  Lines above the limit are furniture: menus, notices,
signatures.  A document with too little left without them is rejected.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import bound, keyed_with, line_key

SPACES = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(doc: Column, size: int = REPEAT_WORDS) -> Column:
    """How many words lie in a run of ``size`` words that the text has twice or more."""
    hashes = F.transform(doc, lambda word: F.xxhash64(word))
    grams = bound(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - size + 1), lambda i: F.xxhash64(F.slice(h, i, F.lit(size)))))

    def covered(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))

        def again(pairs: Column) -> Column:
            def same(i: Column, pair: Column) -> Column:
                return F.coalesce(F.get(pairs, i)["gram"] == pair["gram"], F.lit(False))

            return F.array_sort(F.transform(F.filter(pairs, lambda pair, i: same(i - 1, pair) | same(i + 1, pair)), lambda pair: pair["at"]))

        spans = bound(bound(ordered, again), lambda at: F.transform(at, lambda start, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - start, F.lit(size)))))
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    counted = bound(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)))
    return F.when(F.size(doc) > size, counted).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    from_words = bound(words(text), lambda doc: F.struct(F.size(doc).cast("long").alias("n"), repeated_words(doc).cast("long").alias("repeated")))
    return bound(
        from_words,
        lambda w: F.struct(
            w["n"].alias("n_words"),
            (F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bound(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long")).alias("n_dup_lines"),
            w["repeated"].alias("n_repeat_words"),
        ),
    )


def furniture_words(docs: DataFrame, min_docs: int, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``_id``, ``_sum`` and ``n_removed``, the words in lines that too many documents of the host have.

    A line is above the limit when at least ``min_docs`` distinct documents of the
    host have it, however many documents the host has.
    Copies of one text are one document, or a page would be furniture to its own copies.
    Repeated rows remove the words of one of them.
    """
    hosts = keyed_with(docs, id_col, text_col, host_col).withColumnRenamed("_with", "host")
    lines = hosts.select("_id", "_sum", "host", F.posexplode(F.split("_text", "\n")).alias("at", "line")).where(F.col("line").rlike(HAS_WORD))
    hashed = lines.select("_id", "_sum", "host", "at", F.xxhash64(line_key(F.col("line"))).alias("line"), F.size(words(F.col("line"))).alias("n"))
    common = hashed.select("host", "line", "_sum").distinct().groupBy("host", "line").agg(F.count("*").alias("n_with")).where(F.col("n_with") >= min_docs).select("host", "line")
    places = hashed.join(common, ["host", "line"], "left_semi").groupBy("_id", "_sum", "host").agg(F.collect_set(F.struct("at", "n")).alias("places"))
    return places.select("_id", "_sum", "host", F.aggregate("places", F.lit(0), lambda total, place: total + place["n"]).alias("n_removed"))


def judge_documents(
    docs: DataFrame, min_docs: int = 10, min_left: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The measures of each row, ``n_removed``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words in
    repeated runs.  A document is also rejected when it is depleted: without its
    host's furniture, less than ``min_left`` of its words or fewer than 20 are
    left.  A null text has no words and fails; documents without a host are one
    host's.  Repeated rows are judged alike.  An empty table gives an empty result.
    """
    measured = keyed_with(docs, id_col, text_col, host_col).select("_id", "_sum", F.col("_with").alias("host"), F.inline(F.array(text_measures(F.col("_text")))))
    removed = furniture_words(docs, min_docs, id_col, text_col, host_col)
    same = measured["_id"].eqNullSafe(removed["_id"]) & (measured["_sum"] == removed["_sum"]) & (measured["host"] == removed["host"])
    joined = measured.join(removed, same, "left").select(measured["*"], F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed")
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= F.col("n_words") * min_left)).drop("_sum", "host").withColumnRenamed("_id", "doc_id")
