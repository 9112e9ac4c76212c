"""Finds benchmark passages in training documents through a positional inverted index.

The index stores where each benchmark term occurs in the training documents.
Every window of ten benchmark words is looked up by its two rarest terms: their
position lists, moved by the terms' places in the window, are intersected, and
only documents left by that are compared word by word.  Everything runs on
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import ascii_lower, bound, broadcast_if_small, keyed, run_folder, same_document, stored, whole_text

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # in texts of either case

MATCH = "struct<begin: int, group: bigint, terms: array<string>>"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of digits, letters and everything beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def item_windows(items: DataFrame, size: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``window`` (a number), ``terms``, ``items`` and ``group`` (a number for these items) of each different run of ``size`` words.

    An item of fewer words is one window; one without words has none.  A sentence
    that many items share is looked up once, and its windows are one group.
    """
    split = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(whole_text(F.col(text_col))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = split.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), F.lit(size)).alias("terms"))
    shared = windows.groupBy("terms").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return shared.select(F.xxhash64("terms").alias("window"), "terms", "items", F.xxhash64("items").alias("group"))


def positional_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``_id``, ``_sum``, ``pos`` and ``term`` (a hash) of every occurrence of ``terms`` in the documents."""
    found = keyed(docs, id_col, text_col).select("_id", "_sum", F.posexplode(words(F.col("_text"))).alias("pos", "word"))
    return found.select("_id", "_sum", "pos", F.xxhash64("word").alias("term")).join(broadcast_if_small(terms), "term", "left_semi")


def rarest_terms(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """``window`` with its ``rarest`` two places: structs of occurrences, ``at`` in the window, and ``term``.

    Windows with a term that no document has are left out.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    places = windows.select("window", F.posexplode("terms").alias("at", "word")).withColumn("term", F.xxhash64("word"))
    ranked = places.join(counts, "term", "left").groupBy("window").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term"))).alias("rarest"))
    return ranked.select("window", F.slice("rarest", 1, 2).alias("rarest")).where(F.col("rarest")[0]["n"] > 0)


def candidates(windows: DataFrame, postings: DataFrame, within: int = 0) -> DataFrame:
    """``_id``, ``_sum``, ``window`` and ``begin`` where the two rarest terms of a window stand in their places.

    With ``within`` above 0 the terms may stand up to that many words apart from each other, in any order.
    """
    rarest = rarest_terms(windows, postings)
    first, last = F.element_at("rarest", 1), F.element_at("rarest", -1)
    lookups = rarest.select(
        "window", first["term"].alias("term"), first["at"].alias("at"), last["term"].alias("other"), (last["at"] - first["at"]).alias("apart")
    )
    starts = postings.join(broadcast_if_small(lookups), "term").select(
        "_id", "_sum", "window", F.col("pos").alias("found"), (F.col("pos") - F.col("at")).alias("begin"), "other", (F.col("pos") + F.col("apart")).alias("other_pos")
    )
    others = postings.join(broadcast_if_small(lookups.select(F.col("other").alias("term")).distinct()), "term", "left_semi").select(
        F.col("_id").alias("o_id"), F.col("_sum").alias("o_sum"), F.col("term").alias("o_term"), F.col("pos").alias("o_pos")
    )
    same = F.col("_id").eqNullSafe(F.col("o_id")) & (F.col("_sum") == F.col("o_sum")) & (F.col("other") == F.col("o_term"))
    near = F.abs(F.col("found") - F.col("o_pos")) <= within if within else F.col("other_pos") == F.col("o_pos")
    return starts.join(others, same & near, "left_semi").select("_id", "_sum", "window", F.col("found" if within else "begin").alias("begin"))


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    within: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``text``, ``n_words``, ``n_hit``, ``items`` and ``rest`` (a struct of the other columns) for each row of ``docs``.

    A word is hit when it lies inside an occurrence of a window of ``size``
    words of an item; ``items`` are the ids of the items with such windows, as
    sorted strings.  With ``within`` above 0, proximity counts instead of the
    exact phrase: every term of the window lies within that many words of its
    rarest one, whose word is hit.  Null texts have no words.  Rows repeated in
    full share their results.  Without documents or items nothing is hit.
    """
    folder = run_folder(docs.sparkSession)
    windows = stored(item_windows(items, size, item_id_col, item_text_col), folder, "windows")
    terms = windows.select(F.explode("terms").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    postings = stored(positional_index(docs, terms, id_col, text_col), folder, "postings")
    # The planner broadcasts the windows by their size in bytes, which their terms and items decide.
    places = stored(candidates(windows, postings, within).join(windows.select("window", "terms", "group"), "window"), folder, "places")
    groups = windows.select("group", "items").dropDuplicates(["group"])
    named = places.select("_id", "_sum", "group").distinct().join(groups, "group").select("_id", "_sum", F.struct("group", "items").alias("named"), F.lit(None).cast(MATCH).alias("match"))
    matches = places.select("_id", "_sum", F.lit(None).cast(named.schema["named"].dataType).alias("named"), F.struct("begin", "group", "terms").cast(MATCH).alias("match"))
    # Collected together, since both lists belong to the same documents.
    by_doc = named.union(matches).groupBy("_id", "_sum").agg(F.collect_list("named").alias("named"), F.collect_set("match").alias("found"))
    texts = keyed(docs, id_col, text_col)
    joined = texts.join(by_doc.hint("shuffle_hash"), same_document(texts, by_doc), "left").select(texts["_id"], "_text", "_rest", "found", "named")

    def occurs(doc: Column, match: Column) -> Column:
        if not within:
            return F.slice(doc, match["begin"] + 1, F.size(match["terms"])) == match["terms"]
        first = F.greatest(match["begin"] - within, F.lit(0))
        return F.size(F.array_except(match["terms"], F.slice(doc, first + 1, match["begin"] + within - first + 1))) == 0

    def covered(match: Column) -> Column:
        return F.sequence(match["begin"], match["begin"] + (F.lit(0) if within else F.size(match["terms"]) - 1))

    true_ones = bound(words(F.col("_text")), lambda doc: F.filter("found", lambda m: (m["begin"] >= 0) & occurs(doc, m)))
    checked = joined.withColumn("hits", F.when(F.col("found").isNotNull(), true_ones))
    hit_items = F.flatten(F.transform(F.filter("named", lambda n: F.array_contains(F.col("hits")["group"], n["group"])), lambda n: n["items"]))
    none = F.array().cast("array<string>")
    return checked.select(
        F.col("_id").alias("doc_id"),
        F.col("_text").alias("text"),
        F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_words"),
        F.coalesce(F.size(F.array_distinct(F.flatten(F.transform("hits", covered)))), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(hit_items)), none).alias("items"),
        F.col("_rest").alias("rest"),
    )
