"""The corpus pipeline over a small landing made up for the test: what leaves at which stage."""

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the river house and of water boat old".split(), "de": "der und straße haus wasser über boot alt".split()}


def text(lang: str, seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 999)) for _ in range(n))


@pytest.fixture(params=[True, False])
def landing(request, spark, tmp_path):
    """Documents of two languages, a third of them without ``lang``; or none of them with it."""
    rows = [(i, text("en" if i % 2 else "de", i), None if i % 3 == 0 else "en" if i % 2 else "de") for i in range(40)]
    item = text("en", 999, 12)
    near = rows[1][1].split()
    rows += [(100, "12 34 !", None), (101, f"{rows[2][1]}", "de"), (102, " ".join([*near[:-1], "end"]), "en"), (103, f"{text('en', 103)} {item}", "en"), (104, None, "en")]
    rows += [(200 + i, f"all rights reserved\n{text('de', 200 + i)}", "de") for i in range(12)]
    table = [(i, t, lang if request.param else None, "site", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(table, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), request.param, {row[0] for row in rows}


def test_every_document_that_leaves_is_accounted_for(spark, landing):
    folder, labelled, ids = landing
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        kept = stage(spark, docs, folder)
        if name != "packing":
            assert kept.columns == columns
        found = {r.doc_id for r in kept.select("doc_id").collect()}
        left[name] = ids - found
        ids, docs = found, kept
        if name == "language" and labelled:
            assert {(r.doc_id % 2, r.lang) for r in kept.where("doc_id < 40").collect()} == {(0, "de"), (1, "en")}
        if name == "lines":
            assert kept.where("text like '%rights reserved%' or n_chars != length(text)").count() == 0
    empty = {100, 104} if labelled else set()
    assert left.pop("language") == empty
    assert left.pop("near_copies") >= {101, 102}
    assert left == {"lines": set(), "benchmarks": {103}, "packing": set()}
