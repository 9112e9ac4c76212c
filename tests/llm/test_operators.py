"""The text operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import (
    components,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    secret_scan,
    suffix_dedup,
    token_counts,
)
from deskpulse.llm.common import stored

SYLLABLES = "ba be bi bo ka ke ki ko ma me mi mo ta te ti to ra re ri ro sa se si so é ü ß".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep string, pos int, n int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(word + rng.choice([" ", " ", " ", ", ", ".\n"]) for word in words)


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, shared passages, odd white space, nulls, an empty text and a very long one."""
    texts = [prose(i, 20 + 17 * i) for i in range(20)]
    passage = prose(99, 60)
    texts += [texts[15], texts[15], passage + texts[3], texts[4] + passage, None, "", " \t\n\n", "aaaa" * 200, prose(7, 30_000), "x"]
    texts += [f"Shared LINE é\n{prose(200 + i, 12)}\n  shared line é\t" for i in range(12)]
    return [(i, text, "xx", None, None, "k", 1, 2) for i, text in enumerate(texts)] + [(None, texts[2], None, "s", 1, "k", 1, 2), (3, texts[3], "xx", "s", 1, "k", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(docs, rows, no_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    seen = Counter(k for text in {(r[0], r[1] or "") for r in rows} for k in {key(line) for line in text[1].split("\n")} if k)
    got = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.without_shared_lines(docs, 10).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < 10]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert got == want
    assert sum(n for *_, n in want) == 24
    assert line_dedup.without_shared_lines(no_docs).count() == 0


@pytest.mark.parametrize("largest_group", [10_000, 1])
def test_repeated_passages(docs, rows, no_docs, monkeypatch, largest_group):
    monkeypatch.setattr(suffix_dedup, "LARGEST_GROUP", largest_group)
    for length in (200, 75):
        grams = Counter(data[i : i + length] for data in [(r[1] or "").encode() for r in rows] for i in range(len(data) - length + 1))
        want = Counter()
        for doc_id, text, *_ in rows:
            data = (text or "").encode()
            gone = np.zeros(len(data) + 1, dtype=bool)
            for i in range(len(data) - length + 1):
                if grams[data[i : i + length]] > 1:
                    gone[i : i + length] = True
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
            want[doc_id, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]), int(gone.sum()), spans] += 1
        got = suffix_dedup.without_repeated_passages(docs, length).collect()
        assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got) == want
    assert suffix_dedup.without_repeated_passages(no_docs).count() == 0


def test_sorted_suffixes_agree_with_comparison():
    rng = np.random.default_rng(5)
    data = np.r_[rng.integers(0, 2, 3000), np.zeros(8)].astype(np.uint8)
    data[500:900] = data[1500:1900]
    for length in (40, 61):
        places = np.arange(3000 - length)
        groups = places % 3
        counts = Counter((g, data[p : p + length].tobytes()) for p, g in zip(places, groups))
        want = [counts[g, data[p : p + length].tobytes()] > 1 for p, g in zip(places, groups)]
        assert suffix_dedup.repeated_suffixes(data, places, groups, length).tolist() == want


def test_near_copies(spark, no_docs):
    base = [prose(1000 + i, 200).split() for i in range(30)]
    texts = [" ".join(words) for words in base]
    edited = [" ".join([*words[:90], "changed", *words[91:]]) for words in base[:10]]  # five of about 200 shingles differ
    odd = [None, "", "one two", "One, two!", texts[0]]
    rows = list(enumerate(texts + edited + odd))
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert classes == {**{i: i for i in range(30)}, **{30 + i: i for i in range(10)}, 40: 40, 41: 40, 42: 42, 43: 42, 44: 0}
    kept = near_dedup.without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(30), 40, 42]
    assert near_dedup.near_copies(no_docs).count() == 0 and near_dedup.without_near_copies(no_docs).count() == 0


def test_near_copies_that_miss_their_leader(spark):
    """Pairs of variants of one text, alike within a pair and mostly just below the threshold to all others."""
    rng = random.Random(3)
    base = [f"word{i}" for i in range(1600)]
    texts = []
    for pair in range(200):
        words = list(base)
        for place in rng.sample(range(0, 1600, 8), 21):
            words[place] = f"pair{pair}x{place}"
        other = list(words)
        for place in rng.sample(range(4, 1600, 8), 33):
            other[place] = f"other{pair}x{place}"
        texts += [" ".join(words), " ".join(other)]
    sets = [set(near_dedup.shingles([text])[0].tolist()) for text in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if want[a] != want[b] and (shared := len(sets[a] & sets[b])) >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    assert len(set(want)) > 50
    docs = spark.createDataFrame([*enumerate(texts), *((1000 + i, f"filler {i}") for i in range(5000))], "doc_id bigint, text string")
    found = near_dedup.near_copies(docs).where("doc_id < 1000").orderBy("doc_id").collect()
    assert [r.class_id for r in found] == want


def test_edited_copy_of_a_text_with_many_copies(spark):
    words = [f"word{i}" for i in range(300)]
    edited = [f"new{i}" if i % 50 == 25 and i < 250 else word for i, word in enumerate(words)]  # 271 of 321 shingles are shared
    texts = [" ".join(edited), *[" ".join(words)] * 100, *(f"filler {i}" for i in range(199))]
    found = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert found.where("class_id = 0").count() == 101


def test_weighted_jaccard():
    weights = np.ones(near_dedup.CELLS)
    weights[7] = 0.5
    a, b = np.array([1, 1, 2, 7], dtype=np.uint32), np.array([1, 2, 3, 7], dtype=np.uint32)
    assert near_dedup.weighted_jaccard(a, b, weights) == pytest.approx(2.5 / 4.5)


def test_components(spark, out_dir):
    chain = [(i * 7919 % 101, (i + 1) * 7919 % 101) for i in range(60)]
    links = spark.createDataFrame([*chain, (500, 501), (501, 502), (600, 600)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.components(links, out_dir).collect()}
    assert {found[a] for pair in chain for a in pair} == {min(a for pair in chain for a in pair)}
    assert {found[500], found[501], found[502]} == {500} and 600 not in found


def test_benchmark_matches(spark, docs, rows, no_docs):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    # Passages, one short item, one that no document has, one without words, one without an id.
    texts = [" ".join(split(rows[5][1])[30:55]).upper(), "x", "nothing like this", "?!", " ".join(split(rows[9][1])[:10]), None]
    items = spark.createDataFrame([(i if i != 4 else None, text) for i, text in enumerate(texts)], "item_id bigint, text string")
    lowered = [(None if i == 4 else i, split(text)) for i, text in enumerate(texts)]
    want = Counter()
    for doc_id, text, *_ in rows:
        doc, hit, found = split(text), set(), set()
        for item, terms in lowered:
            for start in range(max(1, len(terms) - 9) if terms else 0):
                window = terms[start : start + 10]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add("" if item is None else str(item))
        want[doc_id, len(doc), len(hit), tuple(sorted(found))] += 1
    got = decontamination.benchmark_matches(docs, items)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == want
    assert decontamination.benchmark_matches(no_docs, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_items_that_share_a_sentence(spark, monkeypatch):
    sentence = "read the passage below and then choose the one best answer to each question"
    items = spark.range(3000).select(F.col("id").alias("item_id"), F.concat(F.lit(sentence), F.lit(" about topic "), F.col("id"), F.lit(" of this made up test")).alias("text"))
    docs = spark.createDataFrame([(1, f"so {sentence} or leave"), (2, f"{sentence} about topic 7 of this made up test"), (3, "the one best answer")], "doc_id bigint, text string")
    rows = []

    def counted(df, folder, name):
        table = stored(df, folder, name)
        rows.append((name, table.count()))
        return table

    monkeypatch.setattr(decontamination, "stored", counted)
    got = {r.doc_id: (r.n_hit, len(r["items"])) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert got == {1: (14, 3000), 2: (22, 3000), 3: (0, 0)}
    assert dict(rows)["places"] < 30  # one row for each window in a document, however many items have it


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "the red old fox ran"), (2, "fox " + "far " * 30 + "red"), (3, "red")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "red fox")], "item_id bigint, text string")
    assert {r.doc_id: r.n_hit for r in decontamination.benchmark_matches(docs, items, within=3).collect()} == {1: 1, 2: 0, 3: 0}


def test_quality_measures(docs, rows, no_docs, spark):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    want = Counter()
    repeated = [(100, "a b c d e f g h i " * 5 + "end", *rows[0][2:]), (101, "one line\none line\n\n\n# 5 %", *rows[0][2:])]
    for doc_id, text, *_ in [*rows, *repeated]:
        doc = words.findall(text or "")
        grams = Counter(tuple(doc[i : i + 8]) for i in range(len(doc) - 7))
        again = {j for i in range(len(doc) - 7) if grams[tuple(doc[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if words.search(line)]
        failed = len(doc) < 20 or 100 * len(again) > 30 * len(doc)
        want[doc_id, len(doc), sum(map(len, doc)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed] += 1
    got = quality_rules.judge_documents(docs.union(spark.createDataFrame(repeated, SCHEMA)))
    found = got.collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == want
    assert not any(r.kept and r.base_failed for r in found)
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_furniture_rejects_depleted_documents(spark):
    menu = "\n".join(prose(i, 6).replace("\n", " ") for i in range(10))
    docs = spark.createDataFrame([(i, f"{menu}\n{prose(50 + i, 5 if i % 2 else 200)}", "site") for i in range(20)], "doc_id bigint, text string, source string")
    assert {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()} == {i: i % 2 == 0 for i in range(20)}


def test_furniture_of_a_large_host(spark):
    """A menu in 12 of 412 documents is furniture."""
    menu = "\n".join(prose(i, 6).replace("\n", " ") for i in range(10))
    texts = [f"{menu}\n{prose(50 + i, 5)}" for i in range(12)] + [prose(100 + i, 40) for i in range(400)]
    docs = spark.createDataFrame([(i, text, "site") for i, text in enumerate(texts)], "doc_id bigint, text string, source string")
    assert {r.doc_id for r in quality_rules.judge_documents(docs).where("not kept").collect()} == set(range(12))


def test_token_counts(docs, rows, no_docs, out_dir):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    want = Counter((r[0], len((r[1] or "").encode()), len(pieces.encode(r[1] or ""))) for r in rows)
    for _ in range(2):  # the second run finds every count in the cache
        got = token_counts.count_tokens(docs, model, f"{out_dir}/cache")
        assert Counter(tuple(r) for r in got.collect()) == want
    cache = docs.sparkSession.read.parquet(f"{out_dir}/cache")
    assert cache.count() == cache.select("content").distinct().count() == len({r[1] or "" for r in rows})
    assert token_counts.count_tokens(no_docs, model, f"{out_dir}/other").count() == 0


def test_packing(docs, rows, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs.where("doc_id != 3"), path, window=256).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u2").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        if doc_id not in (3, None):
            found = sorted(documents[doc_id])
            assert [i for _, ids in found for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert [start for start, _ in found] == np.cumsum([0, *[len(ids) for _, ids in found]])[:-1].tolist()
    for parts in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(parts)]]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0  # nothing to pad
    assert packing.pack(no_docs, path).count() == 0


def test_byte_tokens_of_odd_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a<|endoftext|>b", "  two  spaces \n\n\t end  ", "it's WE'LL 12³ ½ ٣", "日本語 ​ x　", "😀👩‍👩‍👧 é", "\r\n \x00\x1c ", " " * 1_500_000 + "x", "\n" * 1_500_000 + "x"]
    encoded = spark.createDataFrame([(t,) for t in texts], "text string").select("text", packing.encode_ids(F.col("text"), path, 0).alias("ids")).collect()
    tokenizer = Tokenizer.from_file(path)
    for row in encoded:
        assert np.frombuffer(row.ids, "<u2").tolist() == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], row.text[:80]


def test_fullest_window():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(3, 40): rng.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, 60)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 60)


def test_languages(spark, no_docs):
    words = {"one": "the and of river water house".split(), "two": "der und über straße haus wasser".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["one", "two"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 60"))
    held_out = docs.where("doc_id >= 60").select("lang", language_id.predict_language(F.col("text"), model).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0.5 < r.found.score <= 1 for r in held_out)
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("the " * 200_000,)], "text string")
    assert [r.lang for r in odd.select(language_id.predict_language(F.col("text"), model)["lang"].alias("lang")).collect()] == ["und"] * 3 + ["one"]
    assert language_id.fit_languages(no_docs) is None
    assert odd.select(language_id.predict_language(F.col("text"), None)["lang"].alias("lang")).distinct().count() == 1


def test_code_lengths_do_not_depend_on_stretches(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 60), "a") for i in range(20)], "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(docs)
    texts = [prose(50, 80), "", prose(51, 3)]
    whole = model.code_lengths(texts)
    monkeypatch.setattr(language_id, "CHUNK", 17)
    assert np.allclose(model.code_lengths(texts), whole) and np.allclose(model.code_lengths(texts[2:]), whole[2:])


def test_secrets(spark):
    # Credentials made up for the test.
    token = hashlib.sha256(b"made up").hexdigest()
    mixed = "q7Zp0VxT4mKc9RwL2sJd8HfY"
    texts = ["é Token: 'abcdefgh1' secret=short", f"AKIA{'B2' * 8} {token[:40]}", f"key {mixed} and the river", None, "", "the river and the house " * 5]
    docs = spark.createDataFrame([(i, prose(i, 300)) for i in range(30)], "doc_id bigint, text string")
    models = secret_scan.fit_markov(secret_scan.random_strings(spark)), secret_scan.fit_markov(secret_scan.ordinary_tokens(docs))
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(secret_scan.secret_spans(F.col("text"), *models).alias("spans")).collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [
        [("assign", 2, 19)], [("access", 0, 20), ("hex", 21, 61)], [("random", 4, 28)], [], [], []
    ]
    assert secret_scan.fit_markov(docs.limit(0).select(F.col("text").alias("token"))).shape == models[0].shape


def test_page_text(spark):
    page = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="home">
    <nav><a href=/>Home</a></nav><div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>One <b>bold</b>er&nbsp;word<br>here &lt;b&gt;
    <p>Two.</p><!-- no --><p></p><form><p>Sign up</p></form></article><section id="comments"><p>Nice text, thank you for writing all of it</p></section>
    <footer>&copy; site</footer>"""
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<div",)], "html string")
    assert [r.text for r in pages.select(html_text.extract_text(F.col("html")).alias("text")).collect()] == ["A & B\nOne bolder word here <b>\nTwo.", "", "", ""]


def test_hidden_elements_end_where_they_should():
    def words(page):
        return " ".join(block.text for block in html_text.text_blocks(page))

    assert words("<p>one <svg-icon name=x></svg-icon>two</p><button-group>three</button-group><p>four") == "one two three four"
    assert words("<p>one <svg class=x />two <svg><text>no</text></svg>three</p>") == "one two three"
    assert words("<p>one <button>two</p><p>three</p>") == "one two three"
    assert words("<p>one</p><SCRIPT>if (a > b) no</script ><p>two</p><script>var no") == "one two"


def test_decision_tree_learns_its_table():
    features, labels = html_text.labelled_blocks()
    assert [html_text.is_article(html_text.default_tree(), row) for row in features] == labels.tolist()


def test_random_tokens_never_overlap_known_secrets():
    """Texts made up for the test, with secrets of all kinds next to and inside each other."""
    parts = ["token=", "AKIA" + "B2" * 8, "0123456789abcdef" * 2, "/x_y-z", "zzzzqqqqxxxx", " ", "\n", "é"]
    generator = np.random.default_rng(5)
    always = np.ones((secret_scan.EDGE + 1, secret_scan.EDGE + 1))
    for _ in range(500):
        text = "".join(generator.choice(parts, size=20))
        spans = secret_scan.find_secrets(text, always, 0.0)
        known = [(start, end) for kind, start, end in spans if kind != "random"]
        free = [m.span() for m in secret_scan.TOKEN.finditer(text) if all(end <= m.start() or m.end() <= start for start, end in known)]
        assert [(start, end) for kind, start, end in spans if kind == "random"] == free


def test_removed_words_of_repeated_rows(spark):
    """Each distinct line counts by the texts of its host that have it; repeated rows get the figures of one."""
    menu = [prose(i, 6).replace("\n", " ").strip() for i in range(3)]
    texts = [("\n".join([*menu[: 1 + i % 3], menu[0].upper(), prose(300 + i, 30 if i % 2 else 15)]), "a" if i % 4 else "b") for i in range(48)]
    rows = [(i, text, host) for i, (text, host) in enumerate(texts)] + [(5, *texts[5]), (5, *texts[5]), (900, *texts[5])]
    with_line = Counter()
    for text, host in set(texts):
        with_line.update({(host, line.strip().lower()) for line in text.split("\n") if line.strip()})
    want = Counter()
    for doc_id, text, host in rows:
        removed = sum(len(line.split()) for line in text.split("\n") if with_line[host, line.strip().lower()] >= 10)
        n = len(text.split())
        want[doc_id, removed, n >= 20 and n - removed >= max(20, n / 2)] += 1
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert Counter((r.doc_id, r.n_removed, r.kept) for r in got.collect()) == want
    assert len({kept for _, _, kept in want}) == 2 and sum(removed for _, removed, _ in want) > 100


LONG = "When the water fell, people went back to their houses and found the floors covered in sand, and the old clock still going."


@pytest.mark.parametrize(
    "page, lost",
    [
        (f"<form action=/><h1>Sand</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></form>", []),
        (f"<div class='layout has-sidebar'><h1>Sand</h1><p>{LONG}</p><p>Yes.</p></div>", []),
        (f"<div class='elementor-widget-container'><h1>Sand</h1></div><div class='elementor-widget-container'><p>{LONG}</p></div>", []),
        (f"<body><div class=menu-open><ul><li><a href=/>Start</a></li></ul><h1>Sand</h1><p>{LONG}</p></div>", ["Start"]),
        (f"<p>{LONG}</p><img alt='it's here'><p>{LONG} Twice.</p><p>It's over, and that's all there is to say.</p>", []),
        (f"<h2>Sand</h2><p>{LONG}</p><h3>Clocks</h3><p>{LONG}</p><ul><li>one</li><li>two more</li></ul><p>{LONG}</p>", []),
        (f"<h2>Sand</h2><p>{LONG}</p><p>{LONG}</p><ul>" + "<li><a href=/x>What the harbour master said when the storm had passed</a></li>" * 5 + "</ul>", ["What the harbour master said when the storm had passed"] * 5),
        (f"<article><h1>Sand</h1><p>{LONG}</p></article><div class=comment-list><article><p>{LONG} {LONG} I agree.</p></article></div>", [f"{LONG} {LONG} I agree."]),
    ],
)
def test_pages_that_the_tree_has_not_seen(page, lost):
    """Layouts made up for the test; all blocks but those in ``lost`` are article text."""
    found = html_text.main_text(page, html_text.default_tree()).split("\n")
    blocks = [block.text for block in html_text.text_blocks(page)]
    assert found == [text for text in blocks if text not in lost] and len(blocks) == len(found) + len(lost)


def test_the_tree_reads_links_and_neighbours():
    used, trees = set(), [html_text.default_tree()]
    while trees:
        if isinstance(tree := trees.pop(), tuple):
            used.add(html_text.FEATURES[tree[0]])
            trees += tree[2:]
    assert "link_density" in used and used & {"words_before", "words_after", "link_density_before", "link_density_after"}


def test_identifiers_are_ordinary_and_digests_are_not(spark):
    """Strings of both kinds, made of words and numbers that the models have not seen."""
    docs = spark.createDataFrame([(i, prose(i, 300)) for i in range(30)], "doc_id bigint, text string")
    ordinary = secret_scan.fit_markov(secret_scan.ordinary_identifiers(spark).union(secret_scan.ordinary_tokens(docs)))
    models = secret_scan.fit_markov(secret_scan.random_strings(spark)), ordinary
    words = "harbour river wooden castle market garden bridge weather purple kitchen morning letter silver winter bottle candle".split()
    assert not set(words) & set(secret_scan.IDENTIFIER_WORDS)
    known = ["MAX_NUMBER_OF_CONNECTIONS", "/usr/local/share/applications/config", "test_that_everything_works_fine", "-" * 25]
    plain = secret_scan.ordinary_identifiers(spark, words, 2000).union(spark.createDataFrame([(t,) for t in known], "token string"))
    random_ones = secret_scan.random_strings(spark, 22_000).exceptAll(secret_scan.random_strings(spark))

    def reported(tokens):
        found = tokens.where(F.char_length("token") >= secret_scan.MIN_TOKEN).select(F.size(secret_scan.secret_spans(F.concat(F.lit("see "), "token"), *models)).alias("n"))
        return found.agg(F.avg((F.col("n") > 0).cast("int"))).first()[0]

    assert reported(plain) < 0.002 and reported(random_ones) > 0.99


def test_base_secrets_equal_plain_matching():
    """Assignments made up for the test; every alternative, quote and length around the limits."""
    rng = random.Random(8)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", "'", '"', " ", ":", "=", "=:", "abc", "12345678", "x/y+z=", "AKIA", "B2B2B2B2B2B2", "deadbeef" * 4, "é", "\n"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=12))
        spans, at = [], 0
        pattern = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
        while match := pattern.search(text, at):
            spans += [("assign", *match.span())] if len(match[2]) >= 8 else []
            at = match.end()
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        never = np.full((secret_scan.EDGE + 1, secret_scan.EDGE + 1), -1.0)
        assert secret_scan.find_secrets(text, never, 0.0) == sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
