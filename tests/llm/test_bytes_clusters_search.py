"""Byte-level BPE, centroid clustering and ranked search against plain versions, on rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from deskpulse.llm import byte_bpe, clusters, ranked_search

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, open(RANKS, "rb"))
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines}, special_tokens={})


def odd_texts():
    rng = random.Random(4)
    pools = ["ab", "the cat's 12", " \n\t \x1c", "=-_*#'", "éüñ中文字", "՘\U000323b0aé 1", "".join(map(chr, rng.sample(range(0xE000, 0x110000), 500)))]
    texts = ["".join(rng.choices(rng.choice(pools) + rng.choice(pools), k=rng.randint(1, 80))) for _ in range(400)]
    return [*texts, "", None, " " * 100_000 + "x", "\n" * 100_000 + "x", "ab" * 50_000, "<|endoftext|>", "z" * 41, "word " * 300_000]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id int, text string, ids int").repartition(4)
    encoded = docs.select("doc_id", byte_bpe.encode_texts(docs["text"], RANKS).alias("ids"))
    got = {r.doc_id: r for r in encoded.select("*", byte_bpe.decode_ids(encoded["ids"], RANKS).alias("bytes")).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(got[i].bytes) == (text or "").encode()


def test_ids_without_a_token_decode_to_null(spark):
    ids = spark.createDataFrame([([0, 50255],), ([50256],), ([-1],), ([],), (None,)], "ids array<int>")
    got = [r.b for r in ids.select(byte_bpe.decode_ids(ids["ids"], RANKS).alias("b")).collect()]
    assert got[1:3] == [None, None] and bytes(got[3]) == b"" and got[4] is None and len(got[0]) > 1


def plain_clusters(rows, k, iterations, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept])
    centres = points[sorted(range(len(kept)), key=lambda j: hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest())[:k]]
    for turn in range(iterations + 1):
        distances = ((points[:, None] - centres[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if turn < iterations:
            centres = np.array([points[nearest == j].sum(0) // max((nearest == j).sum(), 1) if (nearest == j).any() else c for j, c in enumerate(centres)])
    own = distances.min(1)
    return Counter((i, int(c), int(d), int(own[nearest == c].sum()), int(own.sum()), tuple(centres[c].tolist())) for (i, _), c, d in zip(kept, nearest, own))


@pytest.mark.parametrize("k, spread", [(8, 0.3), (5, 0.0), (1, 0.3), (3000, 0.3)])
def test_clusters_equal_plain_rounds(spark, k, spread):
    rng = np.random.default_rng(k)
    centres = rng.normal(size=(9, 6))
    rows = [(i, [float(x) for x in centres[i % 9] + spread * rng.normal(size=6)]) for i in range(1500 if k < 100 else 40)]
    rows += [rows[0], rows[0], (90001, None), (90002, []), (90003, [0.1] * 5), (90004, [0.1] * 5 + [None]), (90005, [math.inf] * 6), (90006, [0.1] * 5 + [math.nan])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id int, v array<double>, id int, cluster int").repartition(3)
    got = clusters.cluster_vectors(df, k=k, dims=6, vector_col="v").collect()
    distinct_starts = len({r.centroid is None for r in got}) == 1
    assert distinct_starts and Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in got) == plain_clusters(rows, k, 10, 6)


def test_most_vectors_are_not_compared_again():
    rng = np.random.default_rng(1)
    centroids = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    block = clusters.Block(np.concatenate([c + rng.integers(-500, 500, (300, 2)) for c in centroids]), 3)
    block.assign(centroids, np.zeros(3))
    far = block.expiry.copy()
    block.assign(centroids, np.full(3, 100.0))
    assert (block.expiry == far).all() and far.min() > 100


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, [1.0])], "vec_id bigint, vector array<float>")
    assert clusters.cluster_vectors(df).count() == 0 and clusters.cluster_vectors(df.limit(0)).count() == 0


def words_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in found)


def plain_search(docs, items, top):
    counts = [(i, words_of(text)) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total, df = len(counts), sum(sum(c.values()) for _, c in counts), Counter(w for _, c in counts for w in c)
    found = Counter()
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in c}
            scored.append((-sum(t * weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, t in words_of(text).items() if w in c), math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1):
            found[item, rank, None if i == math.inf else i, -score] += 1
    return found


@pytest.mark.parametrize("blocks, segment", [(200_000, 1_000_000), (40, 300)])
def test_search_equals_scoring_every_document(spark, monkeypatch, blocks, segment):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", blocks)
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    rng = random.Random(blocks)
    vocabulary = [f"w{i}é" if i % 3 else f"W{i}" for i in range(60)]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights=range(1, 61), k=n))

    docs = [(i, text(rng.randint(1, 40))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [docs[3], docs[3], (None, docs[5][1]), (5000, None), (5001, ""), (5002, "--"), (5003, text(20_000))]
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(2, "w1é w1é W3"), (None, docs[7][1]), (13, None), (14, "unknown"), (15, docs[3][1]), (15, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, id int, score int").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, word int")
    got = ranked_search.search(table, asked, top=10).collect()
    assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in got) == plain_search(docs, items, 10)
    assert ranked_search.search(table.limit(0), asked).count() == 0 == ranked_search.search(table, asked.limit(0)).count()
