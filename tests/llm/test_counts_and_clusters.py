"""Token counts, centroid clusters and phrases against plain Python on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tessera.llm import phrases
from tessera.llm.centroids import cluster
from tessera.llm.phrases import best_of_language, collocations
from tessera.llm.token_counts import PieceCounter, count_tokens, parts


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(pieces):
    return SentencePieceProcessor(model_file=pieces), PieceCounter(pieces)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("  \n\tthe<s>/▁é\x00日"), st.characters(codec="utf-8"))), max_size=4))
def test_token_counts_equal_encoded_texts(model, texts):
    plain, counter = model
    assert counter.count(texts) == [len(plain.encode(t)) for t in texts]


def test_long_texts_are_cut_only_where_no_token_reaches_across(model):
    text = " ab  cd e   f " * 50
    cut = list(parts(text, 20))
    assert "".join(cut) == text and len(cut) > 20
    assert all(re.match(" [^ ]| {2,}[^ ]", p) for p in cut[1:]) and not any(p.endswith(" ") for p in cut[:-1])
    long = "it was  the end, of all things " * 80_000
    assert model[1].count([long]) == [len(model[0].encode(long))]


def test_every_row_has_its_count(docs, none, rows, model, pieces):
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in count_tokens(docs, pieces).collect())
    assert got == sorted((str(r[0]), len((r[1] or "").encode()), len(model[0].encode(r[1] or ""))) for r in rows)
    assert count_tokens(none, pieces).count() == 0


def plain_clusters(points: dict, start: list, rounds: int):
    centroids = [points[s] for s in start]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        of = {v: nearest(p)[1] for v, p in points.items()}
        for k in range(len(centroids)):
            if own := [points[v] for v in of if of[v] == k]:
                centroids[k] = [sum(c) // len(own) for c in zip(*own)]
    return centroids, {v: nearest(p)[::-1] for v, p in points.items()}


@pytest.mark.parametrize("n", [400, 5, 0])
def test_clusters_equal_plain_integer_means(spark, scratch, n):
    r = np.random.default_rng(3)
    centers = r.normal(size=(5, 20))
    made = [(i, (centers[i % 5] + r.normal(scale=0.4, size=20)).astype(np.float32).tolist(), "x") for i in range(n)]
    made += [(n + i, made[0][1], "x") for i in range(100 if n else 0)]  # a third alike
    odd = [(1000, None, "x"), (1001, [1.0], "x"), (1002, [math.nan] * 20, "x"), (1003, [math.inf] * 20, "x"), (1004, [None] + [0.5] * 19, "x")]
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, cluster string").repartition(5)
    found = cluster(vectors, scratch, k=7, rounds=4, width=20, seed=9)
    points = {v: [math.floor(1024 * float(np.float32(x))) for x in e] for v, e, _ in made}
    start = sorted(points, key=lambda v: hashlib.sha256(f"9:{v}".encode()).hexdigest())[:7]
    centroids, expected = plain_clusters(points, start, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == expected
    assert found.centroids.tolist() == centroids
    assert found.inertia == [sum(d for k, d in expected.values() if k == c) for c in range(len(centroids))]


def plain_phrases(rows: list, support: int, percent: int = 100) -> set:
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            ws = re.findall("[^ \t]+", piece)
            words[lang] += len(ws)
            counts.update((lang, *ws[i:i + n]) for n in range(1, 6) for i in range(len(ws) - n + 1))
    found = {p: c for p, c in counts.items() if len(p) > 2 and c >= support}
    out = set()
    for p, a in found.items():
        if any(q[0] == p[0] and len(q) > len(p) and 100 * c >= percent * a and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q))) for q, c in found.items()):
            continue
        cuts = []
        for k in range(2, len(p)):
            left, right = counts[p[:k]], counts[(p[0], *p[k:])]
            cuts.append((1000 * a * words[p[0]] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.add((p[0], " ".join(p[1:]), a, left, right, words[p[0]], score))
    return out


@pytest.mark.parametrize("size", [phrases.SHARD_WORDS, 300])
def test_phrases_equal_plain_counts(spark, docs, rows, scratch, size):
    r = np.random.default_rng(8)
    more = [(None if n % 7 == 0 else "en", " ".join(r.choice(["New  York", "new york", "city\t of", "a", "b,", "la", "é", "in spite of all"], 30))) for n in range(60)]
    extra = spark.createDataFrame([(1000 + n, t, lang) for n, (lang, t) in enumerate(more)], "doc_id long, text string, lang string")
    every = docs.select("doc_id", "text", "lang").unionByName(extra)
    got = collocations(every, scratch, support=12, within_percent=90, shard_words=size)
    expected = plain_phrases([(x[2], x[1]) for x in rows] + more, 12, 90)
    assert {tuple(x) for x in got.collect()} == expected and len(expected) > 20
    top = best_of_language(got, 5).collect()
    for lang in {e[0] for e in expected}:
        best = sorted((e for e in expected if e[0] == lang), key=lambda e: (-e[6], -e[2], e[1].encode()))[:5]
        assert [x.phrase for x in sorted((x for x in top if x.lang == lang), key=lambda x: x["rank"])] == [e[1] for e in best]


def test_no_texts_have_no_phrases(none, scratch):
    assert collocations(none, scratch).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, scratch, monkeypatch):
    big = 3_000_000_019
    counts = spark.createDataFrame([("en", "", 0, 10**13), ("en", "a", 1, big + 7), ("en", "b", 1, big + 9), ("en", "a b", 2, big)], "lang string, phrase string, n_words int, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    assert collocations(counts, scratch).first().score == int(Decimal(1000 * big * 10**13 // ((big + 7) * (big + 9))))
