"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from tracksight.llm import ranked_search


def plain_ranking(docs, searches, k):
    """All scores by the formula, straight from the texts."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [(d, split(t)) for d, t in docs]
    N, L = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    held = Counter(term for _, t in texts for term in set(t))
    out = []
    for item, text in searches:
        scores = []
        for d, terms in texts:
            score = 0
            for term in set(split(text)):
                w = math.floor(1000 * math.log((2 * N + 2) / (2 * held[term] + 1)))
                tf = terms.count(term)
                score += w * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * len(terms) * N // L))) if tf else 0
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_scoring_all_documents(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É1", "Straße", "the", "The,the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 7 % 401, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 60])))) for i in range(401)]
    docs += [(1000, None), (1001, docs[5][1]), (1002, docs[5][1]), (1003, "the " * 500)]
    searches = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)] + [(90, None), (91, "absent"), (92, "THE")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    items = spark.createDataFrame(searches, "item_id long, text string")
    assert rows_of(ranked_search.search(df, items, 10)) == plain_ranking(docs, searches, 10)
    assert rows_of(ranked_search.search(df, items, 1000)) == plain_ranking(docs, searches, 1000)


def test_searches_in_several_blocks(spark, monkeypatch):
    docs = [(i, f"a b{i % 3}") for i in range(20)]
    searches = [(i, f"b{i % 4} a") for i in range(9)]
    monkeypatch.setattr(ranked_search, "SEARCHES_AT_ONCE", 4)
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(searches, "item_id long, text string"), 5)
    assert rows_of(found) == plain_ranking(docs, searches, 5)


def test_lists_are_read_only_as_far_as_needed():
    """A clear winner at the top of long lists is settled without reading them to the end."""
    class Watched(np.ndarray):
        deepest = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Watched.deepest = max(Watched.deepest, min(key.stop, len(self)))
            return super().__getitem__(key)

    n = 100_000
    impacts = np.r_[np.full(5, 1000), np.full(n - 5, 1)].astype(np.int64).view(Watched)
    documents = np.arange(n)
    best, scores = ranked_search.best_of_lists([(documents, impacts), (documents, impacts)], n, 5)
    assert best.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [2000] * 5
    assert Watched.deepest < 1000


def test_odd_rows_and_empty_tables(spark, docs, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "ka lodor miter"), (1, "one"), (None, "same")], "item_id long, text string")
    found = ranked_search.search(docs, items, 50).collect()
    assert [r["doc_id"] for r in found if r["item_id"] is None] == [70]
    assert len({(r["item_id"], r["rank"], r["doc_id"]) for r in found}) > 40
    assert ranked_search.search(no_docs, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
