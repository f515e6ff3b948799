"""Periodic runs against a plain search of every period."""

import random

import pytest
from pyspark.sql import functions as F

from tracksight.llm import periodic_runs


def plain_runs(words, min_repeats=4, min_words=6):
    """Every maximal stretch of each period that is not one of a smaller period as well."""
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                length = i - start
                stretch = words[start:i]
                smaller = any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, q))
                if length >= max(min_words, min_repeats * q) and not smaller:
                    found.append((start, length, q))
                start = i - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept_words(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(rng.choices("abcdefghijklmnop", k=9)) + " " + " ".join(rng.choices("xyz", k=rng.randint(1, 7)) * 6) + " " + " ".join(rng.choices("ab", k=40))
              for _ in range(100)]
    return texts + ["a " * 700, "a b " * 300 + "c", "a a b " * 90 + "a a " * 5, "no run at all", "", "é x é x " * 9]


@pytest.mark.parametrize("min_repeats, min_words", [(4, 6), (2, 2), (3, 10)])
def test_equals_plain_search(spark, min_repeats, min_words):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows.select("text", periodic_runs.collapse("text", min_repeats, min_words).alias("found")).select("text", "found.*").collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in row["text"].encode().split()]
        expected = plain_runs(words, min_repeats, min_words)
        assert [tuple(r) for r in row["runs"]] == expected, row["text"]
        assert (row["n_words"], row["kept"]) == (len(words), kept_words(words, expected))


def test_texts_worked_on_together_stay_apart(monkeypatch):
    texts = [t.encode().split() for t in made_up_texts()]
    together = periodic_runs._runs_of_texts(texts, 4, 6)
    assert together == [periodic_runs._runs_of_texts([t], 4, 6)[0] for t in texts]
    monkeypatch.setattr(periodic_runs, "ASKED_AT_ONCE", 50)
    assert periodic_runs._runs_of_texts(texts, 4, 6) == together


def test_a_batch_may_end_where_texts_are_worked_on(spark):
    long_text = "a b c " * (periodic_runs.WORDS_AT_ONCE // 3 + 1)
    rows = spark.createDataFrame([("x y",), (long_text,)], "text string").coalesce(1)
    found = rows.select(periodic_runs.collapse().alias("found")).select("found.*").collect()
    assert [(r["n_words"], r["kept"]) for r in found] == [(2, "x y"), (len(long_text) // 2, "a b c")]


def test_odd_rows_and_empty_tables(spark, docs, no_docs):
    found = docs.withColumn("found", periodic_runs.collapse()).select("text", "found.*").collect()
    assert len(found) == docs.count()
    for row in found:
        if row["text"] is None or not row["text"].strip():
            assert (row["n_words"], row["runs"], row["kept"]) == (0, [], "")
    same = [r for r in found if r["text"] and r["text"].startswith("same same")]
    assert [(r["runs"][0]["length"], r["kept"]) for r in same] == [(180, "same")]
    assert no_docs.select(periodic_runs.collapse().alias("found")).where(F.col("found").isNotNull()).count() == 0
