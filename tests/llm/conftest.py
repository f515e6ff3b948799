import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def importable(spark):
    """Python workers find the library where the tests do."""
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture()
def scratch(spark):
    from tracksight.session import Scratch
    return Scratch(spark, "test")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with null, empty, repeated and very long texts, ids given twice, and columns named like results."""
    import random
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "su", "ve") for b in ("", "na", "dor", "lis", "mun", "ta", "é")]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 150))) + "." for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    texts += [texts[3], texts[3], texts[4] + " new end", passage + " " + texts[5], texts[6] + "\n" + passage]
    texts += [None, "", "   ", "one", " ".join(rng.choices(words, k=30_000)), "same same same " * 60, "A  B\t\n C  "]
    rows = [(i, t, ("xx", "yy", None)[i % 3], ("big", "big", "small", None)[i % 4], 1, 2.0) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (8, "another text under a known id", "xx", "big", 1, 2.0), (None, texts[9], "xx", "big", 1, 2.0)]
    return rows


DDL = "doc_id long, text string, lang string, source string, copy int, score double"


@pytest.fixture()
def docs(spark, odd_docs):
    return spark.createDataFrame(odd_docs, DDL)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DDL)
