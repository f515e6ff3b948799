"""Deduplication, scoring, mixing, packing and search against brute force."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracksight.llm import class_model, components, mixing, packing, repeats, simhash, vector_search

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def groups_of(values, linked):
    """Smallest member of each value's group, by brute force."""
    name = {v: v for v in values}
    for _ in values:
        name = {a: min(name[b] for b in values if b == a or linked(a, b)) for a in values}
    return name


def test_components_of_chains_and_stars(spark, scratch):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, 51), (51, 50)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {50: 50, 51: 50}


def test_fingerprints(docs):
    for text, found in docs.select("text", simhash.fingerprint()).collect():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert found % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_all_close_fingerprints_are_linked(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(0, 2**62, 12)]
    for v in values[:6]:
        for _ in range(8):
            for bit in rng.integers(0, 62, 3):
                v ^= 1 << int(bit)
            values.append(v)
    rows = spark.createDataFrame(list(enumerate(values)) + [(0, values[0])], "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.groups(rows, scratch).collect()}
    name = groups_of(set(values), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {g: min(i for i, v in enumerate(values) if name[v] == g) for g in set(name.values())}
    assert found == {v: least[name[v]] for v in values}


def test_one_document_of_each_group_stays(docs, no_docs, scratch):
    kept = simhash.keep_one(docs, scratch).collect()
    ids = Counter(r.doc_id for r in kept)
    assert {60, 61, 66, 67} & set(ids) == set() and ids[3] == ids[7] == 1 and ids[8] == 2 and None not in ids
    assert simhash.keep_one(no_docs, scratch).collect() == [] and simhash.keep_one(docs, scratch).columns == docs.columns


@pytest.mark.parametrize("filter_bits", [repeats.FILTER_BITS, 18, 6])
def test_repeated_passages(docs, no_docs, odd_docs, filter_bits):
    """Exact whether the filter has room or is full."""
    holders = defaultdict(set)
    for doc_id, text, *_ in odd_docs:
        words = (text or "").split()
        for i in range(len(words) - 12):
            if doc_id is not None:
                holders[tuple(words[i:i + 13])].add(doc_id)
    expected = Counter()
    for doc_id, text, *_ in odd_docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = {i + k for i in range(len(words) - 12) for k in range(13)
                if doc_id is not None and min(holders[tuple(words[i:i + 13])]) < doc_id}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = repeats.without_repeats(docs, filter_bits).collect()
    assert Counter((r[0], r[1], r[2], bytes(r[3]).decode()) for r in found) == expected
    assert repeats.without_repeats(no_docs, filter_bits).collect() == []


@pytest.mark.parametrize("size", [1, 40, 10**6])
def test_tokens_in_parts_equal_plain_ones(odd_docs, size):
    texts = [(r[1] or "").encode() for r in odd_docs] + [b"", b" \x0b\t", b"A\xc3\x84 b\x0c\nA "]
    parts = list(class_model.tokenized(pa.array(texts, pa.binary()), size))
    found = [[p.found[i].as_py() for i in p.at[a:b]] for p in parts for a, b in pairwise(p.edges)]
    assert found == [[*t.lower().split(), b""] for t in texts]
    assert list(class_model.tokenized(pa.array([], pa.binary()), size)) == []


def test_class_model_counts_exactly_and_beats_single_words(docs, no_docs, scratch, odd_docs, monkeypatch):
    monkeypatch.setattr(class_model, "HEAD", 20)
    train = docs.where("doc_id % 5 != 0")
    model = class_model.fit(train, scratch, n_classes=4, sweeps=3)
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for r in train.collect() for w in tokens(r.text))
    all_ = sum(counts.values()) + len(counts) + 1
    found = class_model.score(docs, model, scratch).collect()
    assert len(found) == len(odd_docs) and found[0].row.asDict().keys() == set(docs.columns) - {"text"}
    got = Counter((r.row.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found)
    assert got == Counter((i, len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / all_) for w in t), 6))
                          for i, t in ((r[0], tokens(r[1])) for r in odd_docs))
    assert np.allclose((10 ** model.move).sum(1), 1)
    nothing = class_model.score(docs, class_model.fit(no_docs, scratch), scratch).agg(F.max("n_known"), F.min("base_score")).first()
    assert tuple(nothing) == (0, 0.0)


def test_class_model_scores_equal_a_plain_count(spark, docs, scratch, odd_docs, monkeypatch):
    """Probabilities by the textbook formulas, from the training texts and each word's kind and class."""
    monkeypatch.setattr(class_model, "HEAD", 20)
    train = docs.where("doc_id % 5 != 0")
    model = class_model.fit(train, scratch, n_classes=5, sweeps=4)
    tokens = lambda text: [b"", *(text or "").encode().lower().split(), b""]
    classes = {bytes(r["word"]): r["class"] for r in model.counts.collect()} | dict(zip(model.words, model.word_class.tolist()))
    kinds = dict(zip(model.words, model.word_kind.tolist()))
    kind = lambda w: kinds.get(w, int(model.bundle_kind[class_model.bundle(w) - class_model.SINGLE]))
    pairs = [p for r in train.collect() for p in pairwise(tokens(r.text))]
    n, together = Counter(w for _, w in pairs), Counter((kind(a), classes[b]) for a, b in pairs)
    after, in_class, types = Counter(kind(a) for a, _ in pairs), Counter(classes[b] for _, b in pairs), Counter(classes.values())
    assert set(n) == set(classes)

    def probability(a, b):
        own = classes.get(b, int(model.bundle_class[class_model.bundle(b) - class_model.SINGLE]))
        move = (together[kind(a), own] + 5 * (in_class[own] + 1) / (len(pairs) + 5)) / (after[kind(a)] + 5)
        return move * (n[b] - model.discount if b in n else model.discount * types[own] + 1) / (in_class[own] + 1)

    found = {(r.row.doc_id, r.n_tokens): r.score for r in class_model.score(docs, model, scratch).collect()}
    for doc_id, text, *_ in odd_docs:
        own = tokens(text)
        assert found[doc_id, len(own) - 1] == pytest.approx(sum(math.log10(probability(a, b)) for a, b in pairwise(own)))


def test_classes_beat_single_words_and_the_start(spark, scratch, data_dir):
    """On texts kept out of training, classes of all words do better than words alone, and than the clustering they start from."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    train, held_out = docs.where("doc_id % 7 != 2"), docs.where("doc_id % 7 = 2")

    def per_token(model):
        r = class_model.score(held_out, model, scratch).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
        return r[0] / r[2], r[1] / r[2]

    own, single = per_token(class_model.fit(train, scratch))
    start, _ = per_token(class_model.fit(train, scratch, word_sweeps=0))
    assert own > start > single, (own, start, single)


def test_rare_words_get_the_class_of_their_contexts(spark, scratch, monkeypatch):
    """Invented words of two kinds take turns; their endings say nothing about the kind, half of them are in the head."""
    monkeypatch.setattr(class_model, "HEAD", 40)
    rng = np.random.default_rng(1)
    kinds = [[f"{kind}{i}end" for i in range(40)] for kind in "xy"]
    texts = [" ".join(kinds[i % 2][rng.integers(40)] for i in range(60)) for _ in range(100)]
    model = class_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"), scratch, n_classes=3, word_sweeps=4)
    own = {bytes(r.word): r["class"] for r in model.counts.collect()} | dict(zip(model.words, model.word_class.tolist()))
    assert None not in own.values() and len(own) == 81
    common = [Counter(own[w.encode()] for w in words).most_common(1)[0] for words in kinds]
    assert common[0][0] != common[1][0] and min(n for _, n in common) >= 38


def test_mixture_meets_targets(spark, scratch, no_docs):
    rows = [(i, "text", "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, scratch, temperature=0.0).groupBy("row.source").count().collect()
    assert all(abs(r["count"] - 10_000) < 500 for r in mixed) and len(mixed) == 2
    assert mixing.mix(docs, scratch, targets={"other": 1.0}).count() == 0
    assert mixing.mix(no_docs, scratch).count() == 0
    again = [mixing.mix(docs, scratch).orderBy("row.doc_id", "copy").collect() for _ in range(2)]
    assert again[0] == again[1]


def test_rare_sources_meet_large_targets(spark, scratch):
    rows = [(i, "text", "small" if i < 2 else "big") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, scratch, targets={"small": 0.5, "big": 0.5}).where("row.source = 'small'").count()
    assert abs(mixed - 10_000) < 500


def test_poisson_steps():
    steps = mixing.poisson_steps(2.5)
    assert [round(x, 9) for x in steps[:3]] == [round(math.exp(-2.5) * x, 9) for x in (1, 3.5, 6.625)]


def test_packing_round_trip(docs, no_docs, scratch, odd_docs):
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    pieces = packing.pack(docs.where("doc_id not in (7, 8)"), RANKS, scratch, length=2048).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in odd_docs:
        if doc_id not in (7, 8, None):
            ids, own = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], sorted(by_doc[doc_id], key=lambda p: p.piece)
            assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == ids
            assert all(p.length == 2048 for p in own[1:]) and [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))] and own[-1].offset + own[-1].length <= 2048
    assert len(by_sequence) <= sum(p.length for p in pieces) / 2048 * 1.02 + 1
    assert packing.pack(no_docs, RANKS, scratch).count() == 0


def test_added_tokens_have_their_own_ids():
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>\n\n x", "end  <|endoftext|>", "<|endoftext"):
        assert packing.encoding(RANKS).encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.encoding(RANKS).encode("a <|endoftext|> b", allowed_special="all")[2] == 50256


def test_very_long_white_space(spark, scratch):
    text = " " * 2_000_000 + "a"
    packed = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS, scratch).orderBy("piece").collect()
    ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in packed]).tolist()
    assert ids == [*Tokenizer.from_file(RANKS.replace(".tiktoken", ".json")).encode(text, add_special_tokens=False).ids, 0]


def test_packed_texts_keep_added_tokens(spark, scratch):
    rows = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")
    assert np.frombuffer(packing.pack(rows, RANKS, scratch).first().tokens, "<u4").tolist() == [64, 220, 50256, 275, 0]


def test_search_matches_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 40)
    rng = np.random.default_rng(2)
    table = rng.normal(0, 0.1, (150, 6)) * (rng.random((150, 6)) < 0.6)
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")])]
    vectors = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>").select("vec_id", vector_search.quantized().alias("vector"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, scratch, k=7).orderBy("query_id", "rank").collect()
    whole = np.floor(table * 64).astype(int)
    expected = [(q, r + 1, int(i), int(whole[i] @ whole[q])) for q in range(0, 150, 20)
                for r, i in enumerate([j for j in np.lexsort((np.arange(150), -(whole @ whole[q]))) if j != q][:7])]
    assert [tuple(r) for r in found] == expected
