"""Scoring texts by a class-based bigram model (Brown et al.), with classes from the exchange algorithm.

The probability of a word is that of its class after the kind of the previous word, times that
of the word within its class.  A small clustering gives the kinds: the most frequent words
move one by one, the others as bundles that share an ending.  Then every training word gets a
class of its own choice.  One pass over the texts counts how often each word follows each kind;
in each sweep all words go where those counts are likeliest, beginning with their kinds.  What
a class is like is smoothed, so an empty one attracts nothing, and a rare word also goes by what
its ending follows.  The likelihood of the training text is measured after each sweep; one
that does not raise it is undone and ends the search.

Word counts and classes cover the whole training text and never pass through the
driver: the ``HEAD`` most frequent words are known to every task, and the others
are joined with their counts and classes.  As the head holds all hot words, those
joins have no hot keys.  A word that training never saw has the class of its
ending's bundle and takes the share kept for new words of that class; all such
words count as one.

Tokens are lower-cased words (A-Z only) and one end for each text, which is also
what the first word follows.  A null text is an empty one: an end.  Without any training text all words are new.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tracksight.llm.columns import text_bytes
from tracksight.session import Scratch

HEAD = 131_072
SINGLE = 2048
BUNDLES = 512
ITEMS = SINGLE + BUNDLES
FLUSH = 500_000
HELD_BYTES = 8_000_000
ENDING_WEIGHT = 10.0
SEEN = "struct<n_tokens long, n_known long, base_score double, score double, words array<binary>, kinds array<int>, new_classes array<int>>"


class ClassModel(NamedTuple):
    """``counts`` has every training word with its number and class; arrays run over the head's words, the bundles or the classes.

    ``move`` has the log10 probability of each class (columns) after each kind (rows).
    """

    counts: DataFrame
    words: list[bytes]
    frequency: np.ndarray
    word_kind: np.ndarray
    word_class: np.ndarray
    bundle_kind: np.ndarray
    bundle_class: np.ndarray
    move: np.ndarray
    class_tokens: np.ndarray
    new_words: np.ndarray
    tokens: int
    types: int
    discount: float


class Tokenized(NamedTuple):
    """Texts end to end: where each begins (and the last ends), the place of every token in ``found``, and the distinct tokens."""

    edges: np.ndarray
    at: np.ndarray
    found: pa.Array


def tokenized(texts: pa.Array, size: int = HELD_BYTES) -> Iterator[Tokenized]:
    """The tokens of binary texts, in parts of about ``size`` bytes or one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for a, b in pairwise(cuts):
        if a < b:
            own = pc.ascii_trim_whitespace(pc.ascii_lower(texts.slice(a, b - a).view(pa.string())))
            # White space at the end makes an empty word after it: the end.  An empty text is one already.
            own = pc.if_else(pc.equal(pc.binary_length(own), 0), own, pc.binary_join_element_wise(own, "", " "))
            words = pc.ascii_split_whitespace(own)
            encoded = words.values.dictionary_encode()
            yield Tokenized(words.offsets.to_numpy(), encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.view(pa.binary()))


def bundle(word: bytes) -> int:
    return SINGLE + crc32(word[-3:]) % BUNDLES


def _ranks(found: pa.Array, head: pa.Array) -> np.ndarray:
    """The place of each word in ``head``, or -1."""
    return pc.index_in(found, head).fill_null(-1).to_numpy().astype(np.int64)


def _endings(found: pa.Array) -> np.ndarray:
    """The number of each word's bundle, from 0."""
    return np.array([bundle(w) - SINGLE for w in found.to_pylist()], np.int64)


def _count_words(batches):
    for b in batches:
        for _, at, found in tokenized(b.column(0)):
            yield pa.RecordBatch.from_arrays([found, pa.array(np.bincount(at))], ["word", "n"])


def _neighbours(texts: DataFrame, words: list[bytes]) -> np.ndarray:
    """A table of items by items, of one size for any corpus: how often the second comes right after the first."""
    single = pa.array(words[:SINGLE], pa.binary())

    def pairs(batches):
        table = np.zeros(ITEMS * ITEMS, np.int64)
        for b in batches:
            for _, at, found in tokenized(b.column(0)):
                rank = _ranks(found, single)
                own = np.where(rank >= 0, rank, SINGLE + _endings(found))[at]
                # The last token is an end, and so is what the first one follows.
                np.add.at(table, np.roll(own, 1) * ITEMS + own, 1)
        codes = np.flatnonzero(table)
        for some in np.array_split(codes, len(codes) // FLUSH + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(table[some])], ["pair", "n"])

    found = texts.mapInArrow(pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(ITEMS * ITEMS)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(ITEMS, ITEMS)


def _beside_classes(neighbours: np.ndarray, classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables of items by classes: how often a class follows the item, and how often it comes before."""
    member = np.eye(n_classes)[classes]
    return neighbours @ member, neighbours.T @ member


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(after: np.ndarray, before: np.ndarray, classes: np.ndarray, movable: np.ndarray) -> np.ndarray:
    """The classes after each movable item went where the text is likeliest, the others standing still."""
    n_classes, out = after.shape[1], classes.copy()
    table = np.zeros((n_classes, n_classes))
    np.add.at(table, classes, after)
    for item in np.flatnonzero(movable & (after.sum(1) > 0)):
        table[out[item]] -= after[item]
        table[:, out[item]] -= before[item]
        np.maximum(table, 0, out=table)
        rows, columns = table.sum(1), table.sum(0)
        gain = (_xlogx(table + after[item]) - _xlogx(table)).sum(1) + (_xlogx(table.T + before[item]) - _xlogx(table.T)).sum(1)
        gain -= _xlogx(rows + after[item].sum()) - _xlogx(rows) + _xlogx(columns + before[item].sum()) - _xlogx(columns)
        out[item] = gain.argmax()
        table[out[item]] += after[item]
        table[:, out[item]] += before[item]
    return out


def _tail_hash(word: bytes) -> int:
    """The negative id of a word outside the head."""
    return (xxhash.xxh64_intdigest(word, 42) | 1 << 63) - (1 << 64)


def tail_id() -> Column:
    """``_tail_hash`` of column ``word``."""
    return F.xxhash64("word").bitwiseOR(F.lit(-2**63))


def _after_kinds(texts: DataFrame, words: list[bytes], word_kind: np.ndarray, bundle_kind: np.ndarray, n_kinds: int) -> DataFrame:
    """``id, ending, after``: how often each training word follows each kind, as packed doubles."""
    head = pa.array(words, pa.binary())

    def count(batches):
        for b in batches:
            for _, at, found in tokenized(b.column(0)):
                rank, endings = _ranks(found, head), _endings(found)
                ids = np.array([r if r >= 0 else _tail_hash(w) for w, r in zip(found.to_pylist(), rank.tolist())], np.int64)
                kinds = np.where(rank >= 0, word_kind[rank], bundle_kind[endings])[at]
                codes, n = np.unique(at * n_kinds + np.roll(kinds, 1), return_counts=True)
                edges = np.searchsorted(codes, np.arange(len(found) + 1) * n_kinds)
                packed = pa.py_buffer((n * n_kinds + codes % n_kinds).astype("<u4"))
                parts = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer((edges * 4).astype(np.int32)), packed])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(endings.astype(np.int32)), parts], ["id", "ending", "part"])

    def add(batches):
        """Sum the rows of each word, which come one after the other."""
        last, held = None, None
        for batch in batches:
            ids, endings, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            if not len(ids):
                continue
            begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            word = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(ids))))
            packed = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
            entry = np.repeat(word, [len(p) // 4 for p in parts]) * n_kinds + packed % n_kinds
            after = np.bincount(entry, packed // n_kinds, len(begins) * n_kinds).reshape(-1, n_kinds)
            ids, endings = ids[begins], endings[begins]
            if last is not None and last[0] == ids[0]:
                after[0] += held
            elif last is not None:
                yield rows_of([last[0]], [last[1]], held[None])
            last, held = (ids[-1], endings[-1]), after[-1]
            yield rows_of(ids[:-1], endings[:-1], after[:-1])
        if last is not None:
            yield rows_of([last[0]], [last[1]], held[None])

    def rows_of(ids, endings, after):
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(endings, pa.int32()), pa.array([a.tobytes() for a in after], pa.binary())],
                                          ["id", "ending", "after"])

    parts = texts.mapInArrow(count, "id long, ending int, part binary")
    return parts.repartition("id").sortWithinPartitions("id").mapInArrow(add, "id long, ending int, after binary")


def likeliest(after: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each row of counts after kinds is likeliest; ``table`` counts kinds (rows) before classes (columns)."""
    share = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(table)))
    # einsum starts no threads of its own, unlike a matrix product.
    return np.einsum("wk,kc->wc", after, share).argmax(1)


class Choice(NamedTuple):
    """How words choose a class: the likeliest under ``table``, or without one their own kind."""

    kinds: np.ndarray
    endings: np.ndarray
    table: np.ndarray | None = None

    def __call__(self, words: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Counts after kinds and classes of rows ``id, ending, after``."""
        ids, endings = words.column(0).to_numpy(), words.column(1).to_numpy()
        counts = np.frombuffer(b"".join(words.column(2).to_pylist())).reshape(len(ids), -1)
        if self.table is not None:
            return counts, likeliest(counts + self.endings[endings], self.table)
        return counts, self.kinds[np.where((ids >= 0) & (ids < SINGLE), ids, SINGLE + endings)]


def _classes(after: DataFrame, choice: Choice) -> DataFrame:
    """``id, class`` of every word."""

    def choose(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(choice(b)[1].astype(np.int32))], ["id", "class"])

    return after.mapInArrow(choose, "id long, class int")


def _class_table(after: DataFrame, choice: Choice, n_kinds: int, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each kind stands before each class, and the number of words in each class."""

    def add(batches):
        table, words = np.zeros((n_kinds, n_classes)), np.zeros(n_classes)
        for b in batches:
            counts, own = choice(b)
            table += [np.bincount(own, n, n_classes) for n in counts.T]
            words += np.bincount(own, minlength=n_classes)
        values = np.append(table.ravel(), words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["cell", "n"])

    summed = np.zeros(n_kinds * n_classes + n_classes)
    for cell, n in after.mapInArrow(add, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect():
        summed[cell] = n
    return summed[:-n_classes].reshape(n_kinds, n_classes), summed[-n_classes:]


def likelihood(table: np.ndarray) -> float:
    """What the classes of a table add to the log likelihood of the training text."""
    return float(_xlogx(table).sum() - _xlogx(table.sum(0)).sum() - _xlogx(table.sum(1)).sum())


def exchange_all(after: DataFrame, kinds: np.ndarray, endings: np.ndarray, sweeps: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``id, class`` of all words once no sweep makes the text likelier, the table of kinds before classes, and words by class.

    Words begin in their own kind.  ``endings`` is what words of each ending follow, scaled to the weight it has for one word.
    """
    n = endings.shape[1]
    choice = Choice(kinds, endings)
    best = choice, *_class_table(after, choice, n, n)
    for _ in range(sweeps):
        choice = Choice(kinds, endings, best[1])
        found = choice, *_class_table(after, choice, n, n)
        if likelihood(found[1]) <= likelihood(best[1]):
            break
        best = found
    return _classes(after, best[0]), *best[1:]


def fit(texts: DataFrame, scratch: Scratch, n_classes: int = 48, sweeps: int = 8, word_sweeps: int = 6) -> ClassModel:
    """Learn classes and probabilities from column ``text``.

    ``sweeps`` are those of the small clustering, ``word_sweeps`` the most over all words.
    """
    texts = texts.select(text_bytes().alias("text"))
    counts = scratch.save(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))).df
    total, types, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).collect()
    words, frequency = [bytes(r["word"]) for r in head], np.array([r["n"] for r in head], np.int64)
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5

    kinds, after = np.arange(ITEMS) % n_classes, np.zeros((ITEMS, n_classes))
    if words:
        neighbours = _neighbours(texts, words)
        for sweep in range(sweeps):
            kinds = exchange(*_beside_classes(neighbours, kinds, n_classes), kinds, (np.arange(ITEMS) // 3 + sweep) % 2 == 0)
        after = _beside_classes(neighbours, kinds, n_classes)[1]
    table = np.zeros((n_classes, n_classes))
    word_kind = np.array([kinds[i if i < SINGLE else bundle(w)] for i, w in enumerate(words)], np.int64)
    endings = ENDING_WEIGHT * after[SINGLE:] / np.maximum(after[SINGLE:].sum(1, keepdims=True), 1)

    if words:
        followed = scratch.save(_after_kinds(texts, words, word_kind, kinds[SINGLE:], n_classes)).df
        chosen, table, in_classes = exchange_all(followed, kinds, endings, word_sweeps)
        chosen = scratch.save(chosen).df
        of_head = chosen.where("id >= 0").toArrow()
        word_class = np.zeros(len(words), np.int64)
        word_class[of_head["id"].to_numpy()] = of_head["class"].to_numpy()
        least, last = int(frequency[-1]), F.lit(words[-1])
        rare = counts.where((F.col("n") < least) | (F.col("n") == least) & (F.col("word") > last))
        counts = scratch.save(rare.withColumn("id", tail_id()).join(chosen.where("id < 0"), "id", "left").select("word", "n", "class")).df
    else:
        counts, word_class, in_classes = counts.withColumn("class", F.lit(None).cast("int")), word_kind, np.zeros(n_classes)
    tokens_in = table.sum(0)
    move = (table + n_classes * (tokens_in + 1) / (tokens_in + 1).sum()) / (table.sum(1, keepdims=True) + n_classes)
    return ClassModel(counts, words, frequency, word_kind, word_class, kinds[SINGLE:], likeliest(endings, table), np.log10(move), tokens_in,
                      np.log10(discount * in_classes + 1), int(total or 0), types, discount)


def score(docs: DataFrame, model: ClassModel, scratch: Scratch) -> DataFrame:
    """``row, n_tokens, n_known, base_score, score`` of every document; ``row`` has its columns without the text.

    Scores are log10 probabilities: ``score`` of the model, ``base_score`` of single words with one added to each count.
    """
    n, move, all_ = model.frequency, model.move, model.tokens + model.types + 1
    in_class, discount, n_classes = np.log10(model.class_tokens + 1), model.discount, len(model.class_tokens)
    head, bundle_kind, bundle_class = pa.array(model.words, pa.binary()), model.bundle_kind, model.bundle_class
    # Words outside the head have rank -1 and so the last value, which adds nothing.
    word_kind, of_word = np.append(model.word_kind, 0), np.append(model.word_class, 0)
    alone = np.append(np.log10((n + 1) / all_), 0.0)
    within = np.append(np.log10(np.maximum(n - discount, 1e-9)) - in_class[model.word_class], 0.0)
    kind = to_arrow_type(DataType.fromDDL(SEEN))

    def part(edges: np.ndarray, at: np.ndarray, found: pa.Array) -> pa.Array:
        rank, endings, n_docs = _ranks(found, head), _endings(found), len(edges) - 1
        before = np.roll(np.where(rank >= 0, word_kind[rank], bundle_kind[endings])[at], 1)
        doc, own = np.repeat(np.arange(n_docs), np.diff(edges)), rank[at]
        known = own >= 0
        rare = np.flatnonzero(~known)
        starts = pa.array(np.append(0, np.cumsum(np.bincount(doc[rare], minlength=n_docs))).astype(np.int32))
        listed = lambda values: pa.ListArray.from_arrays(starts, values)
        return pa.StructArray.from_arrays([
            pa.array(np.diff(edges).astype(np.int64)), pa.array(np.bincount(doc, known, n_docs).astype(np.int64)),
            pa.array(np.bincount(doc, alone[own], n_docs)),
            pa.array(np.bincount(doc, np.where(known, within[own] + move[before, of_word[own]], 0), n_docs)),
            listed(found.take(pa.array(at[rare]))), listed(pa.array(before[rare].astype(np.int32))),
            listed(pa.array(bundle_class[endings[at[rare]]].astype(np.int32)))], fields=list(kind))

    def seen_in(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], kind), *(part(*own) for own in tokenized(texts))])

    seen = F.arrow_udf(seen_in, DataType.fromDDL(SEEN))(text_bytes())
    parts = scratch.save(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").dropFields("text").alias("row"), seen.alias("seen"))).df
    rare = parts.select("key", F.explode(F.arrays_zip("seen.words", "seen.kinds", "seen.new_classes")).alias("x")).select(
        "key", F.col("x.words").alias("word"), F.col("x.kinds").alias("kind"), F.col("x.new_classes").alias("new_class"))
    joined = rare.join(model.counts, "word", "left").withColumn("class", F.coalesce("class", "new_class"))
    listed = lambda values: F.lit([float(x) for x in values])
    within = F.coalesce(F.log10(F.col("n") - discount), F.get(listed(model.new_words), F.col("class"))) - F.get(listed(in_class), F.col("class"))
    found = joined.groupBy("key").agg(
        F.count("n").alias("n_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / float(all_))).alias("base_score"),
        F.sum(within + F.get(listed(move.ravel()), F.col("kind") * n_classes + F.col("class"))).alias("score"))
    whole = lambda name: (F.col(f"seen.{name}") + F.coalesce(found[name], F.lit(0))).alias(name)
    return parts.join(found, "key", "left").select("row", "seen.n_tokens", whole("n_known"), whole("base_score"), whole("score"))
