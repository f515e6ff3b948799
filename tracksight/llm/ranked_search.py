"""The best documents for each search text, read from lists of postings sorted by impact.

A document's score is the sum, over a search's terms, of what each term adds there:
its weight in the corpus times a share that grows with its count and shrinks with the
document's length.  Every shard of documents keeps one list for each searched term, greatest
impacts first.  A search reads its lists from the top, all at the same pace, and knows
for every document a lowest score, from the lists it was seen in, and a highest one,
which adds what the other lists can still hold at most.  It stops once no other
document can come among the best or change their order and all their scores are
complete.  It never looks a document up in a list.

A shard is an Arrow batch of documents, so postings are not shuffled and memory does
not grow with the corpus; only each shard's best rows are merged.  Searches travel to
all tasks in blocks of bounded size.  Counts cover the whole corpus.

Terms are runs of ASCII letters and digits and of all other characters outside ASCII;
A-Z are lower-cased.  Null and empty texts have none: such documents are never found and
such searches find nothing.  Repeated search ids are searched one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracksight.llm.columns import text_bytes

SEARCHES_AT_ONCE = 1000
FIRST_READ = 64
SCALE = 1_000_000_000
BETWEEN_TERMS = bytes(i for i in range(128) if not chr(i).isalnum())
LOWER = bytes.maketrans(BETWEEN_TERMS + bytes(range(65, 91)), b" " * len(BETWEEN_TERMS) + bytes(range(97, 123)))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and for each searched term the documents that hold it."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))


class Postings(NamedTuple):
    """Counts of the searched terms in a shard: document and term by number, and each document's length."""

    document: np.ndarray
    term: np.ndarray
    count: np.ndarray
    length: np.ndarray


def read_postings(texts: pa.Array, searched: pa.Array) -> Postings:
    found, lengths = [], []
    for at, text in enumerate(texts):
        words = terms_of(text.as_py())
        lengths.append(len(words))
        known = pc.index_in(pa.array(words, pa.binary()), searched).drop_null().to_numpy()
        term, count = np.unique(known, return_counts=True)
        found.append((np.full(len(term), at), term, count))
    document, term, count = (np.concatenate(x).astype(np.int64) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((),) * 3))
    return Postings(document, term, count, np.array(lengths, np.int64))


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the ``k`` greatest sums over lists of ``(documents, impacts)`` sorted by falling impact.

    Greatest first, ties by document number; documents without a positive score are left out.
    """
    low = np.zeros(n_documents, np.int64)
    unseen = np.ones((n_documents, len(lists)), bool)
    depth, step = 0, FIRST_READ
    while True:
        for t, (documents, impacts) in enumerate(lists):
            low[documents[depth:depth + step]] += impacts[depth:depth + step]
            unseen[documents[depth:depth + step], t] = False
        depth, step = depth + step, step * 2
        still = np.array([impacts[depth] if depth < len(impacts) else 0 for _, impacts in lists], np.int64)
        high = low + unseen @ still
        best = np.lexsort((np.arange(n_documents), -low))[:k]
        # The worst of the best must beat whatever any other document can reach; on a tie the smaller number wins.
        others = np.ones(n_documents, bool)
        others[best] = False
        last = best[-1] if len(best) else -1
        open_ = others & (high > 0) & ((high > low[last]) | ((high == low[last]) & (np.arange(n_documents) < last)))
        if not open_.any() and (high[best] == low[best]).all():
            best = best[low[best] > 0]
            return best, low[best]


def _impacts(postings: Postings, weights: np.ndarray, corpus: Corpus) -> np.ndarray:
    """Whole-number impact of each posting."""
    length = postings.length[postings.document]
    norm = 50 + 50 * length * corpus.documents // corpus.terms
    return weights[postings.term] * (SCALE * postings.count // (1000 * postings.count + 20 * norm))


def corpus_counts(docs: DataFrame, text: str, searched: list[bytes]) -> Corpus:
    """Counts over all documents; only the searched terms are counted one by one."""
    terms = pa.array(searched, pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holding = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            postings = read_postings(batch.column(0), terms)
            documents += int(np.count_nonzero(postings.length))
            total += int(postings.length.sum())
            holding += np.bincount(postings.term, minlength=len(terms))
        values = np.concatenate([[documents, total], holding])
        at = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(at - 2, pa.int64()), pa.array(values[at])], ["term", "n"])

    counted = docs.select(text_bytes(text).alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = {row["term"]: row["n"] for row in counted.collect()}
    return Corpus(n.get(-2, 0), n.get(-1, 0), {term: n.get(i, 0) for i, term in enumerate(searched)})


def _search(docs: DataFrame, text: str, doc_id: str, searches: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    searched = sorted({term for _, terms in searches for term in terms})
    corpus = corpus_counts(docs, text, searched)
    weights = np.array([corpus.weight(term) for term in searched], np.int64)
    number = {term: i for i, term in enumerate(searched)}
    wanted = [(key, [number[term] for term in terms if weights[number[term]] > 0]) for key, terms in searches]
    terms = pa.array(searched, pa.binary())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Ties go to the smaller id, so documents are numbered in the order of their ids.
            batch = batch.take(pc.sort_indices(batch.column(0)))
            ids, postings = batch.column(0), read_postings(batch.column(1), terms)
            if not len(postings.term):
                continue
            impacts = _impacts(postings, weights, corpus)
            order = np.lexsort((postings.document, -impacts, postings.term))
            documents, impacts = postings.document[order], impacts[order]
            edges = np.searchsorted(postings.term[order], np.arange(len(terms) + 1))
            for key, own in wanted:
                lists = [(documents[a:b], impacts[a:b]) for a, b in ((edges[t], edges[t + 1]) for t in own) if a < b]
                if lists:
                    best, scores = best_of_lists(lists, len(ids), k)
                    yield pa.RecordBatch.from_arrays([pa.array([key] * len(best), pa.int64()), ids.take(pa.array(best)), pa.array(scores)],
                                                     ["search", "doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long"), text_bytes(text))
    return rows.mapInArrow(find, StructType.fromDDL("search long, doc_id long, score long"))


def search(docs: DataFrame, searches: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", search_id: str = "item_id") -> DataFrame:
    """``search_id, rank, doc_id, score``: the ``k`` best documents of each search, ties by smaller id.

    ``searches`` has a whole-number id and a ``text``; it is a stated set of queries, which passes the driver in blocks.
    Documents without an id come last among equals.
    """
    found = [docs.sparkSession.createDataFrame([], "search long, doc_id long, score long, rank int, id long")]
    rows = searches.select(F.col(search_id).cast("long"), text_bytes()).toLocalIterator()
    for block in batched(rows, SEARCHES_AT_ONCE):
        ids = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], "search long, id long")
        best = _search(docs, text, doc_id, [(i, sorted(set(terms_of(bytes(row[1]))))) for i, row in enumerate(block)], k)
        order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(F.broadcast(ids), "search"))
    return reduce(DataFrame.unionByName, found).select(F.col("id").alias(search_id), "rank", "doc_id", "score")
