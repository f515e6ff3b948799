"""Removing passages that an earlier document already has: fixed-block anchors.

A passage of ``window`` words that occurs in two documents holds one whole block
of the ``BLOCK``-word blocks that either document is cut into.  So an index of
all blocks, probed with every rolling ``BLOCK``-word window, anchors every
repeat, and neighbouring anchors extend to the whole of it.  The index is a Bloom
filter of fixed size, built from partial ones, that tells blocks of one document
from those of several (a document always finds its own).

Windows around anchors are then compared exactly, by 64-bit hashes: a word goes
if a window over it starts in a document with a smaller id.  A task settles its
own documents first and asks only for the first holder of each window, so a
passage that a third of all documents share is one row a task, not one a
document.

The filter never loses a repeat.  It has ``2**filter_bits`` bits of either kind, 64 MB
in all by default; when far more blocks than a tenth of that fill it up, more
windows are compared than need be.  One more bit doubles both.  Null and empty texts have
no words.  Rows without an id keep all words and remove none; equal ids do not
remove each other's.
"""

from __future__ import annotations

from zlib import compress, decompress

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.columns import partial_rows, per_row, text_bytes

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
FILTER_BITS = 28
SEGMENT_BITS = 16
FILTER_TASKS = 64
PROBES = 3
CHUNK_WORDS = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    out = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        out = out * MULTIPLIER + hashes[i:len(hashes) - size + 1 + i]
    return out ^ (out >> np.uint64(32))


def bits(hashes: np.ndarray, filter_bits: int) -> list[np.ndarray]:
    """The places of each hash in a filter of ``2**filter_bits`` bits."""
    spread = [hashes * np.uint64(odd) for odd in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)[:PROBES]]
    return [(x >> np.uint64(64 - filter_bits)).astype(np.int64) for x in spread]


class Chunk:
    """The words of many documents end to end: their hashes, and each word's document and place in it."""

    def __init__(self, rows: list[tuple], words: list[list[bytes]], known: WordHashes):
        self.rows = rows
        lengths = np.array([len(w) for w in words])
        self.hashes = np.fromiter((known[w] for own in words for w in own), np.uint64, lengths.sum())
        self.doc = np.repeat(np.arange(len(words)), lengths)
        self.place = np.arange(len(self.hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows within one document start, and their hashes."""
        starts = np.flatnonzero(self.doc[:len(self.doc) - size + 1] == self.doc[size - 1:]) if len(self.doc) >= size else np.zeros(0, np.int64)
        return starts, rolling(self.hashes, size)[starts]


def chunks(rows):
    """``(doc_id, text, ...)`` rows in chunks of bounded size; documents too short for a window are left out."""
    held, words, n, known = [], [], 0, WordHashes()
    for row in rows:
        own = row[1].split()
        if len(own) >= WINDOW:
            held.append(row[:1] + row[2:])
            words.append(own)
            n += len(own)
        if n > CHUNK_WORDS:
            yield Chunk(held, words, known)
            held, words, n = [], [], 0
            if len(known) > 500_000:
                known.clear()
    if held:
        yield Chunk(held, words, known)


def block_filter(docs: DataFrame, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """Packed bits of all blocks (row 0), and of those in several documents (row 1)."""
    size = 1 << min(SEGMENT_BITS, filter_bits)
    segments = (1 << filter_bits) // size

    def by_segment(places: np.ndarray) -> list[bytes]:
        places = np.unique(places)
        cuts = np.searchsorted(places, np.arange(1, segments) * size)
        return [(own % size).astype(np.uint16).tobytes() for own in np.split(places, cuts)]

    def partial(rows):
        for chunk in chunks(rows):
            starts, hashes = chunk.windows(BLOCK)
            own = chunk.place[starts] % BLOCK == 0
            hashes, doc = hashes[own], chunk.doc[starts[own]]
            order = np.lexsort((doc, hashes))
            hashes, doc = hashes[order], doc[order]
            again = hashes[1:][(hashes[1:] == hashes[:-1]) & (doc[1:] != doc[:-1])]
            yield {"segment": range(segments), "seen": by_segment(np.concatenate(bits(hashes, filter_bits))),
                   "shared": by_segment(np.concatenate(bits(again, filter_bits)))}

    def merged(rows):
        held: dict[int, np.ndarray] = {}
        for segment, seen, shared in rows:
            bitmap = held.setdefault(segment, np.zeros((2, size), bool))
            seen = np.frombuffer(seen, np.uint16)
            bitmap[1, seen[bitmap[0, seen]]] = True
            bitmap[1, np.frombuffer(shared, np.uint16)] = True
            bitmap[0, seen] = True
        yield {"segment": list(held), "bits": [np.packbits(x, axis=1, bitorder="little").tobytes() for x in held.values()]}

    parts = partial_rows(docs.select("doc_id", text_bytes()), partial, "segment int, seen binary, shared binary")
    out = np.zeros((2, segments, size // 8), np.uint8)
    for r in partial_rows(parts.repartition(FILTER_TASKS, "segment"), merged, "segment int, bits binary").collect():
        out[:, r["segment"]] = np.frombuffer(r["bits"], np.uint8).reshape(2, -1)
    return out.reshape(2, -1)


def _runs(starts: np.ndarray) -> list[int]:
    """First and last of each run of consecutive numbers, end to end."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]]], 1).ravel().tolist()


def repeated_windows(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, text_hash, places, runs``: where windows start that a smaller id has.

    ``runs`` holds the first and last start of every unbroken run, ``places`` single starts.
    """
    packed = docs.sparkSession.sparkContext.broadcast(compress(block_filter(docs, filter_bits).tobytes(), 1))
    held = []

    def anchored(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a block of another document."""
        if not held:
            held.append(np.frombuffer(decompress(packed.value), np.uint8).reshape(2, -1))
        starts, hashes = chunk.windows(BLOCK)
        which = (chunk.place[starts] % BLOCK == 0).astype(np.int64)
        hit = np.ones(len(starts), bool)
        for at in bits(hashes, filter_bits):
            hit &= (held[0][which, at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        anchors = np.zeros(len(chunk.doc) + 1, np.int64)
        anchors[starts[hit] + 1] = 1
        anchors = np.cumsum(anchors)
        starts, hashes = chunk.windows(WINDOW)
        near = anchors[starts + WINDOW - BLOCK + 1] > anchors[starts]
        return starts[near], hashes[near]

    def settle(rows):
        for chunk in chunks(rows):
            starts, hashes = anchored(chunk)
            if not len(starts):
                continue
            ids = np.array([r[0] for r in chunk.rows])
            order = np.lexsort((ids[chunk.doc[starts]], hashes))
            starts, hashes = starts[order], hashes[order]
            doc = chunk.doc[starts]
            new = np.r_[True, hashes[1:] != hashes[:-1]]
            first = ids[doc[np.flatnonzero(new)]][np.cumsum(new) - 1]
            gone = ids[doc] > first
            # What is settled here travels with the questions, under a key of its own for each document.
            local = np.sort(starts[gone])
            by_doc = np.split(local, np.flatnonzero(np.diff(chunk.doc[local])) + 1) if len(local) else []
            keys = [chunk.rows[chunk.doc[own[0]]] for own in by_doc]
            apart = np.array([k[0] for k in keys], np.int64).view(np.uint64) * MULTIPLIER
            yield {"hash": apart.view(np.int64), "place": [None] * len(keys), "doc_id": [k[0] for k in keys],
                   "text_hash": [k[1] for k in keys], "runs": [_runs(chunk.place[own]) for own in by_doc]}
            asked, texts = np.flatnonzero(~gone), np.array([r[1] for r in chunk.rows])
            yield {"hash": hashes[asked].view(np.int64), "place": chunk.place[starts[asked]], "doc_id": ids[doc[asked]],
                   "text_hash": texts[doc[asked]], "runs": np.full(len(asked), None)}

    named = docs.where("doc_id is not null").select("doc_id", text_bytes(), F.hash("text").alias("text_hash"))
    found = partial_rows(named, settle, "hash long, place int, doc_id long, text_hash int, runs array<int>")
    asked = found.withColumn("first", F.min("doc_id").over(Window.partitionBy("hash")))
    return asked.where("runs is not null or doc_id > first").groupBy("doc_id", "text_hash").agg(
        F.collect_list("place").alias("places"), F.flatten(F.collect_list("runs")).alias("runs"))


def without_repeats(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every document's words that stay, joined by single spaces."""

    def one(text: bytes, places: list[int] | None, runs: list[int] | None):
        words = text.split()
        if not places and not runs:
            return len(words), 0, b" ".join(words)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.array(runs[::2] + places, np.int64), 1)
        np.add.at(change, np.array(runs[1::2] + places, np.int64) + WINDOW, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])

    gone = repeated_windows(docs, filter_bits).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    own = docs.select("doc_id", text_bytes().alias("bytes"), F.hash("text").alias("text_hash"))
    joined = own.join(gone, (F.col("doc_id") == F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    found = per_row(one, "struct<n_words long, n_removed long, kept binary>", F.col("bytes"), F.col("places"), F.col("runs"))
    return joined.select("doc_id", found.alias("x")).select("doc_id", "x.*")
