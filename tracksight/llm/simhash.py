"""Near-duplicates by SimHash, compared through tables of distances to pivots.

A fingerprint has a bit set if over half of the document's word shingles have
it set in their hash.  Two fingerprints are linked if they differ in at most
``max_bits`` bits.

Two such fingerprints agree on all but ``max_bits`` of ``max_bits + 2`` blocks
of bits, so only fingerprints that share two whole blocks are ever compared:
the rows of one cell.  There, each fingerprint's distances to a set of pivots
are computed once.  By the triangle inequality, two fingerprints whose distance
to any pivot differs by more than ``max_bits`` cannot be linked; the exact
distance is taken for the pairs that survive.  A cell returns the links that
hold its groups together, not all pairs.  Cells that would grow beyond
``CELL_ROWS`` are dealt out as pairs of parts, so that no task sees more.

Equal fingerprints are compared once.  Empty and null texts have fingerprint 0.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.columns import partial_rows, per_row, text_bytes
from tracksight.llm.components import connected_components
from tracksight.session import Scratch

HASH_SEED = 42
CELL_ROWS = 4096
PIVOTS = np.random.default_rng(1).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: Column | None = None, shingle_words: int = 3) -> Column:
    """SimHash of the lower-cased (A-Z) words as a signed 64-bit integer."""

    def one(text: bytes) -> int:
        words = text.lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-1].tolist()]
        last = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)), np.uint64, len(last))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(last), bitorder="little").view(np.int64)[0])

    return per_row(one, "long", text_bytes() if text is None else text)


def cell_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints reachable from each other, each fingerprint being expanded once."""
    to_pivots = np.bitwise_count(members[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    rest, found = np.arange(len(members)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = np.flatnonzero(np.abs(to_pivots[rest] - to_pivots[i]).max(1) <= max_bits)
            near = near[np.bitwise_count(members[rest[near]] ^ members[i]) <= max_bits]
            if len(near):
                found += [(i, j) for j in rest[near]]
                queue += rest[near].tolist()
                rest = np.delete(rest, near)
    return found


def links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: enough links between the distinct values of column ``fingerprint`` to give its groups."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    own = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    keys = own.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed)))
                      .alias("mask", "key"))
    sizes = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") * 2 / CELL_ROWS).cast("int")
    mine = F.when(F.col("n") <= CELL_ROWS, 0).otherwise(F.pmod(F.xxhash64("fingerprint"), parts)).cast("int")
    others = F.when(F.col("n") <= CELL_ROWS, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), parts - 1))
    dealt = (keys.join(sizes, ["mask", "key"]).withColumn("mine", mine).withColumn("other", F.explode(others))
             .groupBy("mask", "key", F.least("mine", "other"), F.greatest("mine", "other"))
             .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))

    def run(rows):
        for members, in rows:
            values = np.array(members, np.int64)
            if pairs := cell_links(values.view(np.uint64), max_bits):
                a, b = values[np.array(pairs).T]
                yield {"a": a, "b": b}

    return partial_rows(dealt.select("members"), run, "a long, b long").distinct()


def groups(rows: DataFrame, scratch: Scratch, max_bits: int = 3) -> DataFrame:
    """``fingerprint, component_id``: the smallest ``doc_id`` among all rows reachable from the fingerprint.

    ``rows`` has ``doc_id`` and ``fingerprint``.  Null ids never name a group unless it has no other.
    """
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    linked = connected_components(links(rows, max_bits), scratch)
    named = least.join(linked, least["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document; repeated rows stay repeated."""
    rows = scratch.save(docs.select("doc_id", fingerprint(shingle_words=shingle_words).alias("fingerprint"))).df
    return rows.join(groups(rows, scratch, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, scratch: Scratch, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, with its own columns: that of the smallest id, then of the smallest text hash.

    Of repeated rows one stays.  A row without an id stays only if no row of its group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(-1)).alias("id"),
                   F.xxhash64("text").alias("hash"))
    rows = scratch.save(docs.select(key.alias("key"), fingerprint(shingle_words=shingle_words).alias("fingerprint"))).df
    linked = connected_components(links(rows, max_bits), scratch)
    firsts = rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    kept = (firsts.join(linked, firsts["fingerprint"] == linked["node"], "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("key").alias("key")).select("key"))
    named = docs.select(F.struct("*").alias("row"), key.alias("own"))
    same = Window.partitionBy("own.id", "own.hash").orderBy("own.unnamed")
    return (named.join(kept, (F.col("own.id") == F.col("key.id")) & (F.col("own.hash") == F.col("key.hash")), "left_semi")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*"))
