"""Packing tokenized documents into sequences of fixed length: hierarchical best fit.

Documents are tokenized and cut where they lie.  Each task packs its own
pieces by best fit, longest first.  Nearly full sequences are done; the others
travel on as items of the next round, where fewer tasks fit them into each
other, until one task holds the rest or a round saves nothing.  Only underfull
sequences are ever moved.

A sequence is at most ``length`` tokens.  Only documents longer than that are
cut, into pieces of ``length`` tokens of which the first may be shorter.  A null
text is an empty one; every document ends in ``end_token`` and so has a token.
"""

from __future__ import annotations

import json
import os
from base64 import b64decode
from bisect import bisect_left, insort
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracksight.llm.columns import partial_rows
from tracksight.session import Scratch

ROUND_ITEMS = 10_000
BUFFER_TOKENS = 4_000_000
# Contractions, words, numbers and signs with the space before them, then other white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECE = "struct<offset long, doc_id long, piece int, start long, length long, tokens binary>"


@lru_cache(1)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of ranks, with the added tokens of the JSON file beside it."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(1)
def _slow_encoding(path: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, path: str) -> list[int]:
    """The text's ids.  Very long runs of white space are too much for the fast tokenizer and go to the slow one."""
    try:
        return encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return _slow_encoding(path).encode(text, add_special_tokens=False).ids


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes by bin: longest first, each into the fullest bin that has room."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    bins: list[list[int]] = []
    for i in order:
        at = bisect_left(rooms, sizes[i])
        if at == len(rooms):
            bins.append([i])
            k, room = len(bins) - 1, length - sizes[i]
        else:
            room = rooms[at]
            k = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            bins[k].append(i)
            room -= sizes[i]
        if room:
            if not by_room.setdefault(room, []):
                insort(rooms, room)
            by_room[room].append(k)
    return bins


def _pack(items: list[tuple[int, list]], length: int) -> dict:
    filled, pieces = [], []
    for own in best_fit([n for n, _ in items], length):
        inside = [p for i in own for p in items[i][1]]
        offsets = accumulate((p["length"] for p in inside), initial=0)
        pieces.append([p | {"offset": at} for p, at in zip(inside, offsets)])
        filled.append(sum(items[i][0] for i in own))
    return {"filled": filled, "pieces": pieces}


def _cut(doc_id: int | None, ids: np.ndarray, length: int) -> list[tuple[int, list]]:
    first = len(ids) % length or length
    edges = [0, *range(first, len(ids) + 1, length)]
    return [(b - a, [{"doc_id": doc_id, "piece": k, "start": a, "length": b - a, "tokens": ids[a:b].tobytes()}])
            for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack(docs: DataFrame, ranks: str, scratch: Scratch, length: int = 2048, end_token: int = 0,
         full: float = 0.995) -> DataFrame:
    """``sequence_id, offset, doc_id, piece, start, length, tokens``, one row a piece.

    ``ranks`` is the path of the tokenizer's ranks, which every executor can open, as well as the JSON file beside it.
    ``tokens`` are little-endian unsigned 32-bit ids, ``start`` the piece's place in its document and
    ``offset`` that in its sequence.  Sequences filled to ``full`` take no part in later rounds.
    """
    schema = f"filled long, pieces array<{PIECE}>"

    def first(rows):
        items, held = [], 0
        for doc_id, text in rows:
            ids = np.array([*encode(text or "", ranks), end_token], "<u4")
            items += _cut(doc_id, ids, length)
            held += len(ids)
            if held > BUFFER_TOKENS:
                yield _pack(items, length)
                items, held = [], 0
        yield _pack(items, length)

    def again(rows):
        yield _pack(list(rows), length)

    done, last = [], None
    sequences = scratch.save(partial_rows(docs.select("doc_id", "text"), first, schema)).df
    while True:
        under = sequences.where(F.col("filled") < full * length)
        n = under.count()
        if n < 2 or last and n > 0.99 * last:
            done.append(sequences)
            break
        done.append(sequences.where(F.col("filled") >= full * length))
        tasks, last = -(-n // ROUND_ITEMS), n
        dealt = under.repartition(tasks, F.xxhash64("pieces.doc_id", "pieces.piece"))
        sequences = scratch.save(partial_rows(dealt, again, schema)).df
    return (reduce(DataFrame.unionAll, done)
            .select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
            .select("sequence_id", F.explode("pieces").alias("piece"))
            .select("sequence_id", "piece.*"))
