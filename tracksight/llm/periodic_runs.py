"""Stretches of a text that say the same words again and again, found by its sorted suffixes.

A run is a stretch of consecutive words in which words one period apart are the
same, made as long as it can be.  Where a run ends, two suffixes that lie one period
apart share exactly one period of words.  So every interval of suffixes with a common
beginning of ``d`` words is asked whether it holds, beside a suffix ``i``, also
``i + d`` or ``i - d`` on the other side of the place where the interval splits.  Only
the smaller side asks, which keeps the questions near the number of words.  Each pair
found is a square; it is rotated to the left as far as the words allow, and squares of
one run, or of a multiple of its period, become one.

Texts of an Arrow batch are worked on together with numpy.  A null text is an empty
one and has no runs; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tracksight.llm.columns import text_bytes

RESULT = "struct<n_words long, runs array<struct<start long, length long, period long>>, kept string>"
WORDS_AT_ONCE = 500_000
ASKED_AT_ONCE = 4_000_000


class Run(NamedTuple):
    start: int
    length: int
    period: int


def sorted_suffixes(ids: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and each one's rank by its first 1, 2, 4, ... words, until all differ.

    ``end`` says where the text of each word ends; texts share no ids.
    """
    order = np.argsort(ids, kind="stable")
    key, tied = ids[order], np.arange(len(ids))
    ranks, levels, span = np.zeros(len(ids), np.int32), [], 1
    while True:
        begins = np.append(True, key[1:] != key[:-1])
        ranks = ranks.copy()
        ranks[order[tied]] = np.maximum.accumulate(np.where(begins, tied, 0))
        levels.append(ranks)
        tied = tied[~(begins & np.append(begins[1:], True))]
        if not len(tied):
            return order, levels
        at = order[tied]
        after = at + span
        follows = np.where(after < end[at], ranks[np.minimum(after, len(ids) - 1)] + 1, 0)
        key = ranks[at].astype(np.int64) * (len(ids) + 1) + follows
        by = np.argsort(key, kind="stable")
        key, order[tied], span = key[by], at[by], span * 2


def common_words(levels: list[np.ndarray], end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes ``a`` and ``b`` have in common at their beginning."""
    near, far = np.minimum(a, b), np.maximum(a, b)
    n = np.zeros(len(a), np.int64)
    for j, ranks in reversed(list(enumerate(levels))):
        inside = far + n < end[far]
        same = inside & (ranks[near + n] == ranks[np.where(inside, far + n, 0)])
        n += same.astype(np.int64) << j
    return n


def split_intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place between neighbouring suffixes, where the interval with at least its common words begins and ends.

    Of places that split an interval of equal depth, each has the suffixes up to the place before on its left.
    """
    begin, end, above = np.zeros(len(common), np.int64), np.full(len(common), len(common)), []
    depths = common.tolist()
    for at, depth in enumerate(depths):
        while above and depths[above[-1]] > depth:
            end[above.pop()] = at
        begin[at] = above[-1] if above else 0
        above.append(at)
    return begin, end


def squares(order: np.ndarray, common: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of every stretch said twice in a row whose next word breaks the period."""
    begin, end = split_intervals(common)
    at = np.flatnonzero(common)
    left = at - begin[at] <= end[at] - at
    first, last = np.where(left, begin[at], at), np.where(left, at, end[at])
    other, until = np.where(left, at, begin[at]), np.where(left, end[at], at)
    asked = np.cumsum(last - first)
    cuts = np.searchsorted(asked, np.arange(0, asked[-1] if len(asked) else 0, ASKED_AT_ONCE), "right")
    for part in np.split(np.arange(len(at)), cuts[1:]):
        sizes = last[part] - first[part]
        node = np.repeat(part, sizes)
        i = order[np.arange(len(node)) + np.repeat(first[part] - np.cumsum(sizes) + sizes, sizes)]
        depth = common[at[node]]
        for j in (i + depth, i - depth):
            inside = (j >= 0) & (j < len(order))
            found = rank[np.where(inside, j, 0)]
            hit = inside & (found >= other[node]) & (found < until[node])
            yield np.minimum(i, j)[hit], depth[hit]


def _rotated(ids: np.ndarray, start: int, period: int, lowest: int) -> int:
    """The leftmost start to which a square can be moved word by word."""
    step = 64
    while start > lowest:
        low = max(lowest, start - step)
        breaks = np.flatnonzero(ids[low:start] != ids[low + period:start + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        start, step = low, step * 2
    return start


def find_runs(ids: np.ndarray, begin: np.ndarray, end: np.ndarray, min_repeats: int, min_words: int) -> list[Run]:
    """All runs of at least ``min_repeats`` periods and ``min_words`` words, by start, then period.

    ``begin`` and ``end`` hold the bounds of each word's text; texts share no ids.
    """
    if not len(ids):
        return []
    order, levels = sorted_suffixes(ids, end)
    common = np.append(0, common_words(levels, end, order[:-1], order[1:]))
    found = []
    for start, period in squares(order, common, levels[-1]):
        length = np.maximum(min_words, min_repeats * period)
        stop = start + 2 * period
        low = stop - length
        fits = low >= begin[start]
        low, period, stop, length = low[fits], period[fits], stop[fits], length[fits]
        fits = common_words(levels, end, low, low + period) >= length - period
        found += zip(stop[fits].tolist(), period[fits].tolist())

    runs, last, same_end = [], -1, []
    for stop, period in sorted(found):
        if stop != last:
            last, same_end = stop, []
        if any(period % r.period == 0 and r.length >= period for r in same_end):
            continue
        start = _rotated(ids, stop - 2 * period, period, int(begin[stop - 1]))
        same_end.append(Run(start, stop - start, period))
        runs.append(same_end[-1])
    return sorted(runs, key=lambda r: (r.start, r.period))


def _may_repeat(ids: np.ndarray, text: np.ndarray, n_texts: int, words: int) -> np.ndarray:
    """Which texts have some ``words`` consecutive words twice; a few more may be named, none is missed."""
    windows = len(ids) - words + 1
    if windows < 1:
        return np.zeros(n_texts, bool)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    value = np.zeros(windows, np.uint64)
    for k in range(words):
        value = (value ^ mixed[k:k + windows]) * np.uint64(0xD6E8FEB86659FD93)
    whole = text[:windows] == text[words - 1:]
    keys = np.sort((text[:windows][whole].astype(np.uint64) << np.uint64(40)) | (value[whole] >> np.uint64(24)))
    found = np.zeros(n_texts, bool)
    found[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)] = True
    return found


def _runs_of_texts(texts: list[list[bytes]], min_repeats: int, min_words: int) -> list[list[Run]]:
    sizes = np.array([len(words) for words in texts], np.int64)
    encoded = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    ids, text = encoded.indices.to_numpy(), np.repeat(np.arange(len(texts)), sizes)
    # Suffixes one period apart, at the start of a run, have at least so many words in common.
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    chosen = np.flatnonzero(_may_repeat(ids, text, len(texts), least))
    ids = ids[np.isin(text, chosen)] + np.repeat(np.arange(len(chosen)), sizes[chosen]) * len(encoded.dictionary)
    stops = np.cumsum(sizes[chosen])
    starts = stops - sizes[chosen]
    runs: list[list[Run]] = [[] for _ in texts]
    for run in find_runs(ids, np.repeat(starts, sizes[chosen]), np.repeat(stops, sizes[chosen]), min_repeats, min_words):
        at = int(np.searchsorted(stops, run.start, "right"))
        runs[chosen[at]].append(run._replace(start=run.start - int(starts[at])))
    return runs


def _kept(words: list[bytes], runs: list[Run]) -> str:
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run.start + run.period:run.start + run.length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def collapse(text: str = "text", min_repeats: int = 4, min_words: int = 6) -> Column:
    """``n_words``, ``runs`` and ``kept`` of each text: what it repeats in place, and its words with each run said once.

    Words are runs of bytes between ASCII white space, numbered from 0 and compared exactly.  A run has at least
    ``min_repeats`` (two or more) times its smallest period, and ``min_words`` words.  ``kept`` drops what follows a
    run's first period, and joins the other words by a space.
    """
    kind = to_arrow_type(DataType.fromDDL(RESULT))

    def batch(column: pa.Array) -> pa.Array:
        rows, texts, held = [], [], 0

        def flush():
            for words, runs in zip(texts, _runs_of_texts(texts, min_repeats, min_words)):
                rows.append({"n_words": len(words), "runs": [r._asdict() for r in runs], "kept": _kept(words, runs)})

        for value in column:
            texts.append(value.as_py().split())
            held += len(texts[-1])
            if held > WORDS_AT_ONCE:
                flush()
                texts, held = [], 0
        flush()
        return pa.array(rows, kind)

    return F.arrow_udf(batch, DataType.fromDDL(RESULT))(text_bytes(text))
