"""Quality rules: how far a document's character and word histograms are from its language's.

Plain statistics (length, repeats) reject the obvious cases.  For the others,
two histograms of the document - character classes, and the language's most
common words - are compared with references built from the whole corpus, by
Jensen-Shannon distance (0: equal, 1: nothing in common).  Text made of
keywords, symbols or capitals lies far from every language.

A null text is an empty one.  Short documents are rejected by ``min_words``
before a distance is taken, as few words make a noisy histogram.  Rows without
a language take no part in the references but are judged like any other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.columns import partial_rows, per_row, text_bytes

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
NOT_COUNTED = SPACE + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes
FLUSH = 500_000

# Character classes by byte: lower case, upper case, digit, space, punctuation, other ASCII, beyond ASCII.
CLASSES = np.full(256, 5)
CLASSES[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
CLASSES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
CLASSES[list(b"0123456789")] = 2
CLASSES[list(SPACE)] = 3
CLASSES[list(b".,;:'\"!?()-")] = 4
CLASSES[128:] = 6
N_CLASSES = 7


class Limits(NamedTuple):
    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.45


class References(NamedTuple):
    """By language: histogram of character classes, and of the common words (last: all other words)."""
    chars: np.ndarray
    words: np.ndarray
    common: dict[bytes, int]
    bins: np.ndarray


def char_histogram(text: bytes) -> np.ndarray:
    return np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=N_CLASSES)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between the rows of two tables of counts."""
    p = p / np.maximum(p.sum(-1, keepdims=True), 1)
    q = q / np.maximum(q.sum(-1, keepdims=True), 1)
    m = (p + q) / 2

    def divergence(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def _partial_counts(rows):
    chars, words, held = defaultdict(lambda: np.zeros(N_CLASSES + 1, np.int64)), defaultdict(Counter), 0

    def flush():
        flat = [(lang, None, k, int(n)) for lang, h in chars.items() for k, n in enumerate(h)]
        flat += [(lang, w, None, n) for lang, c in words.items() for w, n in c.items()]
        return dict(zip(("lang", "word", "char_class", "n"), zip(*flat))) if flat else None

    for lang, text in rows:
        found, before = text.lower().split(), len(words[lang])
        chars[lang][:-1] += char_histogram(text)
        chars[lang][-1] += len(found)
        words[lang].update(found)
        held += len(words[lang]) - before
        if held > FLUSH:
            yield flush()
            chars.clear(), words.clear()
            held = 0
    if (last := flush()):
        yield last


def references(docs: DataFrame, common_words: int = 64) -> References:
    """Histograms of every language over all documents; the driver gets a few dozen counts a language.

    ``common_words`` is 8 at least.  The class after the last one counts all words.
    """
    counts = partial_rows(docs.where(F.col("lang").isNotNull()).select("lang", text_bytes()), _partial_counts,
                          "lang string, word binary, char_class int, n long")
    counts = counts.groupBy("lang", "word", "char_class").agg(F.sum("n").alias("n"))
    top = Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word", "char_class")
    ranked = counts.withColumn("place", F.row_number().over(top)).where(F.col("place") <= common_words)
    rows = ranked.collect()

    langs = {x: i for i, x in enumerate(sorted({r["lang"] for r in rows}))}
    words = sorted({bytes(r["word"]) for r in rows if r["word"] is not None})
    common = {w: i for i, w in enumerate(words)}
    chars = np.zeros((len(langs), N_CLASSES))
    table = np.zeros((len(langs), len(words) + 1))
    for r in rows:
        i = langs[r["lang"]]
        if r["word"] is not None:
            table[i, common[bytes(r["word"])]] = r["n"]
            table[i, -1] -= r["n"]
        elif r["char_class"] < N_CLASSES:
            chars[i, r["char_class"]] = r["n"]
        else:
            table[i, -1] += r["n"]
    bins = table > 0
    bins[:, -1] = True
    return References(chars, table, common, bins)


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, lines equal to an earlier one, words in repeated 3-word windows."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def judge(refs: References, limits: Limits = Limits(), text: Column | None = None) -> Column:
    """The statistics, distances and verdict of a text as one struct column."""
    n_common = len(refs.common)

    def one(text: bytes):
        stats = word_statistics(text)
        n_words, repeated = stats[0], stats[4]
        failed = n_words < limits.min_words or 100 * repeated > limits.max_repeated_percent * n_words
        if not n_words or not len(refs.chars):
            return *stats, failed, None, None, not failed
        found = np.bincount([refs.common.get(w, n_common) for w in text.lower().split()], minlength=n_common + 1)
        own = np.where(refs.bins, found, 0)
        own[:, -1] += n_words - own.sum(1)
        by_chars = float(distance(char_histogram(text), refs.chars).min())
        by_words = float(distance(own, refs.words).min())
        far = by_chars > limits.max_char_distance or by_words > limits.max_word_distance
        return *stats, failed, by_chars, by_words, not failed and not far

    return per_row(one, "struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                        "base_failed boolean, char_distance double, word_distance double, kept boolean>",
                   text_bytes() if text is None else text)


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with their own columns only."""
    return docs.where(judge(references(docs), limits)["kept"])
