"""Toxicity by a learned lexicon, its misspellings and their context.

The lexicon is learned from labelled documents: whole words, and stems of words,
that toxic documents have far more often than others.  It is held as a trie, and
Levenshtein automata for all its words run through that trie at once, so a word
is matched in one walk, misspelled or not.  Each match counts less if the words
around it mark a quotation.  A logistic curve over the sum gives the score.

Terms may have any length and number.  Only in scripts without spaces, where a term
can begin and end at any letter, those learned have 2 to 8 letters: a longer
expression is known by the letters in it that tell.

Null and empty texts have no match and get the score of such documents.  Without
labels of both kinds the lexicon is empty, and all documents score alike.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.llm.columns import partial_rows, per_row, text_bytes
from tracksight.session import Scratch

FLUSH = 500_000
CACHED_WORDS = 400_000
CACHED_BYTES = 100
CACHED_NODES = 1_000_000
CONTEXT = 8
END = "$"
OTHER = " "
UNSPACED_TERMS = range(2, 9)
LETTERS = re.compile(r"[^\s!-/:-@\[-`{-~\u2010-\u205e\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
QUOTES = (b'"', "“".encode(), "”".encode(), "«".encode(), "»".encode())
REPORTING = {b"said", b"says", b"wrote", b"called", b"quoted", b"quote", b"reported", b"word"}


def plain(word: bytes) -> str:
    return EDGES.sub("", word.decode("utf-8", "replace").lower())


class Place(NamedTuple):
    """Where a term may begin, and whether it may end anywhere."""

    text: str
    start: int = 0
    within: bool = False


def places(word: bytes) -> Iterator[Place]:
    """The word, and its parts between signs; each letter of a part in a script without spaces."""
    text = plain(word)
    runs = LETTERS.findall(text)
    if not UNSPACED.search(text):
        yield Place(text)
    for run in runs:
        if UNSPACED.search(run):
            yield from (Place(run, i, True) for i in range(len(run)))
        elif run != text:
            yield Place(run)


class Lexicon:
    """Terms in a trie, whole words if they end in ``$``, else stems; both are also found misspelled.

    Terms of 5 letters may have one error, of 8 letters two.
    ``known`` are ordinary words, and beginnings of such, that only look like misspelled terms.
    """

    def __init__(self, terms: list[str], known: frozenset[str] = frozenset()):
        self.terms, self.known = terms, known
        self.children: list[dict[str, int]] = [{}]
        self.stem, self.word, self.errors = [-1], [-1], [0]
        for term in terms:
            word, node = term.removesuffix(END), 0
            allowed = (len(word) >= 5) + (len(word) >= 8)
            self.errors[0] = max(self.errors[0], allowed)
            for c in word:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.stem.append(-1), self.word.append(-1), self.errors.append(0)
                node = self.children[node][c]
                self.errors[node] = max(self.errors[node], allowed)
            (self.word if term.endswith(END) else self.stem)[node] = allowed
        self.letters = frozenset(c for term in terms for c in term)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, int]] = []
        self.ends: list[tuple[int | None, int | None]] = []
        self.nodes = 0
        self._number(self._step((), ""))

    def _number(self, state: tuple) -> int:
        """The state's number; with it are kept the fewest errors of a stem, and of any term, that ends there."""
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.ends.append((min((e for node, e in state if e <= self.stem[node]), default=None),
                              min((e for node, e in state if e <= max(self.stem[node], self.word[node])), default=None)))
            self.nodes += len(state)
        return self.numbers[state]

    def _step(self, state: tuple, c: str) -> tuple:
        """All trie nodes reached with their fewest errors: by the letter, a wrong, an added and a missing one.

        Without a letter, those reached before the first one.
        """
        found: dict[int, int] = {}

        def reach(node, errors):
            if errors <= self.errors[node] and errors < found.get(node, 9) or errors == 0:
                found[node] = min(errors, found.get(node, 9))
                for child in self.children[node].values():
                    reach(child, errors + 1) if errors + 1 <= self.errors[child] else None

        if not c:
            reach(0, 0)
        for node, errors in state:
            if c in self.children[node]:
                reach(self.children[node][c], errors)
            reach(node, errors + 1) if errors + 1 <= self.errors[node] else None
            for child in self.children[node].values():
                reach(child, errors + 1) if errors + 1 <= self.errors[child] else None
        return tuple(sorted(found.items()))

    def matches(self, place: Place) -> Iterator[tuple[str, bool]]:
        """What begins at the place and is a term, and whether it is misspelled."""
        if self.nodes > CACHED_NODES:
            self._forget()
        text, start, within = place
        state = 0
        for i in range(start, len(text)):
            c = text[i] if text[i] in self.letters else OTHER
            after = self.moves[state].get(c)
            if after is None:
                after = self.moves[state][c] = self._number(self._step(self.states[state], c))
            if not self.states[after]:
                return
            errors = self.ends[after][within or i == len(text) - 1]
            if errors is not None:
                yield text[start:i + 1], errors > 0
            state = after

    def weight(self, place: Place) -> float:
        """1 for a term, half for a misspelled one, 0 for other words."""
        return max((0.5 if wrong else 1.0 for found, wrong in self.matches(place) if not wrong or found not in self.known), default=0.0)


class Weights(dict):
    """A word's weight; those of common lengths are worked out once."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> float:
        found = max(map(self.lexicon.weight, places(word)), default=0.0)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_BYTES:
            self[word] = found
        return found


@lru_cache(2)
def _shared_weights(terms: tuple[str, ...], known: frozenset[str]) -> Weights:
    return Weights(Lexicon(list(terms), known))


class Evidence:
    """``evidence`` of a lexicon; the tasks that one Python worker runs share the words they have met."""

    def __init__(self, lexicon: Lexicon):
        self.key, self.weights = (tuple(lexicon.terms), lexicon.known), None

    def __getstate__(self) -> dict:
        return {"key": self.key, "weights": None}

    def __call__(self, text: bytes) -> float:
        if self.weights is None:
            self.weights = _shared_weights(*self.key)
        return evidence(text, self.weights)


def evidence(text: bytes, weights: Weights) -> float:
    """Sum of the weights of all matches, a third of it for those within a quotation or a report."""
    words, total = text.split(), 0.0
    found = [weights[w] for w in words]
    if not any(found):
        return 0.0
    for i in np.flatnonzero(found).tolist():
        before, after = words[max(0, i - CONTEXT):i + 1], words[i:i + CONTEXT + 1]
        quoted = any(q in w for w in before for q in QUOTES) and any(q in w for w in after for q in QUOTES)
        quoted = quoted or any(w.lower().strip(b".,:;") in REPORTING for w in before[-4:])
        total += found[i] * (0.33 if quoted else 1.0)
    return total


class Model(NamedTuple):
    lexicon: Lexicon
    offset: float
    slope: float

    def score(self, text: Column | None = None) -> Column:
        """From 0 to 1, higher for likelier toxic texts."""
        found, offset, slope = Evidence(self.lexicon), self.offset, self.slope

        def one(text: bytes) -> float:
            return 1 / (1 + math.exp(-(offset + slope * math.log1p(found(text)))))

        return per_row(one, "double", text_bytes() if text is None else text)


def stems(word: str) -> Iterator[str]:
    """Beginnings of 4 letters and more, each about a quarter longer than the last."""
    n = 4
    while n <= len(word):
        yield word[:n]
        n += max(1, n // 5)


def _term_counts(rows):
    """Documents that have each word and stem, by label."""
    counts = defaultdict(lambda: [0, 0])

    def flush():
        both = list(zip(*counts.values())) or [(), ()]
        return {"term": list(counts), "clean": both[0], "toxic": both[1]}

    for text, label in rows:
        terms = set()
        for word, start, within in {x for w in set(text.split()) for x in places(w)}:
            if within:
                terms.update(word[start:start + n] for n in UNSPACED_TERMS if start + n <= len(word))
            elif word:
                terms.update((word + END, *stems(word)))
        for term in terms:
            counts[term][label] += 1
        if len(counts) > FLUSH:
            yield flush()
            counts.clear()
    yield flush()


def choose_terms(counts: list[tuple[str, int]]) -> list[str]:
    """Of terms that begin alike, the longest that has nearly all documents of the shortest."""
    chosen: dict[str, int] = {}
    for term, n in sorted(counts, key=lambda x: (len(x[0]), x[0])):
        shorter = next((term[:i] for i in range(len(term) - 1, 3, -1) if term[:i] in chosen), None)
        if shorter is None:
            chosen[term] = n
        elif n >= 0.95 * chosen[shorter]:
            chosen[term] = chosen.pop(shorter)
    return sorted(chosen)


def fit(labelled: DataFrame, scratch: Scratch, rows: int = 8000, certainty: float = 12.0) -> Model:
    """Learn from ``labelled(doc_id, text, toxic)``.

    About ``rows`` labelled documents are used, chosen by a hash of their id.  A term is taken if its
    documents' labels are ``exp(certainty)`` times likelier under its own rate than under the common one.
    Words under 4 letters are judged by the documents that no longer term marks.  Equal texts count once.
    """
    known = labelled.where("toxic in (0, 1)")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < rows
    sample = scratch.save(known.where(chosen).select(text_bytes().alias("text"), F.col("toxic").cast("int").alias("toxic")).distinct()).df
    n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not n or not toxic or toxic == n:
        return Model(Lexicon([]), math.log(((toxic or 0) + 1) / (n - (toxic or 0) + 1)) if n else -3.0, 1.0)
    share, all_ = toxic / n, F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / all_ / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log(
        F.col("clean") / all_ / (1 - share))).otherwise(0)
    short = F.col("term").endswith(END) & (F.length("term") < 5)

    def marking(docs: DataFrame, wanted: Column) -> list[tuple[str, int]]:
        counts = partial_rows(docs, _term_counts, "term string, clean long, toxic long").where(wanted).groupBy("term").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        return [(r["term"], r["toxic"]) for r in counts.where((F.col("toxic") > 0.8 * all_) & (gain > certainty)).collect()]

    longer = Lexicon(choose_terms(marking(sample, ~short)))
    unmarked = sample.where(per_row(Evidence(longer), "double", F.col("text")) == 0)
    lexicon = Lexicon(sorted({*longer.terms, *(term for term, _ in marking(unmarked, short))}))

    def look_alikes(rows):
        weights = Weights(lexicon)
        yield {"word": sorted({x for text, in rows for w in set(text.split()) if 0 < weights[w] < 1
                              for place in places(w) for x, wrong in lexicon.matches(place) if wrong})}

    ordinary = partial_rows(sample.where("toxic = 0").select("text"), look_alikes, "word string").distinct().collect()
    lexicon = Lexicon(lexicon.terms, frozenset(r["word"] for r in ordinary))
    points = sample.groupBy(per_row(Evidence(lexicon), "double", F.col("text")).alias("x"), "toxic").count().collect()
    x = np.array([[1.0, math.log1p(r["x"])] for r in points])
    y, m = np.array([r["toxic"] for r in points]), np.array([r["count"] for r in points])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (m * (y - p)) - 0.01 * beta
        beta = beta + np.clip(np.linalg.solve((x.T * (m * p * (1 - p))) @ x + 0.01 * np.eye(2), slope), -2, 2)
    return Model(lexicon, float(beta[0]), float(beta[1]))
