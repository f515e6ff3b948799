"""Personal data: exact patterns, and a conditional random field for what they miss.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card numbers
(14 to 19 digits with a valid check digit) and international phone numbers.
Exact patterns give the base spans.  A linear-chain conditional random field
over word shapes then finds other ways to write them - numbers without a plus,
cards with dots, addresses spelled with "at" and "dot".  It is trained on a
small table of made-up labelled sentences and decoded by the Viterbi algorithm,
one array for all places of a batch with equal length.  Its spans are added
only where they overlap no base span and meet the kind's own check.

Spans are ``kind, start, end`` in code points, end exclusive, ordered by start,
then kind.  Null and empty texts have none.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.llm.columns import per_row

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *(f"{part}-{kind}" for kind in KINDS for part in ("first", "next")))
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TRIGGER = re.compile(r"[0-9@]|[\s\[({<](?:[dD][oO][tT])[\s\])}>]")
SPELLED = [re.compile(rf"(?i)[\s\[({{<]{word}[\s\])}}>]") for word in ("at", "dot")]
WORD = re.compile(r"[^ \t-\r]+")
REACH = 3


def valid_card(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return 14 <= len(digits) <= 19 and (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid_ip(parts: str) -> bool:
    """No part above 255; leading zeros don't count, however many."""
    return all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in parts.split("."))


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain, start, reach = DOMAIN.match(text, at + 1), at, 64
        while domain:
            low = max(free, at - reach)
            start = low + len(text[low:at].rstrip(LOCAL))
            if start > low or low == free:
                break
            reach *= 8
        if start < at:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of the exact patterns; those that fail their check are dropped."""
    out = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if TRIGGER.search(text):
        out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if valid_ip(m[0])]
        out += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if len(m[0]) > 13 and valid_card(NOT_DIGIT.sub("", m[0]))]
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(out)


def labelled_sentences() -> list[list[tuple[str, str]]]:
    """Made-up training sentences as words with their labels."""
    people = ("anna", "j.smith", "li_wei", "maria-99")
    hosts = ("example com", "mail example org", "uni example net")
    numbers = {
        "phone": ("(030) 555-0142", "555-010-7788", "(212) 555 0199", "0171 555 0123", "020 7946 0018", "+49 30 555 0142"),
        "card": ("4111.1111.1111.1111", "5500 0000 0000 0004", "3400_0000_0000_009", "6011-0000-0000-0004"),
        "ip": ("10.0.0.1:8080", "192.168.7.20/24", "172.16.0.3:443"),
    }
    before = {"phone": ("call me on", "phone:", "tel."), "card": ("card number", "paid with"), "ip": ("host", "from address")}
    plain = ("on 2024-03-01 we sold 1200 pieces", "version 2.10.3 came out in 2021", "it costs 19.99 or 25 at most",
             "order 8837211 has 12 parts", "see pages 10-25 of part 3", "we met at noon , dot your i", "look at 14 of 2000 rows",
             "token = 9f8a7c6e5d4b3a2f1e0d9c8b7a6f5e4d", "number 1234567890123456 is not valid", "it scored 3 - 2 at home",
             "rows 100 200 300 400 are full", "we counted 12 345 678 900 stars", "the years 1998 2004 2010 were warm")
    out = [[(w, "other") for w in line.split()] for line in plain * 3]
    for kind, forms in numbers.items():
        for lead, form in product(before[kind], forms):
            words = form.split()
            out.append([(w, "other") for w in lead.split()] + [(w, ("first-" if not i else "next-") + kind) for i, w in enumerate(words)]
                       + [("today", "other")])
    signs = (("AT", "DOT"), ("[at]", "[dot]"), ("(at)", "(dot)"))
    pairs = list(product(people, hosts))
    for (person, host), (at, dot) in [*zip(pairs, [("at", "dot")] * len(pairs)), *zip(pairs, signs * len(people))]:
        spelled = [person, at, *f" {dot} ".join(host.split()).split()]
        out.append([("write", "other"), ("to", "other")] + [(w, ("next-" if i else "first-") + "email") for i, w in enumerate(spelled)]
                   + [("please", "other")])
    return out


def shape(word: str) -> str:
    """Letters as a, digits as 9 with their number up to four, other signs as they are; runs of letters shortened."""
    return re.sub("9{5,}", "9+", re.sub("a+", "a", re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "9", word))))[:24]


def features(words: list[str], i: int) -> list[str]:
    """Shape of the word and of its neighbours, cue words beside it, and how many digits it has."""
    at = lambda k: words[k] if 0 <= k < len(words) else "^"
    bare = lambda w: w.lower().strip("[](){}<>")
    cue = lambda w: bare(w) if bare(w) in ("at", "dot", "phone:", "tel.", "card", "number", "call", "host") else "-"
    digits = sum(c.isdigit() for c in words[i])
    return [f"own {shape(words[i])}", f"left {shape(at(i - 1))}", f"right {shape(at(i + 1))}", f"cue {cue(at(i))}",
            f"cue left {cue(at(i - 1))}", f"cue right {cue(at(i + 1))}", f"digits {min(digits, 20)}", f"ends {words[i][:1].isdigit()}"]


class Field:
    """A linear-chain conditional random field: a weight for each feature and label, and for each pair of labels."""

    def __init__(self, sentences: list[list[tuple[str, str]]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3):
        rows = [([w for w, _ in s], [LABELS.index(x) for _, x in s]) for s in sentences]
        names = sorted({f for words, _ in rows for i in range(len(words)) for f in features(words, i)})
        self.index = {f: i for i, f in enumerate(names)}
        self.emit, self.move = np.zeros((len(names) + 1, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
        for i, label in enumerate(LABELS):
            if label.startswith("next-"):
                self.move[[j for j in range(len(LABELS)) if LABELS[j][-4:] != label[-4:]], i] = -1e3
        free = self.move == 0
        data = [(self.ids(words), np.array(labels)) for words, labels in rows]
        sums = [np.full_like(self.emit, 1e-6), np.full_like(self.move, 1e-6)]
        for _ in range(steps):
            slope = [-decay * self.emit, np.where(free, -decay * self.move, 0)]
            for ids, labels in data:
                self._add_slope(ids, labels, slope)
            for weights, g, s in zip((self.emit, self.move), slope, sums):
                s += g * g
                weights += rate * g / np.sqrt(s) * (free if weights is self.move else 1)
        self.emit[-1] = 0

    def ids(self, words: list[str]) -> np.ndarray:
        return np.array([[self.index.get(f, -1) for f in features(words, i)] for i in range(len(words))])

    def _add_slope(self, ids: np.ndarray, labels: np.ndarray, slope: list[np.ndarray]) -> None:
        """Observed minus expected features of one sentence, by the forward-backward algorithm."""
        own, n = self.emit[ids].sum(1), len(ids)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[0] = own[0]
        for t in range(1, n):
            ahead[t] = own[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.move, 0)
        for t in range(n - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(self.move + own[t + 1] + behind[t + 1], 1)
        whole = np.logaddexp.reduce(ahead[-1])
        likely = -np.exp(ahead + behind - whole)
        likely[np.arange(n), labels] += 1
        np.add.at(slope[0], ids, likely[:, None, :])
        for t in range(1, n):
            slope[1] -= np.exp(ahead[t - 1][:, None] + self.move + own[t] + behind[t] - whole)
            slope[1][labels[t - 1], labels[t]] += 1

    def decode(self, sentences: list[list[str]]) -> list[list[str]]:
        """The most likely labels of each sentence; sentences of equal length share the steps of one array."""
        out: list[list[str]] = [[] for _ in sentences]
        by_length: dict[int, list[int]] = {}
        for i, words in enumerate(sentences):
            by_length.setdefault(len(words), []).append(i)
        for n, own in by_length.items():
            scores = self.emit[np.stack([self.ids(sentences[i]) for i in own])].sum(2)
            best, back = scores[:, 0], []
            best[:, [i for i, x in enumerate(LABELS) if x.startswith("next-")]] -= 1e3
            for t in range(1, n):
                ways = best[:, :, None] + self.move
                back.append(ways.argmax(1))
                best = ways.max(1) + scores[:, t]
            path = [best.argmax(1)]
            for step in reversed(back):
                path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
            for i, labels in zip(own, np.stack(path[::-1], 1)):
                out[i] = [LABELS[x] for x in labels]
        return out


@lru_cache(1)
def trained() -> Field:
    return Field(labelled_sentences())


def _plausible(kind: str, found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    if kind == "email":
        return all(sign.search(found) for sign in SPELLED)
    if kind == "ip":
        return bool(m := IP.match(found)) and valid_ip(m[0])
    return valid_card(digits) if kind == "card" else 9 <= len(digits) <= 15


def added_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What the field finds besides the base spans, in the words around digits and signs of an address."""
    places: list[list[re.Match]] = []
    last = -1
    triggers = [m.start() for m in TRIGGER.finditer(text)]
    if not triggers:
        return []
    covered = [(a, b) for a, _, b in base]
    words = list(WORD.finditer(text))
    starts = np.array([m.start() for m in words])
    hot = np.unique(np.searchsorted(starts, triggers, "right") - 1)
    taken = np.zeros(len(words), bool)
    for a, b in covered:
        taken[np.searchsorted(starts, a, "right") - 1:np.searchsorted(starts, b, "left")] = True
    hot = hot[~taken[hot]]
    for i in hot.tolist():
        a, b = max(i - REACH, last + 1), min(i + REACH + 1, len(words))
        if places and a <= last + 1 and i - REACH <= last + 1:
            places[-1] += words[last + 1:b]
        else:
            places.append(words[a:b])
        last = max(last, b - 1)
    out = []
    for place, labels in zip(places, trained().decode([[m[0] for m in p] for p in places])):
        open_at = None
        for k, label in enumerate([*labels, "other"]):
            if open_at is not None and not label.startswith("next-"):
                kind, a, b = labels[open_at][6:], place[open_at].start(), place[k - 1].end()
                b -= len(text[a:b]) - len(text[a:b].rstrip(".,;:!?"))
                if _plausible(kind, text[a:b]) and not any(a < y and x < b for x, y in covered):
                    out.append((a, KINDS.index(kind), b))
                open_at = None
            if label.startswith("first-"):
                open_at = k
    return out


SPANS = "array<struct<kind string, start int, end int>>"


def find(text: Column | None = None) -> Column:
    """``base`` and ``all`` spans of a text."""

    def one(text: str | None):
        base = base_spans(text or "")
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        return named(base), named(sorted(base + added_spans(text or "", base)))

    return per_row(one, f"struct<base {SPANS}, all {SPANS}>", F.col("text") if text is None else text)


def mask(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; ``n_chars``, if there, is kept right."""

    def one(text: str | None) -> str | None:
        if not text:
            return text
        base = base_spans(text)
        out, done = [], 0
        for a, k, b in sorted(base + added_spans(text, base)):
            if b > done:
                out += [text[done:max(a, done)], f"<{KINDS[k]}>" if a >= done else ""]
                done = b
        return "".join(out) + text[done:]

    masked = docs.withColumn("text", per_row(one, "string", F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
