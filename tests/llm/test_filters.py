"""Quality rules, personal data, toxicity and URL filters against plain re-implementations and planted cases."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tracksight.llm import personal_data, quality_rules, toxicity, url_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_statistics_match_definitions(docs):
    refs = quality_rules.references(docs, 16)
    for text, found in docs.select("text", quality_rules.judge(refs)).collect():
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert (found.n_dup_lines, found.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert found.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (found.base_failed and found.kept)


def test_text_far_from_its_language_is_rejected(spark, docs):
    good = [r.text for r in docs.where("doc_id < 60").collect() if len(r.text.split()) > 110]
    poor = [" | ".join(x.upper().split()) + " ###" for x in good[:3]]
    rows = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(good * 3 + poor)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.keep_good(rows).collect()}
    assert kept == set(range(3 * len(good)))


def test_quality_keeps_columns_and_accepts_empty_tables(docs, no_docs):
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(no_docs).count() == 0


def test_base_spans_match_patterns():
    """The addresses and numbers are made up for the test."""
    text = ("a@b@c.de x.y+z@mail-1.example.com. 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111-1111 1111, 4111111111111112 "
            "+1 (017) 555-7713 +12 3 @a.b " + "7" * 50_000 + " é" + "q" * 50_000)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    short = text[:200]
    assert personal_data.emails(text) == [m.span() for m in email.finditer(short)]
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.base_spans(text)]
    assert found == [
        ("email", "b@c.de"), ("email", "x.y+z@mail-1.example.com"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111-1111 1111"), ("phone", "+1 (017) 555-7713")]


def test_numbers_of_any_length():
    """Parts of an address may have more zeros than Python turns into a number."""
    long = "0" * 5000
    assert personal_data.base_spans(f"1.2.3.{long}7") == [(0, 1, 5007)] and personal_data.base_spans(f"1.2.3.{long}700") == []
    assert personal_data.added_spans(f"from address {long}999.1.1.1:80", []) == []


def test_field_adds_other_spellings_and_leaves_clean_text_alone():
    """The addresses and numbers are made up for the test."""
    found = lambda text: [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.added_spans(text, personal_data.base_spans(text))]
    assert found("please call me on (040) 555-0177 today") == [("phone", "(040) 555-0177")]
    assert found("write to otto at mail dot example dot org please") == [("email", "otto at mail dot example dot org")]
    for clean in ("on 2023-11-05 we sold 900 pieces", "version 3.1.4 has 12 parts", "1234567890123456", "", "no digits here"):
        assert found(clean) == []


def test_field_adds_digit_groups_and_any_way_to_spell_an_address():
    """The addresses and numbers are made up for the test."""
    found = lambda text: [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.added_spans(text, [])]
    for number in ("0171 555 0123", "020 7946 0018"):
        assert found(f"please call me on {number} today") == [("phone", number)]
    for address in ("otto AT mail DOT example DOT org", "otto [at] example [dot] org", "otto (at) example (dot) org"):
        assert found(f"write to {address} please") == [("email", address)]
    assert found("the rows 110 220 330 440 are empty") == []


def test_masking_replaces_spans(spark):
    """The address is made up for the test."""
    rows = spark.createDataFrame([(1, "to ann@example.com now", 22), (2, None, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in personal_data.mask(rows).orderBy("doc_id").collect()][0] == (1, "to <email> now", 14)
    assert personal_data.mask(rows).where("doc_id > 1").select("text").collect() == [(None,), ("",)]


def test_lexicon_finds_stems_and_misspellings():
    lexicon = toxicity.Lexicon(["grobian$", "schurk"], frozenset({"grobiam"}))
    weights = {w: lexicon.weight(toxicity.Place(w)) for w in ("grobian", "grobiann", "gobian", "grobiam", "xrobian", "schurken", "schurx", "")}
    assert weights == {"grobian": 1, "grobiann": 0.5, "gobian": 0.5, "grobiam": 0, "xrobian": 0.5, "schurken": 1, "schurx": 0.5, "": 0}


def edits(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return row[-1]


def test_automaton_equals_plain_edit_distance(monkeypatch):
    monkeypatch.setattr(toxicity, "CACHED_NODES", 2000)
    draw = random.Random(5)
    some = lambda least, most, letters: "".join(draw.choices(letters, k=draw.randint(least, most)))
    for _ in range(20):
        terms = sorted({some(3, 11, "abc") + draw.choice(["", "$"]) for _ in range(6)})
        lexicon = toxicity.Lexicon(terms)
        for word in [some(0, 14, "abcx") for _ in range(60)] + [t.strip("$") + some(0, 2, "abx") for t in terms]:
            errors = []
            for term in terms:
                own = term.removesuffix("$")
                ends = [word] if term.endswith("$") else [word[:i] for i in range(1, len(word) + 1)]
                errors += [e for e in (edits(own, x) for x in ends if x) if e <= (len(own) >= 5) + (len(own) >= 8)]
            assert lexicon.weight(toxicity.Place(word)) == (0 if not errors else 0.5 if min(errors) else 1)


def test_terms_and_words_of_any_length():
    """Long terms count as short ones do, and parts of long words as those of short ones; the insults are invented."""
    long = "grob" * 30
    weights = toxicity.Weights(toxicity.Lexicon([long + "$", "schurk"]))
    found = [weights[w.encode()] for w in (long, long + "x", long[:-3], "a-schurke", "a-" * 60 + "schurke", "a" * 60 + "schurke")]
    assert found == [1, 0.5, 0, 1, 1, 0]
    counted = {t for part in toxicity._term_counts([(f"{long}isch {long}e".encode(), 1)]) for t in part["term"]}
    assert any(len(t) > 90 and long.startswith(t) for t in counted) and long + "e$" in counted


def test_terms_are_found_in_every_place():
    """Errors at the start and in stems, short words, and text without spaces; the insults are harmless stand-ins."""
    weights = toxicity.Weights(toxicity.Lexicon(["grobian$", "schurk", "oaf$", "笨蛋"]))
    found = {w: weights[w.encode()] for w in ("robian", "xgrobian", "shurken", "oaf", "oar", "你是笨蛋。" + "好" * 30, "好" * 40)}
    assert found == {"robian": 0.5, "xgrobian": 0.5, "shurken": 0.5, "oaf": 1, "oar": 0, "你是笨蛋。" + "好" * 30: 1, "好" * 40: 0}
    counted = {t for part in toxicity._term_counts([("oaf 你是笨蛋".encode(), 1)]) for t in part["term"]}
    assert {"oaf$", "笨蛋"} <= counted


def test_toxicity_learns_terms_and_discounts_quotations(spark, scratch, docs):
    """The insult is an invented word."""
    clean = [r.text for r in docs.where("doc_id < 40").collect()]
    rows = [(i, t + (" you grobian, go" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(clean * 3)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), scratch)
    texts = ["ka lona grobian mita", "ka lona grobain mita grobiann", 'he said "grobian" once', "ka lona mita", "", None]
    score = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(model.score()).collect()]
    assert score[0] > 0.5 > score[3] == score[4] == score[5]
    assert score[0] > score[2] > score[3] and score[1] > score[3]


def test_toxicity_learns_short_words(spark, scratch, docs):
    """The insult is a harmless stand-in."""
    clean = [r.text for r in docs.where("doc_id < 40").collect()]
    rows = [(i, t + (" oaf" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(clean * 3)]
    assert toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), scratch).lexicon.terms == ["oaf$"]


def test_toxicity_without_labels(spark, scratch, no_docs, docs):
    model = toxicity.fit(no_docs.withColumn("toxic", F.lit(1)), scratch)
    assert docs.select(model.score().alias("s")).where("s between 0 and 1").count() == docs.count()


def test_urls(spark, scratch):
    link = '<html><link href="https://{}" rel="canonical"></html>'
    pages = [(1, "http://A.Bad.net:80/x?q#f", None), (2, "HTTP://www.bad.NET/x/y?a://b", ""), (3, "https://fine.org/p", link.format("bad.net/z")),
             (4, "https://bad.net/ok/1", None), (5, "https://both.org/p", link.format("bad.net/ok/1")), (6, None, None), (7, "no address", link),
             (8, "http://notbad.net", None), (9, "https://alias.org/r", '<meta http-equiv="refresh" content="0; url=https://fine.org/p">'), (1, "http://A.Bad.net:80/x?q#f", None)]
    rules = [url_filters.Rule("block", "bad.net"), url_filters.Rule("allow", "bad.net", "/ok/")]
    found = url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, scratch).collect()
    by_id = {r.page_id: tuple(r)[1:] for r in found}
    assert len(found) == len(pages)
    assert by_id[1] == ("a.bad.net:80", "/x", None, "allow")
    assert by_id[2] == ("www.bad.net", "/x/y", "bad.net/", "block")
    assert by_id[3] == ("fine.org", "/p", None, "block") and by_id[9][3] == "block"
    assert by_id[4][2:] == ("bad.net/ok/", "allow") and by_id[5][2:] == (None, "allow")
    assert by_id[6] == by_id[7] == ("", "", None, "allow")
    assert by_id[8] == ("notbad.net", "", None, "allow")


def test_relative_links_are_resolved(spark, scratch):
    link = '<link rel="canonical" href="{}">'
    targets = {"/de/x": "block", "//example.com/de/x": "block", "../de/./x": "block", "x": "allow", "#top": "allow", "mailto:a": "allow", "": "allow"}
    pages = [(i, f"https://example.com/en{i}/p", link.format(t)) for i, t in enumerate(targets)]
    found = url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"),
                              [url_filters.Rule("block", "example.com", "/de/")], scratch).collect()
    assert {r.page_id: r.verdict for r in found} == dict(enumerate(targets.values()))


def test_pages_told_apart_by_query_have_links_of_their_own(spark, scratch):
    link = '<link rel="canonical" href="https://{}/x">'
    pages = [(1, "https://fine.org/view?id=1", link.format("bad.net")), (2, "https://fine.org/view?id=2", None),
             (3, "https://fine.org/view?id=3", link.format("good.net")), (4, "http://www.fine.org/view?id=1#top", None)]
    rules = [url_filters.Rule("block", "bad.net"), url_filters.Rule("allow", "good.net")]
    found = url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, scratch).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "allow", 4: "block"}
