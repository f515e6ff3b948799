"""Text search against scoring every issue, and what a search reads."""

import math
import os
import re
import unicodedata

import pytest
import regex

from tracksight import queries as Q
from tracksight.operators import staging
from tracksight.plans import text_search
from tracksight.plans.warehouse import Warehouse
from tracksight.sources import landed


def _words(*texts):
    return [w for t in texts if t for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", t).lower())]


def test_search_equals_scoring_every_issue(spark, data_dir, tmp_path):
    issues = landed.read_issues(spark, os.path.join(data_dir, "odd"))
    bodies = {}
    for r in staging.issue_comments(issues).collect():
        bodies.setdefault(r["issue_id"], []).append(r["body"])
    texts = {r["issue_id"]: _words(r["summary"], *bodies.get(r["issue_id"], [])) for r in staging.stg_issues(issues).collect()}
    common = max({w for t in texts.values() for w in t}, key=lambda w: sum(w in t for t in texts.values()))
    # A composed and a decomposed accent are the same letter.
    searches = ["çelvan ka", "çelvan", "検証", f"{common.upper()}, {common}!", "", "!?", "absent9word"]
    mean = sum(map(len, texts.values())) / len(texts)
    expected = {}
    for search in searches:
        for word in set(_words(search)):
            n = sum(word in t for t in texts.values())
            for issue, text in texts.items():
                if f := text.count(word):
                    score = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
                    expected[search, issue] = expected.get((search, issue), 0) + score
    wh = Warehouse(spark, str(tmp_path))
    text_search.index_issues(wh, issues)
    found = text_search.search_texts(Warehouse(spark, str(tmp_path)), searches)
    assert {(r["search"], r["issue_id"]): r["score"] for r in found.collect()} == pytest.approx(expected)
    assert text_search.search_texts(wh, []).count() == text_search.search_texts(wh, ["!"]).count() == 0
    plan = text_search.search_texts(wh, [common])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[.*_part", plan) and re.search(r"PushedFilters: \[.*EqualTo\(word|PushedFilters: \[.*In\(word", plan)


def test_joining_bucketed_facts_moves_neither(spark, data_dir):
    report = Q.bucketed_marts(spark, os.path.join(data_dir, "sf0.001"))
    facts = {r["issue_id"]: r for r in report.collect()}
    moves = {}
    for r in Q._fct_transitions(spark, os.path.join(data_dir, "sf0.001")).collect():
        moves.setdefault(r["issue_id"], []).append(r["transition_field"])
    assert len(facts) == Q.stg_issues(spark, os.path.join(data_dir, "sf0.001")).count()
    assert all((r["changes"], r["status_changes"]) == (len(m := moves.get(i, [])), m.count("status")) for i, r in facts.items())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = report.select("issue_id")._jdf.queryExecution().analyzed().toString()
        database = re.search(r"spark_catalog\.(\w+)\.fct_issues_details", table)[1]
        issues, changes = spark.table(f"{database}.fct_issues_details"), spark.table(f"{database}.fct_transitions")
        plan = issues.join(changes, "issue_id").groupBy("issue_id").count()._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_words_are_counted_on_their_own_row(spark):
    texts = spark.createDataFrame([("1", "A-1", ["a", "a", "b", "c", "c", "c"]), ("2", "A-2", []), ("3", "A-3", ["c"])],
                                  "issue_id string, issue_key string, words array<string>")
    found = text_search.with_counts(texts)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", "A-1", 6, "a", 2), ("1", "A-1", 6, "b", 1), ("1", "A-1", 6, "c", 3), ("3", "A-3", 1, "c", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
