"""Full-text search over issues: a stored index of words, and BM25 scores from it.

The index has a row for each word of an issue, in parts by word.  A search opens only the parts
that hold its words, and within them Parquet skips what is sorted elsewhere, so its cost
follows how common the words are and not the size of the index.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracksight.operators.merge import attach_scalar
from tracksight.operators.staging import current_issues
from tracksight.plans.jobs import publishing
from tracksight.plans.warehouse import Warehouse

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """Longest runs of letters, accents and digits, in lower case; none for a null.

    A letter and its accent become one character where there is one (NFC), which Spark has no function for.
    """
    def composed(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    whole = F.pandas_udf(composed, StringType())(F.coalesce(text, F.lit("")))
    return F.transform(F.regexp_extract_all(whole, F.lit(WORD), 0), F.lower)


def with_counts(texts: DataFrame) -> DataFrame:
    """A row for each distinct word of a text, with ``times`` it stands there; ``words`` of each text are sorted.

    All of a text's words lie on its row, so they are counted there instead of grouping the words of all texts.
    """
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    placed = texts.where(F.size("words") > 0).withColumn("starts", starts)
    counts = F.transform("starts", lambda i, k: F.struct(
        F.get("words", i).alias("word"), (F.coalesce(F.get("starts", k + 1), F.size("words")) - i).cast("long").alias("times")))
    return placed.select("issue_id", "issue_key", F.size("words").alias("length"), F.inline(counts))


def index_issues(wh: Warehouse, landed: DataFrame) -> None:
    """Write and publish ``word_index`` and ``word_index_size`` for the summaries and comments of current issues."""
    bodies = F.transform("fields.comment.comments", lambda c: c["body"])
    texts = current_issues(landed).select(F.col("id").alias("issue_id"), F.col("key").alias("issue_key"),
                                          F.sort_array(words(F.concat_ws("\n", "fields.summary", bodies))).alias("words"))
    with publishing(wh):
        texts = wh.stash(texts)
        wh.write("word_index_size", texts.agg(F.count("*").alias("n_issues"), F.avg(F.size("words")).alias("mean_length")))
        wh.write_parts("word_index", with_counts(texts), "word", set(range(wh.parts)), order=["word"])


def search_texts(wh: Warehouse, searches: list[str]) -> DataFrame:
    """``search, issue_id, issue_key, score`` of every issue that holds any of a search's words.

    The score is the BM25 sum over the search's distinct words (k1 1.2, b 0.75).  A search without words finds nothing.
    """
    wanted = wh.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = wanted.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("_word")).collect()
    asked = wh.spark.createDataFrame(wanted, "search string, _word string")
    postings = wh.read("word_index", wh.parts_of(asked, "_word"), "word").where(F.col("word").isin([r["_word"] for r in wanted]))
    holding = postings.groupBy(F.col("word").alias("_held")).agg(F.count("*").alias("n"))
    weighed = attach_scalar(asked.join(holding, asked["_word"] == holding["_held"]), wh.read("word_index_size"))
    weighed = weighed.select("search", "_word", "mean_length", F.log(1 + (F.col("n_issues") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    hits = postings.join(F.broadcast(weighed), postings["word"] == weighed["_word"])
    share = F.col("times") * 2.2 / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length")))
    return hits.groupBy("search", "issue_id", "issue_key").agg(F.sum(F.col("weight") * share).alias("score"))
