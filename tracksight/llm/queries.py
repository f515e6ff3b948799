"""The operators applied to the tables of a folder, each as a function of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksight.llm import chat_format, class_model, mixing, packing, periodic_runs, personal_data, quality_rules, ranked_search, repeats, simhash, toxicity, url_filters, vector_search
from tracksight.session import Scratch

LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder; Python workers will import this library from where the driver did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY)
    return spark.read.parquet(f"{root}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a class-based bigram model learned from six sevenths of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    scratch = Scratch(spark, "class-model")
    model = class_model.fit(docs.where("not held_out"), scratch)
    return class_model.score(docs, model, scratch).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in sequences of 2048 tokens; a piece's tokens are given by their checksum."""
    pieces = packing.pack(table(spark, root, "documents"), ranks_path(), Scratch(spark, "packing"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates (3-word shingles, at most 3 of 64 bits apart)."""
    found = simhash.near_duplicates(table(spark, root, "documents"), Scratch(spark, "simhash"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and checksum of the exact patterns' spans, and all spans, of every document."""
    found = table(spark, root, "documents").select("doc_id", personal_data.find().alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("found.base"), 256).alias("base_sha256"),
                        listed("found.all").alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, distances from the nearest language and verdict of every document."""
    docs = table(spark, root, "documents")
    judged = docs.select("doc_id", quality_rules.judge(quality_rules.references(docs)).alias("found"))
    return judged.select("doc_id", "found.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources brought nearer to equal size, shuffled; ``copy`` counts a document's repetitions."""
    return mixing.mix(table(spark, root, "documents"), Scratch(spark, "mixing")).select("row.*", "copy")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 13-word passages that documents of smaller ids have; its text is given by its checksum."""
    found = repeats.without_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = [url_filters.Rule("block", "net"), url_filters.Rule("allow", "example.net", "/en/"),
             url_filters.Rule("block", "example.com", "/de/"), url_filters.Rule("allow", "org", "/fr/")]
    return url_filters.judge(table(spark, root, "pages"), rules, Scratch(spark, "urls"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, in whole 64ths."""
    vectors = table(spark, root, "embeddings").select("vec_id", vector_search.quantized().alias("vector"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, Scratch(spark, "vectors"))
    return found.select("query_id", "rank", "vec_id", "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs.join(labels, "doc_id"), Scratch(spark, "toxicity"))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_runs(docs: DataFrame) -> DataFrame:
    """What each document repeats in place: number of runs, the one with most repetitions, and checksums of all runs and of the words left."""
    found = docs.select("doc_id", periodic_runs.collapse().alias("found"))
    # A quotient of whole numbers below 2**26 differs from every other such quotient as a double, too.
    most = F.array_max(F.transform("found.runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.kept", 256).alias("collapsed_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each benchmark passage best."""
    return ranked_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Chat records written in the template, then read back: counts and checksums of their turns and of what the loss covers."""
    chats = records.select("conv_id", chat_format.canonical_turns().alias("found")).select("conv_id", chat_format.formatted("found.turns").alias("chat"))
    read = chats.select("conv_id", "chat", chat_format.read_back().alias("back"))
    turns = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("back.learned", "")
    return read.select("conv_id", F.size("back.turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("chat.text").cast("long").alias("formatted_chars"))
