"""From raw documents to training sequences: filter, deduplicate, mask, mix and pack.

Every stage takes ``(spark, docs, root)`` and returns the next one's documents;
``run`` writes and rereads them in between, so a lost executor costs one stage.
The last stage returns packed pieces.  Null and empty texts are rejected by the
first stage; an empty table stays one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksight.llm import mixing, packing, personal_data, quality_rules, simhash
from tracksight.llm.queries import ranks_path, table
from tracksight.session import Scratch


def reject_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.keep_one(docs, Scratch(spark, "simhash"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their weights; shuffle all."""
    return mixing.mix(docs, Scratch(spark, "mixing")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens."""
    return packing.pack(docs, ranks_path(), Scratch(spark, "packing"))


STAGES = [
    ("quality rules", reject_poor),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, root)).df
    return docs
