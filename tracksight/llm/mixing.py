"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture, divided by
its share of the characters at hand.  A document appears as often as a Poisson
variable with that mean says, so a source's expected size meets its target,
while the numbers for single documents are independent.  The variable comes
from inverting the Poisson distribution at a uniform number that is a hash of
seed, id and text: a rerun gives the same copies.  Rates above ``MAX_RATE`` are
drawn as the sum of several such variables.  The copies are then dealt
out and sorted by another hash, which shuffles the whole mixture.

Repeated rows get the same number of copies each.  Null sources form a source
of their own; every text counts one character more than it
has, so that sources of empty texts are mixed as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.llm.columns import per_row
from tracksight.session import Scratch

MAX_BROADCAST_SOURCES = 10_000
MAX_RATE = 1000.0


def poisson_steps(rate: float) -> list[float]:
    """The distribution function at 0, 1, 2, ...; as many of them lie at or below a uniform number as the variable says."""
    top = int(rate + 12 * np.sqrt(rate) + 20)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, top + 1)))])
    steps = np.cumsum(np.exp(np.arange(top + 1) * np.log(rate) - rate - log_factorial))
    return steps[steps < 1 - 1e-15].tolist()


def rates(docs: DataFrame, scratch: Scratch, targets: dict[str, float] | None = None, temperature: float = 0.7,
          epochs: float = 1.0) -> DataFrame:
    """``source, chars, rate``.  Sources missing in ``targets`` have the weight 0.

    Without targets, a source's weight is its number of characters to the power ``temperature``.
    ``epochs`` is the expected size of the mixture, in multiples of the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("chars"))
    if targets is None:
        weight = F.pow("chars", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for source, given in targets.items():
            weight = F.when(F.col("source") == source, float(given)).otherwise(weight)
    weighted = scratch.save(sizes.withColumn("weight", weight)).df
    chars, weights = weighted.agg(F.sum("chars"), F.sum("weight")).first()
    rate = F.col("weight") / F.col("chars") * (epochs * chars / weights) if weights else F.lit(0.0)
    return weighted.select("source", "chars", rate.alias("rate"))


def mix(docs: DataFrame, scratch: Scratch, targets: dict[str, float] | None = None, temperature: float = 0.7,
        epochs: float = 1.0, seed: int = 7) -> DataFrame:
    """The mixture in random order: ``row``, every row of ``docs`` as often as drawn, and its ``copy`` from 1."""
    own = rates(docs, scratch, targets, temperature, epochs).where("rate > 0")
    draws = F.greatest(F.ceil(F.col("rate") / MAX_RATE).cast("int"), F.lit(1))
    steps = own.select(F.col("source").alias("name"), draws.alias("draws"),
                       per_row(poisson_steps, "array<double>", F.col("rate") / draws).alias("steps"))
    if own.count() <= MAX_BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    drawn = docs.select(F.struct("*").alias("row")).join(steps, F.col("row.source").eqNullSafe(F.col("name")))

    def number(*hashed: Column | str) -> Column:
        return (F.xxhash64(*hashed).bitwiseAND(F.lit(2**53 - 1)) + 0.5) / float(2**53)

    def drawn_at(at: Column) -> Column:
        return F.size(F.filter("steps", lambda step: step <= at))

    uniform = number(F.lit(seed), "row.doc_id", "row.text")
    more = F.aggregate(F.sequence(F.lit(2), "draws"), F.lit(0), lambda n, k: n + drawn_at(number("uniform", k)))
    copies = drawn_at(F.col("uniform")) + F.when(F.col("draws") > 1, more).otherwise(0)
    order = F.xxhash64(F.lit(seed + 1), "uniform", "copy")
    return (drawn.withColumn("uniform", uniform).withColumn("copies", copies).where("copies > 0")
            .select("row", "uniform", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row", "copy"))
