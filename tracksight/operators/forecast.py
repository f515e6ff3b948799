"""How long issues take: shares still open after so many days, and days expected from each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksight.functions.time import as_of_literal
from tracksight.session import Scratch

DONE_STATUSES = ("Done", "Closed", "Resolved", "Completed")
DAY_MICROS = 86_400_000_000


def resolution_survival(issues: DataFrame, as_of) -> DataFrame:
    """Kaplan-Meier estimate per project: the share of issues not resolved after so many whole days.

    Open issues count for as long as they have been watched.  Issues are summed per project and day first, so running
    totals go over as many rows as there are days.
    """
    resolved = F.coalesce(F.col("resolution_date") <= as_of_literal(as_of), F.lit(False))
    until = F.when(resolved, F.col("resolution_date")).otherwise(as_of_literal(as_of))
    watched = issues.select("project_id", resolved.alias("resolved"), F.timestamp_diff("MICROSECOND", F.col("created_date"), until).alias("micros"))
    daily = watched.where("micros >= 0").groupBy("project_id", F.floor(F.col("micros") / DAY_MICROS).cast("int").alias("days")).agg(
        F.count("*").alias("issues"), F.count_if("resolved").alias("resolved"))
    at_least = Window.partitionBy("project_id").orderBy(F.desc("days"))
    so_far = Window.partitionBy("project_id").orderBy("days")
    ends = daily.withColumn("at_risk", F.sum("issues").over(at_least)).where("resolved > 0")
    return ends.select("project_id", "days", "at_risk", "resolved", F.product(1 - F.col("resolved") / F.col("at_risk")).over(so_far).alias("share_open"))


def _leading_to(moves: DataFrame, goal: DataFrame, scratch: Scratch) -> DataFrame:
    """Statuses of ``goal`` and all from which some chain of moves leads there."""
    reached = scratch.save(goal).df
    size = reached.count()
    while True:
        before = moves.join(reached, moves["after"] == reached["status"], "left_semi").select(F.col("before").alias("status"))
        wider = scratch.save(reached.union(before).distinct()).df
        if (now := wider.count()) == size:
            return reached
        reached, size = wider, now


def expected_days_to_done(transitions: DataFrame, scratch: Scratch) -> DataFrame:
    """Days that issues in each status still need on average, from how long they stay and where they go next.

    An absorbing Markov chain over statuses.  The days of the first 2, 4, 8, ... steps are summed by squaring the table of
    moves, until further steps add nothing.  All that repeats is a table of pairs of statuses, however many transitions there are.
    """
    stay = F.coalesce("time_in_previous_status", "days_since_creation")
    moves = transitions.where((F.col("transition_field") == "status") & stay.isNotNull() & F.col("from_value").isNotNull() & F.col("to_value").isNotNull())
    moves = scratch.save(moves.groupBy(F.col("from_value").alias("before"), F.col("to_value").alias("after")).agg(
        F.count("*").alias("n"), F.sum(stay).alias("days"))).df
    statuses = moves.select(F.explode(F.array("before", "after")).alias("status")).distinct()
    hopeful = _leading_to(moves, statuses.where(F.col("status").isin(*DONE_STATUSES)), scratch)

    counted = moves.where(~F.col("before").isin(*DONE_STATUSES)).join(hopeful, F.col("after") == hopeful["status"], "left_semi")
    stays = scratch.save(counted.groupBy(F.col("before").alias("status")).agg(
        F.sum("n").alias("departures"), (F.sum("days") / F.sum("n")).alias("avg_stay_days"))).df
    chances = counted.join(stays, counted["before"] == stays["status"]).where(~F.col("after").isin(*DONE_STATUSES)).select(
        "before", "after", (F.col("n") / F.col("departures")).alias("p"))
    expected, chances = stays.select("status", F.col("avg_stay_days").alias("days")), scratch.save(chances).df
    while True:
        later = chances.join(expected, chances["after"] == expected["status"]).groupBy("before").agg(F.sum(F.col("p") * F.col("days")).alias("more"))
        grown = scratch.save(expected.join(later, expected["status"] == later["before"], "left").select(
            "status", (F.col("days") + F.coalesce("more", F.lit(0.0))).alias("days"), F.coalesce("more", F.lit(0.0)).alias("more"))).df
        expected = grown.select("status", "days")
        if grown.where(F.abs("more") > F.abs("days") * 1e-14).isEmpty():
            break
        onward = chances.select(F.col("before").alias("middle"), F.col("after").alias("end"), F.col("p").alias("q"))
        chances = scratch.save(chances.join(onward, chances["after"] == onward["middle"]).groupBy("before", F.col("end").alias("after")).agg(
            F.sum(F.col("p") * F.col("q")).alias("p"))).df
    found = statuses.join(stays, "status", "left").join(expected, "status", "left")
    return found.select("status", F.coalesce("departures", F.lit(0)).alias("departures"), "avg_stay_days",
                        F.when(F.col("status").isin(*DONE_STATUSES), 0.0).otherwise(F.col("days")).alias("expected_days"))
