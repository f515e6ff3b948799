"""How things stood over time: versions of users and projects, daily workflow stages, weekly velocity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksight.functions import columns as C
from tracksight.functions.time import as_of_literal, parse_instant, utc_wall_clock
from tracksight.operators.current import latest_per_key
from tracksight.operators.staging import current_issues, issue_columns
from tracksight.settings import DEFAULT_SETTINGS, Settings


def versions(listings: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per version of each key: a version starts whenever any attribute differs from the listing before.

    Listings are taken in ``loaded_at`` order, one for each instant.  Only rows
    that start a version are numbered, so repeated listings cost one comparison.
    """
    in_time = Window.partitionBy(key).orderBy("loaded_at")
    values = F.struct(*attributes)
    seen = (listings.dropDuplicates([key, "loaded_at"])
            .withColumn("_first", F.row_number().over(in_time) == 1)
            .withColumn("_before", F.lag(values).over(in_time)))
    starts = seen.where(F.col("_first") | ~values.eqNullSafe(F.col("_before")))
    following = F.lead("loaded_at").over(in_time)
    return (starts.withColumn("version", F.row_number().over(in_time)).withColumn("_until", following)
            .select(key, "version", *attributes, utc_wall_clock("loaded_at").alias("valid_from_dttm"),
                    utc_wall_clock("_until").alias("valid_to_dttm"), F.col("_until").isNull().alias("is_current")))


def user_versions(users: DataFrame) -> DataFrame:
    return versions(users, "account_id", ["display_name", "email_address", "active", "time_zone"])


def project_versions(projects: DataFrame) -> DataFrame:
    flat = projects.withColumn("lead_account_id", F.col("lead.accountId"))
    return versions(flat, "id", ["key", "name", "description", "project_type_key", "lead_account_id"])


def dimension_history(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Validity periods of user and project versions in one relation."""
    period = ["version", "name", "valid_from_dttm", "valid_to_dttm", "is_current"]
    people = users.withColumnRenamed("display_name", "name")
    return (people.select(F.lit("user").alias("entity"), F.col("account_id").alias("entity_id"), *period)
            .unionByName(projects.select(F.lit("project").alias("entity"), F.col("id").alias("entity_id"), *period)))


def _name_at(names: Column, at: Column) -> Column:
    """The name valid at a time, of names in time order; before the first one began, the first."""
    begun = F.filter(names, lambda version: version["since"] <= at)
    return F.when(at.isNotNull(), F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(names, F.lit(1)))["name"])


def with_names_of_their_time(facts: DataFrame, history: DataFrame, at: str, names: dict[str, tuple[str, str]]) -> DataFrame:
    """Look up names as they were at each fact's time; ``names`` maps a new column to the entity and id column it is for.

    ``history`` is a ``dimension_history``.  An id's few versions travel as one sorted list, so each lookup is an equality
    join with one row per id, which Spark broadcasts or splits where an id is hot; facts are never compared with ranges.
    """
    lists = history.groupBy("entity", "entity_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("valid_from_dttm").alias("since"), "name"))).alias("_names"))
    for column, (entity, key) in names.items():
        own = lists.where(F.col("entity") == entity).select(F.col("entity_id").alias("_id"), "_names")
        facts = facts.join(own, facts[key] == own["_id"], "left").withColumn(column, _name_at(F.col("_names"), F.col(at))).drop("_id", "_names")
    return facts


def _status_moves() -> Column:
    """Dated status changes of an issue's own history, in time order: at, history, position, from, to."""
    def moves(history: Column) -> Column:
        return F.transform(history["items"], lambda item, position: F.struct(
            parse_instant(history["created"]).alias("at"), history["id"].alias("history"), position.alias("position"),
            item["field"].alias("field"), item["fromString"].alias("before"), item["toString"].alias("after")))

    with_items = F.filter("changelog.histories", lambda h: h["items"].isNotNull())
    dated = F.filter(F.flatten(F.transform(with_items, moves)), lambda m: (m["field"] == "status") & m["at"].isNotNull())
    return F.array_sort(dated)


def cumulative_flow(issues: DataFrame, as_of) -> DataFrame:
    """Issues of each project in each workflow stage at the end of every day, from creation to ``as_of``.

    Every issue only says on which days it enters and leaves a stage.  These
    changes are summed per day first; running totals and days without changes
    are then filled in on rows per project, stage and day.
    """
    today = as_of_literal(as_of).cast("date")
    stage = lambda status: C.workflow_stage(F.lit("status"), status)
    moved = current_issues(issues).select(
        F.col("fields.project.id").alias("project_id"), F.col("fields.status.name").alias("status"),
        parse_instant("fields.created").cast("date").alias("created"), F.coalesce(_status_moves(), F.array()).alias("moves"))
    moved = moved.where("created is not null")
    at_first = F.when(F.size("moves") > 0, F.try_element_at("moves", F.lit(1))["before"]).otherwise(F.col("status"))
    stays = F.concat(
        F.array(F.struct(F.col("created").alias("day"), stage(at_first).alias("stage"))),
        F.transform("moves", lambda m: F.struct(F.greatest(m["at"].cast("date"), F.col("created")).alias("day"),
                                                stage(m["after"]).alias("stage"))))
    stays = moved.select("project_id", stays.alias("stays")).select("project_id", "stays", F.posexplode("stays").alias("n", "stay"))
    left = F.try_element_at("stays", F.col("n") + 2)["day"]
    changes = stays.where(left.isNull() | (left > F.col("stay.day"))).select(
        "project_id", F.col("stay.stage").alias("workflow_stage"),
        F.explode(F.array(F.struct(F.col("stay.day").alias("day"), F.lit(1).alias("change")),
                          F.struct(left.alias("day"), F.lit(-1).alias("change")))).alias("c"))
    daily = changes.where(F.col("c.day") <= today).groupBy("project_id", "workflow_stage", F.col("c.day").alias("day")).agg(
        F.sum("c.change").alias("change"))
    in_time = Window.partitionBy("project_id", "workflow_stage").orderBy("day")
    totals = daily.select("project_id", "workflow_stage", "day", F.sum("change").over(in_time).alias("issues"),
                          F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), today).alias("through"))
    return totals.where("issues > 0").select(
        "project_id", F.explode(F.sequence("day", "through", F.expr("interval 1 day"))).alias("day"), "workflow_stage", "issues")


def project_velocity(details: DataFrame, as_of) -> DataFrame:
    """Issues each project resolved per week and how long they took, weeks without any included."""
    week = lambda instant: F.date_trunc("week", instant).cast("date")
    this_week = week(as_of_literal(as_of))
    resolved = details.where("resolution_date is not null").withColumn("week", week(F.col("resolution_date")))
    weekly = resolved.where(F.col("week") <= this_week).groupBy("project_id", "week").agg(
        F.count("*").alias("resolved_issues"), F.avg("days_to_resolution").alias("avg_days_to_resolution"))
    following = F.lead("week").over(Window.partitionBy("project_id").orderBy("week"))
    until = F.coalesce(F.date_sub(following, 7), this_week)
    filled = weekly.withColumn("until", until).select(
        "project_id", "resolved_issues", "avg_days_to_resolution",
        F.posexplode(F.sequence("week", "until", F.expr("interval 7 days"))).alias("n", "week"))
    first = F.col("n") == 0
    return filled.select("project_id", "week", F.when(first, F.col("resolved_issues")).otherwise(0).alias("resolved_issues"),
                         F.when(first, F.col("avg_days_to_resolution")).alias("avg_days_to_resolution"))


def kpi_history(issues: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Figures of every project as they stood at the end of each day on which issues were landed.

    A landed version counts from its day until a newer one of its issue arrives; late, replayed and repeated rows
    replace nothing.  Each version only says what it adds on its first day and takes away after its last, so the
    figures are running totals over rows per project and day, and no day's issues are ever listed again.
    Rows without a ``loaded_at`` were landed on no day and are left out.
    """
    order = ["_updated", "loaded_at", "load_id"]
    landed = issues.where("loaded_at is not null").withColumn("_day", utc_wall_clock("loaded_at").cast("date"))
    days = landed.agg(F.array_sort(F.collect_set("_day")).alias("_days"))
    of_day = latest_per_key(landed.withColumn("_updated", parse_instant("fields.updated")), ["id", "_day"], [F.col(c) for c in order])
    typed = issue_columns(of_day, ["_day", F.struct(*order).alias("_order")])

    in_time = Window.partitionBy("issue_id").orderBy("_day")
    newest_before = F.max("_order").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    newer = typed.withColumn("_before", newest_before).where(F.col("_before").isNull() | (F.col("_order") > F.col("_before")))
    following = newer.withColumn("_next", F.lead("_day").over(in_time))

    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    taken = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("resolution_date"))
    late_from = F.when(F.col("resolution_date").isNull() & F.col("due_date").isNotNull(), F.greatest("_day", F.date_add(F.col("due_date").cast("date"), 1))).when(
        F.col("resolution_date") > F.col("due_date"), F.col("_day"))
    none = F.lit(0).cast("long")

    def change(day: Column, sign: int, total=none, completed=none, overdue=none, resolved=none, micros=none) -> Column:
        return F.struct(day.alias("day"), (sign * total).alias("total"), (sign * completed).alias("completed"), (sign * overdue).alias("overdue"),
                        (sign * resolved).alias("resolved"), (sign * micros).cast("decimal(20,0)").alias("micros"))

    figures = {"total": F.lit(1).cast("long"), "completed": one(F.col("status_category").isin(*settings.project_done_labels)),
               "resolved": one(taken.isNotNull()), "micros": F.coalesce(taken, none)}
    late = F.when(F.col("_next").isNull() | (late_from < F.col("_next")), late_from)
    changes = F.array(change(F.col("_day"), 1, **figures), change(F.col("_next"), -1, **figures),
                      change(late, 1, overdue=F.lit(1).cast("long")),
                      change(F.when(late.isNotNull(), F.col("_next")), -1, overdue=F.lit(1).cast("long")))
    names = ["total", "completed", "overdue", "resolved", "micros"]
    daily = following.select("project_id", F.explode(changes).alias("c")).where("c.day is not null").groupBy(
        "project_id", F.col("c.day").alias("_from")).agg(*[F.sum(f"c.{n}").alias(n) for n in names])
    running = Window.partitionBy("project_id").orderBy("_from")
    totals = daily.select("project_id", "_from", F.lead("_from").over(running).alias("_until"), *[F.sum(n).over(running).alias(n) for n in names])
    within = F.filter("_days", lambda d: (d >= F.col("_from")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return totals.where("total > 0").crossJoin(F.broadcast(days)).select("*", F.explode(within).alias("day")).select(
        "day", "project_id", F.col("total").alias("total_issues"), F.col("completed").alias("completed_issues"),
        (F.col("completed") / F.col("total") * 100).alias("completion_percentage"), F.col("overdue").alias("overdue_issues"),
        F.col("resolved").alias("resolved_issues"),
        F.when(F.col("resolved") > 0, F.col("micros").cast("double") / F.col("resolved") / F.lit(86400e6)).alias("avg_days_to_resolution"))
