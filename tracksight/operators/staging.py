"""Staging relations: current, renamed and typed rows of the landed tables.

Issues are landed once per run and per change, so staging first keeps the
current version of every id (latest updated instant, then latest loaded_at)
and only then renames and types.  The change history and comments of an issue
travel inside its row, so the changelog and comment tables are exploded from
the current rows with no join: children of superseded versions can never leak
in, and no shuffle is needed beyond the one picking current versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksight.functions.time import date_midnight, parse_instant
from tracksight.operators.current import latest_per_key
from tracksight.sources import landed
from tracksight.settings import DEFAULT_SETTINGS, Settings

HISTORIES_PATH = "issues__changelog__histories"
ITEMS_PATH = "issues__changelog__histories__items"
COMMENTS_PATH = "issues__fields__comment__comments"


def child_row_id(parent_id, path: str, pos) -> Column:
    """Deterministic id of an array element: a digest of parent id, path and position."""
    parent = F.col(parent_id) if isinstance(parent_id, str) else parent_id
    position = F.col(pos) if isinstance(pos, str) else pos
    return F.when(position.isNotNull(),
                  F.md5(F.concat_ws("|", parent, F.lit(path), position.cast("string"))))


def current_issues(raw: DataFrame) -> DataFrame:
    """Current version of every landed issue id, still nested.

    Adds ``_updated`` (the parsed updated instant).  Ordering: updated instant
    (NULL lowest), then loaded_at, then load_id.
    """
    parsed = raw.withColumn("_updated", parse_instant("fields.updated"))
    return latest_per_key(parsed, ["id"], [F.col("_updated"), F.col("loaded_at"), F.col("load_id")])


STG_ISSUE_COLUMNS = [
    "issue_id", "issue_key", "summary", "issue_type", "issue_type_id", "status", "status_id",
    "status_category", "priority", "priority_id", "assignee_id", "assignee_name", "assignee_email",
    "reporter_id", "reporter_name", "reporter_email", "project_id", "project_key", "project_name",
    "created_date", "updated_date", "resolution_date", "due_date", "resolution", "_row_id",
]


def issue_columns(current: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Rename and type the fields of current issue rows (the stg_issues layout).

    ``keep`` names further columns of ``current`` carried along unchanged.
    """
    f = "fields."
    return current.select(
        F.col("id").alias("issue_id"),
        F.col("key").alias("issue_key"),
        F.col(f + "summary").alias("summary"),
        F.col(f + "issuetype.name").alias("issue_type"),
        F.col(f + "issuetype.id").alias("issue_type_id"),
        F.col(f + "status.name").alias("status"),
        F.col(f + "status.id").alias("status_id"),
        F.col(f + "status.statusCategory.name").alias("status_category"),
        F.col(f + "priority.name").alias("priority"),
        F.col(f + "priority.id").alias("priority_id"),
        F.col(f + "assignee.accountId").alias("assignee_id"),
        F.col(f + "assignee.displayName").alias("assignee_name"),
        F.col(f + "assignee.emailAddress").alias("assignee_email"),
        F.col(f + "reporter.accountId").alias("reporter_id"),
        F.col(f + "reporter.displayName").alias("reporter_name"),
        F.col(f + "reporter.emailAddress").alias("reporter_email"),
        F.col(f + "project.id").alias("project_id"),
        F.col(f + "project.key").alias("project_key"),
        F.col(f + "project.name").alias("project_name"),
        parse_instant(f + "created").alias("created_date"),
        F.col("_updated").alias("updated_date"),
        parse_instant(f + "resolutiondate").alias("resolution_date"),
        date_midnight(f + "duedate").alias("due_date"),
        F.col(f + "resolution.name").alias("resolution"),
        F.col("id").alias("_row_id"),
        *keep,
    )


def stg_issues(raw: DataFrame) -> DataFrame:
    """Current issues: one renamed and typed row per issue id."""
    return issue_columns(current_issues(raw))


def stg_users(raw: DataFrame) -> DataFrame:
    """Current users: the latest listing of every account id, text as landed."""
    cur = latest_per_key(raw, ["account_id"], [F.col("loaded_at"), F.col("load_id")])
    return cur.select("account_id", "display_name", "email_address", "active", "time_zone",
                      F.col("account_id").alias("_row_id"))


def stg_projects(raw: DataFrame) -> DataFrame:
    """Current projects: the latest listing of every project id, renamed."""
    cur = latest_per_key(raw, ["id"], [F.col("loaded_at"), F.col("load_id")])
    return project_columns(cur.select(
        "id", "key", "name", "description", "project_type_key",
        F.col("lead.accountId").alias("lead__account_id"),
        F.col("lead.displayName").alias("lead__display_name")))


def project_columns(flat: DataFrame) -> DataFrame:
    """stg_projects layout from flat project rows (id, key, name, lead__*)."""
    return flat.select(
        F.col("id").alias("project_id"),
        F.col("key").alias("project_key"),
        F.col("name").alias("project_name"),
        "description",
        F.col("lead__account_id").alias("project_lead_id"),
        F.col("lead__display_name").alias("project_lead_name"),
        "project_type_key",
        F.lit(None).cast("bigint").alias("api_issue_count"),
        F.lit(None).cast("timestamp_ntz").alias("last_issue_update_time"),
        F.col("id").alias("_row_id"),
    )


STG_CHANGELOG_COLUMNS = ["history_id", "issue_row_id", "author_id", "change_date", "field",
                         "from_string", "to_string", "history_row_id", "item_row_id"]


def explode_changelog(current: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """One row per changed field of each history of the given current issues.

    A history with a NULL or empty item list keeps one row with NULL field.
    ``carry`` names extra columns of ``current`` copied onto every row.
    """
    hist = current.select(
        F.col("id").alias("issue_row_id"), *carry,
        F.posexplode(F.col("changelog.histories")).alias("_hpos", "_h"))
    items = hist.select(
        "*", F.posexplode_outer(F.col("_h.items")).alias("_ipos", "_item"))
    history_row_id = child_row_id("issue_row_id", HISTORIES_PATH, "_hpos")
    return items.select(
        F.col("_h.id").alias("history_id"),
        "issue_row_id",
        F.col("_h.author.accountId").alias("author_id"),
        parse_instant("_h.created").alias("change_date"),
        F.col("_item.field").alias("field"),
        F.col("_item.fromString").alias("from_string"),
        F.col("_item.toString").alias("to_string"),
        history_row_id.alias("history_row_id"),
        child_row_id(history_row_id, ITEMS_PATH, F.col("_ipos")).alias("item_row_id"),
        F.col("_ipos").alias("item_pos"),
        *carry,
    )


def stg_changelog(raw: DataFrame) -> DataFrame:
    """One row per changed field of each changelog history of current issues."""
    return explode_changelog(current_issues(raw)).select(*STG_CHANGELOG_COLUMNS)


def tracked_changes(changelog: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Changelog rows of the tracked fields (exact, case-sensitive match)."""
    return changelog.where(F.col("field").isin(*settings.tracked_fields))


ISSUE_CONTEXT = {
    "issue_key": "issue_key", "issue_id": "issue_id", "project_id": "project_id",
    "assignee_id": "assignee_id", "reporter_id": "reporter_id", "issue_type": "issue_type",
    "priority": "priority", "issue_created_date": "created_date",
    "issue_resolution_date": "resolution_date",
}


def changes_with_issue(changes: DataFrame, issues: DataFrame) -> DataFrame:
    """Tracked changes joined (inner) to the current values of their issue."""
    ctx = issues.select(*[F.col(src).alias(dst) for dst, src in ISSUE_CONTEXT.items()])
    return changes.join(ctx, changes["issue_row_id"] == ctx["issue_id"], "inner")


def changes_with_issue_nested(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Same rows as ``changes_with_issue`` built from landed issues.

    The history of a current issue is on its own row, so the issue's values are
    copied onto each change while exploding instead of joining back.
    """
    return changes_of_current(current_issues(raw), settings)


def changes_of_current(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``changes_with_issue_nested`` of rows that are known to be one per issue."""
    flat = current.select(
        "id", "changelog",
        F.col("key").alias("issue_key"), F.col("id").alias("issue_id"),
        F.col("fields.project.id").alias("project_id"),
        F.col("fields.assignee.accountId").alias("assignee_id"),
        F.col("fields.reporter.accountId").alias("reporter_id"),
        F.col("fields.issuetype.name").alias("issue_type"),
        F.col("fields.priority.name").alias("priority"),
        parse_instant("fields.created").alias("issue_created_date"),
        parse_instant("fields.resolutiondate").alias("issue_resolution_date"))
    carry = list(ISSUE_CONTEXT)
    return tracked_changes(explode_changelog(flat, carry), settings)


CHANGES_WITH_ISSUE_COLUMNS = ["history_id", "issue_row_id", "author_id", "change_date", "field", "from_string",
                              "to_string", *[c for c in ISSUE_CONTEXT]]

STG_USERS_DDL = ("account_id string, display_name string, email_address string, active boolean, "
                 "time_zone string, _row_id string")
STG_PROJECTS_DDL = ("project_id string, project_key string, project_name string, description string, "
                    "project_lead_id string, project_lead_name string, project_type_key string, "
                    "api_issue_count bigint, last_issue_update_time timestamp_ntz, _row_id string")


def optional_users(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """stg_users, or an empty relation of its schema when the source is switched off.

    When switched off the landed table is not read at all; marts built on the
    empty relation keep their rows with NULL user names and profiles.
    """
    if enabled:
        return stg_users(landed.read_users(spark, root))
    return spark.createDataFrame([], STG_USERS_DDL)


def optional_projects(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """stg_projects, or an empty relation of its schema when switched off."""
    if enabled:
        return stg_projects(landed.read_projects(spark, root))
    return spark.createDataFrame([], STG_PROJECTS_DDL)


def attributed_rows(raw: DataFrame) -> DataFrame:
    """Rows attributed to a person: issues by assignee and by reporter, changed fields by author.

    All of them lie on the current issue's own row, so issues are read once.
    """
    def row(role: str, user: Column, record: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), user.alias("user_id"), record.alias("record_id"))

    def changes(history: Column) -> Column:
        return F.array_repeat(row("author", history["author"]["accountId"], history["id"]), F.greatest(F.size(history["items"]), F.lit(1)))

    people = F.array(row("assignee", F.col("fields.assignee.accountId"), F.col("id")),
                     row("reporter", F.col("fields.reporter.accountId"), F.col("id")))
    authors = F.coalesce(F.flatten(F.transform("changelog.histories", changes)), F.array())
    rows = current_issues(raw).select(F.explode(F.concat(people, authors)).alias("_r")).select("_r.*")
    return rows.where("user_id is not null")


def comments_of(current: DataFrame) -> DataFrame:
    """Comment child rows of current issues: one per element of fields.comment.comments."""
    rows = current.select(F.col("id").alias("issue_id"),
                          F.posexplode(F.col("fields.comment.comments")).alias("pos", "_c"))
    return rows.select(
        F.col("_c.id").alias("comment_id"), "issue_id", F.col("pos").cast("int").alias("pos"),
        F.col("_c.author.accountId").alias("author_id"), F.col("_c.body").alias("body"),
        parse_instant("_c.created").alias("created"), parse_instant("_c.updated").alias("updated"))


def issue_comments(raw: DataFrame) -> DataFrame:
    """The comment table of current issues (comments of older versions are not output)."""
    return comments_of(current_issues(raw))


def open_issue_filter(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Issues whose status category is not a done label (NULL counts as open)."""
    cat = F.col("fields.status.statusCategory.name")
    return cat.isNull() | ~cat.isin(*settings.open_excluded_labels)


def dependent_comments(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Comments of open current issues, with the parent's id and key copied in.

    The parent selection and the child rows come from the same current issue
    row, so the dependent resource is a filter and an explode, not a join.
    """
    cur = current_issues(raw).where(open_issue_filter(settings))
    rows = cur.select(F.col("id").alias("_issues_id"), F.col("key").alias("_issues_key"),
                      F.explode(F.col("fields.comment.comments")).alias("_c"))
    return rows.select(F.col("_c.id").alias("comment_id"), F.col("_c.author.accountId").alias("author_id"),
                       F.col("_c.body").alias("body"), parse_instant("_c.created").alias("created"),
                       "_issues_id", "_issues_key")
