"""Admin-activity audit.

An *action* is an (actor, date) pair taken from a content or account row.
Two definitions exist and both are kept as data:

* ``RECENT_ACTION_SOURCES`` - the ten sources of the recent-activity audit.
  Its style-template edit branch tests the editor but credits the creator;
  ``credit_style_editor=True`` credits the editor instead.
* ``ALL_TIME_ACTION_SOURCES`` - the twelve sources of the role script, used at
  any date: every creator, and the editor of every row except invitations and
  folders.

Each table is scanned once: its sources become an array of structs that is
unpacked with ``inline``, instead of one scan per union branch.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.identity import identity_key
from custodian.functions.time import Instant, ts


@dataclass(frozen=True)
class ActionSource:
    """One action branch: rows of ``kinds`` (``None``: any kind; empty: accounts)
    give ``(actor_col, date_col)``, optionally only when ``guard_col`` is set."""
    name: str
    kinds: tuple[str, ...] | None
    actor_col: str
    date_col: str
    guard_col: str | None = None
    table: str = "content_items"
    action_set: str = ""


def tag_sources(**sets: tuple[ActionSource, ...]) -> tuple[ActionSource, ...]:
    """Several action definitions in one list, each action tagged with the
    name of its definition (column ``action_set``), so one scan serves all."""
    return tuple(replace(s, action_set=name) for name, sources in sets.items() for s in sources)


def _recent_sources(credit_style_editor: bool) -> tuple[ActionSource, ...]:
    style_actor = "modified_by" if credit_style_editor else "created_by"
    return (
        ActionSource("survey.created", ("survey",), "created_by", "created_at"),
        ActionSource("survey.modified", ("survey",), "modified_by", "modified_at"),
        ActionSource("invitation.created", ("invitation",), "created_by", "created_at"),
        ActionSource("styletemplate.created", ("styletemplate",), "created_by", "created_at"),
        ActionSource("styletemplate.modified", ("styletemplate",), style_actor, "modified_at",
                     guard_col="modified_by"),
        ActionSource("report.created", ("report",), "created_by", "created_at"),
        ActionSource("report.modified", ("report",), "modified_by", "modified_at"),
        ActionSource("contactgroup.created", ("contactgroup",), "created_by", "created_at"),
        ActionSource("contactgroup.modified", ("contactgroup",), "modified_by", "modified_at"),
        ActionSource("account.created", (), "created_by", "created_at", table="accounts"),
    )


RECENT_ACTION_SOURCES = _recent_sources(False)

ALL_TIME_ACTION_SOURCES = (
    ActionSource("created", None, "created_by", "created_at"),
    ActionSource("modified", None, "modified_by", "modified_at"),
    ActionSource("account.created", (), "created_by", "created_at", table="accounts"),
    ActionSource("account.modified", (), "modified_by", "modified_at", table="accounts"),
)
# Kinds whose editor is not an action in the all-time definition.
NO_EDIT_ACTION_KINDS = ("invitation", "folder")


def _unpivot(df: DataFrame, sources: tuple[ActionSource, ...], kind_sources: bool,
             since: Instant | None = None) -> DataFrame:
    kind = F.lower(F.col("kind")) if kind_sources else None
    if since is not None:
        # Only rows with some action date after ``since`` can qualify; this
        # disjunction of plain comparisons is pushed into the Parquet scan.
        dates = sorted({s.date_col for s in sources})
        recent = F.col(dates[0]) > ts(since)
        for d in dates[1:]:
            recent = recent | (F.col(d) > ts(since))
        df = df.filter(recent)
    structs = []
    for s in sources:
        name = F.lit(s.name)
        if kind_sources and s.name in ("created", "modified"):
            # All-time branches are named by the row's own kind.
            name = F.concat(kind, F.lit("." + s.name))
        cond = F.lit(True)
        if kind_sources and s.kinds is not None:
            cond = kind.isin(*s.kinds)
        if kind_sources and s.kinds is None and s.name == "modified":
            cond = ~kind.isin(*NO_EDIT_ACTION_KINDS)
        if s.guard_col:
            cond = cond & F.col(s.guard_col).isNotNull()
        structs.append(F.when(cond, F.struct(
            name.alias("source"), F.col(s.actor_col).alias("actor"), F.col(s.date_col).alias("at"),
            F.lit(s.action_set).alias("action_set"))))
    cols = sorted({c for s in sources for c in (s.actor_col, s.date_col, s.guard_col) if c}
                  | ({"kind"} if kind_sources else set()))
    return (df.select(*cols)
              .select(F.inline(F.array_compact(F.array(*structs))))
              .filter(F.col("actor").isNotNull()))


def admin_actions(content: DataFrame, accounts: DataFrame,
                  sources: tuple[ActionSource, ...] = ALL_TIME_ACTION_SOURCES,
                  since: Instant | None = None) -> DataFrame:
    """All actions ``(source, actor, at, action_set, actor_key)`` with a non-NULL actor.

    With ``since``, rows without any date after it are skipped in the scan;
    the caller still filters the actions themselves by date.
    """
    content_src = tuple(s for s in sources if s.table == "content_items")
    account_src = tuple(s for s in sources if s.table == "accounts")
    parts = []
    if content_src:
        parts.append(_unpivot(content, content_src, True, since))
    if account_src:
        parts.append(_unpivot(accounts, account_src, False, since))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("actor_key", identity_key("actor"))


def distinct_actors(actions: DataFrame) -> DataFrame:
    """One row per actor key, with its least spelling as ``actor``."""
    return actions.groupBy("actor_key").agg(F.min("actor").alias("actor"))


def recent_admin_actors(content: DataFrame, accounts: DataFrame, cutoff: Instant,
                        credit_style_editor: bool = False) -> DataFrame:
    """Actors with an action dated strictly after the cutoff (ten sources)."""
    acts = admin_actions(content, accounts, _recent_sources(credit_style_editor), since=cutoff)
    return distinct_actors(acts.filter(F.col("at") > ts(cutoff)))


def all_time_admin_actors(content: DataFrame, accounts: DataFrame) -> DataFrame:
    """Actors with any action at any date (twelve sources)."""
    return distinct_actors(admin_actions(content, accounts))


def last_admin_action(content: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per actor: number of actions (NULL dates included) and the latest date."""
    return admin_actions(content, accounts).groupBy("actor_key").agg(
        F.count("*").alias("n_actions"), F.max("at").alias("last_action_at"))


def admin_actions_by_month(content: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per calendar month and action source: actions and distinct actors."""
    acts = admin_actions(content, accounts).filter(F.col("at").isNotNull())
    return acts.groupBy(F.trunc(F.col("at").cast("date"), "month").alias("month"), "source").agg(
        F.count("*").alias("n_actions"), F.count_distinct("actor_key").alias("n_actors"))
