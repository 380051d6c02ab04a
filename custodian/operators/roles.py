"""Roles: current holders, reassignment from activity, demotion and groups.

Identities compare as keys (lower-cased, trailing blanks removed, domains
kept) and role names compare without case.  Role ids are always looked up in
the catalog by name, so custom catalogs work.  The catalog is a small
dimension: the planner broadcasts it when its statistics are under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks the
real size at run time, so no hint forces a broadcast of unknown size.  The
keep list comes from the caller and is broadcast explicitly.  Every other
join is on identity keys that are deduplicated before joining.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.identity import identity_key
from custodian.functions.time import Instant, ts
from custodian.operators.audit import (
    ALL_TIME_ACTION_SOURCES, RECENT_ACTION_SOURCES, admin_actions, recent_admin_actors, tag_sources,
)
from custodian.schemas import ADMIN_ROLES, BASIC_ROLES, GRANTED_ADMIN_ROLES, KEEP

BUCKETS = ("admins_before", "respondents_before", "keep", "admins_after", "respondents_after")


def _lower_names(names: Iterable[str]) -> list[str]:
    return [n.lower() for n in names]


def role_ids(catalog: DataFrame, role_names: Iterable[str]) -> DataFrame:
    """Catalog rows ``(role_id, role_name)`` whose name is listed, without case."""
    return catalog.filter(F.lower("role_name").isin(*_lower_names(role_names)))


def keep_keys(spark: SparkSession, keep: Iterable[str] = KEEP) -> DataFrame:
    """The keep list as identity keys; built from literals, its size is the argument's."""
    listed = F.array(*[F.lit(k) for k in keep]).cast("array<string>")
    df = spark.range(1).select(F.explode(listed).alias("identity"))
    return F.broadcast(df.select(identity_key("identity").alias("identity_key"))
                       .filter(F.col("identity_key").isNotNull()).distinct())


def role_members(identity_roles: DataFrame, catalog: DataFrame, role_names: Iterable[str]) -> DataFrame:
    """Distinct keys holding any of ``role_names``."""
    return (identity_roles.join(role_ids(catalog, role_names).select("role_id"), "role_id", "left_semi")
            .select(identity_key("unique_identifier").alias("identity_key"))
            .filter(F.col("identity_key").isNotNull()).distinct())


def recent_logins(logins: DataFrame, ids: DataFrame, cutoff: Instant) -> DataFrame:
    """Sign-in rows after the cutoff of the given identities, not deduplicated."""
    keys = ids.select(identity_key("unique_identifier").alias("_key")).distinct()
    return (logins.filter(F.col("last_login") > ts(cutoff))
            .withColumn("_key", identity_key("unique_identifier"))
            .join(keys, "_key", "left_semi").drop("_key"))


class RoleChange:
    """The id sets of a role reassignment, computed once and shared by the
    preview, the new role table and the grant and revoke lists.

    Accounts, sign-ins, all-time actors and the keep list are reduced to
    tagged keys in one aggregation and joined, key by key, with the role ids
    each key holds (bounded by the catalog).  Each of the five sets is a
    filter of that status table, and the new, granted and revoked role rows
    are array differences on it.
    """

    def __init__(self, spark: SparkSession, identity_roles: DataFrame, catalog: DataFrame,
                 logins: DataFrame, accounts: DataFrame, content: DataFrame,
                 cutoff: Instant, keep: Iterable[str] = KEEP,
                 admin_roles: Iterable[str] = ADMIN_ROLES, basic_roles: Iterable[str] = BASIC_ROLES):
        self.identity_roles = identity_roles
        self.catalog = catalog
        self.keep = keep_keys(spark, keep)
        self.status = role_status(identity_roles, catalog, logins, accounts, content, cutoff, self.keep,
                                  admin_roles, basic_roles)
        st = self.status
        self.admins_before = st.filter("has_admin_role").select("identity_key")
        self.respondents_before = st.filter("has_basic_role AND NOT has_admin_role").select("identity_key")
        # The targets use the original keep list; admins are protected afterwards.
        self.admins_after = st.filter(_ADMIN_AFTER).select("identity_key")
        self.respondents_after = st.filter(_RESPONDENT_AFTER).select("identity_key")

    def preview(self) -> DataFrame:
        """``(bucket, identity_key)`` over the five sets, from one pass over the status table."""
        buckets = F.array_compact(F.array(
            F.when(F.col("has_admin_role"), F.lit("admins_before")),
            F.when(F.col("has_basic_role") & ~F.col("has_admin_role"), F.lit("respondents_before")),
            F.when(F.col("kept"), F.lit("keep")),
            F.when(F.expr(_ADMIN_AFTER), F.lit("admins_after")),
            F.when(F.expr(_RESPONDENT_AFTER), F.lit("respondents_after"))))
        return self.status.select(F.explode(buckets).alias("bucket"), "identity_key")

    def promotions(self) -> DataFrame:
        """Target admins holding no admin role today, with their last sign-in."""
        return self.status.filter(f"({_ADMIN_AFTER}) AND NOT has_admin_role").select("identity_key", "last_login")

    def inactive_admins_kept(self, admin_role_ids: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
        """Current admins listed as respondents after, with their admin role ids."""
        ids = F.array(*[F.lit(i) for i in admin_role_ids])
        return self.status.filter(f"has_admin_role AND ({_RESPONDENT_AFTER})").select(
            "identity_key", F.array_sort(F.array_intersect("role_ids", ids)).alias("admin_role_ids"))

    def _with_new_ids(self, protect_admins: bool, admin_grant: Iterable[str],
                      basic_grant: Iterable[str]) -> DataFrame:
        empty = F.array().cast("array<int>")
        protected = F.col("kept") | F.col("has_admin_role") if protect_admins else F.col("kept")
        grants = (F.when(F.expr(_ADMIN_AFTER), _role_id_array(self.catalog, admin_grant))
                  .when(F.expr(_RESPONDENT_AFTER), _role_id_array(self.catalog, basic_grant))
                  .otherwise(empty))
        kept = F.when(protected, F.col("role_ids")).otherwise(empty)
        return self.status.withColumn("new_ids", F.array_union(kept, grants))

    def new_roles(self, protect_admins: bool = True,
                  admin_grant: Iterable[str] = GRANTED_ADMIN_ROLES,
                  basic_grant: Iterable[str] = BASIC_ROLES) -> DataFrame:
        """Distinct ``(identity_key, role_id)`` after the reassignment; rows with
        a NULL identity are kept as they are."""
        keyed = self._with_new_ids(protect_admins, admin_grant, basic_grant).select(
            "identity_key", F.explode("new_ids").alias("role_id"))
        null_rows = (self.identity_roles.filter(F.col("unique_identifier").isNull())
                     .select(F.lit(None).cast("string").alias("identity_key"), "role_id").distinct())
        return keyed.unionByName(null_rows)

    def rows_to_revoke(self, protect_admins: bool = True,
                       admin_grant: Iterable[str] = GRANTED_ADMIN_ROLES,
                       basic_grant: Iterable[str] = BASIC_ROLES) -> DataFrame:
        s = self._with_new_ids(protect_admins, admin_grant, basic_grant)
        gone = s.select("identity_key", F.explode(F.array_except("role_ids", "new_ids")).alias("role_id"))
        return _with_role_name(gone, self.catalog)

    def rows_to_grant(self, protect_admins: bool = True,
                      admin_grant: Iterable[str] = GRANTED_ADMIN_ROLES,
                      basic_grant: Iterable[str] = BASIC_ROLES) -> DataFrame:
        s = self._with_new_ids(protect_admins, admin_grant, basic_grant)
        added = s.select("identity_key", F.explode(F.array_except("new_ids", "role_ids")).alias("role_id"))
        return _with_role_name(added, self.catalog)


_ADMIN_AFTER = "recent_login AND is_actor AND NOT kept"
_RESPONDENT_AFTER = "has_account AND NOT (recent_login AND is_actor) AND NOT kept"
_FLAGS = ("has_account", "recent_login", "is_actor", "kept")


def _tagged(df: DataFrame, key: F.Column, last_login: F.Column | None = None, **flags: F.Column) -> DataFrame:
    cols = [F.coalesce(flags[f], F.lit(False)).alias(f) if f in flags else F.lit(False).alias(f) for f in _FLAGS]
    login = last_login if last_login is not None else F.lit(None).cast("timestamp_ntz")
    return df.select(key.alias("identity_key"), *cols, login.alias("last_login"))


def _with_held_roles(activity: DataFrame, held: DataFrame) -> DataFrame:
    """One row per key of either side; keys without role rows have an empty ``role_ids``.

    Both sides hold one row per key and are already dealt out by it, so the
    join moves nothing.  Only role rows are ever collected into sets; sign-ins
    and actions, of which one key may have very many, are plain maxima.
    """
    return activity.join(held, "identity_key", "full_outer").withColumn(
        "role_ids", F.coalesce("role_ids", F.array().cast("array<int>")))


def role_status(identity_roles: DataFrame, catalog: DataFrame, logins: DataFrame, accounts: DataFrame,
                content: DataFrame, cutoff: Instant, keep: DataFrame,
                admin_roles: Iterable[str] = ADMIN_ROLES, basic_roles: Iterable[str] = BASIC_ROLES) -> DataFrame:
    """One row per identity key with the flags the reassignment needs, the
    role ids the key holds and its last sign-in."""
    names = catalog.select("role_id", F.lower("role_name").alias("_name"))
    named = {"has_admin_role": admin_roles, "has_basic_role": basic_roles}
    held = (_key_roles(identity_roles).join(names, "role_id", "left").groupBy("identity_key").agg(
        *[F.max(F.col("_name").isin(*_lower_names(roles))).alias(flag) for flag, roles in named.items()],
        F.sort_array(F.collect_set("role_id")).alias("role_ids")))
    parts = [
        _tagged(accounts, identity_key("unique_identifier"), has_account=F.lit(True)),
        _tagged(logins, identity_key("unique_identifier"), last_login=F.col("last_login"),
                recent_login=F.col("last_login") > ts(cutoff)),
        _tagged(admin_actions(content, accounts), F.col("actor_key"), is_actor=F.lit(True)),
        _tagged(keep, F.col("identity_key"), kept=F.lit(True)),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    activity = (tagged.filter(F.col("identity_key").isNotNull())
                .groupBy("identity_key").agg(*[F.max(f).alias(f) for f in _FLAGS],
                                             F.max("last_login").alias("last_login")))
    status = _with_held_roles(activity, held)
    return status.withColumns({f: F.coalesce(f, F.lit(False)) for f in (*named, *_FLAGS)})


def _role_id_array(catalog: DataFrame, role_names: Iterable[str]) -> F.Column:
    """The sorted ids of the named roles as a scalar subquery (bounded by the catalog)."""
    ids = role_ids(catalog, role_names).agg(F.sort_array(F.collect_set("role_id")).alias("_ids"))
    return ids.select(F.coalesce(F.col("_ids"), F.array().cast("array<int>"))).scalar()


def _with_role_name(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    names = catalog.select("role_id", "role_name").distinct()
    return pairs.join(names, "role_id", "left").select("identity_key", "role_id", "role_name")


def grant_roles(keys: DataFrame, catalog: DataFrame, role_names: Iterable[str]) -> DataFrame:
    """One row per key and named role.  The role ids are gathered into one
    array per catalog (bounded by the catalog size) and exploded per key."""
    return keys.select("identity_key", F.explode(_role_id_array(catalog, role_names)).alias("role_id"))


# Demotion --------------------------------------------------------------------

def demotion_candidates(accounts: DataFrame, content: DataFrame, cutoff: Instant,
                        keep: DataFrame, credit_style_editor: bool = False) -> DataFrame:
    """Accounts with a non-empty id, no recent admin-like action, not kept."""
    actors = recent_admin_actors(content, accounts, cutoff, credit_style_editor).select(
        F.col("actor_key").alias("identity_key"))
    acc = accounts.filter(F.length("unique_identifier") > 0).withColumn(
        "identity_key", identity_key("unique_identifier"))
    return (acc.join(actors, "identity_key", "left_anti").join(keep, "identity_key", "left_anti")
            .select("unique_identifier", "email", "phone_sms", "status", "is_email_verified"))


def replace_roles(identity_roles: DataFrame, ids: DataFrame, catalog: DataFrame,
                  role_names: Iterable[str]) -> DataFrame:
    """Distinct ``(identity_key, role_id)`` where each listed key holds exactly
    the named roles and every other pair (NULL keys too) is unchanged."""
    keys = ids.select(identity_key("unique_identifier").alias("identity_key")).distinct()
    ir = identity_roles.select(identity_key("unique_identifier").alias("identity_key"), "role_id")
    untouched = ir.join(keys, "identity_key", "left_anti")
    return untouched.unionByName(grant_roles(keys, catalog, role_names)).distinct()


def role_replacement_requests(candidates: DataFrame, role_names: Iterable[str]) -> DataFrame:
    """One ``PUT /api/v1/contacts/<id>/roles`` per candidate, body a JSON array of names."""
    body = F.to_json(F.array(*[F.lit(n) for n in role_names]))
    return candidates.select(
        F.lit("replace_roles").alias("step"), F.lit("PUT").alias("method"),
        F.concat(F.lit("/api/v1/contacts/"), F.col("unique_identifier"), F.lit("/roles")).alias("resource"),
        body.alias("body"), "unique_identifier")


# Reviews ---------------------------------------------------------------------

def classify_admin_status(accounts: DataFrame, admin_roles: Iterable[str] = ADMIN_ROLES) -> DataFrame:
    """Adds ``is_admin``: the roles array, without case and NULL elements, meets
    the admin roles.  NULL roles give NULL, an empty array false."""
    names = F.array(*[F.lit(n) for n in _lower_names(admin_roles)])
    held = F.transform(F.array_compact("roles"), lambda r: F.lower(r))
    return accounts.withColumn("is_admin", F.arrays_overlap(held, names))


def active_users_by_status(accounts: DataFrame, logins: DataFrame, cutoff: Instant,
                           admin_roles: Iterable[str] = ADMIN_ROLES) -> DataFrame:
    """``(unique_identifier, last_login, is_admin)`` per account and recent sign-in row."""
    acc = classify_admin_status(accounts, admin_roles).filter(F.col("is_admin").isNotNull()).select(
        "unique_identifier", "is_admin", identity_key("unique_identifier").alias("_key"))
    recent = logins.filter(F.col("last_login") > ts(cutoff)).select(
        identity_key("unique_identifier").alias("_key"), "last_login")
    return acc.join(recent, "_key").select("unique_identifier", "last_login", "is_admin")


def _key_roles(identity_roles: DataFrame) -> DataFrame:
    return (identity_roles.select(identity_key("unique_identifier").alias("identity_key"), "role_id")
            .filter(F.col("identity_key").isNotNull()))


def identity_facts(identity_roles: DataFrame, logins: DataFrame, content: DataFrame, accounts: DataFrame,
                   cutoff: Instant, recent_sources=None) -> DataFrame:
    """Per identity key: held role ids, last sign-in, whether one is after the
    cutoff, last admin-like action of any date, and whether one is recent.

    Sign-ins and actions are reduced to maxima in one aggregation, map-side
    first, so a key that holds a large share of them is no burden.
    """
    c = ts(cutoff)
    null_ts, no = F.lit(None).cast("timestamp_ntz"), F.lit(False)

    def part(df, key, login=null_ts, recent_login=no, action=null_ts, recent_action=no):
        return df.select(key.alias("identity_key"), login.alias("last_login"),
                         recent_login.alias("recent_login"), action.alias("last_action_at"),
                         recent_action.alias("recent_actor"))

    # One scan of the content and account tables serves both definitions.
    acts = admin_actions(content, accounts, tag_sources(
        all=ALL_TIME_ACTION_SOURCES, recent=recent_sources or RECENT_ACTION_SOURCES))
    is_all, is_recent = F.col("action_set") == "all", F.col("action_set") == "recent"
    tagged = (part(logins, identity_key("unique_identifier"), login=F.col("last_login"),
                   recent_login=F.coalesce(F.col("last_login") > c, no))
              .unionByName(part(acts, F.col("actor_key"), action=F.when(is_all, F.col("at")),
                                recent_action=F.coalesce(is_recent & (F.col("at") > c), no))))
    activity = tagged.filter(F.col("identity_key").isNotNull()).groupBy("identity_key").agg(
        F.max("last_login").alias("last_login"), F.max("recent_login").alias("recent_login"),
        F.max("last_action_at").alias("last_action_at"), F.max("recent_actor").alias("recent_actor"))
    held = _key_roles(identity_roles).groupBy("identity_key").agg(
        F.sort_array(F.collect_set("role_id")).alias("role_ids"))
    return _with_held_roles(activity, held)


def _accounts_with_facts(accounts: DataFrame, facts: DataFrame) -> DataFrame:
    acc = accounts.select("unique_identifier", identity_key("unique_identifier").alias("identity_key"))
    return acc.join(facts, "identity_key", "left")


def access_review(accounts: DataFrame, facts: DataFrame,
                  admin_role_ids: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """One line per account: role ids, admin status, last sign-in, last action."""
    out = _accounts_with_facts(accounts, facts)
    role_arr = F.coalesce(F.col("role_ids"), F.array().cast("array<int>"))
    admin_ids = F.array(*[F.lit(i) for i in admin_role_ids])
    return out.select(
        "unique_identifier", role_arr.alias("role_ids"),
        F.arrays_overlap(role_arr, admin_ids).alias("is_admin"),
        "last_login", "last_action_at", F.coalesce(F.col("recent_actor"), F.lit(False)).alias("recent_actor"))


def dormant_accounts(accounts: DataFrame, facts: DataFrame,
                     admin_role_ids: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Accounts with no sign-in and no admin-like action after the cutoff."""
    out = _accounts_with_facts(accounts, facts).filter(
        ~F.coalesce(F.col("recent_login"), F.lit(False)) & ~F.coalesce(F.col("recent_actor"), F.lit(False)))
    role_arr = F.coalesce(F.col("role_ids"), F.array().cast("array<int>"))
    admin_ids = F.array(*[F.lit(i) for i in admin_role_ids])
    return out.select("unique_identifier", "last_login",
                      F.arrays_overlap(role_arr, admin_ids).alias("holds_admin_role"))


def role_holder_counts(catalog: DataFrame, identity_roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per catalogued role: distinct holders and those with an account."""
    holders = _key_roles(identity_roles).distinct()
    acc_keys = accounts.select(identity_key("unique_identifier").alias("identity_key")).distinct() \
        .withColumn("_has_account", F.lit(True))
    counts = holders.join(acc_keys, "identity_key", "left").groupBy("role_id").agg(
        F.count("*").alias("n_holders"), F.count_if(F.col("_has_account").isNotNull()).alias("n_with_account"))
    return catalog.select("role_id", "role_name").join(counts, "role_id", "left").select(
        "role_id", "role_name", F.coalesce("n_holders", F.lit(0)).alias("n_holders"),
        F.coalesce("n_with_account", F.lit(0)).alias("n_with_account"))


def role_source_drift(accounts: DataFrame, identity_roles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accounts whose contact-side role names differ from the role table's."""
    names = catalog.select("role_id", F.lower("role_name").alias("name"))
    table_side = (_key_roles(identity_roles).join(names, "role_id")
                  .groupBy("identity_key").agg(F.collect_set("name").alias("_table")))
    acc = accounts.filter(F.col("roles").isNotNull()).select(
        "unique_identifier", identity_key("unique_identifier").alias("identity_key"),
        F.array_distinct(F.transform(F.array_compact("roles"), lambda r: F.lower(r))).alias("_contact"))
    j = acc.join(table_side, "identity_key", "left").withColumn(
        "_table", F.coalesce("_table", F.array().cast("array<string>")))
    out = j.select("unique_identifier",
                   F.array_sort(F.array_except("_contact", "_table")).alias("only_in_contact"),
                   F.array_sort(F.array_except("_table", "_contact")).alias("only_in_roles_table"))
    return out.filter((F.size("only_in_contact") > 0) | (F.size("only_in_roles_table") > 0))


def orphan_role_assignments(identity_roles: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct role pairs with no account, no catalogued role, or no identity."""
    pairs = identity_roles.groupBy("unique_identifier", "role_id").agg(F.count("*").alias("n_rows"))
    acc_keys = accounts.select(identity_key("unique_identifier").alias("_key")).distinct() \
        .withColumn("_has_account", F.lit(True))
    cat = catalog.select("role_id").distinct().withColumn("_known_role", F.lit(True))
    j = (pairs.withColumn("_key", identity_key("unique_identifier"))
         .join(acc_keys, "_key", "left").join(cat, "role_id", "left"))
    problem = (F.when(F.col("unique_identifier").isNull(), F.lit("null_identity"))
               .when(F.col("_has_account").isNull(), F.lit("unknown_identity"))
               .when(F.col("_known_role").isNull(), F.lit("unknown_role")))
    return j.select("unique_identifier", "role_id", problem.alias("problem"), "n_rows").filter(
        F.col("problem").isNotNull())


def role_group_members(identity_roles: DataFrame, catalog: DataFrame, role_name: str,
                       group_name: str) -> DataFrame:
    """``(group_name, member_key)`` for every distinct holder of ``role_name``."""
    members = role_members(identity_roles, catalog, [role_name])
    return members.select(F.lit(group_name).alias("group_name"), F.col("identity_key").alias("member_key"))


def role_history(versions: list[DataFrame]) -> DataFrame:
    """``(version, identity_key, roles_before, roles_after)`` from the role tables of successive versions.

    The first table is what the first change began with, version 0.  Each
    assignment counts as held after its own version and before the next one,
    so neighbours are compared by one aggregation.  Rows without an identity
    are left out.
    """
    held = None
    for number, roles in enumerate(versions):
        own = roles.select(identity_key("unique_identifier").alias("identity_key"), "role_id").distinct()
        sides = [(number, "after"), (number + 1, "before")]
        wanted = [F.struct(F.lit(v).alias("version"), F.lit(side).alias("side"))
                  for v, side in sides if 0 < v < len(versions)]
        if wanted:
            own = own.select(F.inline(F.array(*wanted)), "identity_key", "role_id")
            held = own if held is None else held.unionByName(own)
    if held is None:
        raise ValueError("a history has two versions at least")
    roles_of = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("role_id"))))
    return (held.filter("identity_key is not null").groupBy("version", "identity_key")
            .agg(roles_of("before").alias("roles_before"), roles_of("after").alias("roles_after")))
