"""Extraction queries of the six dataset pairs, as DataFrame jobs.

Each origin/destination pair reads the base tables of its system and yields
the input of one reconcile.  Id-list filters are real parameters: ``None``
keeps every non-null id; a Python list becomes ``isin`` (a null in the list
matches nothing); a DataFrame of ids becomes a semi join, which scales to
lists too long for a literal.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.operators.versioned import latest_by_order
from parity.sources.tables import Tables

Ids = Union[None, list, tuple, DataFrame]

TERMINATION_CUTOFF = "2025-01-01 00:00:00"
CREATED_BEFORE = "2026-01-01 00:00:00"
LINK_TYPES = (1, 2, 3)
FLSA_MAPPING_TYPE = 19
FEATURE = "shift_swap"
RETIRED_MARK = "do not use"
CAMPUS_WIDE_ALIASES = ("Default", "All Locations")


def keep_ids(df: DataFrame, col: str, ids: Ids) -> DataFrame:
    """Rows whose ``col`` is in ``ids`` (every non-null id when ``ids`` is None)."""
    c = F.col(col)
    if ids is None:
        return df.filter(c.isNotNull())
    if isinstance(ids, DataFrame):
        first = ids.columns[0]
        wanted = ids.select(F.col(first).alias("_id")).filter(F.col("_id").isNotNull())
        return df.join(wanted, c == F.col("_id"), "left_semi")
    vals = [v for v in ids if v is not None]
    return df.filter(c.isin(vals)) if vals else df.filter(F.lit(False))


def drop_ids(df: DataFrame, col: str, ids: Ids) -> DataFrame:
    """Rows whose ``col`` is not in ``ids``; an empty or absent list drops nothing."""
    c = F.col(col)
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        first = ids.columns[0]
        unwanted = ids.select(F.col(first).alias("_id")).filter(F.col("_id").isNotNull())
        return df.join(unwanted, c == F.col("_id"), "left_anti")
    vals = [v for v in ids if v is not None]
    return df.filter(F.coalesce(~c.isin(vals), F.lit(True))) if vals else df


def at(df: DataFrame, col: str, text: str) -> Column:
    """A timestamp literal of the same type as ``df[col]``."""
    return F.lit(text).cast(df.schema[col].dataType)


# --- employees -------------------------------------------------------------

def eligible_users(t: Tables, termination_cutoff: str = TERMINATION_CUTOFF,
                   created_before: str = CREATED_BEFORE, org_unit_ids: Ids = None,
                   users: DataFrame | None = None) -> DataFrame:
    """app_user rows (or ``users``) that the employee extract keeps (all columns)."""
    u = t.app_user if users is None else users
    status = F.col("employment_status")
    kept = u.filter(
        F.col("role_id").isNotNull() & F.col("pay_code_id").isNotNull()
        & F.col("employment_type").isNotNull()
        & ~F.col("employment_type").isin("agency", "contractor")
        & F.col("home_org_unit_id").isNull()
        & (F.col("created_date") <= at(u, "created_date", created_before))
        & (status.isin("active", "inactive")
           | ((status == "terminated") & (F.col("end_date") > at(u, "end_date", termination_cutoff)))))
    kept = keep_ids(kept, "org_unit_id", org_unit_ids)
    units = keep_ids(t.org_unit, "id", None).select(F.col("id").alias("_unit"))
    return kept.join(units, F.col("org_unit_id") == F.col("_unit"), "left_semi")


def delivered_users(first: DataFrame, updates: DataFrame) -> DataFrame:
    """First and later deliveries of users as one table; the first ones have ``update_id`` -1."""
    return first.withColumn("update_id", F.lit(-1).cast("bigint")).unionByName(updates)


def newest_users(deliveries: DataFrame) -> DataFrame:
    """One row per user: the latest ``updated_at``, and of equal times the latest delivery."""
    order = F.struct("updated_at", "update_id")
    return latest_by_order(deliveries.withColumn("_order", order), ["id"], "_order").drop("_order")


def employees_origin(t: Tables, termination_cutoff: str = TERMINATION_CUTOFF,
                     created_before: str = CREATED_BEFORE, org_unit_ids: Ids = None,
                     excluded_user_ids: Ids = None, users: DataFrame | None = None) -> DataFrame:
    """Eligible users of the listed units, one row per user.

    A user qualifies when its unit exists, it has a role and a pay code, an
    employment type other than agency or contractor, no home unit, was
    created by ``created_before``, and is exactly ``active`` or ``inactive``,
    or ``terminated`` after ``termination_cutoff``.  ``users`` replaces the
    app_user table (for example with one micro-batch of a stream).
    """
    u = eligible_users(t, termination_cutoff, created_before, org_unit_ids, users)
    return employee_fields(drop_ids(u, "id", excluded_user_ids))


def employee_fields(users: DataFrame, *more: str) -> DataFrame:
    """What the employee extract says of each user, and ``more`` of their columns."""
    return users.select(
        F.col("org_unit_id"),
        F.col("email_address").alias("email"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.col("id").alias("employee_id"),
        F.lit(1).cast("bigint").alias("record_count"),
        F.lit("employee").alias("entity_type"), *more)


def site_groups(t: Tables) -> DataFrame:
    """Destination group ids of type exactly ``Site``."""
    return t.org_group.filter(F.col("group_type") == "Site").select(F.col("group_id").alias("_site"))


def employees_destination(t: Tables, dest_site_ids: Ids = None,
                          persons: DataFrame | None = None) -> DataFrame:
    """Persons with their home-site mappings; map fan-out collapsed.

    One row per distinct (home site, email, external id, names, person):
    two external ids on one site give two identical rows, exact repeated map
    rows give one.  ``full_name`` reads null name parts as empty text.
    """
    p = t.person if persons is None else persons
    m = keep_ids(t.person_site_map, "home_site_id", dest_site_ids)
    m = m.join(site_groups(t), F.col("home_site_id") == F.col("_site"), "left_semi")
    joined = p.alias("p").join(m.alias("m"), F.col("p.person_id") == F.col("m.person_id"))
    distinct = joined.select(
        F.col("m.home_site_id").alias("dest_site_id"), F.col("p.email").alias("email"),
        F.col("m.external_id").alias("external_id"), F.col("p.first_name").alias("first_name"),
        F.col("p.last_name").alias("last_name"), F.col("p.person_id").alias("person_id")).distinct()
    return distinct.select(
        "dest_site_id", "email",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("full_name"),
        "person_id", F.lit(1).cast("bigint").alias("record_count"))


# --- departments -----------------------------------------------------------

def departments_origin(t: Tables, org_unit_ids: Ids = None, org_group_ids: Ids = None) -> DataFrame:
    """Distinct department names per origin group; Default and All Locations
    become Campus-Wide and merge into one row."""
    e = keep_ids(t.unit_entry.filter(F.col("kind") == "department"), "org_unit_id", org_unit_ids)
    u = keep_ids(keep_ids(t.org_unit, "id", org_unit_ids), "group_id", org_group_ids)
    j = e.join(u.select("id", "group_id"), e["org_unit_id"] == u["id"])
    name = F.when(F.col("name").isin(*CAMPUS_WIDE_ALIASES), F.lit("Campus-Wide")).otherwise(F.col("name"))
    return (j.select(F.col("group_id").alias("origin_group_id"), name.alias("dept_name")).distinct()
            .select("origin_group_id", "dept_name", F.lit(1).cast("bigint").alias("record_count"),
                    F.lit("unit").alias("dept_type"),
                    F.lit("origin_group_id,dept_name").alias("unique_key")))


def active_links(t: Tables, active_only: bool = True) -> DataFrame:
    """org_group_map rows of an existing relationship type (active ones by default)."""
    links = t.org_group_map.filter(F.col("relationship_type_id").isin(*LINK_TYPES))
    if active_only:
        links = links.filter(F.col("deactivation_date").isNull())
    return links


def departments_destination(t: Tables, dest_org_ids: Ids = None) -> DataFrame:
    """Active department links per company, one row per (company, name)."""
    depts = t.org_group.filter(F.col("group_type") == "Department").select(
        F.col("group_id").alias("_dept"), F.col("name").alias("dept_name"))
    links = keep_ids(active_links(t), "group_id", dest_org_ids)
    j = links.join(depts, links["related_group_id"] == F.col("_dept"))
    return (j.select(F.col("group_id").alias("dest_org_id"), "dept_name").distinct()
            .select("dest_org_id", "dept_name", F.lit("unit").alias("dept_type"),
                    F.lit(1).cast("bigint").alias("record_count")))


# --- sites -----------------------------------------------------------------

def live_unit_filter() -> Column:
    """True only when all three flags are false; a null flag drops the unit."""
    return F.coalesce(~F.col("is_disabled") & ~F.col("is_demo") & ~F.col("is_archived"), F.lit(False))


def sites_origin(t: Tables, org_unit_ids: Ids = None, org_group_ids: Ids = None) -> DataFrame:
    """Live units: not disabled, demo or archived."""
    u = keep_ids(keep_ids(t.org_unit, "id", org_unit_ids), "group_id", org_group_ids)
    return u.filter(live_unit_filter()).select(
        F.col("group_id").alias("origin_group_id"), F.col("id").alias("origin_site_id"),
        "name", "short_code", "time_zone", "external_ref_id")


def sites_destination(t: Tables, dest_org_ids: Ids = None, dest_site_ids: Ids = None) -> DataFrame:
    """Company -> link -> site -> building, one row per (link row, building)."""
    g = t.org_group
    companies = keep_ids(g.filter(F.col("group_type") == "Company"), "group_id", dest_org_ids)
    sites = keep_ids(g.filter(F.col("group_type") == "Site"), "group_id", dest_site_ids)
    links = active_links(t, active_only=False)
    b = t.building.filter(F.col("location_type") == "Building")
    j = (links.alias("l")
         .join(companies.alias("c"), F.col("l.group_id") == F.col("c.group_id"), "left_semi")
         .join(sites.alias("s"), F.col("l.related_group_id") == F.col("s.group_id"))
         .join(b.alias("b"), F.col("b.site_id") == F.col("s.group_id")))
    return j.select(
        F.col("s.group_id").alias("dest_site_id"), F.col("s.name").alias("site_name"),
        F.col("b.name").alias("name"), F.col("b.abbreviation").alias("abbreviation"),
        F.col("b.time_zone").alias("timezone"), F.col("b.street").alias("street"),
        F.col("b.city").alias("city"), F.col("b.state").alias("state"),
        F.col("b.zip").alias("zip"), F.col("b.phone_number").alias("phonenumber"))


# --- feature flags ---------------------------------------------------------

def feature_flags_origin(t: Tables, org_unit_ids: Ids = None) -> DataFrame:
    """Feature keys enabled per unit; repeated entries stay."""
    e = keep_ids(t.unit_entry.filter(F.col("kind") == "feature_flag"), "org_unit_id", org_unit_ids)
    return e.select(F.col("org_unit_id").alias("origin_site_id"), F.col("name").alias("feature_flag"))


def enabled_sites_origin(t: Tables, feature_key: str = FEATURE, org_unit_ids: Ids = None) -> DataFrame:
    """Distinct units that have ``feature_key`` enabled, with ``feature_flag`` true."""
    return (feature_flags_origin(t, org_unit_ids).filter(F.col("feature_flag") == feature_key)
            .select("origin_site_id").distinct()
            .select("origin_site_id", F.lit(True).alias("feature_flag")))


def feature_guid(t: Tables, feature_key: str = FEATURE) -> DataFrame:
    """One row: the destination GUID of ``feature_key`` (lowest seq wins)."""
    lk = t.lookup.filter((F.col("entity") == "feature") & (F.col("source_id") == feature_key))
    return lk.agg(F.min(F.struct("seq", "destination_id")).alias("w")).select(
        F.col("w.destination_id").alias("_guid"))


def feature_flags_destination(t: Tables, feature_key: str = FEATURE, dest_site_ids: Ids = None) -> DataFrame:
    """On/off state of one feature per site (null stays null)."""
    s = keep_ids(t.group_setting.filter(F.col("kind") == "feature_flag"), "group_id", dest_site_ids)
    # feature_guid is a global aggregate: exactly one row, safe to broadcast.
    j = s.join(F.broadcast(feature_guid(t, feature_key)), F.col("code") == F.col("_guid"), "left_semi")
    return j.select(F.col("group_id").alias("dest_site_id"), F.col("enabled").alias("feature_flag"))


# --- FLSA codes ------------------------------------------------------------

_INTEGER = r"\A[+-]?[0-9]+\z"


def _flsa_rows(t: Tables, org_unit_ids: Ids = None, org_group_ids: Ids = None) -> DataFrame:
    m = t.integration_mapping.filter(F.col("mapping_type_id") == FLSA_MAPPING_TYPE)
    return keep_ids(keep_ids(m, "org_unit_id", org_unit_ids), "group_id", org_group_ids)


def flsa_is_integer() -> Column:
    """internal_code is an optional sign and digits once outer spaces are removed, and
    fits the value column; a code too large for it would otherwise vanish as a null."""
    code = F.trim(F.col("internal_code"))
    fits = code.try_cast("bigint").between(-2**31 + 1, 2**31)
    return F.coalesce(code.rlike(_INTEGER) & fits, F.lit(False))


def flsa_codes_origin(t: Tables, org_unit_ids: Ids = None, org_group_ids: Ids = None) -> DataFrame:
    """Vendor FLSA codes per unit, internal value read as an integer minus one."""
    m = _flsa_rows(t, org_unit_ids, org_group_ids)
    value = F.when(flsa_is_integer(), F.trim(F.col("internal_code")).try_cast("bigint") - 1)
    return m.select(F.col("group_id").alias("origin_group_id"), F.col("org_unit_id").alias("origin_site_id"),
                    F.col("vendor_code").alias("flsa_code"), value.cast("int").alias("flsa_value"))


def flsa_code_quarantine(t: Tables, org_unit_ids: Ids = None, org_group_ids: Ids = None) -> DataFrame:
    """FLSA rows whose internal code is not an integer, kept out of comparisons."""
    return (_flsa_rows(t, org_unit_ids, org_group_ids).filter(~flsa_is_integer())
            .select("id", "org_unit_id", "vendor_code", "internal_code"))


def flsa_codes_destination(t: Tables, dest_site_ids: Ids = None) -> DataFrame:
    """FLSA codes and values per site."""
    s = keep_ids(t.group_setting.filter(F.col("kind") == "flsa_code"), "group_id", dest_site_ids)
    return s.select(F.col("setting_id").alias("id"), F.col("group_id").alias("dest_site_id"),
                    F.col("code").alias("flsa_code"), F.col("value").alias("flsa_value"))


# --- time-off reasons ------------------------------------------------------

def time_off_reasons_origin(t: Tables, org_unit_ids: Ids = None, org_group_ids: Ids = None) -> DataFrame:
    """Distinct space-trimmed reason names per group, without retired ones."""
    e = keep_ids(t.unit_entry.filter(F.col("kind") == "time_off_reason"), "org_unit_id", org_unit_ids)
    e = e.filter(~F.lower(F.col("name")).contains(RETIRED_MARK))
    u = keep_ids(keep_ids(t.org_unit, "id", org_unit_ids), "group_id", org_group_ids)
    j = e.join(u.select("id", "group_id"), e["org_unit_id"] == u["id"])
    return j.select(F.trim(F.col("name")).alias("reason_value"),
                    F.col("group_id").alias("origin_group_id"),
                    F.lit(True).alias("is_active")).distinct()


def time_off_reasons_destination(t: Tables, dest_org_ids: Ids = None) -> DataFrame:
    """Reasons and active state per company; repeats stay."""
    s = keep_ids(t.group_setting.filter(F.col("kind") == "time_off_reason"), "group_id", dest_org_ids)
    return s.select(F.col("group_id").alias("dest_org_id"), F.col("code").alias("reason_value"),
                    F.col("enabled").alias("is_active"))
