"""Diagnostics of a migration, around the reconcile jobs.

Each function takes the :class:`~parity.sources.tables.Tables` of both systems
(or a planned reconcile) and returns a DataFrame.  They answer the questions
a migration team asks once the scorecard fails: which keys multiply rows,
which users were left out and why, which lookup entries are missing or
ambiguous, where the hierarchy or the site maps are broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import bool_to_int, canonical, canonical_frame, fingerprint, strip_prefix, ws_trim
from parity.operators import lookup as lk
from parity.operators.mapping import ColumnRule, Mapping, load_mapping
from parity.operators.reconcile import MATCH, MISMATCH, STATUS, reconcile
from parity.operators.transform import apply_mapping
from parity.plans import extracts as x
from parity.plans.audits import PAIRS, prepare, sides
from parity.sources.tables import Tables


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


# --- keys of the employees reconcile ---------------------------------------

def key_counts(side: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per key tuple of one side (null keys form one group)."""
    return side.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def _nullsafe_join(a: DataFrame, b: DataFrame, keys: list[str], how: str) -> DataFrame:
    a2 = a.select(*[_q(k).alias(f"_a_{i}") for i, k in enumerate(keys)],
                  *[c for c in a.columns if c not in keys])
    b2 = b.select(*[_q(k).alias(f"_b_{i}") for i, k in enumerate(keys)],
                  *[c for c in b.columns if c not in keys])
    cond = None
    for i in range(len(keys)):
        c = a2[f"_a_{i}"].eqNullSafe(b2[f"_b_{i}"])
        cond = c if cond is None else cond & c
    j = a2.join(b2, cond, how)
    return j.select(*[F.coalesce(f"_a_{i}", f"_b_{i}").alias(k) for i, k in enumerate(keys)],
                    *[c for c in j.columns if not c.startswith(("_a_", "_b_"))])


def duplicate_keys(t: Tables, dataset: str = "employees") -> DataFrame:
    """Keys on more than one row of either side, and the rows they produce (m*n)."""
    p = prepare(t, dataset)
    keys = p.mapping.keys
    both = _nullsafe_join(key_counts(p.expected, keys, "origin_rows"),
                          key_counts(p.actual, keys, "destination_rows"), keys, "full")
    m = F.coalesce("origin_rows", F.lit(0)).cast("bigint")
    n = F.coalesce("destination_rows", F.lit(0)).cast("bigint")
    out = F.when((m > 0) & (n > 0), m * n).otherwise(m + n)
    return (both.select(*keys, m.alias("origin_rows"), n.alias("destination_rows"), out.alias("output_rows"))
            .filter((F.col("origin_rows") > 1) | (F.col("destination_rows") > 1)))


def key_profile(t: Tables, dataset: str = "employees", folder: str | None = None) -> DataFrame:
    """Per side: rows, distinct and null keys, largest key group, and the
    number of rows the reconcile will produce.  With ``folder`` the mapped sides are written
    there first, so they are extracted once for all figures."""
    p = prepare(t, dataset, folder=folder)
    keys = p.mapping.keys
    notnull = None
    for k in keys:
        c = _q(k).isNotNull()
        notnull = c if notnull is None else notnull & c

    def prof(side: DataFrame, name: str, col: str) -> DataFrame:
        per = key_counts(side, keys, col).withColumn("_nn", notnull)
        return per.agg(
            F.sum(col).cast("bigint").alias("rows"),
            F.count_if(F.col("_nn")).cast("bigint").alias("distinct_keys"),
            F.coalesce(F.sum(F.when(~F.col("_nn"), F.col(col))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.max(F.when(F.col("_nn"), F.col(col))), F.lit(0)).cast("bigint").alias("max_rows_per_key"),
        ).select(F.lit(name).alias("side"), "*")

    both = _nullsafe_join(key_counts(p.expected, keys, "m"), key_counts(p.actual, keys, "n"), keys, "full")
    m, n = F.coalesce("m", F.lit(0)), F.coalesce("n", F.lit(0))
    expected_rows = both.select(F.sum(F.when((m > 0) & (n > 0), m * n).otherwise(m + n))).scalar()
    return (prof(p.expected, "origin", "m").unionByName(prof(p.actual, "destination", "n"))
            .withColumn("expected_output_rows", F.coalesce(expected_rows, F.lit(0)).cast("bigint")))


def null_keys(rec: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per status among reconciled rows whose key is null."""
    cond = None
    for k in keys:
        c = _q(k).isNull()
        cond = c if cond is None else cond | c
    return rec.filter(cond).groupBy(STATUS).agg(F.count(F.lit(1)).alias("rows"))


def keys_only(t: Tables, dataset: str = "time_off_reasons") -> DataFrame:
    """Presence-only reconcile on the key rules alone (never MISMATCH)."""
    mapping = load_mapping(t.mapping, dataset).only_keys()
    p = prepare(t, dataset, mapping=mapping)
    return p.reconciled.select(*mapping.keys, STATUS)


def cardinality_check(t: Tables, datasets: list[str] | None = None) -> DataFrame:
    """Enforce each valid dataset's cardinality hint (taken from its first key rule)."""
    frames = []
    for name in datasets or list(PAIRS):
        try:
            mapping = load_mapping(t.mapping, name)
        except ValueError:
            continue
        first_key = next(r for r in mapping.rules if r.is_key)
        hint = first_key.cardinality
        if not hint:
            continue
        p = prepare(t, name, mapping=mapping)
        keys = mapping.keys

        def repeats(side: DataFrame) -> Column:
            return key_counts(side, keys, "c").filter(F.col("c") > 1).select(F.count(F.lit(1))).scalar()

        o, d = repeats(p.expected), repeats(p.actual)
        ok = (F.when(F.lit(hint) == "1:1", (o == 0) & (d == 0))
              .when(F.lit(hint) == "N:1", d == 0)
              .when(F.lit(hint) == "1:N", o == 0)
              .otherwise(F.lit(True)))
        frames.append(t.spark.range(1).select(
            F.lit(name).alias("dataset"), F.lit(hint).alias("hint"), o.cast("bigint").alias("origin_repeats"),
            d.cast("bigint").alias("destination_repeats"), ok.alias("ok")))
    if not frames:
        return t.spark.createDataFrame([], "dataset string, hint string, origin_repeats bigint, "
                                           "destination_repeats bigint, ok boolean")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def side_row_counts(t: Tables, datasets: list[str] | None = None) -> DataFrame:
    """Rows of each dataset's origin and destination inputs, before the join."""
    frames = []
    for name in datasets or list(PAIRS):
        o, d = sides(t, name)
        oc = o.select(F.count(F.lit(1))).scalar()
        dc = d.select(F.count(F.lit(1))).scalar()
        frames.append(t.spark.range(1).select(F.lit(name).alias("dataset"), oc.alias("origin_rows"),
                                               dc.alias("destination_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- employees detail rows -------------------------------------------------

def email_case_only(rec: DataFrame) -> DataFrame:
    """MISMATCH rows whose only difference is email case or outer whitespace."""
    same = None
    for v in ("dest_site_id", "full_name", "record_count"):
        c = F.col(f"{v}_expected").eqNullSafe(F.col(f"{v}_actual"))
        same = c if same is None else same & c
    e, a = F.col("email_expected"), F.col("email_actual")
    fold = lambda c: F.lower(ws_trim(c))
    return (rec.filter((F.col(STATUS) == MISMATCH) & same & e.isNotNull() & a.isNotNull()
                       & (e != a) & (fold(e) == fold(a)))
            .select("person_id", "email_expected", "email_actual"))


def site_headcount(t: Tables) -> DataFrame:
    """Employees per destination site in both systems and the difference."""
    p = prepare(t, "employees")
    o = (p.expected.filter(F.col("dest_site_id").isNotNull()).groupBy("dest_site_id")
         .agg(F.count(F.lit(1)).alias("origin_count")))
    d = (x.employees_destination(t).filter(F.col("person_id").isNotNull())
         .select("dest_site_id", "person_id").distinct()
         .groupBy("dest_site_id").agg(F.count(F.lit(1)).alias("destination_count")))
    j = o.join(d, "dest_site_id", "full")
    oc = F.coalesce("origin_count", F.lit(0)).cast("bigint")
    dc = F.coalesce("destination_count", F.lit(0)).cast("bigint")
    return j.select("dest_site_id", oc.alias("origin_count"), dc.alias("destination_count"),
                    (oc - dc).alias("difference"))


# --- origin data quality ---------------------------------------------------

def duplicate_emails(t: Tables) -> DataFrame:
    """Users sharing an email once case and outer whitespace are ignored."""
    u = t.app_user.select("id", F.lower(ws_trim(F.col("email_address"))).alias("email_key"))
    # Count first: ids are gathered only for addresses that repeat.
    repeated = (u.filter(F.col("email_key").isNotNull()).groupBy("email_key").agg(F.count(F.lit(1)).alias("users"))
                .filter(F.col("users") >= 2))
    return (u.join(repeated, "email_key").groupBy("email_key", "users")
            .agg(F.sort_array(F.collect_list("id")).alias("user_ids")))


def excluded_units(t: Tables) -> DataFrame:
    """Units the site extract leaves out, with the first reason that applies."""
    flags = ("is_disabled", "is_demo", "is_archived")
    any_null = F.col(flags[0]).isNull() | F.col(flags[1]).isNull() | F.col(flags[2]).isNull()
    reason = (F.when(any_null, F.lit("flag_null")).when(F.col("is_disabled"), F.lit("disabled"))
              .when(F.col("is_demo"), F.lit("demo")).when(F.col("is_archived"), F.lit("archived")))
    return t.org_unit.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def excluded_employees(t: Tables, termination_cutoff: str = x.TERMINATION_CUTOFF,
                       created_before: str = x.CREATED_BEFORE) -> DataFrame:
    """Users the employee extract leaves out, with the first reason that applies."""
    u = t.app_user
    units = t.org_unit.select(F.col("id").alias("_unit")).filter(F.col("_unit").isNotNull()).distinct()
    j = u.join(units, u["org_unit_id"] == F.col("_unit"), "left")
    s, ty = F.col("employment_status"), F.col("employment_type")
    cutoff = x.at(u, "end_date", termination_cutoff)
    reason = (F.when(F.col("_unit").isNull(), F.lit("unit_missing"))
              .when(F.col("role_id").isNull(), F.lit("no_role"))
              .when(F.col("pay_code_id").isNull(), F.lit("no_pay_code"))
              .when(ty.isNull(), F.lit("type_missing"))
              .when(ty.isin("agency", "contractor"), F.lit("type_excluded"))
              .when(F.coalesce(~s.isin("active", "inactive", "terminated"), F.lit(True)), F.lit("status_excluded"))
              .when((s == "terminated") & F.coalesce(F.col("end_date") <= cutoff, F.lit(True)),
                    F.lit("terminated_before_cutoff"))
              .when(F.col("home_org_unit_id").isNotNull(), F.lit("home_unit_set"))
              .when(F.col("created_date") > x.at(u, "created_date", created_before), F.lit("created_after")))
    return j.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def time_off_reason_variants(t: Tables) -> DataFrame:
    """Reason names per origin group that differ only in case or outer spaces."""
    e = t.unit_entry.filter(F.col("kind") == "time_off_reason")
    j = e.join(t.org_unit.select(F.col("id").alias("_u"), "group_id"), F.col("org_unit_id") == F.col("_u"))
    return (j.select("group_id", F.lower(ws_trim(F.col("name"))).alias("reason_key"), "name").distinct()
            .groupBy("group_id", "reason_key")
            .agg(F.sort_array(F.collect_list("name")).alias("variants"))
            .filter(F.size("variants") >= 2))


def terminated_users_migrated(t: Tables, termination_cutoff: str = x.TERMINATION_CUTOFF) -> DataFrame:
    """Users terminated before the cutoff that nevertheless exist in the destination."""
    u = t.app_user
    term = u.filter((F.col("employment_status") == "terminated")
                    & F.coalesce(F.col("end_date") <= x.at(u, "end_date", termination_cutoff), F.lit(True)))
    resolved = lk.resolve(t.lookup, "source_id", "destination_id", "last")
    with_id = term.select("id", "end_date", F.col("id").cast("string").alias("_text"))
    tr = lk.translate(with_id, "_text", "person_id", resolved)
    persons = t.person.select(F.col("person_id").alias("_p"))
    return tr.join(persons, F.col("person_id") == F.col("_p"), "left_semi").select("id", "person_id", "end_date")


# --- destination data quality ----------------------------------------------

def person_site_fanout(t: Tables) -> DataFrame:
    """Persons with several site-map rows, which multiply joined rows."""
    m = t.person_site_map
    row = F.struct("person_id", "home_site_id", "group_id", "external_id")
    return (m.groupBy("person_id").agg(
                F.count(F.lit(1)).alias("map_rows"), F.count_distinct(row).alias("distinct_rows"),
                F.count_distinct("home_site_id").alias("distinct_sites"),
                F.count_distinct("external_id").alias("distinct_external_ids"))
            .filter(F.col("map_rows") > 1))


def orphan_site_maps(t: Tables) -> DataFrame:
    """Distinct site-map rows that point at no person or no site, with copies."""
    m = (t.person_site_map.groupBy("person_id", "home_site_id", "group_id", "external_id")
         .agg(F.count(F.lit(1)).alias("copies")))
    persons = t.person.select(F.col("person_id").alias("_p"), F.lit(True).alias("_has_p"))
    sites = x.site_groups(t).distinct().withColumn("_has_s", F.lit(True))
    j = (m.join(persons, m["person_id"] == F.col("_p"), "left")
         .join(sites, F.col("home_site_id") == F.col("_site"), "left"))
    no_person = F.col("_has_p").isNull()
    no_site = F.col("home_site_id").isNull() | F.col("_has_s").isNull()
    return (j.select("person_id", "home_site_id", "group_id", "external_id", no_person.alias("no_person"),
                     no_site.alias("no_site"), "copies")
            .filter(F.col("no_person") | F.col("no_site")))


def building_completeness(t: Tables) -> DataFrame:
    """Per destination site: buildings and how many lack zip or phone."""
    sites = t.org_group.filter(F.col("group_type") == "Site").select(F.col("group_id").alias("site_id"))
    b = (t.building.filter(F.col("location_type") == "Building")
         .groupBy(F.col("site_id").alias("_s"))
         .agg(F.count(F.lit(1)).alias("buildings"), F.count_if(F.col("zip").isNull()).alias("missing_zip"),
              F.count_if(F.col("phone_number").isNull()).alias("missing_phone")))
    j = sites.join(b, F.col("site_id") == F.col("_s"), "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("site_id", z("buildings").alias("buildings"), z("missing_zip").alias("missing_zip"),
                    z("missing_phone").alias("missing_phone"))


def company_site_hierarchy(t: Tables) -> DataFrame:
    """Does each migrated site hang under the company of its origin unit?"""
    resolved = lk.resolve(t.lookup, "source_id", "destination_id", "last")
    o = x.sites_origin(t).select("origin_site_id", "origin_group_id",
                                 F.col("origin_site_id").cast("string").alias("_site_text"),
                                 F.col("origin_group_id").cast("string").alias("_group_text"))
    o = lk.translate(o, "_site_text", "dest_site_id", resolved)
    o = lk.translate(o, "_group_text", "expected_company", resolved).filter(F.col("dest_site_id").isNotNull())
    links = (t.org_group_map.filter((F.col("relationship_type_id") == 1) & F.col("deactivation_date").isNull())
             .select(F.col("related_group_id").alias("_site"), F.col("group_id").alias("_company")).distinct())
    parents = links.groupBy("_site").agg(F.sort_array(F.collect_list("_company")).alias("actual_companies"))
    j = o.join(parents, F.col("dest_site_id") == F.col("_site"), "left")
    actual = F.coalesce(F.col("actual_companies"), F.array().cast("array<string>"))
    ok = F.coalesce(F.array_contains(actual, F.col("expected_company")), F.lit(False))
    return j.select("origin_site_id", "dest_site_id", "expected_company", actual.alias("actual_companies"),
                    ok.alias("ok"))


# --- lookup ----------------------------------------------------------------

def lookup_coverage(t: Tables) -> DataFrame:
    """Per entity: rows, distinct source ids, null destinations, ambiguous ids,
    and rows whose destination id has an upper-case letter."""
    clean = t.lookup
    amb = (clean.filter(F.col("source_id").isNotNull())
           .groupBy("entity", "source_id").agg(F.count_distinct("destination_id").alias("d"),
                                               F.max(F.col("destination_id").isNull().cast("int")).alias("has_null"))
           .filter((F.col("d") + F.col("has_null")) >= 2)
           .groupBy(F.col("entity").alias("_e")).agg(F.count(F.lit(1)).alias("ambiguous")))
    per = clean.groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_id").alias("source_ids"),
        F.count_if(F.col("destination_id").isNull()).alias("null_destinations"),
        F.count_if(F.col("destination_id").rlike("[A-Z]")).alias("non_lower"))
    j = per.join(amb, per["entity"].eqNullSafe(amb["_e"]), "left")
    return j.select("entity", "rows", "source_ids", "null_destinations",
                    F.coalesce("ambiguous", F.lit(0)).cast("bigint").alias("ambiguous"), "non_lower")


def lookup_suggestions(t: Tables) -> DataFrame:
    """Lookup rows to add for users missing from the lookup, from destination external ids."""
    keys = t.lookup.select(F.col("source_id").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    users = t.app_user.select(F.col("id").alias("user_id"), F.col("id").cast("string").alias("_text"))
    missing = users.join(keys, F.col("_text") == F.col("_k"), "left_anti")
    persons = t.person.select(F.col("person_id").alias("_p"))
    maps = (t.person_site_map.filter(F.col("external_id").isNotNull())
            .select("person_id", "external_id")
            .join(persons, F.col("person_id") == F.col("_p"), "left_semi").distinct())
    pairs = (missing.join(maps, F.col("_text") == F.col("external_id"))
             .select("user_id", "person_id").distinct())
    per_user = pairs.groupBy(F.col("user_id").alias("_u")).agg(F.count(F.lit(1)).alias("candidates"))
    return (pairs.join(per_user, F.col("user_id") == F.col("_u"))
            .select("user_id", "person_id", "candidates"))


def site_name_candidates(t: Tables) -> DataFrame:
    """Destination sites for origin units without a lookup entry, by normalised name."""
    keys = t.lookup.select(F.col("source_id").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    units = t.org_unit.select(F.col("id").alias("origin_site_id"), F.col("id").cast("string").alias("_text"),
                              F.upper(ws_trim(F.col("name"))).alias("name_key"))
    missing = units.join(keys, F.col("_text") == F.col("_k"), "left_anti").filter(F.col("name_key").isNotNull())
    sites = (t.org_group.filter(F.col("group_type") == "Site")
             .select(F.col("group_id").alias("dest_site_id"), strip_prefix(F.col("name")).alias("_dkey")))
    return (missing.join(sites, F.col("name_key") == F.col("_dkey"))
            .select("origin_site_id", "dest_site_id", "name_key").distinct())


FEATURE_BUCKETS = 64


def feature_flag_matrix(t: Tables) -> DataFrame:
    """Every feature's on/off state per site in both systems at once."""
    feats = (t.lookup.filter((F.col("entity") == "feature") & F.col("source_id").isNotNull())
             .groupBy(F.col("source_id").alias("feature_key"))
             .agg(F.min(F.struct("seq", "destination_id")).alias("w"))
             .select("feature_key", F.col("w.destination_id").alias("guid")))
    resolved = lk.resolve(t.lookup, "source_id", "destination_id", "last")
    units = t.org_unit.select(F.col("id").alias("origin_site_id"), F.col("id").cast("string").alias("_text"))
    units = lk.translate(units, "_text", "dest_site_id", resolved).filter(F.col("dest_site_id").isNotNull())
    # Every (unit, feature) pair is an output row.  Units are dealt into buckets and
    # each bucket gets a copy of the features, so the pairing is an equi-join spread over tasks.
    copies = feats.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(FEATURE_BUCKETS - 1))))
    grid = (units.withColumn("_bucket", F.pmod(F.hash("origin_site_id"), F.lit(FEATURE_BUCKETS)))
            .join(copies, "_bucket").select("origin_site_id", "dest_site_id", "feature_key", "guid"))
    on_o = (t.unit_entry.filter(F.col("kind") == "feature_flag")
            .select(F.col("org_unit_id").alias("_ou"), F.col("name").alias("_fk")).distinct()
            .withColumn("_o_on", F.lit(True)))
    on_d = (t.group_setting.filter(F.col("kind") == "feature_flag")
            .groupBy(F.col("group_id").alias("_g"), F.col("code").alias("_c"))
            .agg(F.bool_or(F.coalesce(F.col("enabled"), F.lit(False))).alias("_d_on")))
    j = (grid.join(on_o, (F.col("origin_site_id") == F.col("_ou")) & (F.col("feature_key") == F.col("_fk")), "left")
         .join(on_d, (F.col("dest_site_id") == F.col("_g")) & (F.col("guid") == F.col("_c")), "left"))
    o_on = F.coalesce("_o_on", F.lit(False))
    d_on = F.coalesce("_d_on", F.lit(False))
    return j.select("origin_site_id", "dest_site_id", "feature_key", o_on.alias("origin_on"),
                    d_on.alias("destination_on"), (o_on == d_on).alias("agree"))


# --- estimates at scale ----------------------------------------------------

def distinct_persons(t: Tables) -> DataFrame:
    """Distinct persons per home site.  Repeated pairs collapse before they are
    shuffled, and a site's pairs are counted on many tasks, so an exact count costs no more memory than a sketch."""
    m = t.person_site_map.filter(F.col("home_site_id").isNotNull()).select("home_site_id", "person_id")
    return m.distinct().groupBy("home_site_id").agg(F.count("person_id").alias("persons"))


def unit_size_quantiles(t: Tables, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of users per origin unit; q = 1.0 is the exact maximum."""
    per = t.app_user.groupBy("org_unit_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.percentile_approx("n", list(qs), accuracy).alias("p"), F.max("n").alias("mx"))
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].alias("users")) for i, q in enumerate(qs)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("users")))
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.users").cast("bigint").alias("users"))


def top_sites(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` home sites with the most site-map rows (exact counts, partial aggregation)."""
    return (t.person_site_map.filter(F.col("home_site_id").isNotNull())
            .groupBy("home_site_id").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("home_site_id")).limit(k))


def sampled_match_rate(t: Tables, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Match percentage of the employees reconcile over a Bernoulli sample of keys.

    A key is kept when a seeded hash of it falls below ``fraction``: the same
    decision on both sides, stable across retries, no shuffle to sample.
    """
    p = prepare(t, "employees")
    keys = p.mapping.keys
    h = F.pmod(F.xxhash64(F.lit(seed), *[_q(k) for k in keys]), F.lit(1_000_000))
    keep = None
    for k in keys:
        c = _q(k).isNotNull()
        keep = c if keep is None else keep & c
    keep = keep & (h < F.lit(int(round(fraction * 1_000_000))))
    rec = reconcile(p.expected.filter(keep), p.actual.filter(keep), p.mapping, p.audit_cols)
    agg = rec.agg(F.count(F.lit(1)).alias("sampled_rows"), F.count_if(F.col(STATUS) == MATCH).alias("m"))
    pct = F.when(F.col("sampled_rows") > 0, F.col("m") * 100.0 / F.col("sampled_rows")).otherwise(F.lit(0.0))
    return agg.select("sampled_rows", pct.cast("double").alias("match_pct"))


# --- rules shown on whole tables -------------------------------------------

def canonical_app_user(t: Tables) -> DataFrame:
    """Every app_user value as canonical text."""
    return canonical_frame(t.app_user)


def unit_flags_as_int(t: Tables) -> DataFrame:
    """bool_to_int of the three status flags of every origin unit."""
    u = t.org_unit
    types = {f.name: f.dataType for f in u.schema.fields}
    return u.select("id", *[bool_to_int(canonical(F.col(c), types[c])).alias(c)
                            for c in ("is_disabled", "is_demo", "is_archived")])


def group_names_stripped(t: Tables) -> DataFrame:
    """strip_prefix of every destination group name."""
    g = t.org_group
    return g.select("group_id", "name", strip_prefix(F.col("name")).alias("stripped"))


def origin_side_fold(t: Tables) -> DataFrame:
    """The origin value of a strip_prefix rule on TARGET: trimmed and upper-cased only."""
    mapping = load_mapping(t.mapping, "sites")
    rule = next(r for r in mapping.rules if r.rule == "strip_prefix")
    ident = ColumnRule("origin_site_id", "origin_site_id", "direct", True, "BOTH")
    shown = Mapping("sites", (ident, rule))
    e = apply_mapping(x.sites_origin(t), shown, "origin")
    return e.select(F.col("origin_site_id").cast("bigint").alias("origin_site_id"), rule.target)


def mapped_side(t: Tables, dataset: str, side: str) -> DataFrame:
    """One side of ``dataset`` after its rules (without audit columns)."""
    mapping = load_mapping(t.mapping, dataset)
    o, d = sides(t, dataset)
    df = o if side == "origin" else d
    lookup = t.lookup if side == "origin" else None
    return apply_mapping(df, mapping, side, lookup)


def audit_trail(t: Tables, dataset: str = "employees") -> DataFrame:
    """Raw origin values (canonical text) next to the translated keys."""
    p = prepare(t, dataset)
    return p.expected.select(*p.mapping.keys, *p.audit_cols)


def row_fingerprints(t: Tables) -> DataFrame:
    """Fingerprint of each mapped origin employee row, with its raw employee id."""
    mapping = load_mapping(t.mapping, "employees")
    o = x.employees_origin(t)
    e = apply_mapping(o, mapping, "origin", t.lookup, audit=True)
    return e.select(F.col("_origin_employee_id").cast("bigint").alias("employee_id"),
                    fingerprint([_q(v) for v in mapping.values]).alias("fingerprint"))


# --- people that lost their id ---------------------------------------------

# What a candidate shares with the user, from the strongest evidence down.
_EVIDENCE = (("email", "name", "site"), ("email", "name"), ("email", "site"), ("email",), ("name", "site"))
_POINTS = {"email": 6, "name": 3, "site": 1}


def best_matches(reconciled: DataFrame) -> DataFrame:
    """The best extra destination person for each missing origin user of an employees reconcile.

    Persons are first aggregated per kind of shared evidence, to the smallest id and a
    count.  Each user then meets one row per kind, so an address shared by many
    users and many persons never pairs them all.
    """
    def people(status: str, person: Column, side: str) -> DataFrame:
        name = F.regexp_replace(F.lower(F.col(f"full_name_{side}")), r"[^\p{L}]", "")
        return reconciled.filter(F.col("reconciliation_status") == status).select(
            person.alias("who"), F.lower(ws_trim(F.col(f"email_{side}"))).alias("email"),
            F.when(name != "", name).alias("name"), F.col(f"dest_site_id_{side}").alias("site"))

    users = people("MISSING_IN_DEST", F.col("_origin_employee_id").cast("bigint"), "expected")
    persons = people("EXTRA_IN_DEST", F.col("person_id"), "actual")
    for i, shared in enumerate(_EVIDENCE):
        block = persons.dropna(subset=list(shared)).select(*shared, "who").distinct().groupBy(*shared).agg(
            F.min("who").alias(f"p{i}"), F.count("who").alias(f"n{i}"))
        users = users.join(block, list(shared), "left")
    n = [F.coalesce(f"n{i}", F.lit(0)) for i in range(len(_EVIDENCE))]
    found = F.coalesce(*[F.when(F.col(f"p{i}").isNotNull(), F.struct(
        (-F.lit(sum(_POINTS[e] for e in shared))).alias("less"), F.col(f"p{i}").alias("person_id"),
        *[F.lit(e in shared).alias(f"_{e}") for e in _POINTS])) for i, shared in enumerate(_EVIDENCE)])
    # By email or by name and site, less those found by both.
    best = (users.select("who", found.alias("b"), (n[3] + n[4] - n[0]).alias("candidates")).filter("b is not null")
            .groupBy("who").agg(F.min("b").alias("b"), F.max("candidates").alias("candidates")))
    return best.select(F.col("who").alias("user_id"), "b.person_id", F.col("b._email").alias("email_match"),
                       F.col("b._name").alias("name_match"), F.col("b._site").alias("same_site"),
                       (-F.col("b.less") / 10).cast("double").alias("score"), "candidates")
