"""Job entry points: each takes a session and the folder of the tables.

These are the functions a scheduler (or ``spark-submit`` wrapper) calls.
Jobs that write reports or keep state put them in a run folder below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import clean_name, fold_name, ws_trim
from parity.functions.time import wall_micros
from parity.operators import lookup as lk
from parity.operators.counting import outcome_counts
from parity.operators.graph import connected_components, transitive_closure
from parity.operators import mapping as mp
from parity.operators import report as rp
from parity.operators.reconcile import HASH_A, HASH_E, store_reconciled
from parity.plans import audits
from parity.plans import diagnostics as dx
from parity.plans import extracts as x
from parity.plans import overview, repairs
from parity.session import run_dir
from parity.sources.files import write_snapshot
from parity.sources.sorted_files import fetch, write_sorted
from parity.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- extracts --------------------------------------------------------------

def extract_employees_origin(spark, data_dir):
    """Origin employees: eligible users of the listed units, one row per user."""
    return x.employees_origin(_t(spark, data_dir))


def extract_employees_destination(spark, data_dir):
    """Destination employees: persons with their home-site maps, fan-out collapsed."""
    return x.employees_destination(_t(spark, data_dir))


def extract_departments_origin(spark, data_dir):
    """Origin departments: distinct names per origin group (Default and All Locations merge into Campus-Wide)."""
    return x.departments_origin(_t(spark, data_dir))


def extract_departments_destination(spark, data_dir):
    """Destination departments: active department links per company."""
    return x.departments_destination(_t(spark, data_dir))


def extract_sites_origin(spark, data_dir):
    """Origin sites: units that are not disabled, demo or archived."""
    return x.sites_origin(_t(spark, data_dir))


def extract_sites_destination(spark, data_dir):
    """Destination sites: company, site link, site and building with address."""
    return x.sites_destination(_t(spark, data_dir))


def extract_feature_flags_origin(spark, data_dir):
    """Origin feature flags: feature keys enabled per unit."""
    return x.feature_flags_origin(_t(spark, data_dir))


def extract_feature_flags_destination(spark, data_dir):
    """Destination feature flags: on/off state of one feature per site."""
    return x.feature_flags_destination(_t(spark, data_dir))


def extract_flsa_codes_origin(spark, data_dir):
    """Origin FLSA codes: vendor codes per unit, internal value minus one."""
    return x.flsa_codes_origin(_t(spark, data_dir))


def extract_flsa_codes_destination(spark, data_dir):
    """Destination FLSA codes and values per site."""
    return x.flsa_codes_destination(_t(spark, data_dir))


def extract_time_off_reasons_origin(spark, data_dir):
    """Origin time-off reasons: distinct trimmed names per group, retired ones dropped."""
    return x.time_off_reasons_origin(_t(spark, data_dir))


def extract_time_off_reasons_destination(spark, data_dir):
    """Destination time-off reasons and their active state per company."""
    return x.time_off_reasons_destination(_t(spark, data_dir))


def flsa_code_quarantine(spark, data_dir):
    """Origin FLSA rows whose internal code is not an integer."""
    return x.flsa_code_quarantine(_t(spark, data_dir))


# --- mapping and lookup ----------------------------------------------------

def normalized_mapping(spark, data_dir):
    """The column mapping normalised for the reconcile jobs."""
    return _t(spark, data_dir).mapping


def validate_mapping(spark, data_dir):
    """Per dataset: rule and key counts and whether its mapping may run."""
    return mp.validate_mapping(_t(spark, data_dir).mapping)


def mapping_name_fold(spark, data_dir):
    """Column names of the mapping cleaned and folded as headers are matched."""
    cm = _t(spark, data_dir).column_map
    return cm.select("rule_id", clean_name(F.col("source_column")).alias("source_clean"),
                     clean_name(F.col("target_column")).alias("target_clean"),
                     fold_name(F.col("source_column")).alias("source_key"),
                     fold_name(F.col("target_column")).alias("target_key"))


def lookup_clean(spark, data_dir):
    """The id lookup with every text cell trimmed."""
    return _t(spark, data_dir).lookup.select("seq", "entity", "source_id", "destination_id")


def _idmap(spark, data_dir, dedupe):
    return lk.resolved_table(_t(spark, data_dir).lookup, dedupe)


def idmap_first(spark, data_dir):
    """Each lookup source id resolved to the destination id of its first row."""
    return _idmap(spark, data_dir, "first")


def idmap_last(spark, data_dir):
    """Each lookup source id resolved to the destination id of its last row."""
    return _idmap(spark, data_dir, "last")


def idmap_most_common(spark, data_dir):
    """Each lookup source id resolved to its most frequent destination id."""
    return _idmap(spark, data_dir, "most_common")


def lookup_ambiguous_keys(spark, data_dir):
    """Lookup source ids that map to more than one destination id."""
    return lk.ambiguous_keys(_t(spark, data_dir).lookup)


def lookup_coverage_by_entity(spark, data_dir):
    """Per lookup entity: size, null destinations, ambiguity and upper-case ids."""
    return dx.lookup_coverage(_t(spark, data_dir))


def unmapped_ids(spark, data_dir):
    """Origin employee ids the lookup cannot translate: row count and five samples."""
    t = _t(spark, data_dir)
    ids = x.employees_origin(t).select(F.col("employee_id").cast("string").alias("v"))
    return lk.unmapped(ids, "v", t.lookup)


def lookup_suggestions(spark, data_dir):
    """Lookup rows to add for unmapped users, found through destination external ids."""
    return dx.lookup_suggestions(_t(spark, data_dir))


def site_name_candidates(spark, data_dir):
    """Destination sites for origin units without a lookup entry, by normalised name."""
    return dx.site_name_candidates(_t(spark, data_dir))


# --- rules -----------------------------------------------------------------

def canonical_text(spark, data_dir):
    """Every app_user value as canonical comparison text."""
    return dx.canonical_app_user(_t(spark, data_dir))


def bool_to_int_rule(spark, data_dir):
    """The bool_to_int rule applied to the three status flags of each unit."""
    return dx.unit_flags_as_int(_t(spark, data_dir))


def strip_prefix_rule(spark, data_dir):
    """The strip_prefix rule applied to every destination group name."""
    return dx.group_names_stripped(_t(spark, data_dir))


def origin_side_fold(spark, data_dir):
    """The origin value of a strip_prefix rule on TARGET: trimmed and upper-cased only."""
    return dx.origin_side_fold(_t(spark, data_dir))


def side_gating(spark, data_dir):
    """The employees rules applied to the destination extract (SOURCE-only rules skipped)."""
    return dx.mapped_side(_t(spark, data_dir), "employees", "destination")


def apply_mapping(spark, data_dir):
    """The employees rules applied to the origin extract, in destination names."""
    return dx.mapped_side(_t(spark, data_dir), "employees", "origin")


def audit_trail(spark, data_dir):
    """Raw origin values (canonical text) next to the translated employee keys."""
    return dx.audit_trail(_t(spark, data_dir))


def row_fingerprint(spark, data_dir):
    """Fingerprint of each mapped origin employee row."""
    return dx.row_fingerprints(_t(spark, data_dir))


# --- the employees reconcile, planned lazily -------------------------------

def _employees(spark, data_dir) -> audits.Prepared:
    """The employees reconcile over mapped sides that are written once."""
    return audits.prepare(_t(spark, data_dir), "employees", folder=run_dir(spark, "employees"))


def _employee_counts(spark, data_dir, by: str | None = None):
    p = _employees(spark, data_dir)
    return outcome_counts(p.expected, p.actual, p.mapping, by)


def reconcile_rows(spark, data_dir):
    """The employees reconcile, one labelled row per joined pair."""
    p = _employees(spark, data_dir)
    return rp.detail(p.reconciled, p.mapping, [])


def status_summary(spark, data_dir):
    """Reconciled employee rows per status, in display order, counted without building them."""
    return rp.summary_of(_employee_counts(spark, data_dir))


def scorecard(spark, data_dir):
    """Pass/fail scorecard and verdict text of the employees reconcile, counted without building its rows."""
    return rp.scorecard_of(_employee_counts(spark, data_dir), "employees")


def _materialised_employees(spark, data_dir, job: str):
    """The employees reconcile written once into a run folder and read back."""
    p = _employees(spark, data_dir)
    folder = run_dir(spark, job)
    return p, store_reconciled(p.reconciled, p.mapping, p.audit_cols, f"{folder}/reconciled"), folder


def combined_report(spark, data_dir):
    """Combined employees report, written as a CSV folder and returned."""
    from parity.sources.files import write_csv
    p, rec, folder = _materialised_employees(spark, data_dir, "combined_report")
    report = rp.combined(rec, p.mapping, p.audit_cols)
    write_csv(report, f"{folder}/combined", "gzip")
    return report


def html_report_rows(spark, data_dir):
    """Status-coloured HTML rows of the combined report, written as text files."""
    from parity.sources.files import write_text
    p, rec, folder = _materialised_employees(spark, data_dir, "html_report_rows")
    rows = rp.html_rows(rp.combined(rec, p.mapping, p.audit_cols))
    write_text(rows, "html", f"{folder}/html")
    return rows


def mismatch_columns(spark, data_dir):
    """The compared columns that differ on each mismatched employee row."""
    p = _employees(spark, data_dir)
    return rp.mismatch_columns(p.reconciled, p.mapping)


def mismatch_rate_by_column(spark, data_dir):
    """Share of mismatched employee rows caused by each compared column."""
    p = _employees(spark, data_dir)
    return rp.mismatch_rate_by_column(rp.mismatch_columns(p.reconciled, p.mapping), p.mapping)


def reconcile_null_keys(spark, data_dir):
    """Employee rows whose key is null after translation, per status."""
    p = _employees(spark, data_dir)
    return dx.null_keys(p.reconciled, p.mapping.keys)


def reconcile_duplicate_keys(spark, data_dir):
    """Employee keys on more than one row of either side, and the rows they produce."""
    return dx.duplicate_keys(_t(spark, data_dir), "employees")


def reconcile_keys_only(spark, data_dir):
    """Time-off reasons reconciled on their keys alone (presence only)."""
    return dx.keys_only(_t(spark, data_dir), "time_off_reasons")


def email_case_only_mismatch(spark, data_dir):
    """Employee mismatches caused only by email case or outer whitespace."""
    return dx.email_case_only(_employees(spark, data_dir).reconciled)


def status_by_site(spark, data_dir):
    """Employees reconcile broken down by destination site, counted without building its rows."""
    return _employee_counts(spark, data_dir, "dest_site_id")


def site_headcount_comparison(spark, data_dir):
    """Employees per destination site in both systems and the difference."""
    return dx.site_headcount(_t(spark, data_dir))


def key_profile(spark, data_dir):
    """Join-key profile of both employees sides before a large run."""
    return dx.key_profile(_t(spark, data_dir), folder=run_dir(spark, "key_profile"))


def sampled_match_rate(spark, data_dir):
    """Employees match percentage over a seeded 2% sample of keys."""
    return dx.sampled_match_rate(_t(spark, data_dir))


def cardinality_check(spark, data_dir):
    """Each valid dataset's cardinality hint checked against its key repeats."""
    return dx.cardinality_check(_t(spark, data_dir))


def side_row_counts(spark, data_dir):
    """Origin and destination input rows of every dataset, before joining."""
    return dx.side_row_counts(_t(spark, data_dir))


# --- whole jobs that write reports ----------------------------------------

def _audit(spark, data_dir, dataset):
    return audits.audit(_t(spark, data_dir), dataset, run_dir(spark, f"audit_{dataset}"))


def audit_employees(spark, data_dir):
    """Whole employees job: both extracts, mapping, reconcile, reports."""
    return _audit(spark, data_dir, "employees")


def audit_sites(spark, data_dir):
    """Whole sites job: live units against destination sites and buildings."""
    return _audit(spark, data_dir, "sites")


def audit_departments(spark, data_dir):
    """Whole departments job: department names per company in both systems."""
    return _audit(spark, data_dir, "departments")


def audit_feature_flags(spark, data_dir):
    """Whole feature-flag job for one feature: enabled sites in both systems."""
    return _audit(spark, data_dir, "feature_flags")


def audit_flsa_codes(spark, data_dir):
    """Whole FLSA job: code values per site in both systems."""
    return _audit(spark, data_dir, "flsa_codes")


def audit_time_off_reasons(spark, data_dir):
    """Whole time-off job: active reason names per company in both systems."""
    return _audit(spark, data_dir, "time_off_reasons")


def audit_all_datasets(spark, data_dir):
    """Every dataset of the mapping table, one scorecard row each, failures isolated."""
    return audits.run_all(_t(spark, data_dir), run_dir(spark, "audit_all"))


def run_rollup(spark, data_dir):
    """One row for a whole run: datasets attempted, succeeded, errored, passed, failed."""
    return audits.run_rollup(audit_all_datasets(spark, data_dir))


def reconcile_history_append(spark, data_dir, run_id: str = "nightly"):
    """Run all datasets, then append to the history table twice under one run id:
    the history keeps a single set of rows for it."""
    runs = audit_all_datasets(spark, data_dir)
    history = run_dir(spark, "history") + "/table"
    started = datetime.now()
    audits.append_history(runs, history, run_id, started)
    return audits.append_history(runs, history, run_id, started).drop("run_started")


def snapshot_write(spark, data_dir, fmt: str = "parquet"):
    """Timestamped snapshot of the reconciled employee rows; returns its path and row count."""
    p = _employees(spark, data_dir)
    return write_snapshot(rp.detail(p.reconciled, p.mapping, p.audit_cols), run_dir(spark, "snapshots"),
                          "employees_reconciled", fmt)


# --- data quality ----------------------------------------------------------

def duplicate_emails(spark, data_dir):
    """Origin users sharing an email once case and outer whitespace are ignored."""
    return dx.duplicate_emails(_t(spark, data_dir))


def excluded_units(spark, data_dir):
    """Origin units the site extract leaves out, with the reason."""
    return dx.excluded_units(_t(spark, data_dir))


def excluded_employees_reasons(spark, data_dir):
    """Origin users the employee extract leaves out, with the first reason."""
    return dx.excluded_employees(_t(spark, data_dir))


def terminated_users_migrated(spark, data_dir):
    """Users terminated before the cutoff that still exist in the destination."""
    return dx.terminated_users_migrated(_t(spark, data_dir))


def time_off_reason_variants(spark, data_dir):
    """Reason names per origin group that differ only in case or outer spaces."""
    return dx.time_off_reason_variants(_t(spark, data_dir))


def person_site_fanout(spark, data_dir):
    """Destination persons with several site-map rows."""
    return dx.person_site_fanout(_t(spark, data_dir))


def orphan_site_maps(spark, data_dir):
    """Destination site-map rows that point at no person or no site."""
    return dx.orphan_site_maps(_t(spark, data_dir))


def building_completeness(spark, data_dir):
    """Per destination site: buildings and missing address data."""
    return dx.building_completeness(_t(spark, data_dir))


def company_site_hierarchy_check(spark, data_dir):
    """Whether each migrated site hangs under the company of its origin unit."""
    return dx.company_site_hierarchy(_t(spark, data_dir))


def feature_flag_matrix(spark, data_dir):
    """Every feature's on/off state per site in both systems."""
    return dx.feature_flag_matrix(_t(spark, data_dir))


def approx_distinct_persons_per_site(spark, data_dir):
    """Distinct persons per home site (sketch for large sites, exact for small)."""
    return dx.distinct_persons(_t(spark, data_dir))


def unit_size_quantiles(spark, data_dir):
    """Quantiles of users per origin unit, showing the largest units."""
    return dx.unit_size_quantiles(_t(spark, data_dir))


def top_sites_by_mappings(spark, data_dir):
    """The ten home sites with the most site-map rows."""
    return dx.top_sites(_t(spark, data_dir))


# --- graphs ----------------------------------------------------------------

def org_hierarchy_closure(spark, data_dir):
    """Every ancestor-descendant pair of the destination group hierarchy."""
    t = _t(spark, data_dir)
    return transitive_closure(x.active_links(t), "group_id", "related_group_id")


def person_identity_clusters(spark, data_dir):
    """Destination persons grouped by shared email or shared origin id."""
    t = _t(spark, data_dir)
    persons = t.person.select("person_id", "email")
    by_email = (persons.filter(F.col("email").isNotNull())
                .select("person_id", F.concat(F.lit("e:"), F.lower(ws_trim(F.col("email")))).alias("g")))
    by_ext = (t.person_site_map.filter(F.col("external_id").isNotNull())
              .select("person_id", F.concat(F.lit("x:"), F.col("external_id")).alias("g"))
              .join(persons.select(F.col("person_id").alias("_p")), F.col("person_id") == F.col("_p"), "left_semi"))
    comp = connected_components(by_email.unionByName(by_ext), "person_id", "g")
    sizes = comp.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, F.col("component") == F.col("_c")).filter(F.col("size") >= 2)
            .select("person_id", F.col("component").alias("cluster_id"), F.col("size").cast("bigint").alias("size")))


# --- arrival order, incremental tables -------------------------------------

def late_row_report(spark, data_dir, block_rows: int = 1_000_000):
    """Origin user rows delivered after a row with a newer ``updated_at``.

    Arrival order is (file name, row index in the file).  The running maximum
    over that order is a distributed prefix scan: maxima of fixed-size blocks,
    a prefix over the (few) blocks, then a running maximum inside each block.
    """
    from pyspark.sql import Window
    u = spark.read.parquet(f"{data_dir}/app_user.parquet").select(
        "id", "updated_at", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    u = u.withColumn("_b", F.floor(F.col("_r") / F.lit(block_rows)))
    blocks = u.groupBy("_f", "_b").agg(F.max("updated_at").alias("_bmax"))
    before = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("_f", "_b", F.max("_bmax").over(before).alias("_prev"))
    inside = Window.partitionBy("_f", "_b").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    j = u.withColumn("_run", F.max("updated_at").over(inside)).join(prefix, ["_f", "_b"])
    earlier = F.greatest(F.col("_prev"), F.col("_run"))
    micros = wall_micros if isinstance(u.schema["updated_at"].dataType, T.TimestampNTZType) else F.unix_micros
    lateness = F.floor((micros(earlier) - micros(F.col("updated_at"))) / F.lit(1_000_000)).cast("bigint")
    return (j.filter(earlier > F.col("updated_at"))
            .select("id", "updated_at", lateness.alias("lateness_seconds")))


def lookup_upsert(spark, data_dir, batches: int = 4):
    """Apply the id lookup in seq order, in batches, to a keyed translation table.

    Each batch appends its rows as a new version; the table keeps, per source
    id, the row with the highest seq, so re-applying a batch changes nothing.
    """
    from parity.operators.versioned import append_version, latest_by_order, read_all
    t = _t(spark, data_dir)
    rows = t.lookup.select("source_id", "destination_id", "seq")
    bounds = rows.agg(F.percentile_approx("seq", [i / batches for i in range(1, batches)], 1000)).first()[0]
    edges = [None] + list(bounds or []) + [None]
    store = run_dir(spark, "lookup_upsert") + "/table"
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        parts.append(rows.filter(cond))
    for part in parts:
        append_version(part, store)
    append_version(parts[0], store)  # a repeated batch leaves the table unchanged
    return latest_by_order(read_all(spark, store).drop("_version"), ["source_id"], "seq")


def probable_person_matches(spark, data_dir):
    """For each origin user missing from the destination, the extra destination
    person most likely to be the same one.

    Candidates share a normalised email, or a normalised full name on the same
    destination site.  The score adds up the evidence (email 0.6, name 0.3, same site
    0.1); ties go to the smallest person id, and ``candidates`` counts all of them.
    """
    p = _employees(spark, data_dir)
    path = run_dir(spark, "probable_person_matches") + "/reconciled"
    p.reconciled.write.parquet(path)
    return dx.best_matches(spark.read.parquet(path))


def audit_run_changes(spark, data_dir):
    """Persons whose outcome changed between a run on the first delivery of users and
    one on their newest versions; both runs are kept under their own run id.

    They share one destination side and one resolved lookup."""
    t = _t(spark, data_dir)
    newest = x.newest_users(x.delivered_users(t.app_user, t.user_update))
    folder = run_dir(spark, "audit_run_changes")
    lookups = audits.stored_lookups(t, ["employees"], folder)
    first = audits.prepare(t, "employees", folder=f"{folder}/first", resolved=lookups)
    last = audits.prepare(t, "employees", origin=x.employees_origin(t, users=newest), actual=first.actual,
                          folder=f"{folder}/newest", resolved=lookups)
    rows = [p.reconciled.drop(HASH_E, HASH_A).withColumn("run_id", F.lit(run_id)) for run_id, p in (("first", first), ("newest", last))]
    rows[0].unionByName(rows[1]).write.partitionBy("run_id").option("compression", "zstd").parquet(f"{folder}/results")
    results = spark.read.parquet(f"{folder}/results")
    return overview.outcome_changes(*[results.filter(F.col("run_id") == run_id) for run_id in ("first", "newest")])


def site_readiness(spark, data_dir):
    """Go-live check: failures of every live origin site in all six datasets."""
    return overview.site_readiness(_t(spark, data_dir), run_dir(spark, "site_readiness"))


def mapping_candidates(spark, data_dir):
    """Column pairs of both systems that share values, as proposals for mapping rules."""
    return overview.mapping_candidates(_t(spark, data_dir))


def difference_causes(spark, data_dir):
    """Differing values of the six audits per dataset, column and cause."""
    return overview.difference_causes(_t(spark, data_dir), run_dir(spark, "difference_causes"))


def report_lookup(spark, data_dir, person_ids: list[str] | None = None):
    """Audit evidence of some persons (the ten changed last, unless given) from an employees report stored in key order."""
    t = _t(spark, data_dir)
    if person_ids is None:
        person_ids = [r[0] for r in t.person.orderBy(F.desc("modified_at"), "person_id").limit(10).select("person_id").collect()]
    p = _employees(spark, data_dir)
    folder = run_dir(spark, "report_lookup")
    write_sorted(rp.detail(p.reconciled, p.mapping, p.audit_cols), "person_id", folder)
    return fetch(spark, folder, "person_id", person_ids)


def repair_plan(spark, data_dir):
    """For every failed employee the change that repairs it: map, review, update, assign or create."""
    t = _t(spark, data_dir)
    p = _employees(spark, data_dir)
    return repairs.repair_plan(t, p.expected, p.actual, p.mapping)


def stale_persons(spark, data_dir):
    """Mismatched employees, newest versions counting, whom the destination holds in an older version or wrongly."""
    t = _t(spark, data_dir)
    deliveries = x.delivered_users(t.app_user, t.user_update)
    folder = run_dir(spark, "stale_persons")
    origin = x.employees_origin(t, users=x.newest_users(deliveries))
    rec = audits.prepare(t, "employees", origin=origin, folder=folder).reconciled
    rec.filter(F.col("reconciliation_status") == "MISMATCH").write.parquet(f"{folder}/mismatched")
    mismatched = spark.read.parquet(f"{folder}/mismatched")
    return repairs.held_versions(mismatched, repairs.mapped_versions(t, deliveries, mismatched))
