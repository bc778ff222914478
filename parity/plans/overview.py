"""Questions over several datasets or runs: which sites are ready to go live, what
changed between two runs, and which columns of two systems hold the same values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import canonical, delimited_digest, difference_cause, ws_trim
from parity.operators.lookup import KEY, VALUE, resolve
from parity.operators.reconcile import EXTRA, MATCH, MISMATCH, MISSING, STATUS
from parity.operators.transform import apply_mapping
from parity.plans import audits
from parity.plans import extracts as x
from parity.sources.tables import Tables

#: Datasets judged per site and per company, with the origin column that names it.
BY_SITE = {"sites": "_origin_origin_site_id", "employees": "_origin_org_unit_id",
           "feature_flags": "_origin_origin_site_id", "flsa_codes": "_origin_origin_site_id"}
BY_COMPANY = {"departments": "_origin_origin_group_id", "time_off_reasons": "_origin_origin_group_id"}
FAILURES = {"sites": "site_failures", "employees": "employee_failures", "feature_flags": "feature_flag_failures",
            "flsa_codes": "flsa_code_failures", "departments": "department_failures",
            "time_off_reasons": "time_off_reason_failures"}


def _failures(t: Tables, folder: str, owners: dict[str, str], key: str) -> DataFrame:
    """Per owner the rows of each dataset that are missing or differ in the destination."""
    rows = reduce(DataFrame.unionByName, [
        audits.prepare(t, dataset, folder=f"{folder}/{dataset}").reconciled.filter(F.col(STATUS).isin(MISMATCH, MISSING))
        .select(F.col(owner).alias(key), F.lit(dataset).alias("dataset")) for dataset, owner in owners.items()])
    return rows.groupBy(key).agg(*[F.count_if(F.col("dataset") == d).alias(FAILURES[d]) for d in owners])


def site_readiness(t: Tables, folder: str) -> DataFrame:
    """Every live origin site with its failures in all six datasets.

    Departments and time-off reasons belong to a company, so its sites share their numbers.
    The compared rows of each dataset are written below ``folder``.
    """
    sites = x.sites_origin(t).select("origin_site_id", F.col("origin_site_id").cast("string").alias("_site"),
                                     F.col("origin_group_id").cast("string").alias("_company"))
    joined = (sites.join(_failures(t, folder, BY_SITE, "_site"), "_site", "left")
              .join(_failures(t, folder, BY_COMPANY, "_company"), "_company", "left"))
    counts = [F.coalesce(c, F.lit(0)) for c in FAILURES.values()]
    return joined.select("origin_site_id", *[n.alias(c) for n, c in zip(counts, FAILURES.values())],
                         (reduce(Column.__add__, counts) == 0).alias("ready"))


def outcome_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Persons whose set of outcomes differs between two employees reconciles.

    Rows without a person id are compared by origin employee id.  Both runs are
    aggregated together, so a person costs one row however many rows they have.
    """
    order = F.array(*[F.lit(s) for s in (MATCH, MISMATCH, MISSING, EXTRA)])

    def rows(run: DataFrame, after: bool) -> DataFrame:
        employee = F.when(F.col("person_id").isNull(), F.col("_origin_employee_id").cast("bigint"))
        return run.select("person_id", employee.alias("employee_id"), STATUS, F.lit(after).alias("after"))

    def seen(which: Column) -> Column:
        found = F.collect_set(F.when(which, F.col(STATUS)))  # at most four values
        return F.filter(order, lambda s: F.array_contains(found, s))

    both = rows(before, False).unionByName(rows(after, True)).groupBy("person_id", "employee_id").agg(
        seen(~F.col("after")).alias("statuses_before"), seen(F.col("after")).alias("statuses_after"))
    return both.filter("statuses_before != statuses_after")


def _values(extract: DataFrame, dataset: str, column: str) -> DataFrame:
    """Every value of every column as canonical text, with the names of both."""
    cells = [F.struct(F.lit(f.name).alias(column), canonical(F.col(f"`{f.name}`"), f.dataType).alias("value"))
             for f in extract.schema.fields]
    return extract.select(F.lit(dataset).alias("dataset_name"), F.inline(F.array(*cells))).filter("value is not null")


def mapping_candidates(t: Tables) -> DataFrame:
    """Pairs of columns that share values, as they are or after translation of ids.

    Values are made distinct per column before anything is joined, so a value meets
    each column of the other system once, however often it occurs.
    """
    # The comparison of flags is limited to one feature; proposals look at all of them.
    pairs = {name: (pair.origin, pair.destination) for name, pair in audits.PAIRS.items()}
    pairs["feature_flags"] = (x.feature_flags_origin, x.feature_flags_destination)
    source = reduce(DataFrame.unionByName, [_values(o(t), d, "source_column") for d, (o, _) in pairs.items()]).distinct()
    target = reduce(DataFrame.unionByName, [_values(a(t), d, "target_column") for d, (_, a) in pairs.items()]).distinct()
    translated = (source.withColumn("_key", ws_trim(F.col("value")))
                  .join(resolve(t.lookup, "source_id", "destination_id", "last"), F.col("_key") == F.col(KEY))
                  .select("dataset_name", "source_column", F.col(VALUE).alias("value"), F.lit("idmap").alias("rule_type")))
    probes = source.withColumn("rule_type", F.lit("direct")).unionByName(translated)
    shared = (probes.join(target, ["dataset_name", "value"])
              .groupBy("dataset_name", "source_column", "target_column", "rule_type").agg(F.count("*").alias("shared_values")))
    sizes = source.groupBy("dataset_name", "source_column").agg(F.count("*").alias("source_values"))
    return shared.join(sizes, ["dataset_name", "source_column"]).select(
        "dataset_name", "source_column", "target_column", "rule_type", "source_values", "shared_values")


def difference_causes(t: Tables, folder: str) -> DataFrame:
    """Differing values of all six datasets per column and cause, which tells cosmetic differences from real ones.

    The compared rows of each dataset are written below ``folder``."""
    parts = []
    for dataset in audits.PAIRS:
        p = audits.prepare(t, dataset, folder=f"{folder}/{dataset}")
        values = F.array(*[F.struct(F.lit(v).alias("column_name"), F.col(f"`{v}_expected`").alias("e"), F.col(f"`{v}_actual`").alias("a"))
                           for v in p.mapping.values])
        if p.mapping.values:
            parts.append(p.reconciled.filter(F.col(STATUS) == MISMATCH).select(F.lit(dataset).alias("dataset_name"), F.inline(values)))
    differing = reduce(DataFrame.unionByName, parts).filter(~F.col("e").eqNullSafe(F.col("a")))
    return (differing.groupBy("dataset_name", "column_name", difference_cause(F.col("e"), F.col("a")).alias("cause"))
            .agg(F.count(F.lit(1)).alias("differences")))


def employee_digests(t: Tables, users: DataFrame) -> DataFrame:
    """``employee_id`` and the delimited digest of the mapped values of every user that the extract keeps."""
    mapping = audits.load_mapping(t.mapping, "employees")
    mapped = apply_mapping(x.employees_origin(t, users=users), mapping, "origin", t.lookup, audit=True)
    return mapped.select(F.col("_origin_employee_id").cast("bigint").alias("employee_id"),
                         delimited_digest([F.col(v) for v in mapping.values]).alias("digest"))


def digest_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Employees whose digest differs between two runs, or that only one of them has.

    Both runs are aggregated together; each needs one row of ``employee_id, digest`` per employee."""
    rows = before.select("employee_id", F.col("digest").alias("b"), F.lit(None).cast("string").alias("n")).unionAll(
        now.select("employee_id", F.lit(None).cast("string"), "digest"))
    per = rows.groupBy("employee_id").agg(F.max("b").alias("digest_before"), F.max("n").alias("digest_now"))
    change = (F.when(F.col("digest_before").isNull(), "new").when(F.col("digest_now").isNull(), "gone")
              .when(F.col("digest_before") != F.col("digest_now"), "changed"))
    return per.select("employee_id", change.alias("change"), "digest_before", "digest_now").filter(F.col("change").isNotNull())
