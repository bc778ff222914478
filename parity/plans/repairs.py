"""What to do about employees that the audit fails: a plan of repairs, and whether the
destination is merely behind.

Both start from mapped sides or mismatched rows that are already written, and combine the many rows
of a person before joining, so repeated persons build no pairs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.functions.text import fingerprint
from parity.operators.mapping import ColumnRule, Mapping, load_mapping
from parity.operators.transform import apply_mapping
from parity.plans import extracts as x
from parity.sources.tables import Tables


def repair_plan(t: Tables, expected: DataFrame, actual: DataFrame, mapping: Mapping) -> DataFrame:
    """One row per origin employee that is missing or differs in the destination, with the first action that fits:

    * ``map``: the lookup gives no person, one that exists only in other case, or no existing site;
    * ``review``: the name is unknown, several employees or differing destination rows share the person;
    * ``update``: the destination holds the person with other values, named in ``differing``;
    * ``assign``: the person exists but belongs to no site;
    * ``create``: the person does not exist.

    Carrying out all updates, assignments and creations turns exactly these employees into matches."""
    values = mapping.values
    mark = fingerprint([F.col(v) for v in values]).alias("_mark")
    held = actual.select("person_id", F.struct(*values).alias("_held"), mark).groupBy(F.col("person_id").alias("_p")).agg(
        F.first("_held").alias("_held"), F.min("_mark").alias("_low"), F.max("_mark").alias("_high"))
    sharing = (expected.filter("person_id IS NOT NULL").groupBy(F.col("person_id").alias("_s")).count()
               .filter("count > 1").select("_s"))
    persons = t.person.groupBy(F.lower("person_id").alias("_lower")).agg(F.collect_set("person_id").alias("_spellings"))
    sites = x.site_groups(t).distinct()

    # Rows without a person need no join but the one to sites, and would all meet in one task there.
    rows = expected.select("*", mark)
    known = (rows.filter("person_id IS NOT NULL").join(held, F.col("person_id") == F.col("_p"), "left")
             .filter(F.col("_p").isNull() | (F.col("_low") != F.col("_mark")) | (F.col("_high") != F.col("_mark")))
             .join(sharing, F.col("person_id") == F.col("_s"), "left")
             .join(persons, F.lower("person_id") == F.col("_lower"), "left")
             .join(sites, F.col("dest_site_id") == F.col("_site"), "left"))
    exists = F.coalesce(F.array_contains("_spellings", F.col("person_id")), F.lit(False))
    action = (F.when((F.col("_lower").isNotNull() & ~exists) | F.col("_site").isNull(), "map")
              .when(F.col("full_name").isNull() | F.col("_s").isNotNull() | (F.col("_low") != F.col("_high")), "review")
              .when(F.col("_p").isNotNull(), "update").when(exists, "assign").otherwise("create"))
    names = F.array_compact(F.array(*[F.when(~F.col(v).eqNullSafe(F.col(f"_held.{v}")), F.lit(v)) for v in values]))
    none = F.array().cast("array<string>")
    planned = known.withColumn("action", action).withColumn("differing", F.when(F.col("action") == "update", names).otherwise(none))
    unmapped = rows.filter("person_id IS NULL").select("*", F.lit("map").alias("action"), none.alias("differing"))
    columns = [F.col("_origin_employee_id").cast("bigint").alias("employee_id"), "person_id", "action", "dest_site_id",
               "email", "full_name", "differing"]
    return planned.select(*columns).unionByName(unmapped.select(*columns))


COMPARED = ("dest_site_id", "email", "full_name")


def mapped_versions(t: Tables, deliveries: DataFrame, mismatched: DataFrame) -> DataFrame:
    """Every delivered version of the mismatched employees as the mapping would render it, with its ``updated_at``."""
    wanted = mismatched.select(F.col("_origin_employee_id").cast("bigint").alias("_id")).distinct()
    users = deliveries.join(wanted, F.col("id") == F.col("_id"), "left_semi")
    mapping = load_mapping(t.mapping, "employees")
    mapping = replace(mapping, rules=mapping.rules + (ColumnRule("updated_at", "updated_at"),))
    mapped = apply_mapping(x.employee_fields(users, "updated_at"), mapping, "origin", t.lookup, audit=True)
    return mapped.select("_origin_employee_id", *COMPARED, F.col("updated_at").cast(deliveries.schema["updated_at"].dataType))


def held_versions(mismatched: DataFrame, versions: DataFrame) -> DataFrame:
    """For each mismatched row the newest version of the employee that equals what the destination holds.

    ``cause`` is ``stale`` if there is one, else ``wrong``; ``versions_behind`` counts the later times at which the
    employee changed.  Delivering a version again changes nothing."""
    held = [f"{c}_actual" for c in COMPARED]
    row = ["_origin_employee_id", "person_id", *held]
    rows = mismatched.groupBy(*row).agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    v = versions.select(F.col("_origin_employee_id").alias("_e"), "updated_at", *[F.col(c).alias(f"_{c}") for c in COMPARED]).distinct()
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"{c}_actual").eqNullSafe(F.col(f"_{c}"))
    times = (rows.join(v, F.col("_origin_employee_id") == F.col("_e"))
             .groupBy(*row, "_rows", "updated_at").agg(F.max(same).alias("_same")))
    # Read from the newest time back, a time is later than the held one until the first that is the same.
    back = Window.partitionBy(*row).orderBy(F.desc("updated_at"))
    per = times.withColumn("_reached", F.max("_same").over(back)).groupBy(*row, "_rows").agg(
        F.max(F.when(F.col("_same"), F.col("updated_at"))).alias("held_version"), F.max("updated_at").alias("newest_version"),
        F.count_if(~F.col("_reached")).alias("_later"))
    return (per.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_rows"))).select(
        F.col("_origin_employee_id").cast("bigint").alias("employee_id"), "person_id",
        F.when(F.col("held_version").isNull(), "wrong").otherwise("stale").alias("cause"), "held_version", "newest_version",
        F.when(F.col("held_version").isNotNull(), F.col("_later")).cast("bigint").alias("versions_behind")))
