"""Lookup tables and id translation (the ``idmap`` rule).

A lookup table is any table of text columns plus an order column that records
file order (``seq`` in the id lookup).  Before use every cell is trimmed; a
source id may be listed several times, so each ``idmap`` rule names a
``dedupe`` strategy that resolves it to one value:

* ``first`` / ``last``: the value of the row with the lowest / highest order;
* ``most_common``: the most frequent non-null value, ties to the smallest;
* none: identical repeats collapse, and a key that still has two values is an
  error when a translated row actually uses it.

All strategies are single aggregations with partial (map-side) combining, so a
source id listed millions of times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import canonical, ws_trim

KEY = "_lk_key"
VALUE = "_lk_value"
AMBIGUOUS = "_lk_ambiguous"


def clean_lookup(lookup: DataFrame, order_col: str | None = "seq") -> DataFrame:
    """Every column except ``order_col`` as trimmed canonical text."""
    cols = []
    for f in lookup.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name == order_col:
            cols.append(c)
        else:
            cols.append(ws_trim(canonical(c, f.dataType)).alias(f.name))
    return lookup.select(cols)


STRATEGIES = ("first", "last", "most_common", None)


def value_col(strategy: str | None) -> str:
    """Column of a multi-strategy resolution holding ``strategy``'s value."""
    return f"{VALUE}_{strategy or 'unique'}"


def resolve_many(lookup: DataFrame, lookup_column: str, return_column: str,
                 strategies, order_col: str = "seq") -> DataFrame:
    """Resolve several dedupe strategies of one key column in one aggregation.

    One row per distinct non-null key: ``_lk_key``, one ``_lk_value_<strategy>``
    column per strategy (``unique`` for none) and ``_lk_ambiguous``.  First
    and last alone need a single aggregation; most_common (or the ambiguity
    check) adds a second one over the distinct (key, value) pairs.
    """
    for name in (lookup_column, return_column):
        if name not in lookup.columns:
            raise KeyError(f"a rule translates through '{name}', but the lookup only has {lookup.columns}")
    wanted = []
    for st in strategies:
        st = (st or "").strip().lower() or None
        if st not in STRATEGIES:
            raise ValueError(f"unknown dedupe strategy '{st}'")
        if st in ("first", "last") and order_col not in lookup.columns:
            raise KeyError(f"dedupe '{st}' needs the order column '{order_col}'")
        if st not in wanted:
            wanted.append(st)
    k, v = F.col(f"`{lookup_column}`"), F.col(f"`{return_column}`")
    base = lookup.filter(k.isNotNull())
    if all(st in ("first", "last") for st in wanted):
        aggs = []
        for st in wanted:
            pick = F.min if st == "first" else F.max
            aggs.append(pick(F.struct(F.col(order_col).alias("o"), v.alias("v"))).alias(st))
        agg = base.groupBy(k.alias(KEY)).agg(*aggs)
        return agg.select(KEY, *[F.col(f"{st}.v").alias(value_col(st)) for st in wanted],
                          F.lit(False).alias(AMBIGUOUS))
    has_order = order_col in lookup.columns
    pair_aggs = [F.count(F.lit(1)).alias("n")]
    if has_order:
        pair_aggs += [F.min(order_col).alias("omin"), F.max(order_col).alias("omax")]
    pairs = base.groupBy(k.alias(KEY), v.alias("v")).agg(*pair_aggs)
    aggs, outs = [F.count(F.lit(1)).alias("_values")], []
    for st in wanted:
        if st == "first":
            aggs.append(F.min(F.struct("omin", "v")).alias("first"))
        elif st == "last":
            aggs.append(F.max(F.struct("omax", "v")).alias("last"))
        elif st == "most_common":
            # Non-null values first, then the highest count, then the smallest value.
            aggs.append(F.min(F.struct(F.col("v").isNull().alias("nl"), (-F.col("n")).alias("nn"),
                                       F.col("v"))).alias("most_common"))
        else:
            aggs.append(F.min(F.struct("v")).alias("unique"))
        outs.append(F.col(f"{st or 'unique'}.v").alias(value_col(st)))
    ambiguous = (F.col("_values") > 1) if None in wanted else F.lit(False)
    return pairs.groupBy(KEY).agg(*aggs).select(KEY, *outs, ambiguous.alias(AMBIGUOUS))


def resolve(lookup: DataFrame, lookup_column: str, return_column: str,
            dedupe: str | None = None, order_col: str = "seq") -> DataFrame:
    """One row per distinct key: ``(_lk_key, _lk_value, _lk_ambiguous)``.

    ``lookup`` must already be clean (see :func:`clean_lookup`).  Rows with a
    null key can never match and are dropped.
    """
    st = (dedupe or "").strip().lower() or None
    r = resolve_many(lookup, lookup_column, return_column, [st], order_col)
    return r.select(KEY, F.col(value_col(st)).alias(VALUE), AMBIGUOUS)


def resolved_table(lookup: DataFrame, dedupe: str, lookup_column: str = "source_id",
                   return_column: str = "destination_id", order_col: str = "seq") -> DataFrame:
    """A resolved lookup under the caller's column names."""
    return resolve(lookup, lookup_column, return_column, dedupe, order_col).select(
        F.col(KEY).alias(lookup_column), F.col(VALUE).alias(return_column))


def null_spread_key(value: Column, spread: Column) -> Column:
    """Join key for a left join against a resolved lookup.

    Null inputs, which can never match, become text of ``spread``, so they are distributed over the shuffle
    instead of all landing in the partition of the null key.  The join must leave them out, since a lookup may
    have such a key.
    """
    return F.coalesce(value, F.concat(F.lit("!"), spread.cast("string")))


def translate(df: DataFrame, input_col: str, output_col: str, resolved: DataFrame,
              spread: Column | None = None, value: str = VALUE) -> DataFrame:
    """Left-join ``df`` to a resolved lookup on the trimmed text of ``input_col``.

    Adds ``output_col`` holding the translated value (``value`` column of
    ``resolved``), or null when the value is not in the lookup.  Row count is
    unchanged because resolved keys are unique.  Without a dedupe strategy, a key
    that is ambiguous raises an error when a row uses it.
    """
    spread = spread if spread is not None else F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    probe = ws_trim(F.col(f"`{input_col}`"))
    left = df.withColumn("_lk_probe", null_spread_key(probe, spread)).withColumn("_lk_given", probe.isNotNull())
    # Other rules on the same columns may have a strategy; only this rule's counts.
    ambiguous = F.col(AMBIGUOUS) if value in (VALUE, value_col(None)) else F.lit(False)
    right = resolved.select(F.col(KEY).alias("_lk_join"),
                            F.col(value).alias("_lk_out"), ambiguous.alias("_lk_amb"))
    joined = left.join(right, (F.col("_lk_probe") == F.col("_lk_join")) & F.col("_lk_given"), "left")
    out = F.when(F.col("_lk_amb"), F.raise_error(F.concat(
        F.lit("lookup key is ambiguous without a dedupe strategy: "), probe))).otherwise(F.col("_lk_out"))
    return joined.withColumn(output_col, out).drop("_lk_probe", "_lk_given", "_lk_join", "_lk_out", "_lk_amb")


# So many distinct values are few enough to be copied to every executor.
FEW_VALUES = 500_000


def probed_only(resolved: DataFrame, df: DataFrame, input_col: str, path: str | None = None) -> DataFrame:
    """The resolved lookup cut down to the values ``df`` actually probes.

    For a reference column with few distinct values (a unit, a group) the
    distinct probes are tiny after partial aggregation, so the cut lookup is
    tiny too and adaptive execution broadcasts it: the large side is joined
    in place instead of being shuffled by a skewed key.  Adaptive execution learns that only once it has
    shuffled the large side.  With ``path`` the distinct values are first written there and counted, and if they
    are few, neither the large side nor the lookup is shuffled.
    """
    probes = (df.select(ws_trim(F.col(f"`{input_col}`")).alias("_lk_p"))
              .filter(F.col("_lk_p").isNotNull()).distinct())
    few = False
    if path is not None:
        probes.write.mode("errorifexists").parquet(path)
        probes = df.sparkSession.read.schema(probes.schema).parquet(path)
        few = probes.count() <= FEW_VALUES
    cut = resolved.join(probes.hint("broadcast") if few else probes, F.col(KEY) == F.col("_lk_p"), "left_semi")
    return cut.hint("broadcast") if few else cut


def ambiguous_keys(lookup: DataFrame, lookup_column: str = "source_id",
                   return_column: str = "destination_id") -> DataFrame:
    """Keys whose rows carry two or more distinct values (null counts as one).

    Columns: key, ``rows`` (lookup rows with that key) and ``destinations``
    (distinct non-null values).  Identical repeated pairs are not ambiguous.
    """
    k, v = F.col(f"`{lookup_column}`"), F.col(f"`{return_column}`")
    pairs = (lookup.filter(k.isNotNull()).groupBy(k.alias("k"), v.alias("v"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("k").agg(
                F.sum("n").alias("rows"),
                F.count("v").alias("destinations"),
                F.count(F.lit(1)).alias("values_incl_null"))
            .filter(F.col("values_incl_null") >= 2)
            .select(F.col("k").alias(lookup_column), F.col("rows").cast("bigint").alias("rows"),
                    F.col("destinations").cast("bigint").alias("destinations")))


def unmapped(values: DataFrame, value_col: str, lookup: DataFrame,
             lookup_column: str = "source_id", samples: int = 5) -> DataFrame:
    """Rows of ``values`` whose trimmed ``value_col`` has no lookup key.

    One row: ``unmapped_rows`` (rows, not distinct values) and ``samples``,
    the smallest distinct unmapped values in code point order.
    """
    keys = lookup.select(F.col(f"`{lookup_column}`").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    probe = values.select(ws_trim(F.col(f"`{value_col}`")).alias("v"))
    misses = probe.join(keys, probe["v"] == keys["_k"], "left_anti")
    count = misses.select(F.count(F.lit(1))).scalar()
    first = misses.filter(F.col("v").isNotNull()).distinct().orderBy("v").limit(samples)
    return (first.agg(F.sort_array(F.collect_list("v")).alias("samples"))
            .select(count.cast("bigint").alias("unmapped_rows"), "samples"))


def store_resolved(resolved: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Write a resolved lookup as the external table ``name``, bucketed by its key.

    Joins that use it shuffle only their other side, however many datasets share the lookup.  Most keys have the same
    value under every strategy, so further values are stored only where they differ from the first."""
    first, *others = [c for c in resolved.columns if c.startswith(VALUE)]
    same = {c: f"_lk_same_{i}" for i, c in enumerate(others)}
    (resolved.repartition(buckets, KEY)
     .select(KEY, first, AMBIGUOUS, *[F.col(c).eqNullSafe(F.col(first)).alias(flag) for c, flag in same.items()],
             *[F.when(~F.col(c).eqNullSafe(F.col(first)), F.col(c)).alias(c) for c in others])
     .write.bucketBy(buckets, KEY).sortBy(KEY).option("compression", "zstd").option("path", path).saveAsTable(name))
    return resolved.sparkSession.table(name).select(
        KEY, first, *[F.when(F.col(flag), F.col(first)).otherwise(F.col(c)).alias(c) for c, flag in same.items()], AMBIGUOUS)


def lookup_state(batch: DataFrame, lookup_column: str, return_column: str, order_col: str = "seq") -> DataFrame:
    """What a batch of clean lookup rows adds to a lookup: rows, first and last place of every key and value.

    States of several batches are merged by :func:`resolve_states`, so a new batch never needs the rows of older
    ones."""
    return (batch.filter(F.col(f"`{lookup_column}`").isNotNull())
            .groupBy(F.col(f"`{lookup_column}`").alias(KEY), F.col(f"`{return_column}`").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(order_col).alias("first"), F.max(order_col).alias("last")))


def resolve_states(states: DataFrame) -> DataFrame:
    """The value of every key under each strategy, from the states of all batches: ``first``, ``last`` and
    ``most_common`` (non-null before null, then the smallest value)."""
    merged = states.groupBy(KEY, "value").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    common = F.struct(F.col("value").isNull().alias("none"), (-F.col("n")).alias("rows"), "value")
    return merged.groupBy(KEY).agg(
        F.min(F.struct("first", "value"))["value"].alias("first"), F.max(F.struct("last", "value"))["value"].alias("last"),
        F.min(common)["value"].alias("most_common"))
