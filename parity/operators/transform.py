"""Apply a column mapping to one side of a reconcile.

The origin reads each rule's source column, the destination its target
column (names matched after cleaning and lower-casing); both emit the
lower-case target name as canonical text.  A rule runs only on the side its
``apply_on`` names, except that ``strip_prefix`` on ``TARGET`` still trims and
upper-cases the origin value so both sides compare in one case.

The whole side is one projection plus one left join per ``idmap`` rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import bool_to_int, canonical, py_fold_name, strip_prefix, ws_trim
from parity.operators import lookup as lk
from parity.operators.mapping import ColumnRule, Mapping

SIDES = ("origin", "destination")


class SchemaMismatch(ValueError):
    """A side lacks a key column, or its headers collide after folding."""


def audit_name(rule: ColumnRule) -> str:
    """Name of the raw-value evidence column of ``rule``."""
    return f"_origin_{rule.source}"


def audit_rules(mapping: Mapping) -> list[ColumnRule]:
    """Rules whose source gets an evidence column: one per source column,
    even when a source feeds several targets."""
    seen, out = set(), []
    for rule in mapping.rules:
        if rule.source not in seen:
            seen.add(rule.source)
            out.append(rule)
    return out


def folded_columns(df: DataFrame) -> dict[str, str]:
    """Map folded header -> actual column name; colliding headers are an error."""
    out: dict[str, str] = {}
    for name in df.columns:
        key = py_fold_name(name)
        if key in out:
            raise SchemaMismatch(f"columns '{out[key]}' and '{name}' collide after folding")
        out[key] = name
    return out


def check_schema(df: DataFrame, mapping: Mapping, side: str, pad_keys: bool = False) -> None:
    """Fail before any join when a key column is absent from ``side``."""
    cols = folded_columns(df)
    for rule in mapping.rules:
        name = rule.source if side == "origin" else rule.target
        if rule.is_key and py_fold_name(name) not in cols and not pad_keys:
            raise SchemaMismatch(
                f"'{mapping.dataset}' pairs rows by '{name}', which the {side} table does not have; "
                f"its columns are {df.columns}. Pad keys to read it as empty text.")


def resolutions(mapping: Mapping, side: str, lookup: DataFrame, order_col: str = "seq") -> dict[tuple, DataFrame]:
    """The resolved lookups the ``idmap`` rules of ``side`` need, one per
    (lookup column, return column) pair, covering every strategy used."""
    return _resolved([r for r in mapping.rules if r.runs_on(side)], lookup, order_col)


def shared_resolutions(mappings: list[Mapping], lookup: DataFrame, order_col: str = "seq") -> dict[tuple, DataFrame]:
    """The resolved lookups that all these mappings need together, each resolved once."""
    return _resolved([r for m in mappings for r in m.rules], lookup, order_col)


def _resolved(rules: list[ColumnRule], lookup: DataFrame, order_col: str) -> dict[tuple, DataFrame]:
    wanted: dict[tuple, list] = {}
    for rule in rules:
        if rule.rule == "idmap":
            strategies = wanted.setdefault((rule.params["lookup_column"], rule.params["return_column"]), [])
            strategies.append((rule.params.get("dedupe") or "").strip().lower() or None)
    return {sig: lk.resolve_many(lookup, sig[0], sig[1], sts, order_col) for sig, sts in wanted.items()}


def apply_mapping(df: DataFrame, mapping: Mapping, side: str, lookup: DataFrame | None = None,
                  audit: bool = False, pad_keys: bool = False,
                  order_col: str = "seq", resolved: dict[tuple, DataFrame] | None = None, decimals: int | None = None,
                  folder: str | None = None) -> DataFrame:
    """Transform ``df`` into the mapping's target names as canonical text.

    ``side`` is ``origin`` or ``destination``.  ``lookup`` must be a clean
    lookup table (see :func:`parity.operators.lookup.clean_lookup`) when an
    ``idmap`` rule runs on this side.  With ``audit`` the raw origin value of
    every rule is kept as ``_origin_<source column>`` ("" when the column is
    absent).  A missing key column is an error unless ``pad_keys``, which
    fills it with empty text; a missing non-key column reads as null.
    ``resolved`` may hold lookups already resolved by :func:`resolutions`
    (for example written once and reused by every micro-batch of a stream).
    ``decimals`` is the precision of the comparison: fractional numbers are rounded to that many places, so noise
    beyond them is no difference.  The evidence columns keep the values as they are.
    With ``folder`` the distinct values of translated non-key columns are written below it first, which
    spares large sides a shuffle (see :func:`parity.operators.lookup.probed_only`).
    """
    side = side.lower()
    if side not in SIDES:
        raise ValueError("a mapping is applied to the 'origin' or the 'destination'")
    check_schema(df, mapping, side, pad_keys)
    cols = folded_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}

    def raw_text(name: str, decimals: int | None = None) -> Column | None:
        actual = cols.get(py_fold_name(name))
        if actual is None:
            return None
        return canonical(F.col(f"`{actual}`"), types[actual], decimals)

    staged: list[Column] = []   # first projection: rule outputs or idmap inputs
    final: list[Column] = []    # after the idmap joins
    joins: list[tuple[str, str, ColumnRule]] = []
    for i, rule in enumerate(mapping.rules):
        text = raw_text(rule.source if side == "origin" else rule.target, decimals)
        if text is None:
            text = F.lit("" if (rule.is_key and pad_keys) else None).cast("string")
        if not rule.runs_on(side):
            value = F.upper(ws_trim(text)) if (rule.rule == "strip_prefix" and side == "origin") else text
        elif rule.rule == "direct":
            value = text
        elif rule.rule == "bool_to_int":
            value = bool_to_int(text).cast("string")
        elif rule.rule == "strip_prefix":
            value = strip_prefix(text)
        elif rule.rule == "idmap":
            if lookup is None and resolved is None:
                raise ValueError(f"idmap on '{rule.target}' needs a lookup table")
            tmp_in, tmp_out = f"_idmap_in_{i}", f"_idmap_out_{i}"
            staged.append(text.alias(tmp_in))
            joins.append((tmp_in, tmp_out, rule))
            final.append(F.col(tmp_out).alias(rule.target))
            continue
        else:
            raise ValueError(f"unknown rule type '{rule.rule}'")
        staged.append(value.alias(f"_v_{i}"))
        final.append(F.col(f"_v_{i}").alias(rule.target))
    if audit:
        for rule in audit_rules(mapping):
            raw = raw_text(rule.source)
            staged.append((raw if raw is not None else F.lit("")).alias(audit_name(rule)))
            final.append(F.col(f"`{audit_name(rule)}`"))

    out = df.select(staged)
    if joins:
        # Spread unmatchable null inputs over the shuffle by a hash of the row.
        out = out.withColumn("_spread", F.xxhash64(*[F.col(f"`{c}`") for c in out.columns]))
        if resolved is None:
            resolved = resolutions(mapping, side, lookup, order_col)
        inputs = out
        for tmp_in, tmp_out, rule in joins:
            p = rule.params
            strategy = (p.get("dedupe") or "").strip().lower() or None
            table = resolved[(p["lookup_column"], p["return_column"])]
            if not rule.is_key and not out.isStreaming:
                # Non-key translations usually reference a small dimension
                # (units, groups): probe only the values present.
                table = lk.probed_only(table, inputs, tmp_in, f"{folder}/{tmp_in}" if folder else None)
            out = lk.translate(out, tmp_in, tmp_out, table,
                               spread=F.col("_spread"), value=lk.value_col(strategy))
    return out.select(final)


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their clean names: outer whitespace trimmed, U+200B and
    U+FEFF deleted, case kept.  Names that collide once cleaned are an error."""
    from parity.functions.text import py_clean_name
    names = [py_clean_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise SchemaMismatch(f"column names collide once cleaned: {df.columns}")
    return df.toDF(*names)
