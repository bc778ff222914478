"""The column mapping: normalisation, validation and the driver-side rule list.

A mapping table holds one row per column rule of a dataset pair::

    rule_id, dataset_name, source_column, target_column, rule_type,
    is_key, apply_on, parameters, cardinality

``normalize_mapping`` and ``validate_mapping`` are DataFrame jobs over that
table.  ``load_mapping`` collects the few rules of one dataset to the driver,
because the rules decide the *shape* of the plan (which columns, which
joins); the data itself never leaves the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.text import ws_trim

RULE_TYPES = ("direct", "bool_to_int", "idmap", "strip_prefix")
DEDUPE_STRATEGIES = ("first", "last", "most_common")
SIDES = ("SOURCE", "TARGET", "BOTH")
KEY_FLAGS = ("Y", "YES", "TRUE", "1")

class MappingError(ValueError):
    """The mapping of a dataset cannot drive a reconcile."""


def _blank_to(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def normalize_mapping(column_map: DataFrame) -> DataFrame:
    """Normalise raw mapping rows into the form every reconcile job reads.

    Rows whose trimmed source or target column is blank map nothing and are
    dropped.  Names are trimmed (Unicode whitespace), targets and rule types
    lower-cased, a blank rule type means ``direct``, key flags ``Y``/``YES``/
    ``TRUE``/``1`` (any case) mean true, any side other than ``SOURCE``,
    ``TARGET``, ``BOTH`` means ``BOTH``, blank parameters mean ``{}``.
    """
    src = ws_trim(F.col("source_column"))
    tgt = ws_trim(F.col("target_column"))
    side = F.upper(ws_trim(F.col("apply_on")))
    return (
        column_map
        .filter(src.isNotNull() & (src != "") & tgt.isNotNull() & (tgt != ""))
        .select(
            F.col("rule_id").cast("bigint").alias("rule_id"),
            ws_trim(F.col("dataset_name")).alias("dataset_name"),
            src.alias("source_column"),
            F.lower(tgt).alias("target_column"),
            _blank_to(F.lower(ws_trim(F.col("rule_type"))), "direct").alias("rule_type"),
            F.coalesce(F.upper(ws_trim(F.col("is_key"))).isin(*KEY_FLAGS), F.lit(False)).alias("is_key"),
            F.when(side.isin(*SIDES), side).otherwise(F.lit("BOTH")).alias("apply_on"),
            _blank_to(ws_trim(F.col("parameters")), "{}").alias("parameters"),
            ws_trim(F.col("cardinality")).alias("cardinality"),
        )
    )


def validate_mapping(normalized: DataFrame) -> DataFrame:
    """One row per dataset: rule and key counts, ``valid`` and the first error.

    A dataset is invalid when it has no key, an unknown rule type, parameters
    that are not a JSON object, an ``idmap`` without ``lookup_column`` or
    ``return_column``, an unknown ``dedupe`` strategy, or two rules with the
    same target column.
    """
    params = F.from_json(F.col("parameters"), "map<string,string>")
    is_idmap = F.col("rule_type") == "idmap"

    def missing(k: str) -> Column:
        v = params.getItem(k)
        return v.isNull() | (ws_trim(v) == "")

    dedupe = F.lower(ws_trim(params.getItem("dedupe")))
    flagged = normalized.select(
        "dataset_name", "target_column", "is_key",
        (~F.col("rule_type").isin(*RULE_TYPES)).alias("bad_rule"),
        params.isNull().alias("bad_json"),
        (is_idmap & params.isNotNull() & (missing("lookup_column") | missing("return_column"))).alias("bad_idmap"),
        (is_idmap & dedupe.isNotNull() & ~dedupe.isin(*DEDUPE_STRATEGIES)).alias("bad_dedupe"),
    )
    per_ds = flagged.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("is_key")).alias("keys"),
        F.bool_or("bad_rule").alias("bad_rule"),
        F.bool_or("bad_json").alias("bad_json"),
        F.bool_or("bad_idmap").alias("bad_idmap"),
        F.bool_or("bad_dedupe").alias("bad_dedupe"),
        (F.count("target_column") - F.count_distinct("target_column")).alias("repeats"),
    )
    error = (
        F.when(F.col("keys") == 0, F.lit("no key column"))
        .when(F.col("bad_rule"), F.lit("unknown rule type"))
        .when(F.col("bad_json"), F.lit("parameters are not a JSON object"))
        .when(F.col("bad_idmap"), F.lit("idmap without lookup_column or return_column"))
        .when(F.col("bad_dedupe"), F.lit("unknown dedupe strategy"))
        .when(F.col("repeats") > 0, F.lit("target column mapped twice"))
    )
    return per_ds.select("dataset_name", "rules", "keys",
                         error.isNull().alias("valid"), error.alias("error"))


@dataclass(frozen=True)
class ColumnRule:
    """One normalised mapping row."""

    source: str
    target: str
    rule: str = "direct"
    is_key: bool = False
    apply_on: str = "BOTH"
    params: dict = field(default_factory=dict, hash=False, compare=False)
    cardinality: str | None = None
    rule_id: int = 0

    def runs_on(self, side: str) -> bool:
        """Whether the rule applies on ``side`` (``origin`` or ``destination``)."""
        wanted = "SOURCE" if side == "origin" else "TARGET"
        return self.apply_on in ("BOTH", wanted)


def _check(rules: list[ColumnRule]) -> str | None:
    if not any(r.is_key for r in rules):
        return "no key column"
    for r in rules:
        if r.rule not in RULE_TYPES:
            return f"unknown rule type '{r.rule}' for {r.target}"
    for r in rules:
        if not isinstance(r.params, dict):
            return f"parameters of {r.target} are not a JSON object"
    for r in rules:
        if r.rule == "idmap" and not (str(r.params.get("lookup_column") or "").strip()
                                      and str(r.params.get("return_column") or "").strip()):
            return f"idmap on {r.target} needs lookup_column and return_column"
    for r in rules:
        d = r.params.get("dedupe") if r.rule == "idmap" else None
        if d is not None and str(d).strip().lower() not in DEDUPE_STRATEGIES:
            return f"unknown dedupe strategy '{d}' for {r.target}"
    targets = [r.target for r in rules]
    if len(set(targets)) != len(targets):
        return "target column mapped twice"
    return None


@dataclass(frozen=True)
class Mapping:
    """The validated rules of one dataset pair, in rule order."""

    dataset: str
    rules: tuple[ColumnRule, ...]

    def __post_init__(self):
        err = _check(list(self.rules))
        if err:
            raise MappingError(f"mapping of dataset '{self.dataset}' is invalid: {err}")

    @property
    def keys(self) -> list[str]:
        return [r.target for r in self.rules if r.is_key]

    @property
    def values(self) -> list[str]:
        return [r.target for r in self.rules if not r.is_key]

    def only_keys(self) -> "Mapping":
        """The same mapping restricted to its key rules (presence-only compare)."""
        return Mapping(self.dataset, tuple(r for r in self.rules if r.is_key))

    @classmethod
    def from_rows(cls, dataset: str, rows) -> "Mapping":
        """Build from normalised mapping rows (``Row`` objects or dicts)."""
        rules = []
        for row in rows:
            d = row.asDict() if hasattr(row, "asDict") else dict(row)
            try:
                params = json.loads(d.get("parameters") or "{}")
            except json.JSONDecodeError as exc:
                raise MappingError(
                    f"mapping of dataset '{dataset}': parameters of "
                    f"{d.get('target_column')} are not valid JSON ({exc})") from None
            rules.append(ColumnRule(
                source=d["source_column"], target=d["target_column"],
                rule=d.get("rule_type") or "direct", is_key=bool(d.get("is_key")),
                apply_on=d.get("apply_on") or "BOTH", params=params,
                cardinality=d.get("cardinality"), rule_id=int(d.get("rule_id") or 0)))
        return cls(dataset, tuple(rules))


def load_mapping(normalized: DataFrame, dataset: str) -> Mapping:
    """Collect and validate the rules of ``dataset`` from a normalised table."""
    rows = (normalized.filter(F.col("dataset_name") == dataset)
            .orderBy("rule_id").collect())
    if not rows:
        raise MappingError(f"no mapping rules for dataset '{dataset}'")
    return Mapping.from_rows(dataset, rows)


def dataset_names(normalized_or_raw: DataFrame) -> list[str]:
    """Distinct trimmed dataset names of a mapping table, sorted."""
    rows = (normalized_or_raw.select(ws_trim(F.col("dataset_name")).alias("d"))
            .distinct().orderBy("d").collect())
    return [r["d"] for r in rows if r["d"] is not None]
