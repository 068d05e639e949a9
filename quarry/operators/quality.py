"""Data-quality rules: loading, flagging, routing and expectations.

A rule is a named boolean Column. Rules come from the rule table (SQL text),
from typed JSON rules, or from column tags; all three end up as the same
``Rule`` objects, so one flagging step serves every source. A NULL rule result
counts as a failure everywhere.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.position import with_position

_ACTIVE = "enable"


@dataclass(frozen=True)
class Rule:
    """One quality rule: ``predicate`` must be TRUE for a row to pass."""

    name: str
    predicate: Column
    dataset: str = ""
    seq: int = 0
    condition: str | None = None

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


# ---------------------------------------------------------------- rule text

def null_safe_sql(condition: str) -> str:
    """Turn ``CAST(`` into ``TRY_CAST(`` outside string literals.

    Rule text relies on failed casts giving NULL; under ANSI mode a plain
    CAST raises, so the loader rewrites it.
    """
    out, i, n = [], 0, len(condition)
    while i < n:
        ch = condition[i]
        if ch == "'":
            j = i + 1
            while j < n:
                if condition[j] == "\\":
                    j += 2
                    continue
                if condition[j] == "'":
                    if j + 1 < n and condition[j + 1] == "'":
                        j += 2
                        continue
                    break
                j += 1
            out.append(condition[i:j + 1])
            i = j + 1
            continue
        m = re.match(r"(?i)cast\s*\(", condition[i:])
        prev = condition[i - 1] if i else " "
        if m and not (prev.isalnum() or prev == "_"):
            out.append("TRY_CAST(")
            i += m.end()
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def clean_condition(c: Column) -> Column:
    """Strip a byte-order mark, surrounding white space and one leading AND."""
    no_bom = F.regexp_replace(c, "﻿", "")
    trimmed = F.regexp_replace(no_bom, r"^\s+|\s+$", "")
    return F.regexp_replace(F.regexp_replace(trimmed, r"(?i)^AND\s+", ""), r"^\s+|\s+$", "")


def active_rules(rule_table: DataFrame) -> DataFrame:
    """Active rules in file order, numbered per dataset.

    A rule is active when ``dq_flag`` equals ``enable`` ignoring letter case
    (no trimming). Output: dataset_name, seq, column_name, condition,
    rule_description.
    """
    ordered = with_position(rule_table, "__file_pos")
    active = ordered.where(F.lower(F.col("dq_flag")) == F.lit(_ACTIVE))
    w = Window.partitionBy("dataset_name").orderBy("__file_pos")
    return active.select(
        "dataset_name",
        F.row_number().over(w).cast("int").alias("seq"),
        "column_name",
        clean_condition(F.col("condition")).alias("condition"),
        "rule_description",
    )


def read_rule_csv(spark, path: str) -> DataFrame:
    """Read a rule CSV file (header, optional byte-order mark) as a rule table."""
    df = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    renamed = [F.col(f"`{c}`").alias(c.replace("﻿", "").strip().lower()) for c in df.columns]
    return df.select(*renamed)


def rules_for(rules: DataFrame, dataset: str) -> list[Rule]:
    """Collect the active rules of one dataset as ``Rule`` objects.

    The rule table is configuration (a handful of rows per dataset), so it is
    the one thing collected to the driver; data rows never are.
    """
    rows = (rules.where(F.col("dataset_name") == dataset)
            .select("seq", "column_name", "condition").orderBy("seq").collect())
    return [Rule(name=r["column_name"], predicate=F.expr(null_safe_sql(r["condition"])),
                 dataset=dataset, seq=int(r["seq"]), condition=r["condition"]) for r in rows]


def combined_predicate(rules: Sequence[Rule]) -> Column:
    """AND of all rules, each NULL-safe; TRUE when there are none."""
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [r.passes() for r in rules])


def rules_from_tags(df: DataFrame, key: str = "dq_rule") -> list[Rule]:
    """Rules stored as SQL text in column metadata under ``key``."""
    out = []
    for i, field in enumerate(df.schema.fields, start=1):
        text = (field.metadata or {}).get(key)
        if text:
            out.append(Rule(name=field.name, predicate=F.expr(null_safe_sql(text)), seq=i, condition=text))
    return out


def tag_rules(df: DataFrame, rules: Sequence[Rule], key: str = "dq_rule") -> DataFrame:
    """Keep each rule in the metadata of its column, which Parquet files and catalog tables store with the schema.

    Rules find their column whatever the letter case; several rules of one column must all hold.
    A rule without a column is an error.
    """
    texts: dict[str, list[str]] = {}
    for rule in rules:
        texts.setdefault(rule.name.lower(), []).append(f"({rule.condition})")
    if missing := texts.keys() - {c.lower() for c in df.columns}:
        raise ValueError(f"no columns for the rules of {sorted(missing)}")
    tagged = {c: {**df.schema[c].metadata, key: " AND ".join(texts[c.lower()])} for c in df.columns if c.lower() in texts}
    return df.select(*(F.col(c).alias(c, metadata=tagged[c]) if c in tagged else F.col(c) for c in df.columns))


def flag_by_tags(df: DataFrame, key: str = "dq_rule") -> DataFrame:
    """Add ``good_flag`` and ``failed_columns``, the lower-case names of the columns whose own rule doesn't hold, in order.

    The rules are those in the columns' metadata; a NULL result fails. Without any, all rows are good.
    """
    rules = rules_from_tags(df, key)
    failed = F.array(*(F.when(~r.passes(), F.lit(r.name.lower())) for r in sorted(rules, key=lambda r: r.name.lower()))).cast("array<string>")
    return df.withColumns({"good_flag": combined_predicate(rules).cast("int"), "failed_columns": F.array_compact(failed)})


# ------------------------------------------------------------ typed rules

def regex_match(c: str, regex: str) -> Column:
    return F.col(c).rlike(regex)


def regex_not_match(c: str, regex: str) -> Column:
    return ~F.col(c).rlike(regex)


def less_than(c: str, max_value) -> Column:
    return F.col(c) < F.lit(max_value)


def at_most(c: str, max_value, of_length: bool = False) -> Column:
    target = F.length(F.col(c)) if of_length else F.col(c)
    return target <= F.lit(max_value)


def not_in_set(c: str, values: Sequence) -> Column:
    return ~F.col(c).isin(list(values))


def length_equals(c: str, n: int) -> Column:
    return F.length(F.col(c)) == F.lit(n)


def matches_datetime(c: str, fmt: str) -> Column:
    """Value parses under a strftime-style format such as ``%Y-%m-%d``."""
    return F.try_to_timestamp(F.col(c), F.lit(strftime_to_spark(fmt))).isNotNull()


def strftime_to_spark(fmt: str) -> str:
    """Translate the common strftime directives to a Spark datetime pattern."""
    table = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss",
             "%y": "yy", "%b": "MMM", "%I": "hh", "%p": "a", "%f": "SSSSSS"}
    out = fmt
    for k, v in table.items():
        out = out.replace(k, v)
    return out


def casts_to(c: str, type_name: str) -> Column:
    """Value converts to the type by the standard cast."""
    return F.col(c).try_cast(type_name).isNotNull()


TYPED_RULES: dict[str, Callable[..., Column]] = {
    "casts_to": lambda c, d: casts_to(c, d["type"]),
    "regex_match": lambda c, d: regex_match(c, d["pattern"]),
    "regex_not_match": lambda c, d: regex_not_match(c, d["pattern"]),
    "less_than": lambda c, d: less_than(c, d["max"]),
    "at_most": lambda c, d: at_most(c, d["max"], bool(d.get("of_length", False))),
    "not_in_set": lambda c, d: not_in_set(c, d["values"]),
    "length_equals": lambda c, d: length_equals(c, d["value"]),
    "matches_datetime": lambda c, d: matches_datetime(c, d["format"]),
}


def rules_from_json(text: str, dataset: str) -> list[Rule]:
    """The typed rules of one dataset from a document with a list ``rules`` of ``dataset``, ``column``, ``kind`` and ``args``.

    Patterns are passed to ``rlike`` directly, never through SQL text, so no
    escaping is lost.
    """
    rules = [r for r in json.loads(text)["rules"] if r["dataset"] == dataset]
    return [Rule(name=r["column"], predicate=TYPED_RULES[r["kind"]](r["column"].lower(), r.get("args", {})),
                 dataset=dataset, seq=k, condition=r["kind"]) for k, r in enumerate(rules, 1)]


# ------------------------------------------------------------- flagging

def flag_rows(df: DataFrame, rules: Sequence[Rule], good_col: str = "good_flag",
              failed_col: str = "failed_rules") -> DataFrame:
    """Add ``good_flag`` (1 when every rule holds) and the failed rule names."""
    if rules:
        failed = F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules]))
    else:
        failed = F.array().cast("array<string>")
    return df.withColumn(failed_col, failed).withColumn(
        good_col, F.when(F.size(F.col(failed_col)) == 0, 1).otherwise(0).cast("int"))


def quarantine(flagged: DataFrame, good_col: str = "good_flag") -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into (curated, rejected); every row lands in exactly one."""
    return flagged.where(F.col(good_col) == 1), flagged.where(F.col(good_col) == 0)


def route_by_pair(df: DataFrame, accept: Column, reject: Column) -> DataFrame:
    """Count rows per (accepted, rejected) outcome of two independent predicates.

    A side takes a row only when its predicate is TRUE, so rows can land on
    both sides or on neither; the counts make that visible.
    """
    return (df.select(F.coalesce(accept, F.lit(False)).alias("accepted"),
                      F.coalesce(reject, F.lit(False)).alias("rejected"))
            .groupBy("accepted", "rejected").agg(F.count(F.lit(1)).alias("rows")))


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: for each rule, the number of rows where it is not TRUE."""
    return df.agg(*[F.count_if(~r.passes()).alias(f"{r.name}#{r.seq}") for r in rules])


def check_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that break NOT NULL or uniqueness.

    Whole rows are first collapsed to (row, copies); the second aggregation
    then sums copies per key. Both steps combine map-side, so a key holding a
    large share of rows is never gathered row by row in one task.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = copies.groupBy(*keys).agg(F.sum("__copies").alias("rows"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (per_key.where(null_key | (F.col("rows") > 1))
            .withColumn("reason", F.when(null_key, F.lit("null")).otherwise(F.lit("duplicate")))
            .select(*keys, "reason", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def offending_values(df: DataFrame, rule: Column, value: str, parse: Callable[[Column], Column]) -> DataFrame:
    """Distinct values failing ``rule`` with their row counts and parse result."""
    failing = df.where(~F.coalesce(rule, F.lit(False)))
    return (failing.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
            .select(value, "rows", parse(F.col(value)).alias("parsed")))
