"""Acquisition channel labelling from ordered matching rules.

A rule matches one traffic field (source, medium or campaign) against a pattern, exactly, as a
suffix or as a substring, ignoring case and surrounding white space. The rule with the smallest
priority, then the smallest id, wins.

Rules are configuration and are compiled into one ``CASE`` expression, best rule first, so sessions
are never paired with rules. The traffic fields are normalised once per row, not once per rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNMATCHED = "uncategorised"
_FIELDS = {"source": "traffic_source", "medium": "traffic_medium", "campaign": "traffic_campaign"}
_WS = r"[ \t\n\x0b\f\r]"


def _norm_text(s: str) -> str:
    return re.sub(rf"^{_WS}+|{_WS}+$", "", s).lower()


def _norm_col(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", ""))


def _condition(value: Column, match_type: str, pattern: str) -> Column | None:
    p = F.lit(_norm_text(pattern))
    if match_type == "exact":
        return value == p
    if match_type == "suffix":
        return value.endswith(p)
    if match_type == "contains":
        return value.contains(p)
    return None


def load_rules(rules: DataFrame) -> list[tuple[int, int, str, str, str, str]]:
    """The rules as (priority, rule_id, field, type, pattern, channel), best first."""
    rows = rules.select("priority", "rule_id", "match_field", "match_type", "pattern", "channel").collect()
    return sorted((int(r[0]), int(r[1]), r[2], r[3], r[4], r[5]) for r in rows)


def winning_rule(rules: list[tuple[int, int, str, str, str, str]], fields: dict[str, str]) -> Column:
    """Struct (rule_id, channel) of the first matching rule, NULL when none matches.

    ``fields`` names the column that holds each normalised traffic field.
    """
    found = None
    for _, rule_id, field, mtype, pattern, channel in rules:
        if field not in fields or pattern is None:
            continue
        cond = _condition(F.col(fields[field]), mtype, pattern)
        if cond is None:
            continue
        hit = F.struct(F.lit(rule_id).cast("long").alias("rule_id"), F.lit(channel).alias("channel"))
        found = F.when(cond, hit) if found is None else found.when(cond, hit)
    return F.lit(None).cast("struct<rule_id:bigint,channel:string>") if found is None else found


def label_channels(df: DataFrame, rules: DataFrame, fields: dict[str, str] = _FIELDS) -> DataFrame:
    """Add ``acquisition_channel`` and ``rule_id`` (NULL when no rule matches)."""
    plain = {f: f"_plain_{f}" for f in fields}
    return (df.withColumns({plain[f]: _norm_col(F.col(c)) for f, c in fields.items()})
            .withColumn("_win", winning_rule(load_rules(rules), plain))
            .withColumn("acquisition_channel", F.coalesce(F.col("_win.channel"), F.lit(UNMATCHED)))
            .withColumn("rule_id", F.col("_win.rule_id"))
            .drop("_win", *plain.values()))
