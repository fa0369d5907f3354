"""Decoding saved health reports.

Reports were saved as text: ``component_scores`` as a Python-literal dict whose
numbers may be wrapped as ``np.float64(x)``, and ``critical_alerts`` as a
Python-literal list of strings. Both are decoded with column expressions (regular
expressions and ``from_json``), so loading stays a map-only pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evpulse.functions.numeric import col

# One Python string literal, single- or double-quoted, with backslash escapes.
# Repeated groups are possessive (``*+``): others overflow the stack of Java's matcher on long texts.
_STRING_LITERAL = r"""((?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_LIST_OF_STRINGS = rf"""^\[\s*(?:{_STRING_LITERAL}\s*(?:,\s*{_STRING_LITERAL}\s*)*+,?\s*)?\]$"""


def decode_scores(text: str | Column) -> Column:
    """``{'motor': np.float64(90.4), ...}`` to ``map<string,double>``; bad or empty text gives null."""
    t = F.trim(col(text))
    unwrapped = F.regexp_replace(t, r"np\.float64\(([^()]*)\)", "$1")
    as_json = F.regexp_replace(unwrapped, "'", '"')
    decoded = F.from_json(as_json, "map<string,double>", {"mode": "PERMISSIVE"})
    return F.when(t.rlike(r"^\{.*\}$"), decoded)


def _unquote(lit: Column) -> Column:
    inner = F.substring(lit, F.lit(2), F.length(lit) - 2)
    s = F.regexp_replace(inner, r"\\\\", "\u0000")
    s = F.regexp_replace(s, r"\\'", "'")
    s = F.regexp_replace(s, r'\\"', '"')
    s = F.regexp_replace(s, r"\\n", "\n")
    s = F.regexp_replace(s, r"\\t", "\t")
    return F.regexp_replace(s, "\u0000", r"\\")


def decode_alerts(text: str | Column) -> Column:
    """A literal list of strings to ``array<string>`` in order; other text to a one-item array."""
    t = col(text)
    stripped = F.trim(t)
    items = F.transform(F.regexp_extract_all(stripped, F.lit(_STRING_LITERAL), 1), _unquote)
    return F.when(stripped.rlike(_LIST_OF_STRINGS), items).when(t.isNotNull(), F.array(t))


def decode_health_log(log: DataFrame) -> DataFrame:
    """Typed reports: scores as a map (and three columns), alerts as an array; repeats kept."""
    scores = decode_scores("component_scores")
    out = log.select(
        "vehicle_id",
        "overall_score",
        "overall_level",
        scores.alias("component_scores"),
        "report_time",
        decode_alerts("critical_alerts").alias("critical_alerts"),
        "summary",
    )
    return out.select(
        "vehicle_id", "overall_score", "overall_level", "component_scores",
        *[F.try_element_at("component_scores", F.lit(c)).alias(f"{c}_score") for c in ("motor", "battery", "operation")],
        "report_time", "critical_alerts", "summary",
    )
