"""Threshold alerts and their summaries.

A table of rules of any size decides what raises an alert. For each signal only the threshold that is breached first
reaches the driver; it picks out breaching samples in the pass that reads them. Those few samples are then joined to the
rules. The same code runs on a stream.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evpulse.functions.conditions import condition
from evpulse.functions.numeric import round_even
from evpulse.schema import SIGNAL_COLUMNS, TELEMETRY_COLUMNS, WINDOW_MEASURES


@dataclass(frozen=True)
class AlertRules:
    """All rules, and the loosest threshold of the enabled sample rules for each (signal, comparison)."""

    table: DataFrame
    loosest: dict[tuple[str, str], float]


def sample_rules(rules: DataFrame) -> DataFrame:
    """Enabled rules on a telemetry column (window rules such as voltage spread excluded)."""
    return rules.where(F.col("enabled") & F.col("signal").isin(*TELEMETRY_COLUMNS) & F.col("comparison").isin(">", "<"))


def load_rules(rules: DataFrame) -> AlertRules:
    """Prepares a rules table; two thresholds per signal at most are brought to the driver."""
    loosest = F.when(F.col("comparison") == ">", F.min("threshold")).otherwise(F.max("threshold"))
    rows = sample_rules(rules).groupBy("signal", "comparison").agg(loosest.cast("double").alias("threshold")).collect()
    return AlertRules(rules, {(r["signal"], r["comparison"]): r["threshold"] for r in sorted(rows)})


def message(name: Column, value: Column, unit: Column, threshold: Column) -> Column:
    """Alert text with the value rounded half to even at one decimal."""
    return F.concat(
        name, F.lit(": "), F.format_string("%.1f", round_even(value, 1)), F.lit(" "), unit,
        F.lit(" (limit "), F.format_string("%.1f", threshold), F.lit(" "), unit, F.lit(")"),
    )


def breaches(rules: AlertRules) -> Column:
    """Array of (signal, comparison, value), one for every loosest threshold that this sample breaches."""
    hits = []
    for (signal, comparison), threshold in rules.loosest.items():
        value = F.col(signal).cast("double")
        hit = F.struct(F.lit(signal).alias("signal"), F.lit(comparison).alias("comparison"), value.alias("value"))
        hits.append(F.when(value > threshold if comparison == ">" else value < threshold, hit))
    return F.array_compact(F.array(*hits)) if hits else F.array().cast(
        "array<struct<signal:string,comparison:string,value:double>>")


def threshold_alerts(samples: DataFrame, rules: AlertRules) -> DataFrame:
    """One alert per sample and breached rule; works on batch and streaming frames."""
    hits = samples.select(F.col("ts").alias("timestamp"), "vehicle_id", F.inline(breaches(rules)))
    found = hits.join(sample_rules(rules.table), ["signal", "comparison"]).where(
        F.when(F.col("comparison") == ">", F.col("value") > F.col("threshold")).otherwise(F.col("value") < F.col("threshold")))
    return found.select(
        "timestamp", "vehicle_id", "alert_type", "alert_name", "severity", "value", "threshold", "unit",
        F.col("rule_order").cast("int").alias("rule_order"),
        message(F.col("alert_name"), F.col("value"), F.col("unit"), F.col("threshold")).alias("message"),
    )


WINDOW_SUFFIX = re.compile(r"\s+over\s+window\s*$", re.IGNORECASE)


def condition_alerts(samples: DataFrame, windows: DataFrame | None, rules: dict[str, str]) -> DataFrame:
    """(rule, vehicle_id, timestamp) for every sample that meets a rule's condition text (see ``functions.conditions``).

    A condition that ends in ``over window`` is tested on the measures of ``windows``; its time is the window's end.
    """
    over_window = {name: WINDOW_SUFFIX.sub("", text) for name, text in rules.items() if WINDOW_SUFFIX.search(text)}
    of_samples = {name: text for name, text in rules.items() if name not in over_window}
    found = []
    for rows, time, columns, mine in ((samples, "ts", SIGNAL_COLUMNS, of_samples), (windows, "window_end", WINDOW_MEASURES, over_window)):
        met = [F.when(condition(name, text, columns), F.lit(name)) for name, text in mine.items()]
        if rows is not None and (met or rows is samples):
            names = F.array_compact(F.array(*met)) if met else F.array().cast("array<string>")
            found.append(rows.select(F.explode(names).alias("rule"), "vehicle_id", F.col(time).alias("timestamp")))
        elif met:
            raise ValueError("conditions over windows need windows")
    return reduce(DataFrame.unionAll, found)


def voltage_fluctuation_alerts(windows: DataFrame, rules: AlertRules, alert_type: str = "voltage_fluctuation") -> DataFrame:
    """Warnings for windows whose voltage standard deviation exceeds the rule's threshold.

    The rule applies whether or not it is enabled for sample alerts.
    """
    r = rules.table.where(F.col("alert_type") == alert_type).orderBy("rule_order").first()
    if r is None:
        raise ValueError(f"no rule {alert_type!r} in the rules table")
    return windows.where(F.col("voltage_std") > r.threshold).select(
        F.col("window_end").alias("timestamp"), "vehicle_id", "window_id",
        F.lit(r.alert_type).alias("alert_type"), F.lit(r.alert_name).alias("alert_name"),
        F.lit(r.severity).alias("severity"), F.col("voltage_std").alias("value"), F.lit(r.threshold).alias("threshold"),
    )


def alert_statistics(alerts: DataFrame) -> DataFrame:
    """Alert counts: total, by severity and by type."""
    dims = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("severity").alias("dimension"), F.col("severity").alias("value")),
        F.struct(F.lit("alert_type").alias("dimension"), F.col("alert_type").alias("value")),
    )
    return alerts.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count("*").alias("n"))


def _top(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank: a top-k, then a window over k rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_alerts(alerts: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("timestamp").desc(), F.col("vehicle_id").desc(), F.col("rule_order").desc(),
             F.col("alert_type").desc(), F.col("value").desc()]
    return _top(alerts, n, order).select("rank", "timestamp", "vehicle_id", "alert_type", "severity", "value")


def alert_search(alerts: DataFrame, vehicle_id: str | None = None, severity: str | None = None,
                 limit: int = 100) -> DataFrame:
    """Filtered alerts, first ``limit`` by time, with counts over the returned rows."""
    df = alerts
    if vehicle_id is not None:
        df = df.where(F.col("vehicle_id") == vehicle_id)
    if severity is not None:
        df = df.where(F.col("severity") == severity)
    order = [F.col("timestamp").asc(), F.col("vehicle_id").asc(), F.col("rule_order").asc(),
             F.col("alert_type").asc(), F.col("value").asc()]
    top = _top(df, limit, order)
    by_sev = top.groupBy("severity").agg(F.count("*").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("severity", "n"))).alias("by_severity"))
    by_type = top.groupBy("alert_type").agg(F.count("*").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("alert_type", "n"))).alias("by_type"))
    return (
        top.withColumn("_k", F.lit(0))
        .join(F.broadcast(by_sev.withColumn("_k", F.lit(0))), "_k")
        .join(F.broadcast(by_type.withColumn("_k", F.lit(0))), "_k")
        .select("rank", "timestamp", "vehicle_id", "alert_type", "severity", "value", "message",
                "by_severity", "by_type")
    )
