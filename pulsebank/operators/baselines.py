"""Baseline versions: keeping the latest, finding the version in force at an event and
looking up counterpart histories.

A baseline is a per-customer history summary published by the baseline builder.  Its
version is ``computed_at``; version 0 is never used.  The version in force at an event is
the highest ``computed_at <= ts``, so versions only move forward along a customer's
timeline and the first hot event of a version is the one that applies it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import EPOCH_MS


def _record_order():
    return F.struct("record_ts", "record_partition", "record_offset")


def baseline_latest(baselines: DataFrame) -> DataFrame:
    """One row per customer: the highest version seen (ties: latest record), with the
    number of decoded records.  Order of arrival does not matter."""
    return baselines.groupBy("customer_id").agg(
        F.max_by(
            F.struct("computed_at", "is_cold_start", "record_partition", "record_offset"),
            F.struct("computed_at", "record_ts", "record_partition", "record_offset"),
        ).alias("b"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "customer_id",
        "b.computed_at",
        "b.is_cold_start",
        "b.record_partition",
        "b.record_offset",
        "versions",
    )


def baseline_versions(baselines: DataFrame) -> DataFrame:
    """Distinct usable versions per customer (``computed_at`` after epoch 0; among records
    of one version the latest arrival wins) with their validity ``[computed_at, valid_to)``.

    ``baselines`` must carry ``counterparts_json`` (see ``decode_baselines``).  Versions are
    a few per customer per month, so this table stays small next to the events."""
    cols = [c for c in baselines.columns if c not in ("customer_id", "computed_at")]
    best = (
        baselines.where(F.col("computed_at") > F.timestamp_millis(F.lit(0)))
        .groupBy("customer_id", "computed_at")
        .agg(F.max_by(F.struct(*cols), _record_order()).alias("b"))
        .select("customer_id", "computed_at", "b.*")
    )
    w = Window.partitionBy("customer_id").orderBy("computed_at")
    if "counterparts_json" in best.columns:
        cp_objects = F.filter(F.map_values("counterparts_json"), lambda v: F.ltrim(v).startswith("{"))
        has_cp = F.coalesce(F.size(cp_objects) > 0, F.lit(False))
    else:
        has_cp = F.lit(False)
    return best.withColumn("valid_to", F.lead("computed_at").over(w)).withColumn("has_counterparts", has_cp)


def customer_spans(versions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each customer's time, cut at the baseline versions, for `attach_version`.

    ``anchors`` holds one row per customer.  Its columns go with every span, also the one
    before the first version, so a single join finds both the version and the anchor."""
    every = anchors.unionByName(versions.drop("valid_to"), allowMissingColumns=True)
    customer = Window.partitionBy("customer_id")
    own = [c for c in anchors.columns if c != "customer_id"]
    return every.withColumn("valid_to", F.lead("computed_at").over(customer.orderBy(F.asc_nulls_first("computed_at")))).withColumns(
        {c: F.max(c).over(customer) for c in own}
    )


def slot_of(ts: str) -> Column:
    """The eight weeks that a time is in; a missing time counts as epoch 0."""
    return F.floor(F.coalesce(F.unix_millis(ts), F.lit(0)) / F.lit(8 * EPOCH_MS))


def in_slots(spans: DataFrame) -> DataFrame:
    """Spans once for each ``slot`` of the customer's ``slots`` that they reach into."""
    begins, ends = F.col("computed_at"), F.col("valid_to")
    own = F.filter("slots", lambda s: (begins.isNull() | (slot_of("computed_at") <= s)) & (ends.isNull() | (s <= slot_of("valid_to"))))
    return spans.withColumn("slot", F.explode(own)).drop("slots")


def attach_version(events: DataFrame, versions: DataFrame, payload: list, keep: tuple = (), by: tuple = ("customer_id",)) -> DataFrame:
    """Left as-of join: each event row gets the version in force at its ``ts`` plus the
    chosen payload columns (prefixed ``b_``) and those in ``keep`` (under their own names).
    Both are dealt out by the columns in ``by``.

    Neither side is broadcast: decoded records are taken for much smaller than they are, and all
    events would go through the driver."""
    v = versions.select(
        *[F.col(c).alias(f"_v_{c}") for c in by],
        F.col("computed_at").alias("b_version"),
        F.col("valid_to").alias("_v_to"),
        *[F.col(c).alias(f"b_{c}") for c in payload],
        *keep,
    ).hint("merge")
    ts = F.coalesce(events["ts"], F.timestamp_millis(F.lit(0)))
    cond = (
        reduce(Column.__and__, [events[c] == v[f"_v_{c}"] for c in by])
        & (v["b_version"].isNull() | (v["b_version"] <= ts))
        & (v["_v_to"].isNull() | (ts < v["_v_to"]))
    )
    return events.join(v, cond, "left").drop("_v_to", *[f"_v_{c}" for c in by])


def baseline_lookup(hot: DataFrame, versions: DataFrame) -> DataFrame:
    """Every hot event with the customer's baseline version in force at its time (null when
    none); events are never dropped."""
    out = attach_version(hot, versions, ["is_cold_start"])
    return out.select(
        "event_kind",
        "event_id",
        "customer_id",
        "ts",
        "record_partition",
        "record_offset",
        F.col("b_version").alias("baseline_computed_at"),
        F.col("b_is_cold_start").alias("baseline_is_cold_start"),
    )
