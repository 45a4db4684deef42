"""Change-data-capture helpers that work on the raw JSON: after-images, current state per
key and per-record outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import decode as D


def _after_json() -> F.Column:
    return F.get_json_object(F.col("value").cast("string"), "$.after")


def cdc_unwrap(raw: DataFrame, topic: str) -> DataFrame:
    """The ``after`` object of every readable change record as compact JSON.  Tombstones,
    deletes and unparseable values give no row; ``op`` and ``before`` are never read."""
    return (
        D.outcomes_frame(raw, topic)
        .where(~F.col("outcome").isin("tombstone", "bad_json", "delete"))
        .select(
            F.lit(topic).alias("table_name"),
            _after_json().alias("after_json"),
            "record_partition",
            "record_offset",
            "record_ts",
        )
    )


def cdc_changes(raw: DataFrame, topic: str, *more: str) -> DataFrame:
    """Readable change records of a topic as (table_name, key_text, after_json, deleted,
    record order): tombstones and deletes are kept as deletions.  `more` names raw columns to keep."""
    df = D.outcomes_frame(raw, topic).where(F.col("outcome") != "bad_json")
    deleted = F.col("outcome").isin("tombstone", "delete")
    return df.select(
        F.lit(topic).alias("table_name"),
        F.col("key").cast("string").alias("key_text"),
        F.when(~deleted, _after_json()).alias("after_json"),
        deleted.alias("deleted"),
        "record_ts",
        "record_partition",
        "record_offset",
        *more,
    )


def validity_periods(changes: DataFrame) -> DataFrame:
    """When each image of a key was in force, from changes with their raw ``value``.

    An image is in force until the key's next change; the last one has no end.  A redelivery of the
    image in force changes nothing, and images that were replaced at once have no period."""
    in_order = Window.partitionBy("table_name", "key_text").orderBy("record_ts", "record_partition", "record_offset")
    # only the change before can be the same image: redeliveries in between are equal to it
    same = ~F.col("deleted") & F.col("value").eqNullSafe(F.lag("value").over(in_order))
    kept = changes.withColumn("same", same).where("not same")
    periods = kept.withColumn("valid_to", F.lead("record_ts").over(in_order)).where("not deleted")
    return periods.where("valid_to is null or valid_to > record_ts").select(
        "table_name", "key_text", F.col("record_ts").alias("valid_from"), "valid_to", "after_json"
    )


def latest_images(changes: DataFrame) -> DataFrame:
    """Current state per (table_name, key_text): the change with the greatest
    (record_ts, record_partition, record_offset); a delete leaves ``deleted = true``.

    ``max_by`` aggregates partially before the shuffle, so each key moves once per task."""
    return (
        changes.groupBy("table_name", "key_text")
        .agg(
            F.max_by(
                F.struct("after_json", "deleted", "record_ts"),
                F.struct("record_ts", "record_partition", "record_offset"),
            ).alias("l")
        )
        .select("table_name", "key_text", "l.after_json", "l.deleted", "l.record_ts")
    )


def upsert_latest_images(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a current-state table (same columns as
    :func:`latest_images` plus the record order).  Keys not in the batch are kept as they
    are; changed keys take the later of their current and new image."""
    new = changes.groupBy("table_name", "key_text").agg(
        F.max_by(
            F.struct("after_json", "deleted", "record_ts", "record_partition", "record_offset"),
            F.struct("record_ts", "record_partition", "record_offset"),
        ).alias("l")
    ).select("table_name", "key_text", "l.*")
    if current is None:
        return new
    merged = current.unionByName(new)
    return (
        merged.groupBy("table_name", "key_text")
        .agg(
            F.max_by(
                F.struct("after_json", "deleted", "record_ts", "record_partition", "record_offset"),
                F.struct("record_ts", "record_partition", "record_offset"),
            ).alias("l")
        )
        .select("table_name", "key_text", "l.*")
    )


def quarantine_counts(outcomes: DataFrame) -> DataFrame:
    """Records per (table_name, outcome)."""
    return outcomes.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("records"))
