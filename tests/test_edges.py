"""Edge cases: odd JSON made up for the test, bucket edges, restarts, late starts and stuck scorers."""

import datetime as dt
import json
import os
import shutil
import threading
import time

from pyspark.sql import functions as F
from pulsebank.plans import jobs as J
from pulsebank.sources import decode as D

RAW = "key binary, value binary, record_partition int, record_offset bigint, record_ts timestamp"
T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
DAY = 86_400_000


def _raw(spark, *values):
    return spark.createDataFrame([(b"k", v.encode(), 0, i, T0) for i, v in enumerate(values)], RAW)


def test_text_after_the_object_and_times_without_a_date_are_rejected(spark):
    whole = '{"after":{"transaction_id":"T1","customer_id":"C1","transaction_date":"%s"}}'
    raw = _raw(spark, whole % "2025-03-01T10:00:00Z" + " \n", whole % "2025-03-01T10:00:00Z" + " more", whole % "12:30:00")
    assert [r.outcome for r in D.outcomes(raw, "transactions").orderBy("record_offset").collect()] == ["ok", "bad_json", "bad_time"]


def test_baseline_maps_drop_nulls_and_keep_the_last_of_a_repeated_name(spark):
    value = (
        '{"customerId":"C1","computedAt":1,"merchantCatAmounts30d":{"a":1.5,"b":null,"a":2.5},'
        '"counterparts":{"x":{"paymentCount12m":1},"y":{"paymentCount12m":5},"x":{"paymentCount12m":2}}}'
    )
    decoded = D.decode_baselines(_raw(spark, value), keep_counterparts=True)
    maps = [v for v in decoded.first().asDict().values() if isinstance(v, dict) and "a" in v]
    assert maps == [{"a": 2.5}]
    rows = D.decode_baseline_counterparts(decoded).collect()
    assert sorted((r.token, 2 in tuple(r), 5 in tuple(r)) for r in rows) == [("x", True, False), ("y", False, True)]


def test_quoted_booleans_are_text(spark):
    event = '{"after":{"event_id":"E%d","customer_id":"C1","is_push_opened":%s}}'
    values = ("true", "false", '"true"', "1", "null")
    events = D.decode_cdc(_raw(spark, *(event % (i, v) for i, v in enumerate(values))), "app_events")
    assert [r.is_push_opened for r in events.orderBy("record_offset").collect()] == [True, False, None, None, None]
    flags = {"true": True, '"true"': False, "2": True, "0": False, '"3"': True, '"0"': False, '"0.5"': False, "null": False, "false": False}
    baseline = '{"customerId":"C1","isColdStart":%s,"counterparts":{"x":{"isRecurring":"true","isSubscription":true}}}'
    decoded = D.decode_baselines(_raw(spark, *(baseline % v for v in flags)), keep_counterparts=True)
    assert [r.is_cold_start for r in decoded.orderBy("record_offset").collect()] == list(flags.values())
    assert {(r.is_recurring, r.is_subscription) for r in D.decode_baseline_counterparts(decoded).collect()} == {(False, True)}


def test_latest_profile_has_later_side_updates(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {r.customer_id: r for r in J.customer_profile_latest(spark, root).collect()}
    order = F.struct("record_ts", "profile_id", "record_partition", "record_offset")
    crm = J.decode_crm_profiles(spark, root).groupBy("customer_id").agg(F.max_by(F.struct("segment", "push_ignore_streak"), order).alias("crm"))
    rows = crm.where("customer_id IS NOT NULL").collect()
    assert rows
    for r in rows:
        assert (found[r.customer_id].crm_segment, found[r.customer_id].crm_push_ignore_streak) == (r.crm.segment, r.crm.push_ignore_streak or 0)
    hot = J.hot_events(spark, root).where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("ts").alias("ts")).collect()
    assert all(found[r.customer_id].ts == r.ts for r in hot)


def test_only_one_whole_object_is_a_record(spark):
    """Corrupted values, made up for the test, for all topics."""
    for topic in J.ALL_TOPICS:
        key = "record_id" if topic == "market_data" else "customer_id"
        one = '{"customerId":"C1"}' if topic == "baselines" else '{"after":{"%s":"C1"}}' % key
        bad = [one + ' {"x":1}', one + " tail}", f"{one},{one}", f'{one},"x":1', f"{one}}}", f"[{one}]", "", "null", "1", one[:-1]]
        found = D.outcomes(_raw(spark, one, one + "\n \n", f" {one}", *bad), topic).orderBy("record_offset").collect()
        assert [r.outcome for r in found] == ["ok"] * 3 + ["bad_json"] * len(bad), topic
