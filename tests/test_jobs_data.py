"""Whole-table invariants of the jobs on the smallest replay folder."""

import os

import pytest
from pyspark.sql import functions as F

from pulsebank.config import ALL_TOPICS
from pulsebank.plans import jobs as J

COLUMNS = {
    "decode_transactions": "transaction_id account_id customer_id amount currency merchant_category channel counterpart_token description card_id transaction_ts value_date is_recurring pattern_phase record_partition record_offset record_ts",
    "hot_events": "event_kind event_id customer_id ts record_partition record_offset transaction_id account_id amount currency merchant_category channel counterpart_token description card_id transaction_ts value_date is_recurring pattern_phase event_type screen_name session_id session_duration_s event_ts device_type is_push_opened feature_category screens_visited_n is_return_visit",
    "decide": "event_kind event_id customer_id ts record_partition record_offset patterns urgency next_action",
    "w7_stats": "event_kind event_id customer_id ts record_partition record_offset w7_sum w7_count w7_sum_sq w7_max w7_above_2x",
    "card_state": "event_kind event_id customer_id ts record_partition record_offset card_id card_type status plafond_limit plafond_used available billing_cycle_day",
}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_quarantine_counts_add_up(spark, root):
    rep = {(r["table_name"], r["outcome"]): r["records"] for r in J.quarantine_report(spark, root).collect()}
    for t in ALL_TOPICS:
        total = spark.read.parquet(os.path.join(root, f"{t}.parquet")).count()
        assert sum(v for (tn, _), v in rep.items() if tn == t) == total
        ok = rep.get((t, "ok"), 0)
        if t != "baselines":
            assert J._ts(spark, root).decoded(t).count() == ok


def test_hot_events_and_decisions_cover_every_record(spark, root):
    ts = J._ts(spark, root)
    n = ts.decoded("transactions").count() + ts.decoded("app_events").count()
    hot = J.hot_events(spark, root)
    assert hot.count() == n
    dec = J.decide(spark, root)
    assert dec.count() == n
    assert dec.select("event_kind", "record_partition", "record_offset").distinct().count() == n
    bad = dec.where(F.col("urgency").isNull() | F.col("next_action").isNull()).count()
    assert bad == 0


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns(spark, root, name):
    assert getattr(J, name)(spark, root).columns == COLUMNS[name].split()


def test_rule_rows_are_subsets_of_patterns(spark, root):
    pats = {
        (r["event_kind"], r["record_partition"], r["record_offset"]): set(r["patterns"])
        for r in J.detect_patterns(spark, root).collect()
    }
    cold = {
        (r["event_kind"], r["record_partition"], r["record_offset"])
        for r in J.full_profile(spark, root, with_counterparts=False).where("is_cold_start").collect()
    }
    for r in J.i18_large_outflow(spark, root).collect():
        k = (r["event_kind"], r["record_partition"], r["record_offset"])
        assert k in cold or r["code"] in pats[k]


def test_enriched_messages_carry_the_whole_event(spark, root):
    value = F.col("value").cast("string")
    rows = J.encode_enriched(spark, root).select(
        "event_kind",
        "event_id",
        F.get_json_object(value, "$.event.transaction.transactionId").alias("transaction"),
        F.get_json_object(value, "$.event.app.eventId").alias("app"),
        F.get_json_object(value, "$.profileSnapshot.balance").alias("balance"),
    ).collect()
    assert len(rows) == J.hot_events(spark, root).count()
    assert all((r.transaction if r.event_kind == "TRANSACTION" else r.app) == r.event_id and r.balance for r in rows)
