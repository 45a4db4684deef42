"""Decoding of raw topic records, including broken and drifting records made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pulsebank.sources import cdc as CDC
from pulsebank.sources import decode as D

RAW = "key binary, value binary, record_partition int, record_offset bigint, record_ts timestamp"
T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _rec(offset, value, key=b'{"transaction_id":"T"}'):
    if isinstance(value, dict):
        value = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        value = value.encode("utf-8")
    return (key, value, 0, offset, T0)


def _txn(**after):
    base = {
        "transaction_id": "T1",
        "account_id": "A1",
        "customer_id": "C1",
        "amount": -12.5,
        "merchant_category": "dining",
        "channel": "pos",
        "counterpart": "cp_1",
        "description": "x",
        "card_id": None,
        "transaction_date": "2025-03-01T10:00:00.123Z",
        "value_date": 20148,
        "is_recurring": False,
        "pattern_phase": None,
    }
    base.update(after)
    return {"before": None, "after": base, "op": "c", "ts_ms": 1}


def test_transaction_outcomes_and_types(spark):
    rows = [
        _rec(0, _txn()),
        _rec(1, None),  # tombstone
        _rec(2, b"\xc3\x28 not utf8"),  # invalid UTF-8, made up for the test
        _rec(3, '{"before":null,"after":{"transaction_id":"T9"'),  # truncated JSON
        _rec(4, {"before": {"transaction_id": "T1"}, "after": None, "op": "d"}),
        _rec(5, _txn(customer_id=None)),
        _rec(6, _txn(transaction_date="2025-02-30T10:00:00Z")),
        _rec(7, _txn(amount="-100.12", is_recurring=1, value_date="20150", currency=None, extra_field=5)),
        _rec(8, _txn(transaction_date="2025-03-01T11:00:00+01:00")),
        _rec(9, _txn(transaction_date=1740823200000)),
        _rec(10, _txn(transaction_date=None)),
    ]
    raw = spark.createDataFrame(rows, RAW)
    out = {r["record_offset"]: r["outcome"] for r in D.outcomes(raw, "transactions").collect()}
    assert out == {
        0: "ok",
        1: "tombstone",
        2: "bad_json",
        3: "bad_json",
        4: "delete",
        5: "null_key",
        6: "bad_time",
        7: "ok",
        8: "ok",
        9: "ok",
        10: "ok",
    }
    dec = {r["record_offset"]: r for r in D.decode_cdc(raw, "transactions").collect()}
    assert set(dec) == {0, 7, 8, 9, 10}
    assert dec[0]["amount"] == Decimal("-12.50")
    assert dec[0]["currency"] == "EUR"
    assert dec[0]["transaction_ts"] == dt.datetime(2025, 3, 1, 10, 0, 0, 123000)
    assert dec[7]["amount"] == Decimal("-100.12")
    assert dec[7]["is_recurring"] is None
    assert dec[7]["value_date"] == dt.date(2025, 3, 3)
    assert dec[8]["transaction_ts"] == dt.datetime(2025, 3, 1, 10, 0, 0)
    assert dec[9]["transaction_ts"] == dt.datetime(2025, 3, 1, 10, 0, 0)
    assert dec[10]["transaction_ts"] is None
    q = {r["record_offset"]: r["reason"] for r in D.quarantine(raw, "transactions").collect()}
    assert q == {2: "bad_json", 3: "bad_json", 5: "null_key", 6: "bad_time"}


def test_unwrap_and_latest_images(spark):
    rows = [
        _rec(0, _txn(amount=1.5), key=b"k1"),
        _rec(1, _txn(amount=2.5), key=b"k1"),
        _rec(2, _txn(), key=b"k2"),
        _rec(3, {"before": {}, "after": None}, key=b"k2"),
        _rec(4, None, key=b"k2"),
        _rec(5, "{broken", key=b"k3"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    un = CDC.cdc_unwrap(raw, "transactions").collect()
    assert sorted(r["record_offset"] for r in un) == [0, 1, 2]
    assert json.loads(un[0]["after_json"])["amount"] in (1.5, 2.5, -12.5)
    latest = {r["key_text"]: r for r in CDC.latest_images(CDC.cdc_changes(raw, "transactions")).collect()}
    assert set(latest) == {"k1", "k2"}
    assert json.loads(latest["k1"]["after_json"])["amount"] == 2.5
    assert latest["k2"]["deleted"] is True and latest["k2"]["after_json"] is None


def test_baseline_defaults_and_counterparts(spark):
    v1 = {
        "customerId": "C1",
        "computedAt": 1760000000000,
        "isColdStart": "1",
        "w90MinAmt": None,
        "w30WeeklySums": [1, 2, 3, 4],
        "merchantCatAmounts30d": {"dining": 10.5},
        "counterparts": {"cp_a": {"counterpartToken": "cp_a", "paymentCount12m": 7, "isRecurring": True}, "cp_b": 5},
    }
    v2 = {"customerId": "C2", "isColdStart": 0}
    rows = [_rec(0, v1, key=b"C1"), _rec(1, v2, key=None), _rec(2, {"computedAt": 5})]
    raw = spark.createDataFrame(rows, RAW)
    b = {r["customer_id"]: r for r in D.decode_baselines(raw).collect()}
    assert set(b) == {"C1", "C2"}
    assert b["C1"]["is_cold_start"] is True and b["C2"]["is_cold_start"] is False
    assert b["C1"]["w90_min_amt"] == 0.0
    assert b["C1"]["w30_weekly_sums"] == [1.0, 2.0, 3.0, 4.0]
    assert b["C2"]["w30_weekly_sums"] == [] and b["C2"]["merchant_cat_amounts_30d"] == {}
    assert b["C2"]["computed_at"] == dt.datetime(1970, 1, 1)
    cps = D.decode_baseline_counterparts(D.decode_baselines(raw, keep_counterparts=True)).collect()
    assert len(cps) == 1
    cp = cps[0]
    assert cp["token"] == "cp_a" and cp["payment_count_12m"] == 7 and cp["is_recurring"] is True
    assert cp["direction"] == "OUTBOUND" and cp["is_subscription"] is False
    assert cp["first_seen_date"] == dt.datetime(1970, 1, 1)
    outcomes = {r["record_offset"]: r["outcome"] for r in D.outcomes(raw, "baselines").collect()}
    assert outcomes == {0: "ok", 1: "ok", 2: "null_key"}


def test_time_parsing_forms(spark):
    from pulsebank.functions.parse import parse_time

    df = spark.createDataFrame(
        [("2025-01-03T06:44:29.812+01:00",), ("2025-01-03T07:31:17Z",), ("1735682400000",), ("not-a-time",), ("31/12/2025 10:00",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_time(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2025, 1, 3, 5, 44, 29, 812000)
    assert got[1] == dt.datetime(2025, 1, 3, 7, 31, 17)
    assert got[2] == dt.datetime(2024, 12, 31, 22, 0)
    assert got[3] is None and got[4] is None
