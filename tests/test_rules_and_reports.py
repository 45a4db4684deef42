"""Rule boundaries, decisions, market gate, slopes and the baseline builder on rows built
here."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pulsebank.functions import rules as R
from pulsebank.functions.trend import accumulation_deviations, accumulation_valid, linear_slope

CP = "struct<direction:string,payment_count_12m:int,avg_amount_12m:double,is_recurring:boolean,is_subscription:boolean,first_seen_date:timestamp>"
FEATURE = (
    "event_kind string, ts timestamp, amount decimal(18,2), merchant_category string, counterpart_token string, "
    "amt30 double, cnt30 bigint, avg90 double, estimated_monthly_income double, w90_min_amt double, cp " + CP
)


def _codes(spark, rows, rule):
    df = spark.createDataFrame(rows, FEATURE)
    return [r[0] for r in df.select(rule()).collect()]


def test_category_boundaries(spark):
    t = dt.datetime(2025, 6, 1)
    rows = [
        ("TRANSACTION", t, Decimal("-1"), "dining", None, 115.0, 3, 100.0, 0.0, 0.0, None),
        ("TRANSACTION", t, Decimal("-1"), "dining", None, 114.99, 3, 100.0, 0.0, 0.0, None),
        ("TRANSACTION", t, Decimal("-1"), "dining", None, 120.01, 3, 100.0, 0.0, 0.0, None),
        ("TRANSACTION", t, Decimal("-1"), "dining", None, 120.0, 3, 100.0, 0.0, 0.0, None),
        ("TRANSACTION", t, Decimal("-1"), "investment", None, 500.0, 3, 100.0, 0.0, 0.0, None),
        ("TRANSACTION", t, Decimal("-1"), "dining", None, 84.99, 3, 100.0, 0.0, 0.0, None),
        ("TRANSACTION", t, Decimal("-1"), "dining", None, 84.99, 2, 100.0, 0.0, 0.0, None),
    ]
    assert _codes(spark, rows, R.i09_category_above_avg) == [["I-09:dining"], [], ["I-09:dining"], ["I-09:dining"], [], [], []]
    assert _codes(spark, rows, R.i07_category_increase) == [[], [], ["I-07:dining"], [], [], [], []]
    assert _codes(spark, rows, R.i10_category_below_avg) == [[], [], [], [], [], ["I-10:dining"], []]


def test_income_ratio_and_outflow(spark):
    t = dt.datetime(2025, 6, 1)
    rows = [
        ("TRANSACTION", t, Decimal("-600"), "dining", None, 600.0, 1, None, 2000.0, -100.0, None),
        ("TRANSACTION", t, Decimal("-150"), "dining", None, 599.0, 1, None, 2000.0, -100.0, None),
        ("TRANSACTION", t, Decimal("-150.01"), "dining", None, 0.0, 1, None, 0.0, -100.0, None),
    ]
    assert _codes(spark, rows, R.i12_income_ratio) == [["I-12:dining:30pct"], [], []]
    assert _codes(spark, rows, R.i18_large_outflow) == [["I-18"], [], ["I-18"]]


def test_counterpart_boundaries(spark):
    t = dt.datetime(2025, 6, 1)
    out = ("OUTBOUND", 6, -100.0, True, True, dt.datetime(2025, 1, 1))
    inb = ("INBOUND", 6, 100.0, False, False, dt.datetime(2024, 1, 1))
    rows = [
        ("TRANSACTION", t, Decimal("-120.01"), None, "cp", None, None, None, 0.0, 0.0, out),
        ("TRANSACTION", t, Decimal("-120.00"), None, "cp", None, None, None, 0.0, 0.0, out),
        ("TRANSACTION", t, Decimal("-79.99"), None, "cp", None, None, None, 0.0, 0.0, out),
        ("TRANSACTION", t, Decimal("120.01"), None, "cp", None, None, None, 0.0, 0.0, inb),
        ("TRANSACTION", t, Decimal("79.99"), None, "cp", None, None, None, 0.0, 0.0, inb),
        ("TRANSACTION", t, Decimal("80.00"), None, "cp", None, None, None, 0.0, 0.0, inb),
        ("TRANSACTION", t, Decimal("-115.00"), None, "cp", None, None, None, 0.0, 0.0, out),
    ]
    assert _codes(spark, rows, R.i01_payment_higher) == [["I-01:cp"], [], [], [], [], [], []]
    assert _codes(spark, rows, R.i02_payment_lower) == [[], [], ["I-02:cp"], [], [], [], []]
    assert _codes(spark, rows, R.i03_credit_higher) == [[], [], [], ["I-03:cp"], [], [], []]
    assert _codes(spark, rows, R.i04_credit_lower) == [[], [], [], [], ["I-04:cp"], [], []]
    assert _codes(spark, rows, R.i14_subscription_increase)[6] == ["I-14:cp"]
    # first seen exactly 180 days before the event fires I-13, 1 ms earlier does not
    edge = dt.datetime(2025, 6, 1) - dt.timedelta(days=180)
    rows = [
        ("TRANSACTION", t, Decimal("-5"), None, "cp", None, None, None, 0.0, 0.0, ("OUTBOUND", 3, -5.0, True, False, edge)),
        ("TRANSACTION", t, Decimal("-5"), None, "cp", None, None, None, 0.0, 0.0, ("OUTBOUND", 3, -5.0, True, False, edge - dt.timedelta(milliseconds=1))),
    ]
    assert _codes(spark, rows, R.i13_new_subscription) == [["I-13:cp"], []]


def test_decisions(spark):
    df = spark.createDataFrame([(["I-17:k:2d", "I-01:cp"],), ([],), (["P-02-PHASE2", "I-02:x"],), (["X-99"],)], "patterns array<string>")
    got = df.select(R.decide_urgency(F.col("patterns")), R.decide_action(F.col("patterns"))).collect()
    assert [tuple(r) for r in got] == [
        ("HIGH", "NOTIFY_BANKER"),
        ("SILENT", "SILENT"),
        ("HIGH", "ESCALATE_RISK"),
        ("SILENT", "SILENT"),
    ]


def test_cards_rules(spark):
    schema = "event_kind string, w7_sum double, cards array<struct<card_id:string,card_type:string,status:string,plafond_limit:decimal(18,2),plafond_used:decimal(18,2)>>"
    cards = [
        ("b", "credit", "active", Decimal("1000.00"), Decimal("800.00")),
        ("a", "credit", "active", Decimal("1000.00"), Decimal("990.00")),
        ("c", "debit", "active", Decimal("1000.00"), Decimal("999.00")),
        ("d", "credit", "active", Decimal("100.00"), Decimal("110.00")),
    ]
    df = spark.createDataFrame([("APP", 35.0, sorted(cards))], schema)
    i16 = df.select(R.i16_card_usage()).first()[0]
    i17 = df.select(R.i17_card_exhaustion()).first()[0]
    assert i16 == ["I-16:a", "I-16:b", "I-16:d"]
    # available 10 / (35/7) = 2 days; 200/5 = 40 (no); -10/5 = -2 days
    assert i17 == ["I-17:a:2d", "I-17:d:-2d"]


def test_slopes_and_accumulation(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0, 4.0], 10.0), ([5.0], 10.0), ([100.0, 300.0, 500.0], 1000.0), ([0.0, 0.0, 100.0, 300.0], 100.0)],
        "y array<double>, income double",
    )
    got = df.select(linear_slope("y"), accumulation_valid("y", "income", 0.10), accumulation_deviations("y")).collect()
    assert [r[0] for r in got] == [1.0, 0.0, 200.0, 100.0]
    assert [r[1] for r in got] == [True, False, True, False]
    assert [r[2] for r in got] == [0, 0, 1, 2]
