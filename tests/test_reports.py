"""Reports, statistics and output messages against plain Python, on made-up random rows."""

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pulsebank.operators import timeline as TL
from pulsebank.plans import jobs as J
from pulsebank.sources.topics import TopicSet

DAY0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(1)
#: Urgency and next action of the codes used here.
ACTIONS = {"P-01": ("HIGH", "NOTIFY_BANKER"), "P-02-PHASE2": ("HIGH", "ESCALATE_RISK"), "I-16": ("MEDIUM", "NOTIFY_BANKER"), "I-01": ("LOW", "NOTIFY_BANKER"), "I-12": ("MEDIUM", "SEND_PUSH_CLIENT"), "I-07": ("LOW", "SILENT")}
URGENCY = ["SILENT", "LOW", "MEDIUM", "HIGH"]
ACTION = ["SILENT", "SEND_PUSH_CLIENT", "NOTIFY_BANKER", "ESCALATE_RISK"]


def utc(ts):
    return ts.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module")
def events():
    rnd = random.Random(1)
    codes = ["P-01", "P-02-PHASE2", "I-16:k1", "I-16:k2", "I-01:x", "I-12:dining:43pct", "I-07:food"]
    return [(rnd.choice("ABC"), DAY0 + rnd.random() * 5 * DAY, rnd.sample(codes, rnd.choice([0, 1, 1, 2, 3]))) for _ in range(300)]


def test_event_messages_hold_every_field(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    messages = J.encode_events(spark, root).collect()
    topics = TopicSet(spark, root)
    want = Counter()
    for topic, kind, name in (("transactions", "transaction", "transaction_id"), ("app_events", "app", "event_id")):
        for r in topics.decoded(topic).collect():
            want[r.customer_id, kind, r[name], r.currency if kind == "transaction" else r.screen_name] += 1
    found = Counter()
    for m in messages:
        value = json.loads(bytes(m.value))
        assert set(value) == {"eventType", "transaction", "app"} and value["eventType"] == m.event_kind
        kind = "transaction" if m.event_kind == "TRANSACTION" else "app"
        event = value[kind]
        assert value["app" if kind == "transaction" else "transaction"] is None and {"ts", "customerId"} < set(event)
        found[bytes(m.key).decode(), kind, m.event_id, event["currency" if kind == "transaction" else "screenName"]] += 1
    assert found == want


def test_event_attributes_times_and_updates(spark):
    """One transaction without a time and one app event, by what later steps read of them."""
    tx = [("T1", "C1", Decimal("-5.00"), "rent", "home", None), ("T2", "C1", None, None, None, DAY0)]
    tx = spark.createDataFrame(tx, "transaction_id string, customer_id string, amount decimal(18,2), description string, merchant_category string, transaction_ts timestamp")
    app = spark.createDataFrame([("E1", "C2", DAY0, "Home")], "event_id string, customer_id string, event_ts timestamp, screen_name string")
    place = {"record_partition": F.lit(0), "record_offset": F.lit(7).cast("long"), "record_ts": F.lit(DAY0 + DAY)}

    def missing(df, names):
        return df.withColumns({c: F.lit(None).cast("string") for c in names if c not in df.columns})

    hot = TL.hot_events(missing(tx, TL.TXN_COLUMNS).withColumns(place), missing(app, TL.APP_COLUMNS).withColumns(place))
    late = {r.event_id: r.lateness_ms for r in TL.event_time(hot).collect()}
    assert late == {"T1": int((DAY0 + DAY).timestamp() * 1000), "T2": 86_400_000, "E1": 86_400_000}
    found = {r.event_id: r.asDict() for r in TL.event_attributes(hot).collect()}
    assert found["T1"]["customer_id"] == "C1" and float(found["T1"]["amount"]) == -5.0 and found["E1"]["customer_id"] == "C2"
