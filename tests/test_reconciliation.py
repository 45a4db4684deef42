"""Audits over account, card and baseline history against plain Python, on made-up random rows."""

import datetime as dt
import json
import random
import statistics
from decimal import Decimal

import pytest
from pulsebank.sources import cdc as CDC

DAY0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(1)
TX = (
    "transaction_id string, customer_id string, account_id string, card_id string, counterpart_token string, merchant_category string, "
    "channel string, amount decimal(18,2), transaction_ts timestamp, record_ts timestamp, record_partition int, record_offset long"
)


def utc(ts):
    return ts.astimezone(dt.timezone.utc)


def when(rnd, days):
    """A time within some days, often at midnight or noon, so that times meet."""
    return DAY0 + dt.timedelta(rnd.randrange(days), rnd.choice([0, 0, 43_200, rnd.randrange(86_400)]))


@pytest.fixture(scope="module")
def made_up():
    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        amount = Decimal(rnd.choice([-5000, -5000, rnd.randrange(-90_000, 90_000)])) / 100
        rows.append(
            (f"T{i}", rnd.choice(["C1", "C1", "C2", "C3"]), rnd.choice(["A1", "A1", "A2", None]), rnd.choice(["K1", "K2", None]), rnd.choice(["x", "y", "z", " ", None]),
             "food", rnd.choice(["pos", "online", "wire", "POS", None]), amount, when(rnd, 430), DAY0, 0, i)
        )
    return rows


@pytest.fixture(scope="module")
def transactions(spark, made_up):
    again = [(*r[:-1], 9000 + i) for i, r in enumerate(made_up[:200])]  # redeliveries
    return spark.createDataFrame(made_up + again, TX)


def test_images_are_in_force_until_the_next_change(spark):
    def image(v):
        return json.dumps({"after": {"customer_id": "C1", "status": v}}).encode()

    gone = json.dumps({"after": None}).encode()
    values = [(0, image("a")), (1, image("a")), (2, image("b")), (3, gone), (3, None), (5, image("b")), (6, b'{"after'), (7, image("c")), (7, image("d")), (8, image("d"))]
    rows = [(b"k", v, 0, i, DAY0 + day * DAY) for i, (day, v) in enumerate(values)]
    raw = spark.createDataFrame(rows, "key binary, value binary, record_partition int, record_offset long, record_ts timestamp")
    found = CDC.validity_periods(CDC.cdc_changes(raw, "accounts", "value")).collect()
    days = {((utc(r.valid_from) - DAY0).days, r.valid_to and (utc(r.valid_to) - DAY0).days): json.loads(r.after_json)["status"] for r in found}
    assert days == {(0, 2): "a", (2, 3): "b", (5, 7): "b", (7, None): "d"} and len(found) == 4
