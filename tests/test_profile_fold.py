"""The window-based feature row against a plain sequential fold over each customer's
timeline, on small random timelines (made up for the test) with ties, missing times and
partial updates."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pytest

from pulsebank.config import EPOCH_MS, KIND_RANK
from pulsebank.operators import baselines as BL
from pulsebank.plans import running
from pulsebank.plans.profile import build_profile, counterpart_matches
from pulsebank.plans.running import Passes

UTC = dt.timezone.utc
BASE_MS = int(dt.datetime(2025, 1, 1, tzinfo=UTC).timestamp() * 1000)
HOUR = 3_600_000
CATS = ["dining", "travel", "real_estate", "", None, "investment"]
CHANNELS = ["pos", "wire", "instant", "online", None]
SCREENS = ["home", "mutui_simulazione", "fondi", "investimenti", None, "Mutui"]
FEATURES = ["essential", "exploratory", "commercial", "Essential", None]


def ts(ms):
    return None if ms is None else dt.datetime.fromtimestamp(ms / 1000, tz=UTC).replace(tzinfo=None)


def make_data(seed, span=40):
    rnd = random.Random(seed)
    tx, app, acc, crm, loan, card, cust, base = [], [], [], [], [], [], [], []
    off = [0]

    def nxt():
        off[0] += 1
        return off[0]

    for c in ["C1", "C2", "C3"]:
        for i in range(rnd.randint(15, 35)):
            t = BASE_MS + rnd.randint(0, span) * 6 * HOUR + rnd.choice([0, 0, 999, 30_999, 31_000])
            kind = rnd.random()
            known = rnd.random() > 0.05
            if kind < 0.45:
                amt = None if rnd.random() < 0.05 else Decimal(rnd.choice([-1, 1]) * rnd.randint(1, 50000)) / 100
                tx.append(
                    dict(
                        transaction_id=f"T{nxt()}",
                        customer_id=c,
                        amount=amt,
                        merchant_category=rnd.choice(CATS),
                        channel=rnd.choice(CHANNELS),
                        counterpart_token=rnd.choice(["cp1", "cp2", "cp3", None, " "]),
                        transaction_ts=ts(t) if known else None,
                        record_offset=off[0],
                    )
                )
            elif kind < 0.75:
                app.append(
                    dict(
                        event_id=f"E{nxt()}",
                        customer_id=c,
                        screen_name=rnd.choice(SCREENS),
                        session_duration_s=rnd.choice([None, 0, 30, 60, 120, 300]),
                        event_ts=ts(t) if known else None,
                        is_push_opened=rnd.choice([True, False, None]),
                        feature_category=rnd.choice(FEATURES),
                        screens_visited_n=rnd.choice([None, 0, 3, 10, 20]),
                        record_offset=off[0],
                    )
                )
            elif kind < 0.82:
                acc.append(
                    dict(
                        account_id=f"A{rnd.randint(1, 3)}",
                        customer_id=c,
                        status=rnd.choice(["active", "active", "closed", "ACTIVE"]),
                        current_balance=rnd.choice([None, Decimal("0.00"), Decimal("1000.00"), Decimal("250.50")]),
                        record_ts=ts(t),
                        record_offset=nxt(),
                    )
                )
            elif kind < 0.87:
                crm.append(
                    dict(
                        profile_id=f"P{c}",
                        customer_id=c,
                        segment=rnd.choice(["retail", "pmi", None]),
                        has_mortgage=rnd.choice([True, False, None]),
                        has_investments=rnd.choice([True, False, None]),
                        push_opt_in=rnd.choice([True, False, None]),
                        clv_score=rnd.choice([None, Decimal("12.500000")]),
                        relationship_mgr=rnd.choice([None, "RM-1"]),
                        avg_session_duration_30d=rnd.choice([None, 0, 100]),
                        push_ignore_streak=rnd.choice([None, 1, 4]),
                        record_ts=ts(t),
                        record_offset=nxt(),
                    )
                )
            elif kind < 0.9:
                loan.append(
                    dict(
                        loan_id=f"L{rnd.randint(1, 2)}",
                        customer_id=c,
                        credit_line_usage_pct=rnd.choice([None, Decimal("75.000000"), Decimal("10.000000")]),
                        days_past_due=rnd.choice([None, 0, 3]),
                        avg_payment_delay_days=rnd.choice([None, 2, 12]),
                        record_ts=ts(t),
                        record_offset=nxt(),
                    )
                )
            elif kind < 0.95:
                card.append(
                    dict(
                        card_id=rnd.choice([f"K{c}1", f"K{c}2", None]),
                        customer_id=c,
                        card_token="tok",
                        card_type=rnd.choice(["credit", "debit", None]),
                        status=rnd.choice(["active", "blocked", None]),
                        plafond_limit=rnd.choice([None, Decimal("1000.00"), Decimal("0.00")]),
                        plafond_used=rnd.choice([None, Decimal("900.00"), Decimal("10.00")]),
                        billing_cycle_day=rnd.choice([None, 5]),
                        record_ts=ts(t),
                        record_offset=nxt(),
                    )
                )
            else:
                cust.append(
                    dict(
                        customer_id=c,
                        is_active=rnd.choice([True, False, None]),
                        segment=rnd.choice(["pmi", "affluent", None]),
                        active_pattern=rnd.choice(["real_estate", None, "ordinary"]),
                        clv_score=rnd.choice([None, Decimal("40.000000")]),
                        record_ts=ts(t),
                        record_offset=nxt(),
                    )
                )
        for k in range(rnd.randint(0, 3)):
            v = BASE_MS + rnd.randint(0, span) * 6 * HOUR
            cps = {}
            if rnd.random() < 0.6:
                cps = {"cp1": json.dumps({"counterpartToken": "cp1", "paymentCount12m": 7, "avgAmount12m": -100.0})}
            for _ in range(rnd.choice([1, 1, 2])):
                base.append(
                    dict(
                        customer_id=c,
                        computed_at=ts(rnd.choice([v, v, 0])),
                        is_cold_start=rnd.random() < 0.2,
                        w90_avg_amt=rnd.choice([0.0, 50.0, 120.0, -20.0]),
                        w90_min_amt=rnd.choice([0.0, -100.0]),
                        w30_sum_amt=rnd.choice([0.0, 300.0, -50.0]),
                        w30_avg_amt=rnd.choice([0.0, 80.0]),
                        estimated_monthly_income=rnd.choice([0.0, 2000.0]),
                        channel_counts_30d=rnd.choice([{}, {"wire": 3}, {"wire": 1, "instant": 5}]),
                        merchant_cat_amounts_30d=rnd.choice([{}, {"dining": 100.0}]),
                        merchant_cat_counts_30d=rnd.choice([{}, {"dining": 2}]),
                        merchant_cat_avg_amounts_90d=rnd.choice([{}, {"dining": 90.0, "travel": 10.0}]),
                        counterparts_json=cps,
                        record_ts=ts(v + rnd.randint(0, 5) * HOUR),
                        record_offset=nxt(),
                    )
                )
    return dict(tx=tx, app=app, acc=acc, crm=crm, loan=loan, card=card, cust=cust, base=base)


SCHEMAS = {
    "tx": "transaction_id string, account_id string, customer_id string, amount decimal(18,2), currency string, merchant_category string, channel string, counterpart_token string, description string, card_id string, transaction_ts timestamp, value_date date, is_recurring boolean, pattern_phase string, record_partition int, record_offset bigint, record_ts timestamp",
    "app": "event_id string, customer_id string, event_type string, screen_name string, session_id string, session_duration_s int, event_ts timestamp, device_type string, is_push_opened boolean, feature_category string, screens_visited_n smallint, is_return_visit boolean, record_partition int, record_offset bigint, record_ts timestamp",
    "acc": "account_id string, customer_id string, status string, current_balance decimal(18,2), record_partition int, record_offset bigint, record_ts timestamp",
    "crm": "profile_id string, customer_id string, segment string, has_mortgage boolean, has_investments boolean, push_opt_in boolean, clv_score decimal(18,6), relationship_mgr string, avg_session_duration_30d int, push_ignore_streak smallint, record_partition int, record_offset bigint, record_ts timestamp",
    "loan": "loan_id string, customer_id string, credit_line_usage_pct decimal(18,6), days_past_due int, avg_payment_delay_days int, record_partition int, record_offset bigint, record_ts timestamp",
    "card": "card_id string, customer_id string, card_token string, card_type string, status string, plafond_limit decimal(18,2), plafond_used decimal(18,2), billing_cycle_day smallint, record_partition int, record_offset bigint, record_ts timestamp",
    "cust": "customer_id string, is_active boolean, segment string, active_pattern string, clv_score decimal(18,6), record_partition int, record_offset bigint, record_ts timestamp",
    "base": "customer_id string, computed_at timestamp, is_cold_start boolean, w90_avg_amt double, w90_min_amt double, w30_sum_amt double, w30_avg_amt double, estimated_monthly_income double, channel_counts_30d map<string,int>, merchant_cat_amounts_30d map<string,double>, merchant_cat_counts_30d map<string,int>, merchant_cat_avg_amounts_90d map<string,double>, counterparts_json map<string,string>, record_partition int, record_offset bigint, record_ts timestamp",
}


def frames(spark, data):
    out = {}
    for k, schema in SCHEMAS.items():
        names = [f.split()[0] for f in schema.split(", ")]
        rows = []
        for r in data[k]:
            r = dict(r)
            r.setdefault("record_partition", 0)
            if "record_ts" not in r or r["record_ts"] is None:
                r["record_ts"] = ts(BASE_MS)
            rows.append(tuple(r.get(n) for n in names))
        out[k] = spark.createDataFrame(rows, schema)
    return out


def ms(t):
    return None if t is None else int(t.replace(tzinfo=UTC).timestamp() * 1000)


def fold(data):
    """Expected values: one sequential pass per customer over its ordered timeline."""
    rows = []
    for r in data["tx"]:
        rows.append(dict(r, kind="TRANSACTION", eid=r["transaction_id"], t=ms(r["transaction_ts"]) or 0, known=r["transaction_ts"] is not None))
    for r in data["app"]:
        rows.append(dict(r, kind="APP", eid=r["event_id"], t=ms(r["event_ts"]) or 0, known=r["event_ts"] is not None))
    for k, kind, idc in [("acc", "ACCOUNT", "account_id"), ("crm", "CRM", "profile_id"), ("loan", "LOAN", "loan_id"), ("card", "CARD", "card_id"), ("cust", "CUSTOMER", "customer_id")]:
        for r in data[k]:
            rows.append(dict(r, kind=kind, eid=r[idc], t=ms(r["record_ts"]), known=True))
    versions = {}
    for b in data["base"]:
        v = ms(b["computed_at"])
        if v is None or v <= 0:
            continue
        key = (b["customer_id"], v)
        if key not in versions or (ms(b["record_ts"]), b["record_offset"]) > (ms(versions[key]["record_ts"]), versions[key]["record_offset"]):
            versions[key] = b
    out = {}
    for c in sorted({r["customer_id"] for r in rows}):
        tl = sorted((r for r in rows if r["customer_id"] == c), key=lambda r: (r["t"], KIND_RANK[r["kind"]], r["eid"] is not None, r["eid"] or "", 0, r["record_offset"]))
        hot_known = [r["t"] for r in tl if r["kind"] in ("TRANSACTION", "APP") and r["known"]]
        anchor = min(hot_known) if hot_known else None
        vlist = sorted(v for (cc, v) in versions if cc == c)
        T, offset = Decimal(0), Decimal(0)
        crm = None
        segclv = None
        cust_state = None
        loan = None
        cards = {}
        push = 0
        sdelta = 0.0
        last_app = None
        last_update = None
        prev_version = None
        cp_version = None
        ago = 0.0
        feats = {}
        recent = []
        catsum = {}
        ep = {}
        for r in tl:
            kind = r["kind"]
            hot = kind in ("TRANSACTION", "APP")
            if not hot:
                if kind == "ACCOUNT" and r["status"] == "active" and T + offset == 0:
                    offset += r["current_balance"] or Decimal(0)
                elif kind == "CRM":
                    crm = r
                    segclv = (r["segment"], float(r["clv_score"] or 0))
                    push = r["push_ignore_streak"] or 0
                elif kind == "CUSTOMER" and r["is_active"]:
                    cust_state = r
                    segclv = (r["segment"], float(r["clv_score"] or 0))
                elif kind == "LOAN":
                    loan = r
                elif kind == "CARD" and r["card_id"] is not None:
                    st = cards.setdefault(r["card_id"], {"limit": None, "used": None, "billing": None})
                    st.update(token=r["card_token"], type=r["card_type"], status=r["status"])
                    for f, src in (("limit", "plafond_limit"), ("used", "plafond_used"), ("billing", "billing_cycle_day")):
                        if r[src] is not None:
                            st[f] = r[src]
                last_update = r["t"]
                continue
            t = r["t"]
            epoch = 0 if (not r["known"] or anchor is None) else (t - anchor) // EPOCH_MS
            e = ep.setdefault(epoch, dict(s=Decimal(0), n=0, sq=0.0, mx=0.0, above=0, cps=set(), wires=0, lift=None, fa=0, share=0.0, scr=0.0, mv=0, iv=0))
            ver = max((v for v in vlist if v <= t), default=None)
            B = versions.get((c, ver)) if ver is not None else None
            applied = ver is not None and ver != prev_version
            prev_version = ver
            if applied and B["counterparts_json"]:
                cp_version = ver
            balance_before = T + offset
            if applied and balance_before > 0 and B["w30_sum_amt"] != 0:
                ago = float(balance_before) - B["w30_sum_amt"]
            res = {}
            if kind == "TRANSACTION":
                a0 = r["amount"] if r["amount"] is not None else Decimal(0)
                T += a0
                x = abs(a0)
                e["s"] += x
                e["n"] += 1
                e["sq"] += float(x) * float(x)
                e["mx"] = max(e["mx"], float(x))
                w90 = B["w90_avg_amt"] if B else None
                if w90 is not None and w90 > 0 and float(x) > 2.0 * w90:
                    e["above"] += 1
                if r["counterpart_token"] is not None:
                    e["cps"].add(r["counterpart_token"])
                is_wire = r["channel"] in ("wire", "instant")
                if applied:
                    lift = sum((B["channel_counts_30d"] or {}).get(k, 0) for k in ("wire", "instant")) - e["wires"]
                    e["lift"] = lift if e["lift"] is None else max(e["lift"], lift)
                if is_wire:
                    e["wires"] += 1
                    fa = False
                    if last_app is not None:
                        d = t - last_app
                        q = abs(d) // 1000 * (1 if d >= 0 else -1)
                        fa = q <= 30
                    res["from_app"] = fa
                    if fa:
                        e["fa"] += 1
                    wc = e["wires"] + max(0, e["lift"] or 0)
                    e["share"] = e["fa"] / wc
                else:
                    res["from_app"] = False
                sig = (w90 is not None and w90 > 0 and float(x) > 2.0 * w90) or r["merchant_category"] in ("real_estate", "legal_services", "crypto_exchange", "salary_advance", "investment")
                if sig:
                    recent.append((ms(ts(t)), float(x), r["merchant_category"], r["channel"]))
                cat = r["merchant_category"]
                if cat:
                    key = (ver, cat)
                    s, n = catsum.get(key, (Decimal(0), 0))
                    if r["amount"] is not None and r["amount"] < 0:
                        s, n = s + abs(r["amount"]), n + 1
                    catsum[key] = (s, n)
                    res["amt30"] = ((B["merchant_cat_amounts_30d"] or {}).get(cat, 0.0) if B else 0.0) + float(s)
                    res["cnt30"] = ((B["merchant_cat_counts_30d"] or {}).get(cat, 0) if B else 0) + n
                    res["avg90"] = (B["merchant_cat_avg_amounts_90d"] or {}).get(cat) if B else None
            else:
                if applied:
                    lift = sum((B["channel_counts_30d"] or {}).get(k, 0) for k in ("wire", "instant")) - e["wires"]
                    e["lift"] = lift if e["lift"] is None else max(e["lift"], lift)
                last_app = t
                if r["is_push_opened"]:
                    push = 0
                d = r["session_duration_s"] or 0
                avg_s = (crm["avg_session_duration_30d"] or 0) if crm else 0
                if d > 0 and avg_s > 0:
                    sdelta = (d - avg_s) / avg_s * 100.0
                fc = r["feature_category"]
                if fc is not None:
                    feats[fc] = feats.get(fc, 0) + 1
                n = r["screens_visited_n"] if r["screens_visited_n"] is not None else 1
                e["scr"] = float(n) if e["scr"] == 0 else 0.9 * e["scr"] + 0.1 * n
                sn = r["screen_name"] or ""
                if r["screen_name"] is not None and ("mutui" in sn or "simulazione" in sn):
                    e["mv"] += 1
                if r["screen_name"] is not None and ("investimenti" in sn or "fondi" in sn):
                    e["iv"] += 1
            balance = T + offset
            res.update(
                epoch=epoch,
                running_sum=T,
                balance=balance,
                balance_ago=ago,
                w7_sum=float(e["s"]),
                w7_count=e["n"],
                w7_sum_sq=e["sq"],
                w7_max=e["mx"],
                w7_above_2x=e["above"],
                counterparts_7d=sorted(e["cps"]),
                wire_count=e["wires"] + max(0, e["lift"] or 0),
                from_app_count=e["fa"],
                share=e["share"],
                screens_avg=e["scr"],
                mortgage_views=e["mv"],
                investment_views=e["iv"],
                push_ignore_streak=push,
                session_delta=sdelta,
                essential=feats.get("essential", 0),
                exploratory=feats.get("exploratory", 0),
                commercial=feats.get("commercial", 0),
                feature_counts=dict(feats),
                applied=applied,
                applied_version=ver,
                cp_version=cp_version,
                crm_segment=(crm["segment"] if crm else "retail"),
                has_mortgage=bool(crm and crm["has_mortgage"]),
                has_manager=bool(crm and crm["relationship_mgr"] is not None),
                push_opt_in=(bool(crm["push_opt_in"]) if crm else True),
                segment=(segclv[0] if segclv else "retail"),
                clv=(segclv[1] if segclv else 0.0),
                active_pattern=((cust_state["active_pattern"] or "ordinary") if cust_state else "ordinary"),
                credit_line_usage_pct=float(loan["credit_line_usage_pct"] or 0) if loan else 0.0,
                days_past_due=(loan["days_past_due"] or 0) if loan else 0,
                last_app_ts=last_app,
                crm_push_ignore_streak=((crm["push_ignore_streak"] or 0) if crm else 0),
                last_update_ts=last_update,
                recent=recent[-10:],
                cards=sorted(
                    (k, v["type"], v["status"], v["limit"] or Decimal("0.00"), v["used"] or Decimal("0.00"), v["billing"])
                    for k, v in cards.items()
                ),
            )
            out[(kind, r["record_offset"])] = res
    return out


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("seed,span", [(1, 40), (2, 40), (3, 200), (4, 200), (5, 120)])
def test_feature_row_matches_sequential_fold(spark, seed, span):
    data = make_data(seed, span)
    f = frames(spark, data)
    prof = build_profile(
        f["tx"], f["app"], accounts=f["acc"], crm_profiles=f["crm"], loans=f["loan"], cards=f["card"], customers=f["cust"], baselines=f["base"],
        feature_categories=["Essential"],
    )
    expected = fold(data)
    got = {(r["event_kind"], r["record_offset"]): r for r in prof.collect()}
    assert set(got) == set(expected)
    scalar = [
        "epoch", "running_sum", "balance", "balance_ago", "w7_sum", "w7_count", "w7_sum_sq", "w7_max", "w7_above_2x",
        "counterparts_7d", "wire_count", "from_app_count", "share", "screens_avg", "mortgage_views", "investment_views",
        "push_ignore_streak", "session_delta", "essential", "exploratory", "commercial", "feature_counts", "applied",
        "crm_segment", "has_mortgage", "has_manager", "push_opt_in", "segment", "clv", "active_pattern",
        "credit_line_usage_pct", "days_past_due", "crm_push_ignore_streak",
    ]
    for key, exp in expected.items():
        row = got[key]
        for col in scalar:
            assert close(row[col], exp[col]), (key, col, row[col], exp[col])
        assert ms(row["applied_version"]) == exp["applied_version"], key
        assert ms(row["cp_version"]) == exp["cp_version"], key
        assert ms(row["last_app_ts"]) == exp["last_app_ts"], key
        assert ms(row["last_update_ts"]) == exp["last_update_ts"], key
        if key[0] == "TRANSACTION":
            assert row["from_app"] == exp["from_app"], key
            for col in ("amt30", "cnt30", "avg90"):
                if col in exp:
                    assert close(row[col], exp[col]), (key, col, row[col], exp[col])
        rec = [(ms(x["ts"]), x["abs_amount"], x["category"], x["channel"]) for x in row["recent_significant"]]
        assert rec == exp["recent"], key
        cards = [(c["card_id"], c["card_type"], c["status"], c["plafond_limit"], c["plafond_used"], c["billing_cycle_day"]) for c in row["cards"]]
        assert cards == exp["cards"], key


def test_screens_average_over_a_long_epoch(spark):
    """More app events in one epoch than the fold looks back over (made-up sessions)."""
    rnd = random.Random(7)
    app = []
    for i in range(2500):
        app.append(
            dict(
                event_id=f"E{i:05d}",
                customer_id="C1",
                screens_visited_n=rnd.choice([None, 0, 1, 5, 40]),
                event_ts=ts(BASE_MS + i * 60_000),
                record_offset=i,
            )
        )
    data = dict(tx=[], app=app, acc=[], crm=[], loan=[], card=[], cust=[], base=[])
    f = frames(spark, data)
    got = {r["record_offset"]: r["screens_avg"] for r in build_profile(f["tx"], f["app"]).select("record_offset", "screens_avg").collect()}
    avg = 0.0
    for r in app:
        n = r["screens_visited_n"] if r["screens_visited_n"] is not None else 1
        avg = float(n) if avg == 0 else 0.9 * avg + 0.1 * n
        assert close(got[r["record_offset"]], avg), r["record_offset"]


def test_screens_average_goes_on_after_a_thousand_empty_sessions(spark):
    counts = [5] + [0] * 1000 + [10]
    app = [dict(event_id=f"E{i:05d}", customer_id="C1", screens_visited_n=n, event_ts=ts(BASE_MS + i * 60_000), record_offset=i) for i, n in enumerate(counts)]
    f = frames(spark, dict(tx=[], app=app, acc=[], crm=[], loan=[], card=[], cust=[], base=[]))
    got = {r["record_offset"]: r["screens_avg"] for r in build_profile(f["tx"], f["app"], columns=["screens_avg"]).select("record_offset", "screens_avg").collect()}
    assert (got[0], got[1]) == (5.0, 4.5) and close(got[1001], 1.0)


def test_larger_passes_are_dealt_to_more_tasks(spark, monkeypatch):
    f = frames(spark, make_data(3))
    columns = ["counterpart_token", "cp_version", "balance", "wire_count", "amt30", "screens_avg", "last_update_ts"]

    def found():
        passes = Passes(spark)
        inputs = {"accounts": f["acc"], "crm_profiles": f["crm"], "baselines": f["base"]}
        profile = build_profile(f["tx"], f["app"], **inputs, columns=columns, passes=passes)
        rows = counterpart_matches(profile, f["base"], passes.tasks).collect()
        return passes.tasks, sorted(map(repr, rows))

    usual, expected = found()
    monkeypatch.setattr(running, "TASK_BYTES", 2000)
    more, got = found()
    assert usual is None and more > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert got == expected


def test_a_customers_baselines_are_joined_by_slots_of_time(spark):
    spans = spark.sql(
        "select 'a' customer_id, timestamp_millis(begins) computed_at, timestamp_millis(ends) valid_to, array(0L, 1L, 3L) slots "
        f"from values (null, {9 * EPOCH_MS}L), ({9 * EPOCH_MS}L, null) as x(begins, ends)"
    )
    assert sorted((r.computed_at is not None, r.slot) for r in BL.in_slots(spans).collect()) == [(False, 0), (False, 1), (True, 1), (True, 3)]
