"""Point-in-time customer profile after every hot event (the *feature row*).

All inputs are put on one timeline per customer (see :mod:`pulsebank.operators.timeline`),
the baseline version in force is attached with an as-of join, and every profile field is a
running value over that timeline or follows from some (see :mod:`pulsebank.plans.running`).

Semantics:

* running values include the current event; side updates take effect at their arrival;
* 7-day epochs are tumbling windows anchored at the customer's first timed hot event;
  events without a time belong to epoch 0;
* the baseline version in force at an event is the highest ``computed_at <= ts``; the first
  hot event of a version applies it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_RULES,
    EPOCH_MS,
    FEATURE_CATEGORIES,
    INVESTMENT_SCREENS,
    MORTGAGE_SCREENS,
    WIRE_CHANNELS,
    RuleConfig,
)
from ..operators import baselines as BL
from ..functions.parse import epoch_ms
from ..operators import timeline as TL
from ..sources.decode import decode_baseline_counterparts
from .running import CHUNK, FIRST, Passes, Running, dealt, is_running, needed, starts_of, with_steps

BASELINE_PAYLOAD = [
    "is_cold_start",
    "w90_avg_amt",
    "w90_min_amt",
    "w30_sum_amt",
    "w30_avg_amt",
    "estimated_monthly_income",
    "channel_counts_30d",
    "merchant_cat_amounts_30d",
    "merchant_cat_counts_30d",
    "merchant_cat_avg_amounts_90d",
    "has_counterparts",
]

#: What an event gets from the baseline in force.
BASELINE_VALUES = {
    "b_version": "timestamp",
    "b_is_cold_start": "boolean",
    "b_w90_avg_amt": "double",
    "b_w90_min_amt": "double",
    "b_w30_sum_amt": "double",
    "b_w30_avg_amt": "double",
    "b_estimated_monthly_income": "double",
    "b_has_counterparts": "boolean",
    "b_wire_total": "int",
    "b_cat_amt": "double",
    "b_cat_cnt": "int",
    "b_cat_avg": "double",
}

SIGNIFICANT = "array<struct<ts:timestamp,abs_amount:double,category:string,channel:string>>"
CARDS = (
    "array<struct<card_id:string,card_type:string,status:string,card_token:string,"
    "plafond_limit:decimal(18,2),plafond_used:decimal(18,2),billing_cycle_day:smallint>>"
)

SIDE_FIELDS = {
    "acct_status": "string",
    "acct_balance": "decimal(18,2)",
    "crm": (
        "struct<segment:string,has_mortgage:boolean,has_investments:boolean,push_opt_in:boolean,"
        "clv:double,has_manager:boolean,avg_session_s:int,push_ignore_streak:int>"
    ),
    "loan": "struct<credit_line_usage_pct:double,days_past_due:int,avg_payment_delay_days:int>",
    "c_all": CARDS,
    "cust_active": "boolean",
    "cust": "struct<segment:string,active_pattern:string,clv:double>",
}


def _contains_any(c: Column, parts) -> Column:
    out = F.lit(False)
    for p in parts:
        out = out | c.contains(p)
    return F.coalesce(out, F.lit(False))


def _latest_cards(card_list: Column) -> Column:
    """Last state of every card in a list of card rows, sorted by card_id."""
    rev = F.reverse(card_list)
    latest = F.filter(rev, lambda c, i: ~F.exists(F.slice(rev, F.lit(1), i), lambda y: y["card_id"] == c["card_id"]))
    return F.array_sort(latest, lambda a, b: F.when(a["card_id"] < b["card_id"], -1).when(a["card_id"] > b["card_id"], 1).otherwise(0))


def _card_states(card_rows: DataFrame) -> DataFrame:
    """Card rows with `c_all`, the state of all the customer's cards after them.

    Limit, used amount and billing day keep their last known value when an update leaves them out.
    Card rows are a few per customer, so this runs before they join the timeline, and events carry
    the cards' states but not their history."""
    order = ["ts", "event_id", "record_partition", "record_offset"]
    card = Window.partitionBy("customer_id", "c_card_id").orderBy(*order).rowsBetween(FIRST, 0)
    customer = Window.partitionBy("customer_id").orderBy(*order).rowsBetween(FIRST, 0)
    rows = card_rows.withColumns({c: F.last(c, True).over(card) for c in ("c_limit", "c_used", "c_billing_day")})
    zero = F.lit(0).cast("decimal(18,2)")
    state = F.struct(
        F.col("c_card_id").alias("card_id"),
        F.col("c_card_type").alias("card_type"),
        F.col("c_status").alias("status"),
        F.col("c_card_token").alias("card_token"),
        F.coalesce("c_limit", zero).alias("plafond_limit"),
        F.coalesce("c_used", zero).alias("plafond_used"),
        F.col("c_billing_day").alias("billing_cycle_day"),
    )
    every = _latest_cards(F.collect_list(F.when(F.col("c_card_id").isNotNull(), state)).over(customer))
    return rows.select("event_kind", "customer_id", *order, every.alias("c_all"))


def _with_baseline(rows: DataFrame, baselines: DataFrame | None, tasks: int | None) -> DataFrame:
    """Timeline rows with `anchor_ms`, and on hot rows the baseline version in force and its values.

    Both come from one join on the customer and a slot of time, so a busy customer is spread over many
    tasks.  Only the values of the event's own category and channel are taken from the baseline's maps."""
    rows = rows.withColumn("slot", BL.slot_of("ts"))
    is_hot = F.col("event_kind").isin("TRANSACTION", "APP")
    slots = rows.groupBy("customer_id", "slot").agg(F.min(F.when(is_hot & F.col("ts_known"), epoch_ms("ts"))).alias("anchor_ms"))
    anchors = slots.groupBy("customer_id").agg(F.min("anchor_ms").alias("anchor_ms"), F.collect_list("slot").alias("slots"))
    rows = dealt(rows, tasks, "customer_id", "slot")
    if baselines is None:
        nothing = {name: F.lit(None).cast(kind) for name, kind in BASELINE_VALUES.items()}
        anchors = anchors.select("customer_id", "anchor_ms", F.explode("slots").alias("slot")).hint("merge")
        return rows.join(anchors, ["customer_id", "slot"], "left").drop("slot").withColumns(nothing)
    spans = BL.in_slots(BL.customer_spans(BL.baseline_versions(baselines), anchors))
    found = BL.attach_version(rows, spans, BASELINE_PAYLOAD, keep=("anchor_ms",), by=("customer_id", "slot")).drop("slot")
    found = found.withColumns({c: F.when(is_hot, F.col(c)) for c in ["b_version", *(f"b_{p}" for p in BASELINE_PAYLOAD)]})
    wires = [F.coalesce(F.try_element_at("b_channel_counts_30d", F.lit(c)), F.lit(0)) for c in WIRE_CHANNELS]
    category = F.col("merchant_category")
    maps = {"b_cat_amt": "b_merchant_cat_amounts_30d", "b_cat_cnt": "b_merchant_cat_counts_30d", "b_cat_avg": "b_merchant_cat_avg_amounts_90d"}
    own = {name: F.when(category.isNotNull(), F.try_element_at(values, category)) for name, values in maps.items()}
    return found.withColumns({"b_wire_total": reduce(Column.__add__, wires), **own}).drop("b_channel_counts_30d", *maps.values())


# Chunk of the null-time hot events: they come first on the timeline and belong to epoch 0.
NULL_CHUNK = -(1 << 62)

#: Epochs in a chunk: enough to keep the summary of chunks small beside the rows.
EPOCHS = 8

#: App events of an epoch that the screens average takes together.
SCREEN_BLOCK = 256


def _fold_accounts(rows: Column) -> Column:
    """What active account rows add to the running sum: a row sets the balance to its own value
    only while the balance is exactly zero."""
    return F.aggregate(
        F.coalesce(rows, F.array().cast("array<struct<T:decimal(28,2),bal:decimal(18,2)>>")),
        F.lit(0).cast("decimal(28,2)"),
        lambda off, a: F.when(a["T"] + off == 0, (off + a["bal"]).cast("decimal(28,2)")).otherwise(off),
    )


def _with_screens(rows: DataFrame) -> DataFrame:
    """Add `screen_state` to app rows: what the screens average of their epoch amounts to, within the chunk.

    The average is n while it is 0, else 0.9 of itself plus 0.1 n.  That is a weighted sum of the
    counts, where the first one that isn't 0 weighs 1 and later ones 0.1, each less by a tenth with
    every app event since.  Sums are taken in blocks, so weights keep within a double's range, and
    a block's sum is carried on to the next ones."""
    own = Window.partitionBy(*CHUNK, "epoch", "is_app").orderBy(*TL.ORDER)
    n = F.coalesce(F.col("screens_visited_n").cast("int"), F.lit(1))
    fade = F.lit(0.9)
    place = F.col("_pos") % SCREEN_BLOCK
    rows = rows.withColumn("_pos", F.row_number().over(own) - 1).withColumn("_block", F.floor(F.col("_pos") / SCREEN_BLOCK))
    block = Window.partitionBy(*CHUNK, "epoch", "is_app", "_block").orderBy(*TL.ORDER).rowsBetween(FIRST, 0)
    rows = rows.withColumn("_sum", F.sum(n * 0.1 * F.pow(fade, -place)).over(block) * F.pow(fade, place))
    full = place == SCREEN_BLOCK - 1
    # older blocks than the latest 32 weigh less than the least double
    blocks = Window.partitionBy(*CHUNK, "epoch", "is_app", full).orderBy(*TL.ORDER).rowsBetween(-31, 0)
    carried = F.aggregate(F.collect_list("_sum").over(blocks), F.lit(0.0), lambda total, x: total * (0.9**SCREEN_BLOCK) + x)
    rows = rows.withColumn("_end", F.when(full, carried))
    earlier = F.coalesce(F.last("_end", True).over(own.rowsBetween(FIRST, -1)), F.lit(0.0))
    first = F.first(F.when(n != 0, F.struct(n.alias("n"), F.col("_pos").alias("pos"))), True).over(own.rowsBetween(FIRST, 0))
    rows = rows.withColumns({"_sum": F.col("_sum") + earlier * F.pow(fade, place + 1), "_first": first})
    alone = F.col("_sum") + F.coalesce(F.col("_first.n") * 0.9 * F.pow(fade, F.col("_pos") - F.col("_first.pos")), F.lit(0.0))
    state = F.struct(alone.alias("alone"), F.col("_sum").alias("sum"), F.col("_pos").alias("pos"), "chunk")
    return rows.withColumn("screen_state", F.when(F.col("is_app"), state)).drop("_pos", "_block", "_sum", "_end", "_first")


def _steps(cats: list[str], rules: RuleConfig) -> list[dict[str, Column | Running]]:
    """How the profile's columns follow from the timeline, in turns of running and derived values."""
    is_txn, is_app, is_hot, kind = (F.col(c) for c in ("is_txn", "is_app", "is_hot", "event_kind"))
    category = F.col("merchant_category")
    zero = F.lit(0).cast("decimal(18,2)")
    amount0 = F.coalesce(F.col("amount"), zero)
    x = F.abs(amount0)
    size = x.cast("double")
    w90_avg = F.col("b_w90_avg_amt")
    is_wire = F.coalesce(is_txn & F.col("channel").isin(*WIRE_CHANNELS), F.lit(False))
    significant = is_txn & (((w90_avg > 0) & (size > F.lit(rules.significant_factor) * w90_avg)) | category.isin(*rules.sensitive_categories))
    is_crm = kind == "CRM"
    active_customer = (kind == "CUSTOMER") & F.col("cust_active")
    opened = is_app & F.coalesce(F.col("is_push_opened"), F.lit(False))
    segment = F.when(is_crm, F.struct(F.col("crm.segment").alias("segment"), F.col("crm.clv").alias("clv"))).when(
        active_customer, F.struct(F.col("cust.segment").alias("segment"), F.col("cust.clv").alias("clv"))
    )
    spent = F.when(is_txn & (F.col("amount") < 0) & category.isNotNull(), F.abs(F.col("amount")))
    event = F.struct(F.col("ts").alias("ts"), size.alias("abs_amount"), category.alias("category"), F.col("channel").alias("channel"))
    one = F.lit(1)
    per_category = ("b_version", "merchant_category")

    first = {
        "r_total": Running("sum", F.when(is_txn, amount0).otherwise(zero)),
        "r_crm": Running("last", F.col("crm")),
        "r_loan": Running("last", F.col("loan")),
        "r_cust": Running("last", F.when(active_customer, F.col("cust"))),
        "r_segment": Running("last", segment),
        "r_push": Running("last", F.when(is_crm, F.col("crm.push_ignore_streak")).when(opened, F.lit(0))),
        "r_cards": Running("last", F.col("c_all")),
        "r_app_ms": Running("max", F.when(is_app, F.col("t_ms"))),
        "last_app_ts": Running("max", F.when(is_app, F.col("ts"))),
        "last_update_ts": Running("max", F.when(~is_hot, F.col("t"))),
        "cp_version": Running("max", F.when(is_hot & F.col("b_has_counterparts"), F.col("b_version"))),
        "r_version": Running("max", F.when(is_hot, F.col("b_version")), earlier=True),
        "r_recent": Running("tail", F.when(significant, event), keep=rules.significant_keep),
        "r_sum": Running("sum", F.when(is_txn, x), epoch=True),
        "w7_count": Running("count", F.when(is_txn, one), epoch=True),
        "r_sum_sq": Running("sum", F.when(is_txn, size * size), epoch=True),
        "r_max": Running("max", F.when(is_txn, x), epoch=True),
        "w7_above_2x": Running("count", F.when(is_txn & (w90_avg > 0) & (size > F.lit(2.0) * w90_avg), one), epoch=True),
        "r_counterparts": Running("set", F.when(is_txn, F.col("counterpart_token")), epoch=True),
        "r_wires": Running("count", F.when(is_wire, one), epoch=True),
        "mortgage_views": Running("count", F.when(is_app & _contains_any(F.col("screen_name"), MORTGAGE_SCREENS), one), epoch=True),
        "investment_views": Running("count", F.when(is_app & _contains_any(F.col("screen_name"), INVESTMENT_SCREENS), one), epoch=True),
        "r_screens": Running("last", F.col("screen_state"), epoch=True),
        "r_screens_before": Running("last", F.when(F.col("chunk") == NULL_CHUNK, F.col("screen_state.alone")), epoch=True),
        "r_cat_sum": Running("sum", spent, by=per_category),
        "r_cat_count": Running("count", spent, by=per_category),
        **{f"r_feature_{i}": Running("count", F.when(is_app & (F.col("feature_category") == c), one)) for i, c in enumerate(cats)},
    }

    applied = is_hot & F.col("b_version").isNotNull() & (F.col("r_version").isNull() | (F.col("b_version") > F.col("r_version")))
    gap_s = F.expr("(t_ms - r_app_ms) div 1000")
    duration = F.coalesce(F.col("session_duration_s"), F.lit(0))
    usual = F.coalesce(F.col("r_crm.avg_session_s"), F.lit(0))
    active_account = (kind == "ACCOUNT") & (F.col("acct_status") == "active")
    account = F.struct(F.col("r_total").cast("decimal(28,2)").alias("T"), F.coalesce(F.col("acct_balance"), zero).alias("bal"))
    second = {
        "running_sum": F.col("r_total").cast("decimal(20,2)"),
        "applied": applied,
        "from_app": is_wire & F.col("r_app_ms").isNotNull() & (gap_s <= rules.p05_app_gap_s),
        "r_session": F.when(is_app & (duration > 0) & (usual > 0), (duration - usual).cast("double") / usual * F.lit(100.0)),
        "r_account": F.when(active_account, account),
    }
    lift = F.coalesce(F.col("b_wire_total"), F.lit(0)) - (F.col("r_wires") - F.when(is_wire, 1).otherwise(0))
    third = {
        "r_lift": Running("max", F.when(F.col("applied"), lift), epoch=True),
        "from_app_count": Running("count", F.when(F.col("from_app"), one), epoch=True),
        "r_session_delta": Running("last", F.col("r_session")),
        "r_accounts": Running("list", F.col("r_account")),
    }
    fourth = {
        "balance": (F.col("running_sum") + _fold_accounts(F.col("r_accounts"))).cast("decimal(20,2)"),
        "wire_count": F.col("r_wires") + F.greatest(F.lit(0), F.coalesce(F.col("r_lift"), F.lit(0))),
    }
    prior = F.col("balance") - F.when(is_txn, amount0).otherwise(zero)
    month = F.col("b_w30_sum_amt")
    fifth = {
        "r_ago": Running("last", F.when(F.col("applied") & (prior > 0) & (month != 0), prior.cast("double") - month)),
        "r_share": Running("last", F.when(is_wire, F.col("from_app_count").cast("double") / F.col("wire_count")), epoch=True),
    }
    return [first, second, third, fourth, fifth, *_outputs(cats, rules)]


#: Running values that are lists or go by category, and that only the profile itself reads.
LISTS = ("r_cards", "r_recent", "r_counterparts", "r_cat_sum", "r_cat_count")


def _lists_last(steps: list[dict[str, Column | Running]]) -> list[dict[str, Column | Running]]:
    """The steps with the lists in the last running one: they are sorted differently, so between others
    they would have the rows sorted back and forth."""
    last = max((i for i, step in enumerate(steps) if any(isinstance(v, Running) for v in step.values())), default=0)
    lists = {name: value for name, value in steps[0].items() if name in LISTS}
    steps = [{name: value for name, value in step.items() if name not in lists} for step in steps]
    steps[last] |= lists
    return steps


def _or(name: str, default) -> Column:
    return F.coalesce(F.col(name), F.lit(default))


def _outputs(cats: list[str], rules: RuleConfig) -> list[dict[str, Column]]:
    """The profile's own columns, and those that follow from them."""
    crm = F.col("r_crm")
    screens, before = F.col("r_screens"), F.col("r_screens_before")
    in_chunk = before.isNull() | (before == 0) | (screens["chunk"] == NULL_CHUNK)
    average = F.when(in_chunk, screens["alone"]).otherwise(before * F.pow(F.lit(0.9), screens["pos"] + 1) + screens["sum"])
    has_category = F.col("is_txn") & F.col("merchant_category").isNotNull() & (F.length("merchant_category") > 0)
    features = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"r_feature_{i}").alias("v")) for i, c in enumerate(cats)])
    weekly = F.col("w30_avg_amt") / F.lit(rules.weeks_per_month)
    mean = F.when(F.col("w7_count") > 0, F.col("w7_sum") / F.col("w7_count")).otherwise(F.lit(0.0))
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("w7_sum_sq") / F.col("w7_count") - F.col("w7_avg") * F.col("w7_avg")))
    ago = F.col("balance_ago")
    own = {
        "ts_ms": F.col("t_ms"),
        "epoch_start": F.when(F.col("anchor_ms").isNotNull(), F.timestamp_millis(F.col("anchor_ms") + F.col("epoch") * F.lit(EPOCH_MS))),
        "baseline_version": F.col("b_version"),
        "applied_version": F.col("b_version"),
        "last_baseline_ts": F.col("b_version"),
        "is_cold_start": _or("b_is_cold_start", False),
        "w90_avg_amt": _or("b_w90_avg_amt", 0.0),
        "w90_min_amt": _or("b_w90_min_amt", 0.0),
        "w30_avg_amt": _or("b_w30_avg_amt", 0.0),
        "estimated_monthly_income": _or("b_estimated_monthly_income", 0.0),
        "balance_ago": _or("r_ago", 0.0),
        "crm_segment": F.when(crm.isNull(), F.lit("retail")).otherwise(crm["segment"]),
        "has_mortgage": _or("r_crm.has_mortgage", False),
        "has_investments": _or("r_crm.has_investments", False),
        "push_opt_in": F.when(crm.isNull(), F.lit(True)).otherwise(crm["push_opt_in"]),
        "crm_clv": _or("r_crm.clv", 0.0),
        "has_manager": _or("r_crm.has_manager", False),
        "avg_session_s": _or("r_crm.avg_session_s", 0),
        "crm_push_ignore_streak": _or("r_crm.push_ignore_streak", 0),
        "credit_line_usage_pct": _or("r_loan.credit_line_usage_pct", 0.0),
        "days_past_due": _or("r_loan.days_past_due", 0),
        "avg_payment_delay_days": _or("r_loan.avg_payment_delay_days", 0),
        "segment": F.when(F.col("r_segment").isNull(), F.lit("retail")).otherwise(F.col("r_segment.segment")),
        "clv": _or("r_segment.clv", 0.0),
        "active_pattern": _or("r_cust.active_pattern", "ordinary"),
        "cards": F.coalesce(F.col("r_cards"), F.array().cast(CARDS)),
        "w7_sum": F.coalesce(F.col("r_sum").cast("double"), F.lit(0.0)),
        "w7_sum_sq": _or("r_sum_sq", 0.0),
        "w7_max": F.coalesce(F.col("r_max").cast("double"), F.lit(0.0)),
        "counterparts_7d": F.array_sort("r_counterparts"),
        "share": _or("r_share", 0.0),
        "recent_significant": F.coalesce(F.col("r_recent"), F.array().cast(SIGNIFICANT)),
        "spend_category": F.when(has_category, F.col("merchant_category")),
        "amt30": F.when(has_category, _or("b_cat_amt", 0.0) + F.coalesce(F.col("r_cat_sum").cast("double"), F.lit(0.0))),
        "cnt30": F.when(has_category, _or("b_cat_cnt", 0) + F.col("r_cat_count")),
        "avg90": F.when(has_category, F.col("b_cat_avg")),
        **{c: F.col(f"r_feature_{i}") for i, c in enumerate(cats[:3])},
        "feature_counts": F.map_from_entries(F.filter(features, lambda e: e["v"] > 0)),
        "session_delta": _or("r_session_delta", 0.0),
        "screens_avg": F.coalesce(average, F.lit(0.0)),
        "push_ignore_streak": _or("r_push", 0),
        "last_event_ts": F.col("ts"),
    }
    further = {
        "balance_delta": F.when(ago == 0, F.lit(0.0)).otherwise((F.col("balance").cast("double") - ago) / F.abs(ago) * F.lit(100.0)),
        "w7_avg": mean,
        "spending_delta": F.when(F.col("w30_avg_amt") == 0, F.lit(0.0)).otherwise((F.col("w7_sum") - weekly) / weekly * F.lit(100.0)),
        "distinct_counterparts_7d": F.size("counterparts_7d"),
        "narrowing": (F.col("essential") > 0) & (F.col("exploratory") == 0) & (F.col("commercial") == 0),
    }
    return [own, further, {"w7_std": F.when(F.col("w7_count") >= 2, spread).otherwise(F.lit(0.0))}]


#: Every column of the profile, in order.
COLUMNS = [
    *TL.EVENT_KEY, "record_ts", "ts_known", *TL.TXN_COLUMNS, *TL.APP_COLUMNS,
    "ts_ms", "epoch", "epoch_start", "baseline_version", "is_cold_start", "applied", "applied_version", "cp_version",
    "w90_avg_amt", "w90_min_amt", "w30_avg_amt", "estimated_monthly_income", "running_sum", "balance", "balance_ago", "balance_delta",
    "crm_segment", "has_mortgage", "has_investments", "push_opt_in", "crm_clv", "has_manager", "avg_session_s", "crm_push_ignore_streak",
    "credit_line_usage_pct", "days_past_due", "avg_payment_delay_days", "segment", "clv", "active_pattern", "cards",
    "w7_sum", "w7_count", "w7_sum_sq", "w7_max", "w7_above_2x", "w7_avg", "w7_std", "spending_delta",
    "counterparts_7d", "distinct_counterparts_7d", "wire_count", "from_app_count", "share", "from_app", "recent_significant",
    "spend_category", "amt30", "cnt30", "avg90", *FEATURE_CATEGORIES, "feature_counts", "session_delta", "screens_avg",
    "push_ignore_streak", "mortgage_views", "investment_views", "last_event_ts", "last_app_ts", "last_baseline_ts", "last_update_ts", "narrowing",
]


def _last_chunks(rows: DataFrame) -> DataFrame:
    """The rows of the chunks that hold a customer's last hot event or last row of all."""
    order = F.struct(*TL.ORDER)
    ends = TL.placed(rows).groupBy("customer_id").agg(
        F.max_by("chunk", order).alias("_last"), F.max_by("chunk", F.when(F.col("is_hot"), order)).alias("_last_hot")
    )
    chunks = ends.select(F.col("customer_id").alias("_customer"), F.explode(F.array_distinct(F.array("_last", "_last_hot"))).alias("_chunk"))
    return rows.join(chunks, rows["customer_id"].eqNullSafe(chunks["_customer"]) & (rows["chunk"] == chunks["_chunk"]), "left_semi")


def build_profile(
    transactions: DataFrame,
    app_events: DataFrame,
    accounts: DataFrame | None = None,
    crm_profiles: DataFrame | None = None,
    loans: DataFrame | None = None,
    cards: DataFrame | None = None,
    customers: DataFrame | None = None,
    baselines: DataFrame | None = None,
    feature_categories: list[str] | None = None,
    rules: RuleConfig = DEFAULT_RULES,
    side_rows: bool = False,
    columns: Iterable[str] | None = None,
    passes: Passes | None = None,
    latest: bool = False,
) -> DataFrame:
    """The feature row: one row per hot-event record with every profile field after it.

    With ``side_rows``, side updates get one too.  With ``latest``, only the chunks with a customer's
    last hot event and last row of all are returned.  ``columns`` names the fields that are wanted
    (see `COLUMNS`; all by default); the event's key comes with them, and nothing is computed that
    they don't depend on.  ``baselines`` are decoded baselines with ``counterparts_json`` kept.
    ``feature_categories`` lists the feature-category spellings to count in ``feature_counts`` (the
    three known ones by default).

    The timeline is cut into chunks: `EPOCHS` 7-day epochs of a customer (side updates by their own time;
    null-time events in a chunk of their own that comes first); see `running`.  The returned rows
    read the last of ``passes`` (by default a new one), which the caller may remove when they are no
    longer needed."""
    passes = passes or Passes(transactions.sparkSession)
    hot = TL.hot_events(transactions, app_events)
    sides = [_card_states(s) if "c_card_id" in s.columns else s for s in TL.side_rows(accounts, crm_profiles, loans, cards, customers)]
    line = TL.timeline(hot, sides)
    line = line.withColumns({name: F.lit(None).cast(kind) for name, kind in SIDE_FIELDS.items() if name not in line.columns})
    wanted = list(dict.fromkeys([*TL.EVENT_KEY, *(COLUMNS if columns is None else columns)]))
    cats = list(dict.fromkeys([*FEATURE_CATEGORIES, *(feature_categories or [])]))
    known = [*TL.placed(line).columns, *BASELINE_VALUES, "anchor_ms", "chunk", "epoch", "screen_state"]
    steps, base = needed(_steps(cats, rules), wanted, known)
    always = {"customer_id", "ts_known", *TL.PLACE}
    screens, versions = "screen_state" in base, bool(base & set(BASELINE_VALUES))
    stored = base | always | ({"merchant_category"} if versions else set()) | ({"screens_visited_n"} if screens else set())
    line = passes.write(line.select(*[c for c in line.columns if c in stored]))

    line = TL.placed(_with_baseline(line, baselines if versions else None, passes.tasks))
    untimed = F.col("is_hot") & ~F.col("ts_known")
    epoch = F.when(untimed | F.col("anchor_ms").isNull(), F.lit(0)).otherwise(F.floor((F.col("t_ms") - F.col("anchor_ms")) / F.lit(EPOCH_MS)))
    chunk = F.when(untimed, F.lit(NULL_CHUNK)).otherwise(F.floor(F.col("epoch") / F.lit(EPOCHS)))
    rows = line.withColumn("epoch", epoch.cast("bigint")).withColumn("chunk", chunk.cast("bigint"))
    if screens:
        # the join leaves rows dealt by customer alone, which would do for the windows, but not spread a busy one
        rows = _with_screens(TL.placed(dealt(rows.drop(*TL.PLACED).repartition(*CHUNK), passes.tasks, *CHUNK)))
    rows = rows.select(*[c for c in rows.columns if c in base | {*CHUNK, "epoch", *TL.PLACE} and c not in TL.PLACED])
    if any(map(is_running, steps)):
        rows = passes.write(rows)
    starts = starts_of(rows, steps, passes.beside("starts"), passes.tasks)
    rows = with_steps(_last_chunks(rows) if latest else rows, _lists_last(steps), starts, passes.tasks)
    return (rows if side_rows else rows.where("is_hot")).select(*wanted)


def counterpart_matches(profile: DataFrame, baselines: DataFrame, tasks: int | None = None) -> DataFrame:
    """The profile with ``cp``, the history of each transaction's counterpart in the latest
    applied baseline that has counterparts (null when unmatched).  Blank or missing tokens
    never match.  Only transaction rows take part in the join, so app rows (which have no
    token) cannot pile up on a null join key."""
    versions = BL.baseline_versions(baselines)
    entries = decode_baseline_counterparts(versions).select(
        F.col("customer_id").alias("_cp_customer"),
        F.col("computed_at").alias("_cp_version"),
        F.col("token").alias("_cp_token"),
        F.struct(
            "direction",
            "payment_count_12m",
            "avg_amount_12m",
            "is_recurring",
            "is_subscription",
            "first_seen_date",
        ).alias("cp"),
    )
    usable = (
        (F.col("event_kind") == "TRANSACTION")
        & F.col("counterpart_token").isNotNull()
        & ~F.col("counterpart_token").rlike(r"^\s*$")
        & F.col("cp_version").isNotNull()
    )
    # Rows that cannot match get a join key of their own (never a token), so they spread
    # over the shuffle instead of piling up on a null key, and the profile is joined once.
    own_key = F.concat(F.lit("\u0000"), F.col("event_kind"), F.col("record_partition").cast("string"), F.lit("/"), F.col("record_offset").cast("string"))
    keyed = profile.withColumn("_j_token", F.when(usable, F.col("counterpart_token")).otherwise(own_key)).withColumn(
        "_j_version", F.when(usable, F.col("cp_version")).otherwise(F.timestamp_millis(F.lit(0)))
    )
    keyed = dealt(keyed, tasks, "customer_id", "_j_version", "_j_token")
    cond = (
        (keyed["customer_id"] == entries["_cp_customer"])
        & (keyed["_j_version"] == entries["_cp_version"])
        & (keyed["_j_token"] == entries["_cp_token"])
    )
    return keyed.join(entries, cond, "left").drop("_cp_customer", "_cp_version", "_cp_token", "_j_token", "_j_version")
