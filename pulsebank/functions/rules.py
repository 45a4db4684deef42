"""Pattern rules and decisions as Column expressions over the feature row.

Each rule returns an array of codes (empty when it does not fire), so rules that can fire
several times for one event (both P-02 phases, one code per card) fit the same shape.
Thresholds come from :class:`pulsebank.config.RuleConfig`; comparisons are in double
precision with the percentages written as in the rule text (``1 + 15/100`` is
1.1500000000000001, so exactly 115 against 100 fires).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ACTION_ORDER, ACTION_TABLE, DEFAULT_RULES, URGENCY_ORDER, WIRE_CHANNELS, RuleConfig
from .parse import half_up


def _empty() -> Column:
    return F.array().cast("array<string>")


def _one(cond: Column, code: Column | str) -> Column:
    code = F.lit(code) if isinstance(code, str) else code
    return F.when(F.coalesce(cond, F.lit(False)), F.array(code)).otherwise(_empty())


def _up(pct: float) -> float:
    return 1 + pct / 100


def _down(pct: float) -> float:
    return 1 - pct / 100


def _is_txn() -> Column:
    return F.col("event_kind") == "TRANSACTION"


def p01_real_estate(r: RuleConfig = DEFAULT_RULES) -> Column:
    return _one(
        ~F.col("has_mortgage")
        & F.col("active_pattern").isin("ordinary", "real_estate")
        & (F.col("mortgage_views") >= r.p01_min_mortgage_views)
        & (F.col("balance_delta") >= r.p01_min_balance_delta),
        "P-01",
    )


def p02_sme_deterioration(r: RuleConfig = DEFAULT_RULES) -> Column:
    base = (F.col("segment") == "pmi") & (F.col("credit_line_usage_pct") >= r.p02_min_usage_pct)
    phase1 = base & (F.col("days_past_due") < r.p02_phase2_min_days_past_due)
    phase2 = base & (
        (F.col("days_past_due") >= r.p02_phase2_min_days_past_due)
        | (F.col("avg_payment_delay_days") > r.p02_phase2_min_avg_delay)
    )
    return F.concat(_one(phase1, "P-02-PHASE1"), _one(phase2, "P-02-PHASE2"))


def p03_pre_churn(r: RuleConfig = DEFAULT_RULES) -> Column:
    signals = (
        F.col("narrowing").cast("int")
        + (F.col("push_ignore_streak") >= r.p03_min_push_streak).cast("int")
        + (F.col("session_delta") <= r.p03_max_session_delta).cast("int")
    )
    return _one(signals >= r.p03_min_signals, "P-03-PHASE1")


def p04_investment(r: RuleConfig = DEFAULT_RULES) -> Column:
    return _one(
        ~F.col("has_investments")
        & F.col("active_pattern").isin("ordinary", "investment_opportunity")
        & (F.col("investment_views") >= r.p04_min_investment_views)
        & (F.col("balance_delta") >= r.p04_min_balance_delta),
        "P-04",
    )


def p05_unusual_wire(r: RuleConfig = DEFAULT_RULES) -> Column:
    return _one(
        _is_txn()
        & F.col("channel").isin(*WIRE_CHANNELS)
        & (F.col("wire_count") >= r.p05_min_wire_count)
        & (F.col("share") >= r.p05_min_share)
        & ~F.col("from_app"),
        "P-05",
    )


def _category_guard(r: RuleConfig) -> Column:
    cat = F.col("merchant_category")
    return _is_txn() & cat.isNotNull() & ~cat.isin(*r.excluded_categories)


def _cat_code(prefix: str) -> Column:
    return F.concat(F.lit(prefix + ":"), F.col("merchant_category"))


def _avg90() -> Column:
    return F.coalesce(F.col("avg90"), F.lit(0.0))


def _amt30() -> Column:
    return F.coalesce(F.col("amt30"), F.lit(0.0))


def _cnt30() -> Column:
    return F.coalesce(F.col("cnt30"), F.lit(0))


def i07_category_increase(r: RuleConfig = DEFAULT_RULES) -> Column:
    cond = (
        _category_guard(r)
        & (_cnt30() >= r.category_min_count)
        & (_avg90() > 0)
        & (_amt30() > _avg90() * F.lit(_up(r.i07_increase_pct)))
    )
    return _one(cond, _cat_code("I-07"))


def i09_category_above_avg(r: RuleConfig = DEFAULT_RULES) -> Column:
    cond = (
        _category_guard(r)
        & (_cnt30() >= r.category_min_count)
        & (_avg90() > 0)
        & (_amt30() > _avg90() * F.lit(_up(r.i09_above_pct)))
    )
    return _one(cond, _cat_code("I-09"))


def i10_category_below_avg(r: RuleConfig = DEFAULT_RULES) -> Column:
    cond = (
        _category_guard(r)
        & (_cnt30() >= r.category_min_count)
        & (_avg90() > 0)
        & (_amt30() < _avg90() * F.lit(_down(r.i10_below_pct)))
    )
    return _one(cond, _cat_code("I-10"))


def i12_income_ratio(r: RuleConfig = DEFAULT_RULES) -> Column:
    income = F.col("estimated_monthly_income")
    ratio = _amt30() / F.when(income > 0, income) * F.lit(100.0)
    cond = _category_guard(r) & (income > 0) & (ratio >= r.i12_min_income_pct)
    code = F.concat(F.lit("I-12:"), F.col("merchant_category"), F.lit(":"), half_up(ratio).cast("string"), F.lit("pct"))
    return _one(cond, code)


def _card_guard(c: Column) -> Column:
    return (c["plafond_limit"] > 0) & (c["status"] == "active") & (c["card_type"] == "credit")


def i16_card_usage(r: RuleConfig = DEFAULT_RULES) -> Column:
    def usage(c):
        return c["plafond_used"].cast("double") / c["plafond_limit"].cast("double") * F.lit(100.0)

    hits = F.filter("cards", lambda c: _card_guard(c) & (usage(c) >= r.i16_min_usage_pct))
    return F.transform(hits, lambda c: F.concat(F.lit("I-16:"), c["card_id"]))


def i17_card_exhaustion(r: RuleConfig = DEFAULT_RULES) -> Column:
    daily = F.col("w7_sum") / F.lit(7.0)

    def days(c):
        return (c["plafond_limit"] - c["plafond_used"]).cast("double") / daily

    hits = F.filter("cards", lambda c: _card_guard(c) & (days(c) <= r.i17_max_days))
    codes = F.transform(
        hits, lambda c: F.concat(F.lit("I-17:"), c["card_id"], F.lit(":"), half_up(days(c)).cast("string"), F.lit("d"))
    )
    return F.when(F.col("w7_sum") > 0, codes).otherwise(_empty())


def i18_large_outflow(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    w90_min = F.col("w90_min_amt")
    return _one(
        _is_txn()
        & (amount < 0)
        & (w90_min != 0)
        & (F.abs(amount) > F.abs(w90_min) * F.lit(r.i18_outflow_factor)),
        "I-18",
    )


def _cp_guard() -> Column:
    return _is_txn() & F.col("amount").isNotNull() & F.col("cp").isNotNull()


def _cp_code(prefix: str) -> Column:
    return F.concat(F.lit(prefix + ":"), F.col("counterpart_token"))


def _cp_n() -> Column:
    return F.col("cp.payment_count_12m")


def _cp_avg() -> Column:
    return F.col("cp.avg_amount_12m")


def i01_payment_higher(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    cond = (
        _cp_guard()
        & (amount < 0)
        & (F.col("cp.direction") == "OUTBOUND")
        & (_cp_n() >= r.counterpart_min_payments)
        & (F.abs(_cp_avg()) > 0)
        & (F.abs(amount) > F.abs(_cp_avg()) * F.lit(_up(r.i01_higher_pct)))
    )
    return _one(cond, _cp_code("I-01"))


def i02_payment_lower(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    cond = (
        _cp_guard()
        & (amount < 0)
        & (F.col("cp.direction") == "OUTBOUND")
        & (_cp_n() >= r.counterpart_min_payments)
        & (F.abs(_cp_avg()) > 0)
        & (F.abs(amount) < F.abs(_cp_avg()) * F.lit(_down(r.i02_lower_pct)))
    )
    return _one(cond, _cp_code("I-02"))


def i03_credit_higher(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    cond = (
        _cp_guard()
        & (amount > 0)
        & (F.col("cp.direction") == "INBOUND")
        & (_cp_n() >= r.counterpart_min_payments)
        & (_cp_avg() > 0)
        & (amount > _cp_avg() * F.lit(_up(r.i03_higher_pct)))
    )
    return _one(cond, _cp_code("I-03"))


def i04_credit_lower(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    cond = (
        _cp_guard()
        & (amount > 0)
        & (F.col("cp.direction") == "INBOUND")
        & (_cp_n() >= r.counterpart_min_payments)
        & (_cp_avg() > 0)
        & (amount < _cp_avg() * F.lit(_down(r.i04_lower_pct)))
    )
    return _one(cond, _cp_code("I-04"))


def i13_new_subscription(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    horizon = F.col("ts") - F.expr(f"INTERVAL {r.i13_window_days} DAYS")
    cond = (
        _cp_guard()
        & (amount < 0)
        & F.col("cp.is_recurring")
        & (_cp_n() >= r.i13_min_payments)
        & (F.col("cp.first_seen_date") >= horizon)
    )
    return _one(cond, _cp_code("I-13"))


def i14_subscription_increase(r: RuleConfig = DEFAULT_RULES) -> Column:
    amount = F.col("amount").cast("double")
    cond = (
        _cp_guard()
        & (amount < 0)
        & F.col("cp.is_subscription")
        & (_cp_n() >= r.i14_min_payments)
        & (F.abs(_cp_avg()) > 0)
        & (F.abs(amount) > F.abs(_cp_avg()) * F.lit(_up(r.i14_increase_pct)))
    )
    return _one(cond, _cp_code("I-14"))


# Rules in the order their codes are listed: those on the profile alone, then those that need the
# history of the event's counterpart.
PROFILE_RULES = [
    ("real_estate_intent", p01_real_estate),
    ("sme_deterioration", p02_sme_deterioration),
    ("pre_churn", p03_pre_churn),
    ("investment_intent", p04_investment),
    ("unusual_wire", p05_unusual_wire),
    ("i07_category_increase", i07_category_increase),
    ("i09_category_above_avg", i09_category_above_avg),
    ("i10_category_below_avg", i10_category_below_avg),
    ("i12_income_ratio", i12_income_ratio),
    ("i16_card_usage", i16_card_usage),
    ("i17_card_exhaustion", i17_card_exhaustion),
    ("i18_large_outflow", i18_large_outflow),
]
COUNTERPART_RULES = [
    ("i01_payment_higher", i01_payment_higher),
    ("i02_payment_lower", i02_payment_lower),
    ("i03_credit_higher", i03_credit_higher),
    ("i04_credit_lower", i04_credit_lower),
    ("i13_new_subscription", i13_new_subscription),
    ("i14_subscription_increase", i14_subscription_increase),
]
RULES = PROFILE_RULES + COUNTERPART_RULES
RULE_BY_NAME = dict(RULES)


def profile_codes(r: RuleConfig = DEFAULT_RULES) -> Column:
    """Codes of the rules that need no counterpart history."""
    return F.concat(*[fn(r) for _, fn in PROFILE_RULES])


def detect_patterns(r: RuleConfig = DEFAULT_RULES, extra: list[Column] | None = None, found: Column | None = None) -> Column:
    """All codes in rule order without later duplicates; empty for a cold-start profile.

    ``found`` are the `profile_codes`, if they are known already."""
    found = profile_codes(r) if found is None else found
    codes = F.array_distinct(F.concat(found, *[fn(r) for _, fn in COUNTERPART_RULES], *(extra or [])))
    return F.when(F.col("is_cold_start"), _empty()).otherwise(codes)


def pattern_code(p: Column) -> Column:
    return F.substring_index(p, ":", 1)


def _lookup(code: Column, pos: int) -> Column:
    out = None
    for k, v in ACTION_TABLE.items():
        out = F.when(code == k, F.lit(v[pos])) if out is None else out.when(code == k, F.lit(v[pos]))
    return out.otherwise(F.lit("SILENT"))


def urgency_of(p: Column) -> Column:
    return _lookup(pattern_code(p), 0)


def action_of(p: Column) -> Column:
    return _lookup(pattern_code(p), 1)


def _rank(name: Column, order) -> Column:
    out = None
    for i, v in enumerate(order):
        out = F.when(name == v, F.lit(i)) if out is None else out.when(name == v, F.lit(i))
    return out.otherwise(F.lit(0))


def _name(rank: Column, order) -> Column:
    out = None
    for i, v in enumerate(order):
        out = F.when(rank == i, F.lit(v)) if out is None else out.when(rank == i, F.lit(v))
    return out


def _highest(patterns: Column, pos: int, order) -> Column:
    """The highest entry that the action table has for any of the patterns, looked up once for each."""
    ranks = F.create_map(*[F.lit(x) for code, row in ACTION_TABLE.items() for x in (code, order.index(row[pos]))])
    best = F.array_max(F.transform(patterns, lambda p: F.try_element_at(ranks, pattern_code(p))))
    return F.element_at(F.array(*map(F.lit, order)), F.coalesce(best, F.lit(0)) + 1)


def decide_urgency(patterns: Column) -> Column:
    """Highest urgency over the patterns (SILENT when none)."""
    return _highest(patterns, 0, URGENCY_ORDER)


def decide_action(patterns: Column) -> Column:
    """Highest next action over the patterns, chosen independently of the urgency."""
    return _highest(patterns, 1, ACTION_ORDER)


def urgency_rank(u: Column) -> Column:
    return _rank(u, URGENCY_ORDER)


def action_rank(a: Column) -> Column:
    return _rank(a, ACTION_ORDER)


def urgency_name(rank: Column) -> Column:
    return _name(rank, URGENCY_ORDER)


def action_name(rank: Column) -> Column:
    return _name(rank, ACTION_ORDER)
