"""Ready-to-run jobs over a folder of topic replays.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet replay per topic
(``transactions.parquet``, ``app_events.parquet`` …) and returns a DataFrame; nothing is
collected.  Jobs that share the feature row build it from only the topics they read, so
Catalyst prunes everything else.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import ALL_TOPICS, BASELINE_TOPIC, CDC_TOPICS
from ..functions import rules as R
from ..functions import trend as TR
from ..operators import baselines as BL
from ..operators import builder as B
from ..operators import learning as LRN
from ..operators import market as MK
from ..operators import monitoring as MON
from ..operators import scoring as SC
from ..operators import stats as ST
from ..operators import timeline as TL
from ..sources import cdc as CDC
from ..sources import decode as D
from ..sources import sinks as SK
from ..sources.topics import TopicSet
from . import profile as PF
from .running import Passes, names_in

KEY = TL.EVENT_KEY
ALL_INPUTS = ("accounts", "crm_profiles", "loans", "cards", "customers", BASELINE_TOPIC)


def source_tag(root: str) -> str:
    """A short name for a replay folder, for tables that are kept for it."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def _ts(spark: SparkSession, root: str) -> TopicSet:
    return TopicSet(spark, root)


# ----------------------------------------------------------------------------- decoding


def _decode(topic: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _ts(spark, root).decoded(topic)

    job.__name__ = f"decode_{topic}"
    job.__doc__ = f"Typed rows of the {topic} topic; unreadable records are left to the quarantine."
    return job


decode_transactions = _decode("transactions")
decode_app_events = _decode("app_events")
decode_accounts = _decode("accounts")
decode_crm_profiles = _decode("crm_profiles")
decode_loans = _decode("loans")
decode_cards = _decode("cards")
decode_customers = _decode("customers")
decode_market_data = _decode("market_data")


def decode_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Typed baseline versions with the defaults of the baseline format."""
    return _ts(spark, root).decoded(BASELINE_TOPIC)


def decode_baseline_counterparts(spark: SparkSession, root: str) -> DataFrame:
    """One row per counterpart entry of every decoded baseline record."""
    return D.decode_baseline_counterparts(_ts(spark, root).baselines())


def cdc_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """After-images of every change record of the eight CDC topics."""
    ts = _ts(spark, root)
    out = None
    for t in CDC_TOPICS:
        part = CDC.cdc_unwrap(ts.raw(t), t)
        out = part if out is None else out.unionByName(part)
    return out


def cdc_latest_images(spark: SparkSession, root: str) -> DataFrame:
    """Current state per primary key of every CDC topic, deletes applied."""
    ts = _ts(spark, root)
    changes = None
    for t in CDC_TOPICS:
        part = CDC.cdc_changes(ts.raw(t), t)
        changes = part if changes is None else changes.unionByName(part)
    return CDC.latest_images(changes)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and decoder outcome."""
    ts = _ts(spark, root)
    out = None
    for t in ALL_TOPICS:
        part = D.outcomes(ts.raw(t), t)
        out = part if out is None else out.unionByName(part)
    return CDC.quarantine_counts(out)


# ----------------------------------------------------------------------------- hot events


def _hot(spark: SparkSession, root: str) -> DataFrame:
    ts = _ts(spark, root)
    return TL.hot_events(ts.decoded("transactions"), ts.decoded("app_events"))


def hot_events(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and app events tagged and merged into one hot-event stream."""
    cols = [c for c in _hot(spark, root).columns if c not in ("record_ts", "ts_known")]
    return _hot(spark, root).select(*cols)


def event_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Id, customer, time, amount, description and category of every hot event."""
    return TL.event_attributes(_hot(spark, root))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time and lateness of every hot event."""
    return TL.event_time(_hot(spark, root))


def profile_updates(spark: SparkSession, root: str) -> DataFrame:
    """The five side-update streams under one customer key and change time."""
    ts = _ts(spark, root)
    return TL.profile_updates(
        accounts=ts.decoded("accounts"),
        crm_profiles=ts.decoded("crm_profiles"),
        loans=ts.decoded("loans"),
        cards=ts.decoded("cards"),
        customers=ts.decoded("customers"),
    )


# ----------------------------------------------------------------------------- baselines


def baseline_latest(spark: SparkSession, root: str) -> DataFrame:
    """Highest baseline version per customer."""
    return BL.baseline_latest(_ts(spark, root).decoded(BASELINE_TOPIC))


def baseline_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Baseline version in force at every hot event."""
    ts = _ts(spark, root)
    return BL.baseline_lookup(_hot(spark, root), BL.baseline_versions(ts.baselines()))


# ----------------------------------------------------------------------------- feature row


def _feature_categories(ts: TopicSet) -> list[str]:
    """Feature-category spellings present in the app events (a short vocabulary)."""
    rows = ts.decoded("app_events").where(F.col("feature_category").isNotNull()).select("feature_category").distinct()
    return sorted(r[0] for r in rows.collect())


def profile(spark: SparkSession, root: str, *topics: str, columns, feature_categories=None) -> DataFrame:
    """Columns of the feature row, built from transactions, app events and the given other topics."""
    inputs = _ts(spark, root).profile_inputs("transactions", "app_events", *topics)
    return PF.build_profile(**inputs, columns=columns, feature_categories=feature_categories)


def profile_fields(spark: SparkSession, root: str, topics: list[str], *fields: str | Column) -> DataFrame:
    """The key of every hot event and some fields of its profile, or expressions over them."""
    columns = {f for f in fields if isinstance(f, str)}.union(*(names_in(f, PF.COLUMNS) for f in fields if isinstance(f, Column)))
    return profile(spark, root, *topics, columns=sorted(columns)).select(*KEY, *fields)


def full_profile(spark: SparkSession, root: str, with_counterparts: bool = True, side_rows: bool = False, columns=None, latest: bool = False, passes: Passes | None = None) -> DataFrame:
    """The feature row, or the given columns of it, from every input, with counterpart histories matched."""
    inputs = _ts(spark, root).profile_inputs("transactions", "app_events", *ALL_INPUTS)
    if columns is not None and with_counterparts:
        columns = [*columns, "counterpart_token", "cp_version"]
    passes = passes or Passes(spark)
    prof = PF.build_profile(**inputs, side_rows=side_rows, columns=columns, passes=passes, latest=latest)
    if with_counterparts:
        prof = PF.counterpart_matches(prof, inputs[BASELINE_TOPIC], passes.tasks)
    return prof


def baseline_apply(spark: SparkSession, root: str) -> DataFrame:
    """Hot events at which a newer baseline version is merged into the profile."""
    return profile_fields(spark, root, [BASELINE_TOPIC], "applied", "applied_version", F.col("cp_version").alias("counterparts_version"))


def counterpart_lookup(spark: SparkSession, root: str) -> DataFrame:
    """History of each transaction's counterpart in the customer's current baseline."""
    ts = _ts(spark, root)
    base = ts.baselines()
    inputs = ts.profile_inputs("transactions", "app_events")
    prof = PF.build_profile(**inputs, baselines=base, columns=["counterpart_token", "cp_version"])
    m = PF.counterpart_matches(prof, base).where(F.col("event_kind") == "TRANSACTION")
    return m.select(
        *KEY,
        "counterpart_token",
        F.col("cp").isNotNull().alias("matched"),
        F.col("cp.direction").alias("direction"),
        F.col("cp.payment_count_12m").alias("payment_count_12m"),
        F.col("cp.avg_amount_12m").alias("avg_amount_12m"),
        F.col("cp.is_recurring").alias("is_recurring"),
        F.col("cp.is_subscription").alias("is_subscription"),
        F.col("cp.first_seen_date").alias("first_seen_date"),
    )


def account_seed(spark: SparkSession, root: str) -> DataFrame:
    """Balance after each hot event, seeded from active account rows while it is zero."""
    return profile_fields(spark, root, ["accounts"], "balance")


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative signed sum of the customer's transaction amounts."""
    return profile_fields(spark, root, [], "running_sum")


def crm_state(spark: SparkSession, root: str) -> DataFrame:
    """CRM-held profile fields in force at each hot event."""
    return profile_fields(
        spark,
        root,
        ["crm_profiles"],
        F.col("crm_segment").alias("segment"),
        "has_mortgage",
        "has_investments",
        "push_opt_in",
        F.col("crm_clv").alias("clv"),
        "has_manager",
        "avg_session_s",
        F.col("crm_push_ignore_streak").alias("push_ignore_streak"),
    )


def loan_state(spark: SparkSession, root: str) -> DataFrame:
    """Credit-line usage and delinquency from the latest loan row."""
    return profile_fields(spark, root, ["loans"], "credit_line_usage_pct", "days_past_due", "avg_payment_delay_days")


def card_state(spark: SparkSession, root: str) -> DataFrame:
    """State of every known card of the customer at each hot event."""
    p = profile_fields(spark, root, ["cards"], F.explode("cards").alias("c"))
    return p.select(
        *KEY,
        "c.card_id",
        "c.card_type",
        "c.status",
        "c.plafond_limit",
        "c.plafond_used",
        (F.col("c.plafond_limit") - F.col("c.plafond_used")).cast("decimal(19,2)").alias("available"),
        "c.billing_cycle_day",
    )


def customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Segment, active pattern and lifetime value from customer and CRM rows."""
    return profile_fields(spark, root, ["customers", "crm_profiles"], "segment", "active_pattern", "clv")


def w7_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day tumbling epoch of every hot event, anchored per customer."""
    return profile_fields(spark, root, [], "epoch", "epoch_start")


def w7_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running epoch statistics of absolute transaction amounts."""
    return profile_fields(spark, root, [BASELINE_TOPIC], "w7_sum", "w7_count", "w7_sum_sq", "w7_max", "w7_above_2x")


def w7_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population standard deviation of the epoch's absolute amounts."""
    return profile_fields(spark, root, [BASELINE_TOPIC], "w7_avg", "w7_std")


def distinct_counterparts_7d(spark: SparkSession, root: str) -> DataFrame:
    """Exact set and count of counterparts in the current epoch."""
    found = profile_fields(spark, root, [], "counterparts_7d", "distinct_counterparts_7d")
    return found.withColumnsRenamed({"counterparts_7d": "counterparts", "distinct_counterparts_7d": "distinct_count"})


def wire_origin(spark: SparkSession, root: str) -> DataFrame:
    """Wire transfers in the epoch, those made right after app use, and their share."""
    return profile_fields(spark, root, [BASELINE_TOPIC], "wire_count", "from_app_count", "share")


def significant_events(spark: SparkSession, root: str) -> DataFrame:
    """Last ten significant transactions at each hot event."""
    return profile_fields(spark, root, [BASELINE_TOPIC], F.col("recent_significant").alias("recent"))


def category_spend_30d(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day spend and count in the transaction's category."""
    p = profile_fields(spark, root, [BASELINE_TOPIC], "spend_category", "merchant_category", "amt30", "cnt30", "avg90")
    return p.where(F.col("spend_category").isNotNull()).drop("spend_category")


def feature_usage(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime app events per feature category."""
    cats = _feature_categories(_ts(spark, root))
    columns = ["essential", "exploratory", "commercial", "feature_counts"]
    return profile(spark, root, columns=columns, feature_categories=cats)


def feature_narrowing(spark: SparkSession, root: str) -> DataFrame:
    """Whether lifetime app use has narrowed to essential features only."""
    return profile_fields(spark, root, [], "narrowing")


def session_delta(spark: SparkSession, root: str) -> DataFrame:
    """Percent deviation of the latest session length from the CRM average."""
    return profile_fields(spark, root, ["crm_profiles"], "session_delta")


def screens_ema(spark: SparkSession, root: str) -> DataFrame:
    """Exponential average of screens per session within the epoch."""
    return profile_fields(spark, root, [], "screens_avg")


def push_streak(spark: SparkSession, root: str) -> DataFrame:
    """Ignored-push streak set by CRM rows and zeroed by opened pushes."""
    return profile_fields(spark, root, ["crm_profiles"], "push_ignore_streak")


def intent_views(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage and investment screen views in the epoch."""
    return profile_fields(spark, root, [], "mortgage_views", "investment_views")


def last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Times of the last hot event, app event, applied baseline and side update."""
    return profile_fields(spark, root, ALL_INPUTS, "last_event_ts", "last_app_ts", "last_baseline_ts", "last_update_ts")


def balance_delta(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of the balance against its estimate 30 days ago."""
    return profile_fields(spark, root, ["accounts", BASELINE_TOPIC], "balance_ago", "balance_delta")


def spending_delta(spark: SparkSession, root: str) -> DataFrame:
    """Epoch spending against the baseline's average week."""
    return profile_fields(spark, root, [BASELINE_TOPIC], "spending_delta")


# ----------------------------------------------------------------------------- rules


def _rule_job(name: str, fn, needs_counterparts: bool):
    def job(spark: SparkSession, root: str) -> DataFrame:
        prof = full_profile(spark, root, with_counterparts=needs_counterparts, columns=names_in(fn(), PF.COLUMNS))
        return prof.select(*KEY, F.explode(fn()).alias("code"))

    job.__name__ = name
    job.__doc__ = f"Hot events flagged by the {name} rule (no cold-start gate), one row per code."
    return job


_CP_RULES = {"i01_payment_higher", "i02_payment_lower", "i03_credit_higher", "i04_credit_lower", "i13_new_subscription", "i14_subscription_increase"}
real_estate_intent = _rule_job("real_estate_intent", R.p01_real_estate, False)
sme_deterioration = _rule_job("sme_deterioration", R.p02_sme_deterioration, False)
pre_churn = _rule_job("pre_churn", R.p03_pre_churn, False)
investment_intent = _rule_job("investment_intent", R.p04_investment, False)
unusual_wire = _rule_job("unusual_wire", R.p05_unusual_wire, False)
i07_category_increase = _rule_job("i07_category_increase", R.i07_category_increase, False)
i09_category_above_avg = _rule_job("i09_category_above_avg", R.i09_category_above_avg, False)
i10_category_below_avg = _rule_job("i10_category_below_avg", R.i10_category_below_avg, False)
i12_income_ratio = _rule_job("i12_income_ratio", R.i12_income_ratio, False)
i16_card_usage = _rule_job("i16_card_usage", R.i16_card_usage, False)
i17_card_exhaustion = _rule_job("i17_card_exhaustion", R.i17_card_exhaustion, False)
i18_large_outflow = _rule_job("i18_large_outflow", R.i18_large_outflow, False)
i01_payment_higher = _rule_job("i01_payment_higher", R.i01_payment_higher, True)
i02_payment_lower = _rule_job("i02_payment_lower", R.i02_payment_lower, True)
i03_credit_higher = _rule_job("i03_credit_higher", R.i03_credit_higher, True)
i04_credit_lower = _rule_job("i04_credit_lower", R.i04_credit_lower, True)
i13_new_subscription = _rule_job("i13_new_subscription", R.i13_new_subscription, True)
i14_subscription_increase = _rule_job("i14_subscription_increase", R.i14_subscription_increase, True)


def pattern_columns(*columns: str) -> list[str]:
    """The given profile columns and those that `with_patterns` needs."""
    return sorted({*columns, *names_in(R.detect_patterns(), PF.COLUMNS), "counterpart_token", "cp_version"})


def patterns_frame(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Every hot event with ``patterns`` (all rules, cold-start gate applied) and the given profile columns."""
    passes = Passes(spark)
    prof = full_profile(spark, root, with_counterparts=False, columns=pattern_columns(*columns), passes=passes)
    return with_patterns(prof, _ts(spark, root).baselines(), passes.tasks)


def with_patterns(prof: DataFrame, baselines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Feature rows with counterpart histories and the pattern codes of all rules.

    Rules on the profile alone come first, so that what only they read isn't dealt out for the
    join with the histories."""
    matched = PF.counterpart_matches(prof.withColumn("_found", R.profile_codes()), baselines, tasks)
    return matched.withColumn("patterns", R.detect_patterns(found=F.col("_found"))).drop("_found")


def detect_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Pattern codes of every hot event in rule order."""
    return patterns_frame(spark, root).select(*KEY, "patterns")


def pattern_actions(spark: SparkSession, root: str) -> DataFrame:
    """Urgency and next action of every detected pattern."""
    p = patterns_frame(spark, root).select(*KEY, F.posexplode("patterns").alias("position", "pattern"))
    return p.select(
        *KEY,
        F.col("position").cast("int").alias("position"),
        "pattern",
        R.urgency_of(F.col("pattern")).alias("urgency"),
        R.action_of(F.col("pattern")).alias("next_action"),
    )


def decisions_frame(spark: SparkSession, root: str) -> DataFrame:
    p = patterns_frame(spark, root)
    return p.withColumn("urgency", R.decide_urgency(F.col("patterns"))).withColumn(
        "next_action", R.decide_action(F.col("patterns"))
    )


def decide(spark: SparkSession, root: str) -> DataFrame:
    """Highest urgency and, independently, highest next action of every hot event."""
    return decisions_frame(spark, root).select(*KEY, "patterns", "urgency", "next_action")


# ----------------------------------------------------------------------------- reports

# As-of date of the registered baseline-builder jobs: the end of the replayed period.
AS_OF = "2026-04-01T00:00:00Z"
# Thresholds of the registered market and trend tests (the rules leave them to the caller).
SPREAD_THRESHOLD_BPS = 200.0
MIN_SLOPE_RATIO = 0.10


def pattern_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and customers per day and pattern code."""
    return MON.pattern_daily_counts(patterns_frame(spark, root))


def banker_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Daily customers whose events call for a banker, with their strongest decision."""
    return MON.banker_worklist(decisions_frame(spark, root))


def large_outflow_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Unusually large outflows against the baseline's 90-day minimum, with the decision."""
    ts = _ts(spark, root)
    return MON.large_outflow_alerts(ts.decoded("transactions"), ts.decoded(BASELINE_TOPIC))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate outflow-size percentiles per month and category."""
    return ST.amount_quantiles(_ts(spark, root).decoded("transactions"))


def approx_distinct_counterparts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counterparts per customer and month."""
    return ST.distinct_counterparts(_ts(spark, root).decoded("transactions"))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return B.history(_ts(spark, root).decoded("transactions"))


def baseline_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Signed-amount statistics over 30, 90, 180 and 365 days before the as-of date."""
    return B.window_stats(_history(spark, root), B.as_of_ms(AS_OF))


def baseline_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bucket sums before the as-of date, with slopes."""
    return B.trends(_history(spark, root), B.as_of_ms(AS_OF))


def baseline_category_maps(spark: SparkSession, root: str) -> DataFrame:
    """Category and channel maps of the baseline as of the as-of date."""
    return B.category_maps(_history(spark, root), B.as_of_ms(AS_OF))


def baseline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Income, distinct counterparts and cold-start flag as of the as-of date."""
    return B.summary(_history(spark, root), B.as_of_ms(AS_OF))


def counterpart_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month history per customer and counterpart."""
    return B.counterpart_profiles(_history(spark, root), B.as_of_ms(AS_OF))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Recurring and subscription counterparts."""
    return B.recurring_payments(_history(spark, root), B.as_of_ms(AS_OF))


def build_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's baseline record in the baseline topic format."""
    return B.build_baselines(_ts(spark, root).decoded("transactions"), AS_OF)


def trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slopes of each baseline record's bucket sums."""
    b = _ts(spark, root).decoded(BASELINE_TOPIC)
    return b.select(
        "customer_id",
        "computed_at",
        "record_partition",
        "record_offset",
        TR.linear_slope("w30_weekly_sums").alias("slope_w30"),
        TR.linear_slope("w90_monthly_sums").alias("slope_w90"),
        TR.linear_slope("w180_monthly_sums").alias("slope_w180"),
    )


def accumulation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Steady-accumulation test of each baseline record's six monthly buckets."""
    b = _ts(spark, root).decoded(BASELINE_TOPIC)
    return b.select(
        "customer_id",
        "computed_at",
        "record_partition",
        "record_offset",
        TR.accumulation_valid("w180_monthly_sums", "estimated_monthly_income", MIN_SLOPE_RATIO).alias("valid"),
        TR.accumulation_deviations("w180_monthly_sums").alias("deviations"),
    )


def market_context(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the market context record."""
    return MK.market_context(_ts(spark, root).decoded("market_data"))


def market_flags(spark: SparkSession, root: str) -> DataFrame:
    """Falling-rate and spread-stress flags per market context version."""
    return MK.market_flags(market_context(spark, root), SPREAD_THRESHOLD_BPS)


def market_attach(spark: SparkSession, root: str) -> DataFrame:
    """Market context in force at every hot event."""
    hot = _hot(spark, root).select(*KEY)
    cols = ["ecb_rate", "ecb_delta", "ecb_direction", "spread", "irs_10y", "inflation"]
    return MK.market_attach(hot, market_context(spark, root), cols).select(*KEY, *cols)


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring request of every hot event."""
    return SC.score_request(patterns_frame(spark, root, *SC.REQUEST_FIELDS)).select(*KEY, "request")


def score_events(spark: SparkSession, root: str) -> DataFrame:
    """Every hot event scored by the in-process pattern scorer."""
    req = SC.score_request(patterns_frame(spark, root, *SC.REQUEST_FIELDS)).select(*KEY, "patterns", "request")
    return SC.score_events(req, SC.PatternScorer()).drop("request")


def score_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Scoring with failures and time-outs turned into UNKNOWN / TIMEOUT, never dropped."""
    req = SC.score_request(patterns_frame(spark, root, *SC.REQUEST_FIELDS)).select(*KEY, "patterns", "request")
    scored = SC.score_events(req, SC.FaultyScorer(SC.PatternScorer()), timeout_s=0.1, max_in_flight=16)
    return SC.decide_scored(scored).drop("request")


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """Every hot event as an output-topic message."""
    return SK.encode_events(_hot(spark, root))


PROFILE_SNAPSHOT = [
    "balance",
    "balance_delta",
    "segment",
    "active_pattern",
    "clv",
    "has_mortgage",
    "has_investments",
    "w7_sum",
    "w7_count",
    "w90_avg_amt",
    "estimated_monthly_income",
    "mortgage_views",
    "investment_views",
    "wire_count",
    "share",
    "session_delta",
    "push_ignore_streak",
    "credit_line_usage_pct",
    "days_past_due",
    "is_cold_start",
]


ENRICHED = [
    *KEY,
    "patterns",
    "intent_class",
    "risk_score",
    "opportunity_score",
    "urgency",
    "next_action",
    *PROFILE_SNAPSHOT,
    "ecb_rate",
    "spread",
]


ENRICHED_TYPES = (
    "event_kind string, event_id string, customer_id string, ts timestamp, record_partition int, record_offset bigint, "
    "patterns array<string>, intent_class string, risk_score double, opportunity_score double, urgency string, "
    "next_action string, balance decimal(20,2), balance_delta double, segment string, active_pattern string, clv double, "
    "has_mortgage boolean, has_investments boolean, w7_sum double, w7_count bigint, w90_avg_amt double, "
    "estimated_monthly_income double, mortgage_views bigint, investment_views bigint, wire_count bigint, share double, "
    "session_delta double, push_ignore_streak int, credit_line_usage_pct double, days_past_due int, "
    "is_cold_start boolean, ecb_rate double, spread double"
)


def enriched_schema() -> StructType:
    """Columns of the enriched-events table."""
    return StructType.fromDDL(ENRICHED_TYPES)


def enrich(patterns: DataFrame, context: DataFrame) -> DataFrame:
    """Feature rows with patterns, completed with scores, decision and market context.

    The context comes last: what only the scoring reads isn't dealt out for that join."""
    scored = SC.decide_scored(SC.score_events(SC.score_request(patterns), SC.PatternScorer()))
    return MK.market_attach(scored, context, ["ecb_rate", "ecb_delta", "ecb_direction", "spread", "irs_10y", "inflation"])


def enriched_frame(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Every hot event with profile snapshot, patterns, market context, scores, decision and the given profile columns."""
    return enrich(patterns_frame(spark, root, *SC.REQUEST_FIELDS, *PROFILE_SNAPSHOT, *columns), market_context(spark, root))


def enrich_events_batch(spark: SparkSession, root: str) -> DataFrame:
    """The full batch job: one enriched record per hot event."""
    return enriched_frame(spark, root).select(*ENRICHED)


def encode_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched event as an output-topic message keyed by customer id."""
    return SK.encode_enriched(enriched_frame(spark, root, *TL.TXN_COLUMNS, *TL.APP_COLUMNS), PROFILE_SNAPSHOT)


def profile_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time profile after every hot event, from all inputs."""
    p = full_profile(spark, root, with_counterparts=False)
    return p.drop("description", "ts_known")


# What side updates change in a profile.
SIDE_STATE = {
    "balance",
    "balance_delta",
    "crm_segment",
    "has_mortgage",
    "has_investments",
    "push_opt_in",
    "crm_clv",
    "has_manager",
    "avg_session_s",
    "crm_push_ignore_streak",
    "credit_line_usage_pct",
    "days_past_due",
    "avg_payment_delay_days",
    "segment",
    "clv",
    "active_pattern",
    "cards",
    "push_ignore_streak",
    "last_update_ts",
}


def customer_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current profile of every customer: as its last hot event left it, with the side state
    after all updates, later ones too.  A customer without hot events has its last update."""
    p = full_profile(spark, root, with_counterparts=False, side_rows=True, latest=True).drop("description", "ts_known")
    order = F.struct("ts", TL.kind_rank(F.col("event_kind")), "event_id", "record_partition", "record_offset")
    fields = [c for c in p.columns if c != "customer_id"]
    last = p.groupBy("customer_id").agg(
        F.max_by(F.struct(*fields), F.when(F.col("event_kind").isin("TRANSACTION", "APP"), order)).alias("event"),
        F.max_by(F.struct(*fields), order).alias("now"),
    )
    event = F.coalesce("event", "now")
    return last.select("customer_id", *[(F.col("now") if c in SIDE_STATE else event)[c].alias(c) for c in fields])


def learn_intent_scorer(spark: SparkSession, root: str) -> DataFrame:
    """Train the intent scorer on 70% of customers; accuracy on both splits next to the
    accuracy of always answering the most frequent label."""
    ts = _ts(spark, root)
    prof = PF.build_profile(**ts.profile_inputs("transactions", "app_events", BASELINE_TOPIC), columns=LRN.FEATURES)
    # The labelled rows feed several passes (fit, two evaluations): cut the lineage once,
    # into the cluster's checkpoint folder, so the profile is computed a single time.
    rows = LRN.labelled_rows(prof, ts.decoded("customers")).checkpoint()
    train, test = LRN.split(rows)
    model = LRN.fit_intent_model(train)
    top = LRN.majority_label(train)
    return LRN.evaluate_with_baseline(model, train, "train", top).unionByName(
        LRN.evaluate_with_baseline(model, test, "held_out", top)
    )
