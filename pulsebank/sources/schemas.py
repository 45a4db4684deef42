"""Declared layouts of the topics.

Each CDC topic is described by its ``after`` fields: the JSON name, the output column and
the wire kind.  The JSON schema handed to ``from_json`` reads every leaf as text; the kind
drives the typed conversion afterwards (see :mod:`pulsebank.functions.parse`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire kinds and their Spark output types.
KIND_TYPES = {
    "str": T.StringType(),
    "money": T.DecimalType(18, 2),
    "rate": T.DecimalType(18, 6),
    "int": T.IntegerType(),
    "short": T.ShortType(),
    "bool": T.BooleanType(),
    "days": T.DateType(),
    "time": T.TimestampType(),
}

# (json field, output column, kind) per CDC topic, in output order.
CDC_FIELDS = {
    "transactions": [
        ("transaction_id", "transaction_id", "str"),
        ("account_id", "account_id", "str"),
        ("customer_id", "customer_id", "str"),
        ("amount", "amount", "money"),
        ("currency", "currency", "str"),
        ("merchant_category", "merchant_category", "str"),
        ("channel", "channel", "str"),
        ("counterpart", "counterpart_token", "str"),
        ("description", "description", "str"),
        ("card_id", "card_id", "str"),
        ("transaction_date", "transaction_ts", "time"),
        ("value_date", "value_date", "days"),
        ("is_recurring", "is_recurring", "bool"),
        ("pattern_phase", "pattern_phase", "str"),
    ],
    "app_events": [
        ("event_id", "event_id", "str"),
        ("customer_id", "customer_id", "str"),
        ("event_type", "event_type", "str"),
        ("screen_name", "screen_name", "str"),
        ("session_id", "session_id", "str"),
        ("session_duration_s", "session_duration_s", "int"),
        ("event_timestamp", "event_ts", "time"),
        ("device_type", "device_type", "str"),
        ("is_push_opened", "is_push_opened", "bool"),
        ("feature_category", "feature_category", "str"),
        ("screens_visited_n", "screens_visited_n", "short"),
        ("is_return_visit", "is_return_visit", "bool"),
    ],
    "accounts": [
        ("account_id", "account_id", "str"),
        ("customer_id", "customer_id", "str"),
        ("account_type", "account_type", "str"),
        ("iban", "iban_token", "str"),
        ("currency", "currency", "str"),
        ("current_balance", "current_balance", "money"),
        ("opened_date", "opened_date", "days"),
        ("status", "status", "str"),
        ("overdraft_limit", "overdraft_limit", "money"),
        ("updated_at", "updated_at", "time"),
    ],
    "crm_profiles": [
        ("profile_id", "profile_id", "str"),
        ("customer_id", "customer_id", "str"),
        ("segment", "segment", "str"),
        ("products_held", "products_held", "str"),
        ("has_mortgage", "has_mortgage", "bool"),
        ("has_investments", "has_investments", "bool"),
        ("clv_score", "clv_score", "rate"),
        ("churn_risk_score", "churn_risk_score", "rate"),
        ("relationship_mgr", "relationship_mgr", "str"),
        ("last_contact_date", "last_contact_date", "days"),
        ("preferred_channel", "preferred_channel", "str"),
        ("push_opt_in", "push_opt_in", "bool"),
        ("avg_session_duration_30d", "avg_session_duration_30d", "int"),
        ("push_ignore_streak", "push_ignore_streak", "short"),
        ("days_since_last_contact", "days_since_last_contact", "int"),
        ("product_usage_score", "product_usage_score", "rate"),
        ("updated_at", "updated_at", "time"),
    ],
    "loans": [
        ("loan_id", "loan_id", "str"),
        ("customer_id", "customer_id", "str"),
        ("loan_type", "loan_type", "str"),
        ("principal_amount", "principal_amount", "money"),
        ("outstanding_balance", "outstanding_balance", "money"),
        ("interest_rate", "interest_rate", "rate"),
        ("start_date", "start_date", "days"),
        ("maturity_date", "maturity_date", "days"),
        ("next_due_date", "next_due_date", "days"),
        ("days_past_due", "days_past_due", "int"),
        ("credit_line_usage_pct", "credit_line_usage_pct", "rate"),
        ("avg_payment_delay_days", "avg_payment_delay_days", "int"),
        ("status", "status", "str"),
        ("collateral_type", "collateral_type", "str"),
        ("updated_at", "updated_at", "time"),
    ],
    "cards": [
        ("card_id", "card_id", "str"),
        ("customer_id", "customer_id", "str"),
        ("account_id", "account_id", "str"),
        ("card_type", "card_type", "str"),
        ("card_number", "card_token", "str"),
        ("plafond_limit", "plafond_limit", "money"),
        ("plafond_used", "plafond_used", "money"),
        ("billing_cycle_day", "billing_cycle_day", "short"),
        ("status", "status", "str"),
        ("issued_date", "issued_date", "days"),
        ("expiry_date", "expiry_date", "days"),
        ("updated_at", "updated_at", "time"),
    ],
    "customers": [
        ("customer_id", "customer_id", "str"),
        ("segment", "segment", "str"),
        ("pattern_type", "pattern_type", "str"),
        ("pattern_trigger_date", "pattern_trigger_date", "days"),
        ("active_pattern", "active_pattern", "str"),
        ("risk_class", "risk_class", "str"),
        ("clv_score", "clv_score", "rate"),
        ("relationship_mgr", "relationship_mgr", "str"),
        ("onboarding_date", "onboarding_date", "days"),
        ("is_active", "is_active", "bool"),
        ("created_at", "created_at", "time"),
    ],
    "market_data": [
        ("record_id", "record_id", "str"),
        ("data_type", "data_type", "str"),
        ("metric_name", "metric_name", "str"),
        ("value", "value", "rate"),
        ("previous_value", "previous_value", "rate"),
        ("recorded_at", "recorded_at", "time"),
        ("source", "source", "str"),
    ],
}

# Column whose null sends a record to quarantine.
KEY_FIELD = {t: "customer_id" for t in CDC_FIELDS}
KEY_FIELD["market_data"] = "record_id"

# Columns defaulted when missing or null.
DEFAULTS = {"transactions": {"currency": "EUR"}, "accounts": {"currency": "EUR"}}

# Baseline payload (plain camelCase JSON, no envelope): (json field, output column, kind).
# Kinds: dbl / cnt numbers default 0, arr = array<double>, dmap / imap = map<string,double|int>.
BASELINE_FIELDS = [
    ("w30SumAmt", "w30_sum_amt", "dbl"),
    ("w30Count", "w30_count", "cnt"),
    ("w30AvgAmt", "w30_avg_amt", "dbl"),
    ("w30MaxAmt", "w30_max_amt", "dbl"),
    ("w30MinAmt", "w30_min_amt", "dbl"),
    ("w30StdDev", "w30_std_dev", "dbl"),
    ("w30WeeklySums", "w30_weekly_sums", "arr"),
    ("w30WeeklySlope", "w30_weekly_slope", "dbl"),
    ("w90SumAmt", "w90_sum_amt", "dbl"),
    ("w90Count", "w90_count", "cnt"),
    ("w90AvgAmt", "w90_avg_amt", "dbl"),
    ("w90MaxAmt", "w90_max_amt", "dbl"),
    ("w90MinAmt", "w90_min_amt", "dbl"),
    ("w90StdDev", "w90_std_dev", "dbl"),
    ("w90MonthlySums", "w90_monthly_sums", "arr"),
    ("w90MonthlySlope", "w90_monthly_slope", "dbl"),
    ("w180SumAmt", "w180_sum_amt", "dbl"),
    ("w180Count", "w180_count", "cnt"),
    ("w180MonthlySums", "w180_monthly_sums", "arr"),
    ("w180MonthlySlope", "w180_monthly_slope", "dbl"),
    ("w365SumAmt", "w365_sum_amt", "dbl"),
    ("w365Count", "w365_count", "cnt"),
    ("w365AvgAmt", "w365_avg_amt", "dbl"),
    ("w365MaxAmt", "w365_max_amt", "dbl"),
    ("w365MinAmt", "w365_min_amt", "dbl"),
    ("w365StdDev", "w365_std_dev", "dbl"),
    ("merchantCatAmounts30d", "merchant_cat_amounts_30d", "dmap"),
    ("merchantCatCounts30d", "merchant_cat_counts_30d", "imap"),
    ("merchantCatAvgAmounts90d", "merchant_cat_avg_amounts_90d", "dmap"),
    ("channelCounts30d", "channel_counts_30d", "imap"),
    ("distinctCounterparts30d", "distinct_counterparts_30d", "cnt"),
    ("estimatedMonthlyIncome", "estimated_monthly_income", "dbl"),
    ("balance30dAgo", "balance_30d_ago", "dbl"),
]

# Fields of one counterpart entry of a baseline: (json field, output column, kind, default).
COUNTERPART_FIELDS = [
    ("counterpartToken", "counterpart_token", "str", ""),
    ("direction", "direction", "str", "OUTBOUND"),
    ("merchantCategory", "merchant_category", "str", ""),
    ("isRecurring", "is_recurring", "bool", False),
    ("isSubscription", "is_subscription", "bool", False),
    ("paymentCount12m", "payment_count_12m", "cnt", 0),
    ("monthsActive", "months_active", "cnt", 0),
    ("sumAmount12m", "sum_amount_12m", "dbl", 0.0),
    ("avgAmount12m", "avg_amount_12m", "dbl", 0.0),
    ("lastAmount", "last_amount", "dbl", 0.0),
    ("minAmount12m", "min_amount_12m", "dbl", 0.0),
    ("maxAmount12m", "max_amount_12m", "dbl", 0.0),
    ("avgIntervalDays", "avg_interval_days", "dbl", 0.0),
    ("expectedNextDate", "expected_next_date", "ms", 0),
    ("lastDate", "last_date", "ms", 0),
    ("firstSeenDate", "first_seen_date", "ms", 0),
    ("lastUpdateTs", "last_update_ts", "ms", 0),
]


def _leaf(name: str, kind: str) -> T.StructField:
    """Text for every kind but booleans: there, quoted text must stay apart from true and false."""
    return T.StructField(name, T.VariantType() if kind == "bool" else T.StringType())


def cdc_json_schema(topic: str) -> T.StructType:
    """``from_json`` schema of a CDC record: the leaves under ``after`` plus a column that
    receives unparseable input."""
    after = T.StructType([_leaf(f, kind) for f, _, kind in CDC_FIELDS[topic]])
    return T.StructType([T.StructField("after", after), T.StructField("_corrupt", T.StringType())])


def baseline_json_schema() -> T.StructType:
    fields = [
        T.StructField("customerId", T.StringType()),
        T.StructField("computedAt", T.StringType()),
        _leaf("isColdStart", "bool"),
    ]
    for name, _, kind in BASELINE_FIELDS:
        if kind == "arr":
            dt = T.ArrayType(T.StringType())
        elif kind in ("dmap", "imap"):
            dt = T.MapType(T.StringType(), T.StringType())
        else:
            dt = T.StringType()
        fields.append(T.StructField(name, dt))
    fields.append(T.StructField("counterparts", T.MapType(T.StringType(), T.StringType())))
    fields.append(T.StructField("_corrupt", T.StringType()))
    return T.StructType(fields)


def counterpart_json_schema() -> T.StructType:
    return T.StructType(
        [_leaf(f, kind) for f, _, kind, _ in COUNTERPART_FIELDS]
        + [T.StructField("_corrupt", T.StringType())]
    )


from ..config import BASELINE_TOPIC

RAW_COLUMNS = ("key", "value", "partition", "offset", "timestamp")
