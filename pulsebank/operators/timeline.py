"""Hot events, side updates and the per-customer timeline they form.

A *hot event* is a transaction or an app event; it produces output.  A *side update* is an
account, CRM, loan, card or customer change; it only changes the profile.  Both are put on
one timeline per customer, ordered by ``(t, kind_rank, event_id, record_partition,
record_offset)`` where ``t`` is the event time for hot events and the arrival time for side
updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import KIND_RANK
from ..functions.parse import epoch_ms

TXN_COLUMNS = [
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "merchant_category",
    "channel",
    "counterpart_token",
    "description",
    "card_id",
    "transaction_ts",
    "value_date",
    "is_recurring",
    "pattern_phase",
]
APP_COLUMNS = [
    "event_type",
    "screen_name",
    "session_id",
    "session_duration_s",
    "event_ts",
    "device_type",
    "is_push_opened",
    "feature_category",
    "screens_visited_n",
    "is_return_visit",
]
EVENT_KEY = ["event_kind", "event_id", "customer_id", "ts", "record_partition", "record_offset"]
ORDER = ["t", "kind_rank", "event_id", "record_partition", "record_offset"]
#: Columns that a row's place on the timeline follows from.
PLACE = ["event_kind", "event_id", "ts", "record_partition", "record_offset"]
PLACED = ["t", "t_ms", "kind_rank", "is_hot", "is_txn", "is_app"]


def epoch_zero() -> Column:
    return F.timestamp_millis(F.lit(0).cast("bigint"))


def hot_events(transactions: DataFrame, app_events: DataFrame) -> DataFrame:
    """Tag decoded transactions and app events and merge them, with no de-duplication.

    ``ts`` is the event's own time, epoch 0 when missing.  Transaction columns are null on
    app rows and the other way round."""
    txn = transactions.select(
        F.lit("TRANSACTION").alias("event_kind"),
        F.col("transaction_id").alias("event_id"),
        "customer_id",
        F.coalesce("transaction_ts", epoch_zero()).alias("ts"),
        "record_partition",
        "record_offset",
        "record_ts",
        F.col("transaction_ts").isNotNull().alias("ts_known"),
        *TXN_COLUMNS,
    )
    app = app_events.select(
        F.lit("APP").alias("event_kind"),
        "event_id",
        "customer_id",
        F.coalesce("event_ts", epoch_zero()).alias("ts"),
        "record_partition",
        "record_offset",
        "record_ts",
        F.col("event_ts").isNotNull().alias("ts_known"),
        *APP_COLUMNS,
    )
    return txn.unionByName(app, allowMissingColumns=True).select(
        *EVENT_KEY, "record_ts", "ts_known", *TXN_COLUMNS, *APP_COLUMNS
    )


def event_attributes(hot: DataFrame) -> DataFrame:
    """Attributes common to every hot event; amount, description and category are null on
    app events."""
    return hot.select(
        *EVENT_KEY,
        epoch_ms("ts").alias("ts_ms"),
        "amount",
        "description",
        "merchant_category",
    )


def event_time(hot: DataFrame) -> DataFrame:
    """Event time of each hot event and how late it arrived; no row is ever dropped."""
    return hot.select(
        *EVENT_KEY,
        "record_ts",
        (F.unix_millis("record_ts") - F.unix_millis("ts")).alias("lateness_ms"),
    )


_SIDE_SOURCES = {
    "ACCOUNT": "account_id",
    "CRM": "profile_id",
    "LOAN": "loan_id",
    "CARD": "card_id",
    "CUSTOMER": "customer_id",
}


def profile_updates(**tables: DataFrame) -> DataFrame:
    """Tag and merge side updates (keyword per kind: accounts, crm_profiles, loans, cards,
    customers) under one customer key and change time (the arrival time)."""
    kinds = {
        "accounts": "ACCOUNT",
        "crm_profiles": "CRM",
        "loans": "LOAN",
        "cards": "CARD",
        "customers": "CUSTOMER",
    }
    out = None
    for name, df in tables.items():
        if df is None:
            continue
        kind = kinds[name]
        part = df.select(
            F.lit(kind).alias("update_kind"),
            "customer_id",
            F.col("record_ts").alias("change_ts"),
            F.col(_SIDE_SOURCES[kind]).alias("source_id"),
            "record_partition",
            "record_offset",
        )
        out = part if out is None else out.unionByName(part)
    return out


def kind_rank(kind_col: Column) -> Column:
    expr = None
    for k, r in KIND_RANK.items():
        expr = F.when(kind_col == k, F.lit(r)) if expr is None else expr.when(kind_col == k, F.lit(r))
    return expr


def side_rows(
    accounts: DataFrame | None = None,
    crm_profiles: DataFrame | None = None,
    loans: DataFrame | None = None,
    cards: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> list[DataFrame]:
    """Side updates shaped as timeline rows, each carrying only the fields the profile reads."""
    rows = []

    def base(df: DataFrame, kind: str, source: str) -> list[Column]:
        return [
            F.lit(kind).alias("event_kind"),
            F.col(source).alias("event_id"),
            "customer_id",
            F.col("record_ts").alias("ts"),
            "record_partition",
            "record_offset",
        ]

    if accounts is not None:
        rows.append(
            accounts.select(
                *base(accounts, "ACCOUNT", "account_id"),
                F.col("status").alias("acct_status"),
                F.col("current_balance").alias("acct_balance"),
            )
        )
    if crm_profiles is not None:
        rows.append(
            crm_profiles.select(
                *base(crm_profiles, "CRM", "profile_id"),
                F.struct(
                    F.col("segment").alias("segment"),
                    F.coalesce("has_mortgage", F.lit(False)).alias("has_mortgage"),
                    F.coalesce("has_investments", F.lit(False)).alias("has_investments"),
                    F.coalesce("push_opt_in", F.lit(False)).alias("push_opt_in"),
                    F.coalesce(F.col("clv_score").cast("double"), F.lit(0.0)).alias("clv"),
                    F.col("relationship_mgr").isNotNull().alias("has_manager"),
                    F.coalesce("avg_session_duration_30d", F.lit(0)).alias("avg_session_s"),
                    F.coalesce(F.col("push_ignore_streak").cast("int"), F.lit(0)).alias("push_ignore_streak"),
                ).alias("crm"),
            )
        )
    if loans is not None:
        rows.append(
            loans.select(
                *base(loans, "LOAN", "loan_id"),
                F.struct(
                    F.coalesce(F.col("credit_line_usage_pct").cast("double"), F.lit(0.0)).alias(
                        "credit_line_usage_pct"
                    ),
                    F.coalesce("days_past_due", F.lit(0)).alias("days_past_due"),
                    F.coalesce("avg_payment_delay_days", F.lit(0)).alias("avg_payment_delay_days"),
                ).alias("loan"),
            )
        )
    if cards is not None:
        rows.append(
            cards.select(
                *base(cards, "CARD", "card_id"),
                F.col("card_id").alias("c_card_id"),
                F.col("card_token").alias("c_card_token"),
                F.col("card_type").alias("c_card_type"),
                F.col("status").alias("c_status"),
                F.col("plafond_limit").alias("c_limit"),
                F.col("plafond_used").alias("c_used"),
                F.col("billing_cycle_day").alias("c_billing_day"),
            )
        )
    if customers is not None:
        rows.append(
            customers.select(
                *base(customers, "CUSTOMER", "customer_id"),
                F.coalesce("is_active", F.lit(False)).alias("cust_active"),
                F.struct(
                    F.col("segment").alias("segment"),
                    F.coalesce("active_pattern", F.lit("ordinary")).alias("active_pattern"),
                    F.coalesce(F.col("clv_score").cast("double"), F.lit(0.0)).alias("clv"),
                ).alias("cust"),
            )
        )
    return rows


def placed(rows: DataFrame) -> DataFrame:
    """Rows with ``t``, ``t_ms`` and ``kind_rank`` for the per-customer order, and what kind they are.

    All follow from `PLACE`, so tables and shuffles can do without them."""
    kind = F.col("event_kind")
    return rows.withColumns(
        {
            "t": F.col("ts"),
            "t_ms": epoch_ms("ts"),
            "kind_rank": kind_rank(kind),
            "is_hot": kind.isin("TRANSACTION", "APP"),
            "is_txn": kind == "TRANSACTION",
            "is_app": kind == "APP",
        }
    )


def timeline(hot: DataFrame, sides: list[DataFrame]) -> DataFrame:
    """One row per hot event or side update, to be `placed`.  Side rows without a customer are
    dropped (they reach no event)."""
    tl = hot
    for s in sides:
        tl = tl.unionByName(s.where(F.col("customer_id").isNotNull()), allowMissingColumns=True)
    return tl
