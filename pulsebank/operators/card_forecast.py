"""When a credit card's limit will be exhausted, from its own spending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MS_PER_DAY

CARD = ["customer_id", "card_id"]
PURCHASES = ("pos", "online")


def _utc_day(ts: str) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(MS_PER_DAY)).cast("int").alias("day")


def daily_spending(history: DataFrame) -> DataFrame:
    """What was paid with each card on each day (UTC), in shops and online."""
    paid = history.where((F.col("amount") < 0) & F.col("channel").isin(*PURCHASES) & F.col("card_id").isNotNull())
    return paid.groupBy(*CARD, _utc_day("ts")).agg(F.sum(-F.col("amount")).alias("spent"))


def daily_updates(cards: DataFrame) -> DataFrame:
    """What each day's card rows leave behind: type and status of the last row, and the last limit
    and used amount that aren't missing."""
    order = F.struct("record_ts", "record_partition", "record_offset")
    known = cards.where("customer_id is not null and card_id is not null")
    return known.groupBy(*CARD, _utc_day("record_ts")).agg(
        F.max_by(F.struct("card_type", "status"), order).alias("kind"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("plafond_limit", "plafond_used")],
    )


def forecast(history: DataFrame, cards: DataFrame, days: int = 7, alarm_days: int = 4) -> DataFrame:
    """Days that an active credit card's limit will last at its average spending of the last `days`.

    One row per card and day with spending, by the card's state at the end of that day.  Both sides
    are reduced to one row per card and day before they meet."""
    lines = daily_spending(history).join(daily_updates(cards), [*CARD, "day"], "full")
    so_far = Window.partitionBy(*CARD).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    lately = Window.partitionBy(*CARD).orderBy("day").rangeBetween(1 - days, 0)
    state = {c: F.last(c, True).over(so_far) for c in ("kind", "plafond_limit", "plafond_used")}
    spent = F.collect_list(F.when(F.col("spent").isNotNull(), F.struct("day", "spent"))).over(lately)
    lines = lines.select(*CARD, "day", "spent", *[v.alias(c) for c, v in state.items()], F.sum("spent").over(lately).alias("total"), F.map_from_entries(spent).alias("by_day"))
    active = (F.col("kind.card_type") == "credit") & (F.col("kind.status") == "active") & (F.col("plafond_limit") > 0)
    average = F.col("total").cast("double") / days
    available = F.col("plafond_limit") - F.coalesce("plafond_used", F.lit(0).cast("decimal(18,2)"))
    left = available.cast("double") / average
    every = F.transform(F.sequence(F.col("day") - (days - 1), "day"), lambda d: F.coalesce(F.try_element_at("by_day", d).cast("double"), F.lit(0.0)))
    return lines.where(F.col("spent").isNotNull() & active).select(
        *CARD,
        F.date_from_unix_date("day").alias("day"),
        every.alias("daily_spend"),
        average.alias("avg_daily_spend"),
        available.cast("decimal(19,2)").alias("available"),
        left.alias("days_left"),
        (left <= alarm_days).alias("exhausting"),
    )
