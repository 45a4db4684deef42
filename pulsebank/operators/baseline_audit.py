"""Published baselines against the transactions that they summarise.

Every baseline has its own end, so its windows can't share one filter.  Transactions are summed per
customer and day first.  A window takes whole days from those sums; only the few days that a window
starts or ends in are read transaction by transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MS_PER_DAY

#: Lengths of a baseline's windows in days.
WINDOWS = (30, 90, 180, 365)
MEASURES = [
    *[f"w{n}_{m}" for n in (30, 90, 365) for m in ("sum_amt", "count", "avg_amt", "max_amt", "min_amt", "std_dev")],
    "w180_sum_amt",
    "w180_count",
    "distinct_counterparts_30d",
    "estimated_monthly_income",
]
VERSION = ["customer_id", "computed_at"]
TOTALS = ["n", "total", "squares", "highest", "lowest", "income"]


def published_versions(baselines: DataFrame) -> DataFrame:
    """The last record of every dated baseline version, with its end in milliseconds and days."""
    order = F.struct("record_ts", "record_partition", "record_offset")
    last = baselines.where(F.unix_millis("computed_at") > 0).groupBy(*VERSION).agg(F.max_by(F.struct(*MEASURES), order).alias("published"))
    return last.withColumn("end_ms", F.unix_millis("computed_at")).withColumn("end_day", _day("end_ms"))


def _day(ms: str) -> Column:
    return F.floor(F.col(ms) / F.lit(MS_PER_DAY))


def _window_totals(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Totals of each version's windows, one struct per window; versions without transactions have no row."""
    amount = F.col("amount")
    one = history.select(
        "customer_id",
        "day",
        "ts_ms",
        F.lit(1).cast("bigint").alias("n"),
        amount.alias("total"),
        (amount * amount).alias("squares"),
        amount.alias("highest"),
        amount.alias("lowest"),
        F.when(amount > 0, amount).alias("income"),
    )

    def together(inside: Column | None = None) -> dict[str, Column]:
        how = {"highest": F.max, "lowest": F.min, "squares": F.try_sum}
        return {c: how.get(c, F.sum)(F.col(c) if inside is None else F.when(inside, F.col(c))) for c in TOTALS}

    days = one.groupBy("customer_id", "day").agg(*[v.alias(c) for c, v in together().items()])
    ends = versions.select(*VERSION, "end_ms", "end_day")
    back = F.col("end_day") - F.col("day")
    whole = days.join(ends, "customer_id").where((back > 0) & (back < max(WINDOWS)) & ~back.isin(*WINDOWS))
    edges = ends.withColumn("day", F.explode(F.array(*[F.col("end_day") - n for n in (0, *WINDOWS)])))
    cut = edges.join(one, ["customer_id", "day"])
    parts = whole.select(*VERSION, (back * F.lit(MS_PER_DAY)).alias("age"), *TOTALS).unionByName(
        cut.select(*VERSION, (F.col("end_ms") - F.col("ts_ms")).alias("age"), *TOTALS)
    )
    inside = {n: (F.col("age") > 0) & (F.col("age") <= n * MS_PER_DAY) for n in WINDOWS}
    return parts.groupBy(*VERSION).agg(*[F.struct(*[v.alias(c) for c, v in together(inside[n]).items()]).alias(f"w{n}") for n in WINDOWS])


def _counterparts(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct counterparts in the 30 days before each version."""
    seen = history.where("counterpart_token is not null").groupBy("customer_id", "day", "counterpart_token")
    seen = seen.agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    days = versions.select(*VERSION, "end_ms", F.explode(F.sequence(F.col("end_day") - 30, "end_day")).alias("day"))
    found = days.join(seen, ["customer_id", "day"]).where((F.col("first_ms") < F.col("end_ms")) & (F.col("last_ms") >= F.col("end_ms") - 30 * MS_PER_DAY))
    return found.groupBy(*VERSION).agg(F.count_distinct("counterpart_token").alias("counterparts"))


def _actual(measure: str) -> Column:
    if measure == "distinct_counterparts_30d":
        return F.col("counterparts")
    if measure == "estimated_monthly_income":
        return F.col("w90.income").cast("double") / 3
    window, _, kind = measure.partition("_")
    n, total = F.col(f"{window}.n"), F.col(f"{window}.total")
    if kind == "std_dev":
        # exact up to here, so that equal amounts have no deviation
        squares = F.try_subtract(F.try_multiply(n, F.col(f"{window}.squares")), F.try_multiply(total, total))
        return F.when(n > 0, F.sqrt(squares.cast("double")) / n)
    values = {"sum_amt": total, "count": n, "avg_amt": F.when(n > 0, total.cast("double") / n)}
    return values.get(kind, F.col(f"{window}.{'highest' if kind == 'max_amt' else 'lowest'}"))


def audit(baselines: DataFrame, history: DataFrame) -> DataFrame:
    """Each measure of each baseline version as published and as its transactions give it.

    Windows without transactions give 0.  `history` is read several times."""
    versions = published_versions(baselines)
    history = history.withColumn("day", _day("ts_ms"))
    found = versions.join(_window_totals(history, versions), VERSION, "left").join(_counterparts(history, versions), VERSION, "left")
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"published.{m}").cast("double").alias("published"),
            F.coalesce(_actual(m).cast("double"), F.lit(0.0)).alias("actual"),
        )
        for m in MEASURES
    ]
    return found.select(*VERSION, F.inline(F.array(*rows)))
