"""Decoders: raw topic records (key, value, partition, offset, timestamp) to typed tables.

Every record gets exactly one outcome, in this order: ``tombstone`` (null value),
``bad_json`` (invalid UTF-8 or not a JSON object), ``delete`` (CDC record whose ``after``
is missing or null), ``null_key`` (no customer / record id), ``bad_time`` (a present time
field that is neither ISO-8601 nor epoch milliseconds) and ``ok``.  Only ``ok`` records
reach the typed table; ``tombstone`` and ``delete`` are skipped silently and the other
outcomes go to a quarantine table with the record's partition and offset.

The JSON is parsed once per record with a declared schema whose leaves are all text, then
each field is converted to its declared type with ``try_cast``-style expressions, so bad
fields turn into nulls instead of rejecting the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse as P
from . import schemas as S

REJECTED = ("bad_json", "null_key", "bad_time")


def raw_records(df: DataFrame) -> DataFrame:
    """Name the record columns of a topic replay the way the decoders expect."""
    return df.select(
        "key",
        "value",
        F.col("partition").cast("int").alias("record_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("timestamp").cast("timestamp").alias("record_ts"),
    )


def _value_text() -> Column:
    return F.col("value").cast("string")


def _bad_json() -> Column:
    """True for invalid UTF-8 and for text that isn't exactly one JSON object."""
    return ~F.is_valid_utf8(_value_text()) | F.col("_j").isNull()


def _last_of_each_name(entries: Column) -> Column:
    """A map read from JSON in which a repeated name keeps its last value only."""
    names = F.map_keys(entries)
    last = F.filter(F.map_entries(entries), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    # comparing every name with all later ones is for the few maps that repeat one
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(F.map_from_entries(last))


def _once(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is evaluated once per row.

    It is produced by a generator (one-element ``inline``), which the optimizer does not inline
    into later filters and projections; a plain column would be copied into every expression
    that reads it and evaluated again for each."""
    return rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _parse_once(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the value as a struct ``_j``; null unless it is one JSON object and nothing else.

    Spark's parser stops after the first object and ignores what follows.  Read as the only element
    of an array, with a field behind it, text after the object is an error or a second element."""
    frame = T.StructType().add("only", T.ArrayType(schema)).add("end", "string").add("_corrupt", "string")
    text = F.concat(F.lit('{"only":['), _value_text(), F.lit('],"end":"1"}'))
    rows = _once(raw, F.from_json(text, frame, {"columnNameOfCorruptRecord": "_corrupt"}), "_read")
    read = F.col("_read")
    whole = read["_corrupt"].isNull() & (read["end"] == "1") & (F.size(read["only"]) == 1)
    return _once(rows, F.when(whole, read["only"][0]), "_j").drop("_read")


def _convert(c: Column, kind: str) -> Column:
    if kind == "str":
        return c
    if kind == "money":
        return P.parse_decimal(c, 18, 2)
    if kind == "rate":
        return P.parse_decimal(c, 18, 6)
    if kind == "int":
        return P.parse_int(c, "int")
    if kind == "short":
        return P.parse_int(c, "smallint")
    if kind == "bool":
        return P.parse_bool(c)
    if kind == "days":
        return P.parse_epoch_day(c)
    if kind == "time":
        return P.parse_time(c)
    raise ValueError(kind)


def _with_outcome_cdc(raw: DataFrame, topic: str) -> DataFrame:
    fields = S.CDC_FIELDS[topic]
    parsed = _parse_once(raw, S.cdc_json_schema(topic))
    after = F.col("_j.after")
    key_json = next(f for f, out, _ in fields if out == S.KEY_FIELD[topic])
    time_fields = [f for f, _, k in fields if k == "time"]
    bad_times = F.lit(False)
    for f in time_fields:
        bad_times = bad_times | P.bad_time(after[f])
    outcome = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(_bad_json(), "bad_json")
        .when(after.isNull(), "delete")
        .when(after[key_json].isNull(), "null_key")
        .when(bad_times, "bad_time")
        .otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome)


def decode_cdc(raw: DataFrame, topic: str) -> DataFrame:
    """Typed after-images of one CDC topic: one row per readable record, redeliveries kept."""
    df = _with_outcome_cdc(raw, topic).where(F.col("outcome") == "ok")
    defaults = S.DEFAULTS.get(topic, {})
    cols = []
    for f, out, kind in S.CDC_FIELDS[topic]:
        c = _convert(F.col("_j.after")[f], kind)
        if out in defaults:
            c = F.coalesce(c, F.lit(defaults[out]))
        cols.append(c.cast(S.KIND_TYPES[kind]).alias(out))
    return df.select(*cols, "record_partition", "record_offset", "record_ts")


def quarantine_cdc(raw: DataFrame, topic: str) -> DataFrame:
    """Rejected records of one CDC topic with partition, offset and reason."""
    return (
        _with_outcome_cdc(raw, topic)
        .where(F.col("outcome").isin(*REJECTED))
        .select(
            F.lit(topic).alias("table_name"),
            "record_partition",
            "record_offset",
            "record_ts",
            F.col("outcome").alias("reason"),
            "key",
            "value",
        )
    )


# ----------------------------------------------------------------------------- baselines


def _with_outcome_baselines(raw: DataFrame) -> DataFrame:
    parsed = _parse_once(raw, S.baseline_json_schema())
    outcome = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(_bad_json(), "bad_json")
        .when(F.col("_j.customerId").isNull(), "null_key")
        .when(P.bad_time(F.col("_j.computedAt")), "bad_time")
        .otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome)


def _numbers(c: Column, kind: str) -> Column:
    """A map of numbers: entries without one are absent, and so is a missing map."""
    known = F.map_filter(F.transform_values(_last_of_each_name(c), lambda k, v: v.try_cast(kind)), lambda k, v: v.isNotNull())
    return F.coalesce(known, F.create_map().cast(f"map<string,{kind}>"))


def _baseline_value(name: str, kind: str) -> Column:
    c = F.col("_j")[name]
    if kind == "dbl":
        return F.coalesce(P.parse_double(c), F.lit(0.0))
    if kind == "cnt":
        return F.coalesce(P.parse_int(c), F.lit(0))
    if kind == "arr":
        return F.coalesce(F.transform(c, lambda x: x.try_cast("double")), F.array().cast("array<double>"))
    if kind == "dmap":
        return _numbers(c, "double")
    if kind == "imap":
        return _numbers(c, "int")
    raise ValueError(kind)


def decode_baselines(raw: DataFrame, keep_counterparts: bool = False) -> DataFrame:
    """Typed baseline versions: absent numbers 0, arrays [] and maps {}; the cold-start flag
    accepts true, nonzero numbers and nonzero integer text.  With ``keep_counterparts`` the
    raw counterparts map (token to JSON text) is kept for :func:`decode_baseline_counterparts`."""
    df = _with_outcome_baselines(raw).where(F.col("outcome") == "ok")
    computed = F.coalesce(P.parse_time(F.col("_j.computedAt")), F.timestamp_millis(F.lit(0)))
    cols = [
        F.col("_j.customerId").alias("customer_id"),
        computed.alias("computed_at"),
        P.parse_flag(F.col("_j.isColdStart")).alias("is_cold_start"),
    ]
    cols += [_baseline_value(name, kind).alias(out) for name, out, kind in S.BASELINE_FIELDS]
    cols += ["record_partition", "record_offset", "record_ts"]
    if keep_counterparts:
        cols.append(_last_of_each_name(F.col("_j.counterparts")).alias("counterparts_json"))
    return df.select(*cols)


def quarantine_baselines(raw: DataFrame) -> DataFrame:
    return (
        _with_outcome_baselines(raw)
        .where(F.col("outcome").isin(*REJECTED))
        .select(
            F.lit(S.BASELINE_TOPIC).alias("table_name"),
            "record_partition",
            "record_offset",
            "record_ts",
            F.col("outcome").alias("reason"),
            "key",
            "value",
        )
    )


def decode_baseline_counterparts(baselines_with_json: DataFrame) -> DataFrame:
    """One typed row per counterpart entry whose value is a JSON object; absent fields take
    the defaults of the baseline format (OUTBOUND, '', false, 0, epoch 0)."""
    e = baselines_with_json.select(
        "record_partition",
        "record_offset",
        "customer_id",
        "computed_at",
        F.explode("counterparts_json").alias("token", "entry"),
    ).where(F.ltrim(F.col("entry")).startswith("{"))
    e = e.withColumn(
        "_c", F.from_json("entry", S.counterpart_json_schema(), {"columnNameOfCorruptRecord": "_corrupt"})
    ).where(F.col("_c").isNotNull() & F.col("_c._corrupt").isNull())
    cols = ["record_partition", "record_offset", "token", "customer_id", "computed_at"]
    for name, out, kind, default in S.COUNTERPART_FIELDS:
        c = F.col("_c")[name]
        if kind == "str":
            v = F.coalesce(c, F.lit(default))
        elif kind == "bool":
            v = F.coalesce(P.parse_bool(c), F.lit(default))
        elif kind == "cnt":
            v = F.coalesce(P.parse_int(c), F.lit(default))
        elif kind == "dbl":
            v = F.coalesce(P.parse_double(c), F.lit(default))
        else:
            v = F.timestamp_millis(F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint")))
        cols.append(v.alias(out))
    return e.select(*cols)


# ----------------------------------------------------------------------------- outcomes


def outcomes(raw: DataFrame, topic: str) -> DataFrame:
    """Per-record outcome of a topic (record_partition, record_offset, outcome)."""
    df = _with_outcome_baselines(raw) if topic == S.BASELINE_TOPIC else _with_outcome_cdc(raw, topic)
    return df.select(F.lit(topic).alias("table_name"), "record_partition", "record_offset", "outcome")


def quarantine(raw: DataFrame, topic: str) -> DataFrame:
    return quarantine_baselines(raw) if topic == S.BASELINE_TOPIC else quarantine_cdc(raw, topic)


def outcomes_frame(raw: DataFrame, topic: str) -> DataFrame:
    """The raw records of a topic with their ``outcome`` column (and the parsed ``_j``)."""
    return _with_outcome_baselines(raw) if topic == S.BASELINE_TOPIC else _with_outcome_cdc(raw, topic)
