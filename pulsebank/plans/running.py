"""Running values over customers' timelines that are cut into chunks.

A value at a row covers the customer's rows up to it.  It is computed inside the row's chunk and
completed with what the customer's earlier chunks add up to, which comes from a summary of one row
per customer and chunk.  So a busy customer is spread over many tasks.

A chunk holds whole epochs, in order.  Only epoch 0 may begin in an earlier chunk.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.timeline import ORDER, PLACE, placed

CHUNK = ["customer_id", "chunk"]
FIRST = Window.unboundedPreceding


class Running(NamedTuple):
    """A running value: how rows are combined, and what each adds (nothing where it is null).

    `epoch`: starts anew with each epoch.  `by`: only rows that are equal in these columns count.
    `earlier`: leaves out the row itself.  `keep`: how many of the last values a `tail` holds.
    """

    kind: str
    column: Column
    epoch: bool = False
    by: tuple[str, ...] = ()
    earlier: bool = False
    keep: int = 0


def names_in(column: Column, known: Iterable[str]) -> set[str]:
    """Those of the known column names that an expression mentions."""
    return set(re.findall(r"\w+", str(column))) & set(known)


def needed(steps: list[dict[str, Column | Running]], columns: Iterable[str], known: Iterable[str]) -> tuple[list[dict[str, Column | Running]], set[str]]:
    """The steps without the values that no wanted column depends on, and the columns they start from."""
    wanted, kept = set(columns), []
    names = set(known).union(*steps)
    for step in reversed(steps):
        own = {name: value for name, value in step.items() if name in wanted}
        wanted -= set(own)
        for value in own.values():
            wanted |= names_in(value.column, names) | set(value.by) if isinstance(value, Running) else names_in(value, names)
        kept.append(own)
    return kept[::-1], wanted


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (`spark.checkpoint.dir`), which driver and executors share.

    A session on one machine that names none gets a temporary one."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="pulsebank-"))
    return (spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()).rstrip("/")


def written_once(rows: DataFrame) -> DataFrame:
    """Rows that several passes read, computed once and kept in the cluster's checkpoint folder."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


#: Has Spark remove a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


#: Bytes of a pass's table that a task takes on later, so that its memory doesn't grow with the table.
TASK_BYTES = 4 << 20


def dealt(rows: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Rows dealt out by columns to so many tasks; with None, Spark deals them out as the session says."""
    return rows.repartition(tasks, *columns) if tasks else rows


class Passes:
    """Rows that several passes read, computed once and kept as a table in the cluster's checkpoint folder.

    Each pass is made from the one before, which is removed once the next is written.  `tasks` says
    how many tasks the last one needs, if those are more than the session's shuffles have."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark, self.folder = spark, folder or f"{shared_folder(spark)}/pulsebank-passes-{uuid.uuid4().hex}"
        self.written = 0
        self.tasks: int | None = None

    def beside(self, name: str) -> Passes:
        """Passes of their own, which are removed with these."""
        return Passes(self.spark, f"{self.folder}/{name}-{uuid.uuid4().hex}")

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _tasks(self, folder: str) -> int | None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        size = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
        tasks = size // TASK_BYTES
        return tasks if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else None

    def write(self, rows: DataFrame) -> DataFrame:
        """The rows, read back from their table."""
        path = f"{self.folder}/{self.written}"
        with shuffle_files_removed(self.spark):
            rows.write.option("compression", "zstd").parquet(path)
        if self.written:
            self._remove(f"{self.folder}/{self.written - 1}")
        self.written += 1
        self.tasks = self._tasks(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Remove the last pass too, when nothing reads it any more."""
        self._remove(self.folder)


def _order() -> Column:
    return F.struct(*ORDER)


def _inside(v: Running) -> Column:
    """The value over the chunk's rows up to this one."""
    # epochs follow each other in a chunk, so both kinds of windows read the rows in one and the same order
    rows = Window.partitionBy(*CHUNK, *v.by, "epoch").orderBy(*ORDER) if v.epoch else Window.partitionBy(*CHUNK, *v.by).orderBy("epoch", *ORDER)
    rows = rows.rowsBetween(FIRST, -1 if v.earlier else 0)
    if v.kind == "last":
        return F.last(v.column, True).over(rows)
    return {"sum": F.sum, "count": F.count, "max": F.max, "set": F.collect_set, "list": F.collect_list, "tail": F.last}[v.kind](v.column).over(rows)


def _summary(v: Running) -> Column:
    """The value over the whole chunk, or over its part of epoch 0."""
    if v.epoch:
        v = v._replace(column=F.when(F.col("epoch") == 0, v.column))
    if v.kind == "last":
        return F.max_by(v.column, F.when(v.column.isNotNull(), _order()))
    if v.kind in ("list", "tail"):
        ordered = F.array_sort(F.collect_list(F.when(v.column.isNotNull(), F.struct(_order().alias("o"), v.column.alias("v")))))
        found = F.transform(ordered, lambda x: x["v"])
        return _last_of(found, v.keep) if v.kind == "tail" else found
    return {"sum": F.sum, "count": F.count, "max": F.max, "set": F.collect_set}[v.kind](v.column)


def _before(name: str, v: Running) -> Column:
    """The value over the customer's earlier chunks."""
    rows = Window.partitionBy("customer_id", *v.by).orderBy("chunk").rowsBetween(FIRST, -1)
    if v.kind == "last":
        return F.last(name, True).over(rows)
    if v.kind in ("set", "list", "tail"):
        return F.flatten(F.collect_list(name).over(rows))
    return (F.max if v.kind == "max" else F.sum)(name).over(rows)


def _last_of(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - (n - 1), F.lit(1)), n)


def _both(before: Column, inside: Column, v: Running) -> Column:
    if v.kind == "last":
        return F.coalesce(inside, before)
    if v.kind == "max":
        return F.greatest(before, inside)
    if v.kind in ("sum", "count"):
        return F.coalesce(before + inside, inside, before)
    joined = F.coalesce(F.concat(before, inside), inside, before)
    return F.array_distinct(joined) if v.kind == "set" else _last_of(joined, v.keep) if v.kind == "tail" else joined


def is_running(step: dict[str, Column | Running]) -> bool:
    return any(isinstance(v, Running) for v in step.values())


def _entries(by: tuple[str, ...]) -> str:
    return "_".join(("_by", *by))


def chunk_starts(rows: DataFrame, values: dict[str, Running]) -> DataFrame:
    """One row per customer and chunk: what the customer's earlier chunks add up to."""
    starts = None
    for by in sorted({v.by for v in values.values()}):
        own = {n: v for n, v in values.items() if v.by == by}
        chunks = rows.groupBy(*CHUNK, *by).agg(*[_summary(v).alias(n) for n, v in own.items()])
        before = chunks.select(*CHUNK, *by, *[_before(n, v).alias(f"_before_{n}") for n, v in own.items()])
        if by:
            # one row per chunk here too: a join on further columns would deal the wide rows out again
            entry = F.struct(F.struct(*by).alias("key"), F.struct(*[f"_before_{n}" for n in own]).alias("value"))
            before = before.groupBy(*CHUNK).agg(F.map_from_entries(F.collect_list(entry)).alias(_entries(by)))
        starts = before if starts is None else starts.join(before.hint("merge"), CHUNK)
    return starts


def with_starts(rows: DataFrame, starts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows with the columns of their chunk's start, dealt by customer and chunk."""
    starts = starts.withColumnsRenamed({c: f"_k_{c}" for c in CHUNK}).hint("shuffle_hash")
    rows = dealt(rows, tasks, *CHUNK)
    return rows.join(starts, [rows[c] == starts[f"_k_{c}"] for c in CHUNK], "left").drop(*[f"_k_{c}" for c in CHUNK])


def with_running(rows: DataFrame, values: dict[str, Running], started: bool = False) -> DataFrame:
    """Add running values.  `started` rows have the starts of their chunks; others are read twice."""
    if not started:
        rows = with_starts(rows, chunk_starts(rows, values))
    tails = {n: v for n, v in values.items() if v.kind == "tail"}
    found = rows
    # a row that adds to a tail carries the chunk's last values up to it; others look them up
    for name, v in tails.items():
        own = Window.partitionBy(*CHUNK, v.column.isNotNull()).orderBy(*ORDER).rowsBetween(1 - v.keep, 0)
        found = found.withColumn(f"_{name}", F.when(v.column.isNotNull(), F.collect_list(v.column).over(own)))
    inside = {n: _inside(v._replace(kind="last", column=F.col(f"_{n}")) if n in tails else v) for n, v in values.items()}
    found = found.select("*", *[c.alias(f"_in_{n}") for n, c in inside.items()])
    both = {}
    for n, v in values.items():
        before = F.try_element_at(_entries(v.by), F.struct(*v.by))[f"_before_{n}"] if v.by else F.col(f"_before_{n}")
        before = F.when(F.col("epoch") == 0, before) if v.epoch else before
        both[n] = _both(before, F.col(f"_in_{n}"), v)
    return found.select(*rows.columns, *[c.alias(n) for n, c in both.items()])


def with_steps(rows: DataFrame, steps: list[dict[str, Column | Running]], starts: DataFrame | None, tasks: int | None = None) -> DataFrame:
    """Add the values of all steps; `starts` has those of the chunks, for every running value."""
    if any(map(is_running, steps)):
        rows = with_starts(rows, starts, tasks)
    rows = placed(rows)
    for step in steps:
        rows = with_running(rows, step, started=True) if is_running(step) else rows.withColumns(step)
    return rows


def starts_of(rows: DataFrame, steps: list[dict[str, Column | Running]], passes: Passes, tasks: int | None = None) -> DataFrame | None:
    """The starts of all chunks for every running value of the steps.

    Where values depend on other running values, it takes a pass for each turn, but only over the
    columns that these depend on.  So the whole rows are dealt out just once, for the result."""
    starts = None
    for i, step in enumerate(steps):
        if is_running(step):
            known = placed(rows).columns
            own, base = needed(steps[: i + 1], step, known)
            narrow = rows.select(*[c for c in rows.columns if c in base | {*CHUNK, "epoch", *PLACE}])
            found = chunk_starts(with_steps(narrow, own[:-1], starts, tasks), step)
            starts = passes.write(found if starts is None else starts.hint("merge").join(found, CHUNK))
    return starts
