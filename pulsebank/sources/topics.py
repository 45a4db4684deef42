"""Reading topic replays.

A replay is one Parquet dataset per topic with the columns a log consumer receives:
``key, value, partition, offset, timestamp``.  :class:`TopicSet` reads the replays under a
root folder and hands out raw or decoded DataFrames; decoding is lazy, so a job only pays
for the topics and columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import BASELINE_TOPIC
from . import decode as D
from .schemas import RAW_COLUMNS

SPREAD_SETTING = "pulsebank.replay.partitions"
RAW_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}.parquet"


def read_raw(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Batch read of one topic replay, with record columns named for the decoders.

    Spark splits the files.  A replay kept as one file with one row group can't be split, so
    one task would decode all of it; for such a replay set ``pulsebank.replay.partitions`` in
    the session to deal its records to that many tasks first."""
    df = spark.read.parquet(topic_path(root, topic)).select(*RAW_COLUMNS)
    partitions = spark.conf.get(SPREAD_SETTING, None)
    if partitions:
        df = df.repartition(int(partitions))
    return D.raw_records(df)


def stream_raw(spark: SparkSession, root: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic replay folder or file (earliest offset first)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return D.raw_records(reader.parquet(_stream_path(spark, topic_path(root, topic))))


def _stream_path(spark: SparkSession, path: str) -> str:
    """A streaming file source watches a folder; a replay kept as a single file is watched
    through a one-file pattern on its folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    head, _, name = path.rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


class TopicSet:
    """Raw and decoded views of the topic replays under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, topic: str) -> DataFrame:
        return read_raw(self.spark, self.root, topic)

    def decoded(self, topic: str) -> DataFrame:
        if topic == BASELINE_TOPIC:
            return D.decode_baselines(self.raw(topic))
        return D.decode_cdc(self.raw(topic), topic)

    def baselines(self) -> DataFrame:
        """Decoded baselines with the raw counterparts map kept."""
        return D.decode_baselines(self.raw(BASELINE_TOPIC), keep_counterparts=True)

    def profile_inputs(self, *topics: str) -> dict:
        """Keyword arguments for the profile builder, decoded, for the given topics."""
        out = {}
        for t in topics:
            out[t] = self.baselines() if t == BASELINE_TOPIC else self.decoded(t)
        return out
