"""Document quality from word statistics and from lines that a host repeats across documents.

Everything here is DataFrame expressions.  Judging texts shuffles hashes only; texts themselves
are shuffled once, when boilerplate lines are taken out of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: A text needs so many words, and at most so many percent of them in repeated 3-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: A line is boilerplate of a host if so many of its texts hold it, however many texts the host has.
LINE_TEXTS = 10
#: A text is depleted if less than so many percent of its characters lie outside boilerplate.
LEAST_LEFT = 20


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in case or outer white space only."""
    return F.xxhash64(F.lower(F.trim(line)))


def word_statistics(docs: DataFrame) -> DataFrame:
    """Replace the column `text` by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Every 3-word window becomes one integer, its hash with its position in the low bits, so
    equal windows are neighbours in a sorted array of integers.  Neighbours with equal hashes
    are compared word by word, so a hash collision doesn't count.
    """
    kept = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.filter(_lines("text"), lambda line: line.rlike(WORD))
    cut = docs.select(
        *kept,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        solid.alias("solid"),
    )
    n = F.size("words")
    sized = cut.select(
        *kept,
        "words",
        "n_symbols",
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("solid") - F.size(F.array_distinct("solid"))).cast("long").alias("n_dup_lines"),
        F.ceil(F.log2(n + 1)).cast("int").alias("bits"),
        F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>")).alias("at"),
    )

    def word(i: Column) -> Column:
        return F.get("words", i)

    hashed = sized.withColumn(
        "windows",
        F.sort_array(
            F.transform(
                "at", lambda i: F.call_function("shiftleft", F.xxhash64(word(i), word(i + 1), word(i + 2)), F.col("bits")).bitwiseOR(i)
            )
        ),
    ).withColumn("low", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)

    def equal(a: Column, b: Column) -> Column:
        i, j = (x.bitwiseAND(F.col("low")).cast("int") for x in (a, b))
        same = F.call_function("shiftrightunsigned", a.bitwiseXOR(b), F.col("bits")) == 0
        return same & (word(i) == word(j)) & (word(i + 1) == word(j + 1)) & (word(i + 2) == word(j + 2))

    def repeated(x: Column, i: Column) -> Column:
        before, after = F.get("windows", i - 1), F.get("windows", i + 1)
        return F.coalesce(equal(x, before), F.lit(False)) | F.coalesce(equal(x, after), F.lit(False))

    starts = F.sort_array(F.transform(F.filter("windows", repeated), lambda x: x.bitwiseAND(F.col("low"))))
    # each window adds the words that the one before it hasn't covered
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last")),
        lambda s, x: F.struct((s["words"] + F.least(F.lit(3).cast("long"), x - s["last"])).alias("words"), x.alias("last")),
        lambda s: s["words"],
    )
    # exploding one element keeps a later filter above all this, where it is computed once
    found = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))
    return hashed.select(*kept, F.explode(F.array(found)).alias("found")).select(*kept, "found.*")


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def boilerplate(docs: DataFrame) -> DataFrame:
    """Hashes of the boilerplate lines of each host: host, line.

    `docs` has host and text.  A line counts once for each different text of the host, so
    copies of one text don't make its lines boilerplate.
    """
    texts = docs.select("host", F.xxhash64("text").alias("key"), F.explode(F.array_distinct(_lines("text"))).alias("line"))
    return (
        texts.where(F.trim("line") != "")
        .select("host", "key", _line_hash(F.col("line")).alias("line"))
        .groupBy("host", "line", "key")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line")
        .agg(F.count("one").alias("texts"))
        .where(F.col("texts") >= LINE_TEXTS)
        .select("host", "line")
    )


def _boilerplate_by_text(docs: DataFrame) -> DataFrame:
    """For each text of a host that holds boilerplate: host, key, lines (hashes) and their characters.

    Copies of a text have the same lines at the same places, and count as one text.
    """
    lines = (
        docs.select("host", F.xxhash64("text").alias("key"), F.posexplode(_lines("text")).alias("at", "line"))
        .select("host", "key", "at", _line_hash(F.col("line")).alias("line"), F.char_length("line").alias("chars"))
    )
    return (
        lines.join(stored(boilerplate(docs), "boilerplate"), ["host", "line"])
        .distinct()
        .groupBy("host", "key")
        .agg(F.collect_set("line").alias("lines"), F.sum("chars").alias("line_chars"))
    )


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("host")


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Word statistics and verdict of every document, judged on its whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and
    kept.  A document is rejected if its word statistics fail, or if it is depleted: less than
    `LEAST_LEFT` percent of its characters lie outside lines that its host repeats.  A null text
    has no words and fails.  Documents without a host share one.  A repeated row is judged as
    its first one.  Other columns are not read.
    """
    rows = docs.select("doc_id", _host(host), "text")
    marks = _boilerplate_by_text(rows.select("host", "text"))
    marks = marks.groupBy("host", "key").agg(F.max("line_chars").alias("line_chars"))
    judged = word_statistics(rows.withColumn("key", F.xxhash64("text")).withColumn("chars", F.char_length("text")))
    left = F.col("chars") - F.coalesce(F.col("line_chars"), F.lit(0))
    return (
        judged.join(marks, ["host", "key"], "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & (left * 100 >= F.col("chars") * LEAST_LEFT))
        .drop("host", "key", "chars", "line_chars")
    )


def clean(docs: DataFrame, host: str = "source") -> DataFrame:
    """Take boilerplate lines out of the texts and drop the documents that `judge` rejects.

    All columns are kept, whatever their names; only `text` changes.
    """
    rows = docs.select(F.struct("*").alias("row"), _host(host), F.col("text").alias("text"), F.xxhash64("text").alias("key"))
    marks = _boilerplate_by_text(docs.select(_host(host), "text"))
    passed = word_statistics(rows).where(~_base_failed()).select("row", "host", "key")
    chars = F.char_length("row.text")
    left = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("lines", _line_hash(line)))
    return (
        passed.join(marks, ["host", "key"], "left")
        .where((chars - F.coalesce("line_chars", F.lit(0))) * 100 >= chars * LEAST_LEFT)
        .select(F.col("row").withField("text", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))).alias("row"))
        .select("row.*")
    )
