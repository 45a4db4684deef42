"""A text quality classifier without labelled data.

Simple rules vote on every document or abstain.  Expectation-maximisation over the counts of all
vote patterns estimates how often each rule is right, and so how likely a pattern is a good
document.  These posteriors then train a linear scorer over hashed word features, which also
judges documents that the rules don't cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.text import Texts, mix, split_words, text_slices

#: The scorer is trained on at most so many documents, none of them longer than so many bytes.
TRAINING_DOCS = 5000
TRAINING_BYTES = 1 << 15
FEATURE_BITS = 18
EPOCHS = 60
EM_ROUNDS = 50

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>={}\\^~@")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:;")] = True

#: name, whether high values speak for the document, and the values at which a rule votes low and high.
RULES = (
    ("words", True, 20, 60),
    ("symbols per word", False, 0.05, 0.25),
    ("share of words that repeat the one before", False, 0.02, 0.15),
    ("share of letters in words", True, 0.75, 0.88),
    ("share of words that end a sentence", True, 0.005, 0.02),
    ("share of short words", True, 0.08, 0.2),
)


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[cuts])


def rule_values(texts: Texts) -> np.ndarray:
    """What each rule looks at: one row per text, one column per rule."""
    words = split_words(texts, fold=True)
    n = np.diff(words.first)
    data = texts.data
    if not len(words.starts):
        return np.zeros((len(n), len(RULES)))
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])
    size = words.stops - words.starts
    letters = np.append(0, np.cumsum(_LETTER[data]))[words.stops] - np.append(0, np.cumsum(_LETTER[data]))[words.starts]
    least = np.maximum(n, 1)
    return np.stack(
        [
            n,
            _per_text(_SYMBOL[data], texts.offsets) / least,
            _per_text(same, words.first) / least,
            _per_text(letters, words.first) / np.maximum(_per_text(size, words.first), 1),
            _per_text(_STOP[data[words.stops - 1]], words.first) / least,
            _per_text((size <= 3) & (letters == size), words.first) / least,
        ],
        1,
    )


def vote(values: np.ndarray) -> np.ndarray:
    """0 where a rule abstains, 1 where it is for the document, 2 where it is against it."""
    low, high = np.array([r[2] for r in RULES]), np.array([r[3] for r in RULES])
    good = np.array([r[1] for r in RULES])
    return np.where(values >= high, np.where(good, 1, 2), np.where(values < low, np.where(good, 2, 1), 0))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """The probability that a document with each vote pattern is good, by expectation-maximisation.

    Rules are taken as independent given the class.  A rule's votes, abstentions too, have a
    distribution for each class; the first guess is the share of votes for the document.
    """
    good = ((patterns == 1).sum(1) + 0.5) / ((patterns > 0).sum(1) + 1)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for weight, sign in ((counts * good, 1), (counts * (1 - good), -1)):
            odds += sign * np.log(weight.sum() + 1)
            for rule in patterns.T:
                found = np.bincount(rule, weights=weight, minlength=3) + 1
                odds += sign * np.log(found / found.sum())[rule]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text and where those of a text begin.

    Each word gives two: itself, and its last byte with whether it repeats the word before.
    """
    words = split_words(texts, fold=True)
    both = np.empty(2 * len(words.hashes), np.uint64)
    both[::2] = words.hashes
    if len(words.hashes):
        same = np.append(False, words.hashes[1:] == words.hashes[:-1])
        both[1::2] = mix(texts.data[words.stops - 1].astype(np.uint64) * np.uint64(2) + same.astype(np.uint64) + np.uint64(1))
    return (both >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), 2 * words.first


def _means(weights: np.ndarray, texts: Texts) -> np.ndarray:
    found, first = features(texts)
    return _per_text(weights[found], first) / np.maximum(np.diff(first), 1)


def fit_scorer(column: pa.Array, targets: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model of the mean feature weight, trained by AdaGrad."""
    parts = [features(texts) for texts in text_slices(column)]
    found = np.concatenate([p[0] for p in parts])
    sizes = np.concatenate([np.diff(p[1]) for p in parts])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    share = 1 / np.maximum(sizes, 1)
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    squares = np.full(1 << FEATURE_BITS, 1e-8)
    balance = np.where(targets > 0.5, 0.5 / max(targets.mean(), 1e-3), 0.5 / max(1 - targets.mean(), 1e-3))
    for _ in range(epochs):
        scores = np.bincount(doc, weights[found], len(sizes)) * share + bias
        error = balance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - targets) / len(sizes)
        slope = np.bincount(found, (error * share)[doc], len(weights))
        squares += slope**2
        weights -= slope / np.sqrt(squares)
        bias -= error.sum()
    return weights, bias


def classify(docs: DataFrame) -> DataFrame:
    """Quality of every whole text: doc_id, votes (one digit per rule), p_votes, score and kept.

    p_votes is the posterior of the document's votes, score the trained scorer's probability that
    the document is good, kept whether it is at least one half.  All documents count for the
    posteriors.  Only the scorer is fitted on a sample: the `TRAINING_DOCS` rows with the least
    hashes among those with a text of up to `TRAINING_BYTES`.  The hash takes in the doc_id, so
    copies of one text can't fill the sample.

    A null or empty text scores 0 and isn't kept.  Rows are independent: repeated rows give repeated
    results, null ids stay null, and other columns of `docs` are not read.
    """
    power = 3 ** np.arange(len(RULES))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                sizes = np.diff(texts.offsets)
                short = (sizes > 0) & (sizes <= TRAINING_BYTES)
                yield pa.RecordBatch.from_arrays([pa.array(vote(rule_values(texts)) @ power), pa.array(short)], ["code", "short"])

    counted = docs.select("text").mapInArrow(votes, "code long, short boolean").groupBy("code")
    seen = counted.agg(F.count("*").alias("count"), F.count_if("short").alias("short")).toArrow()
    codes, counts = seen.column("code").to_numpy(), seen.column("count").to_numpy()
    posterior = np.full(3 ** len(RULES), 0.5)
    posterior[codes] = fit_votes(codes[:, None] // power % 3, counts)

    # about twice as many rows as needed lie below this bound, so few texts are sorted at any size
    share = min(1.0, 2 * TRAINING_DOCS / max(1, sum(seen.column("short").to_pylist())))
    bound = min(2**63 - 1, int(share * 2**64) - 2**63)
    drawn = docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text").where(F.octet_length("text").between(1, TRAINING_BYTES))
    sample = drawn.where(F.col("draw") <= bound).orderBy("draw", "text").limit(TRAINING_DOCS).toArrow().column("text").combine_chunks()
    if len(sample):
        targets = np.concatenate([posterior[vote(rule_values(texts)) @ power] for texts in text_slices(sample)])
        weights, bias = fit_scorer(sample, targets)
    else:
        weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    model = docs.sparkSession.sparkContext.broadcast((weights, bias, posterior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, posterior = model.value
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                code = vote(rule_values(texts)) @ power
                found = 1 / (1 + np.exp(-np.clip(_means(weights, texts) + bias, -30, 30)))
                found[np.diff(texts.offsets) == 0] = 0
                digits = ["".join(map(str, row)) for row in (code[:, None] // power % 3).tolist()]
                columns = [batch.column(0).slice(texts.first, len(code)), pa.array(digits), pa.array(posterior[code]), pa.array(found), pa.array(found >= 0.5)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "votes", "p_votes", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, votes string, p_votes double, score double, kept boolean")
