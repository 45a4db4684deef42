"""The ready-to-run corpus jobs over a small made-up folder, and the parts of the quality classifier."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pulsebank.llm import queries as Q
from pulsebank.llm import weak_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    """Invented texts with a passage and lines that some of them share, and odd ones."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdéß漢", k=rng.randint(1, 6))) for _ in range(300)]
    passage, line = " ".join(rng.choices(words, k=50)), " ".join(rng.choices(words, k=12))
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(4)) for _ in range(25)]
    texts = [t + "\n" + passage if i % 5 == 0 else t + "\n\t" + line.upper() if i % 5 == 1 else t for i, t in enumerate(texts)]
    return [*texts, texts[0], None, "", " \n ", "x", "many tokens " * 1500]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i + 1, t, "host") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def by_doc(rows):
    return {r.doc_id: tuple(r)[1:] for r in rows.collect()}


def test_tokens_and_their_digests_equal_the_library(spark, root):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i + 1: known.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(made_up_texts())}
    want = {d: (len(x), sha(" ".join(map(str, x))), sha(known.decode(x, skip_special_tokens=False))) for d, x in ids.items()}
    assert by_doc(Q.encoded_documents(spark, root)) == want
    counts = {i + 1: (len((t or "").encode()), len(ids[i + 1]), len(ids[i + 1]) > 2048) for i, t in enumerate(made_up_texts())}
    assert by_doc(Q.document_token_counts(spark, root)) == counts and any(c[2] for c in counts.values())
    pieces = defaultdict(list)
    for p in Q.packed_documents(spark, root).collect():
        pieces[p.doc_id].append(p)
    for doc, x in ids.items():
        own, at = np.array([*x, 2], "<u4"), 0
        for p in sorted(pieces[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(own), zlib.crc32(own[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(own)


def test_shards_carry_size_and_checksum(spark, root):
    found = {r.doc_id: (r.size, r.text_crc32, r.law) for r in Q.document_shards(spark, root).collect()}
    assert found == {i + 1: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key") for i, t in enumerate(made_up_texts())}


def test_removed_lines_and_passages_in_digests(spark, root):
    texts = dict(enumerate(made_up_texts(), 1))
    held = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            held[line.strip().lower()].add(doc)
    want = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(x.strip()) < 20 or len(held[x.strip().lower()]) < 3 or max(held[x.strip().lower()]) == doc]
        want[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert by_doc(Q.documents_without_common_lines(spark, root)) == want and any(n for _, n, _ in want.values())
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    times = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for doc, w in words.items():
        gone = {i + k for i in range(len(w) - 34) if times[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want[doc] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    assert by_doc(Q.documents_without_repeats(spark, root)) == want


def test_votes_of_rules_with_known_accuracy_give_the_class():
    """Made-up voters: each abstains at times and is right as often as `right` says, whatever the others do."""
    rng = np.random.default_rng(1)
    right, n = np.array([0.95, 0.9, 0.85, 0.8, 0.75, 0.55]), 40_000
    good = rng.random(n) < 0.7
    for_it = np.where(rng.random((n, 6)) < right, good[:, None], ~good[:, None])
    votes = np.where(rng.random((n, 6)) < 0.2, 0, np.where(for_it, 1, 2))
    patterns, own, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = weak_labels.fit_votes(patterns, counts)[own.ravel()]
    # what the true accuracies say of each document
    odds = np.log(0.7 / 0.3) + np.where(votes == 0, 0, np.where(votes == 1, 1, -1) * np.log(right / (1 - right))).sum(1)
    best = 1 / (1 + np.exp(-odds))
    assert np.abs(found - best).mean() < 0.02
    assert ((found > 0.5) == good).mean() > ((best > 0.5) == good).mean() - 0.005
    majority = (votes == 1).sum(1) > (votes == 2).sum(1)
    assert ((found > 0.5) == good).mean() > (majority == good).mean()


def test_scorer_tells_held_out_texts_apart():
    rng = random.Random(2)

    def text(good):
        return " ".join(rng.choice(["river", "stone", "garden"] if good and rng.random() < 0.3 else ["click", "win"] if rng.random() < 0.3 else ["the", "a", "of", "and"]) for _ in range(60))

    classes = [rng.random() < 0.8 for _ in range(600)]
    column = pa.array([text(c) for c in classes])
    weights, bias = weak_labels.fit_scorer(column[:400], np.array(classes[:400], float))
    parts = [weak_labels._means(weights, texts) + bias for texts in weak_labels.text_slices(column[400:])]
    assert ((np.concatenate(parts) > 0) == np.array(classes[400:])).mean() > 0.95
