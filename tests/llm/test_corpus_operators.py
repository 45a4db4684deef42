"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulsebank.llm import (
    blocks,
    encoding,
    fill_middle,
    line_dedup,
    ngram_join,
    packing,
    quality_rules,
    setsketch,
    sharding,
    substring_dedup,
    token_counts,
    topk_search,
    vector_codes,
    weak_labels,
)
from pulsebank.llm.components import connected_components
from pulsebank.llm.cuckoo import CuckooFilter
from pulsebank.llm.frames import FramedText
from pulsebank.llm.storage import shared_folder
from pulsebank.llm.transducer import Transducer, compile_transducer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_rows():
    """Invented texts: near copies, exact copies, shared lines and passages, nulls, repeated rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéßÄ", k=rng.randint(1, 7))) for _ in range(400)]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    for base in texts[:8]:
        for _ in range(3):
            copy = base.split(" ")
            copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
        texts += [base, base.upper(), base + "\n" + passage]
    texts += ["", " \t\n ", "one", "One two", "one two", "again " * 90, "x" * 70_000, "tab\tline\r\nnext\x0bword\n" * 3, "a<|endoftext|>b 漢字 é"]
    rows = [(i * 3, t, "host") for i, t in enumerate(texts)] + [(1, None, None), (None, texts[0], "host"), (None, None, None)]
    return rows + rows[:3] + rows[-2:]


@pytest.fixture(scope="module")
def docs(spark):
    # columns with names that the operators use themselves
    rows = [(*r, 1, "own") for r in made_up_rows()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, removed string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def found(rows):
    return Counter(tuple(r) for r in rows.collect())


def test_encoding_counting_and_packing_equal_the_library(docs, nothing):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(TOKENIZER)
    rows = [(r[0], r[1] or "") for r in made_up_rows()]
    ids = [known.encode(t, add_special_tokens=False).ids for _, t in rows]
    encoded = encoding.encode(docs, TOKENIZER).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encoded) == Counter(
        (d, tuple(i), known.decode(i, skip_special_tokens=False)) for (d, _), i in zip(rows, ids)
    )
    assert found(token_counts.count_tokens(docs, TOKENIZER)) == Counter((d, len(t.encode()), len(i)) for (d, t), i in zip(rows, ids))
    pieces = packing.pack(docs, TOKENIZER, 2, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length == len(p.ids) <= 64 and p.length & (p.length - 1) == 0 and p.offset == 0 for p in pieces)
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
    whole = Counter(tuple([*i, 2]) for i in ids)
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
    for (doc, _), i in zip(rows, ids):
        if doc is not None and [r[0] for r in rows].count(doc) == 1:
            assert [x for p in sorted(by_doc[doc], key=lambda p: p.start) for x in p.ids] == [*i, 2]
    assert sum(p.length for p in pieces) == sum(len(k) * n for k, n in whole.items())
    for empty in (encoding.encode(nothing, TOKENIZER), token_counts.count_tokens(nothing, TOKENIZER), packing.pack(nothing, TOKENIZER, 2)):
        assert empty.count() == 0


def test_chunks_of_a_text_compose_to_its_count():
    text = b"  some words, with\n\nspaces and averyveryverylongword at the end "
    for size in range(1, len(text) + 2):
        assert token_counts.count_text(text, len, size) == sum(map(len, text.split()))


def test_transducer_gives_each_word_its_value(tmp_path):
    words = sorted({"".join(random.Random(i).choices("abc", k=i % 7)).encode() for i in range(300)})
    (tmp_path / "t").write_bytes(compile_transducer((w, len(w) * 5 % 7) for w in words))
    made = Transducer(str(tmp_path / "t"))
    assert all(made.get(w) == len(w) * 5 % 7 for w in words)
    assert made.get(b"abcabcabcabc") == made.get(b"d") == -1


def test_shards_are_stable_and_slots_gapless(docs, nothing):
    rows = sharding.assign_shards(docs, 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count()
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 9), sharding.jump_hash(keys, 10)
    assert set(after[before != after]) == {9} and abs((before != after).mean() - 0.1) < 0.01
    assert sharding.assign_shards(nothing, 8).count() == 0


def test_line_dedup_and_its_reversal(spark, docs, nothing):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    held = defaultdict(set)
    for doc, text, _ in made_up_rows():
        for line in (text or "").split("\n") if doc is not None else ():
            if len(key(line)) >= 20:
                held[key(line)].add(doc)
    want = Counter()
    for doc, text, _ in made_up_rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(held[key(x)]) < 3 or max(held[key(x)]) == doc]
        want[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    cut = line_dedup.deduplicate_lines(docs)
    assert found(cut.select("doc_id", "n_lines", "n_dropped", "kept_text")) == want
    assert sum(k[2] for k in want) > 0 and line_dedup.deduplicate_lines(nothing).count() == 0

    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = line_dedup.LineIndex(spark, shared_folder(spark, "index"))
    index.add(first)
    before = found(index.references())
    index = line_dedup.LineIndex(spark, index.path)  # opened again
    index.add(second)
    index.remove(second)
    assert found(index.references()) == before
    keys = index.references(2).select("key").distinct()
    assert found(index.known_keys(keys)) == found(index.references().select("key").distinct())


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 30_000).astype(np.uint64))
    made = CuckooFilter(5_000)  # too small: further tables take the rest
    made.add(keys)
    made.remove(keys[:10_000])
    assert made.may_hold(keys[10_000:]).all() and made.may_hold(keys[:10_000]).mean() < 0.01


def shingle_classes(rows, n, percent):
    sets = []
    for _, text, _ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = {r[0]: r[0] for r in rows if r[0] is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and None not in (rows[i][0], rows[j][0]) and both * 100 >= percent * len(a | sets[j]):
                x, y = find(rows[i][0]), find(rows[j][0])
                root[max(x, y)] = min(x, y)
    return Counter((r[0], len(s), None if r[0] is None else find(r[0])) for r, s in zip(rows, sets))


@pytest.mark.parametrize("slice_sets,hot_sets", [(256, 50_000), (3, 0)])
def test_near_duplicates_equal_all_pairs(docs, nothing, monkeypatch, slice_sets, hot_sets):
    monkeypatch.setattr(ngram_join, "SLICE_SETS", slice_sets)
    monkeypatch.setattr(blocks, "SLICE_SETS", slice_sets)
    monkeypatch.setattr(ngram_join, "HOT_SETS", hot_sets)
    assert found(ngram_join.near_duplicates(docs, 3, 70)) == shingle_classes(made_up_rows(), 3, 70)
    if slice_sets > 3:
        assert ngram_join.near_duplicates(nothing).count() == 0
        kept = ngram_join.keep_one(docs, 3, 70)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {k[2] for k in shingle_classes(made_up_rows(), 3, 70)}


def test_components_of_a_long_path(spark):
    nodes = list(range(60))
    random.Random(3).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (100, 101), (102, 102)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**dict.fromkeys(nodes, 0), 100: 100, 101: 100}


def test_quality_rules_equal_plain_counts(docs, nothing):
    want = Counter()
    for doc, text, _ in made_up_rows():
        text = text or ""
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want[doc, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed] += 1
    judged = quality_rules.judge(docs)
    assert found(judged.drop("kept")) == want
    assert judged.where("kept and base_failed").count() == 0 and quality_rules.judge(nothing).count() == 0


def test_quality_rules_take_out_what_a_host_repeats(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(30)]
    menu = "Home About Contact " * 20
    rows = [(i, f"{menu}\n{t}" if i % 2 else t, "a") for i, t in enumerate(own)]
    rows += [(100 + i, f"{' '.join(f'm{k}' for k in range(400))}\nonly {i}", "a") for i in range(12)]
    cleaned = {r.doc_id: r.text for r in quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert cleaned == dict(enumerate(own))


def test_quality_rules_keep_copies_of_a_clean_text(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(12)]
    menu = "Home About Contact"
    texts = [f"{menu}\n{t}" for t in own] + [f"{menu}\n{own[0]}"] * 40
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert quality_rules.judge(docs).where("kept").count() == len(texts)
    assert sorted(r.text for r in quality_rules.clean(docs).collect()) == sorted(own + own[:1] * 40)


def test_boilerplate_of_a_host_does_not_depend_on_its_size(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(100)]
    rows = [(i, f"Home About Contact\n{t}" if i < 10 else f"Nine times\n{t}" if i < 19 else t, "a") for i, t in enumerate(own)]
    cleaned = {r.doc_id: r.text for r in quality_rules.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert cleaned == {i: t if i < 10 else rows[i][1] for i, t in enumerate(own)}


def test_repeated_passages_equal_all_windows(docs, nothing):
    rows = [(r[0], WORD.findall(r[1] or "")) for r in made_up_rows()]
    times = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = Counter()
    for doc, words in rows:
        gone = {i + k for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for k in range(35)}
        want[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    cut = substring_dedup.cut_passages(substring_dedup.repeated_passages(docs))
    assert found(cut.select("doc_id", "n_words", "n_removed", "kept_text")) == want
    assert substring_dedup.repeated_passages(nothing).count() == 0


def test_cutting_a_passage_leaves_the_rest_as_it_was(spark):
    passage = "\n".join(" ".join(f"p{k}x{i}" for i in range(9)) for k in range(5))
    texts = [f"A list:\n\t- one  two\n\n{passage}\r\n  the end ", f"{passage}", f"é {passage}\nx", "no\n passage", None]
    marked = substring_dedup.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in substring_dedup.cut_text(marked).orderBy("doc_id").collect()] == [t and t.replace(passage, "") for t in texts]


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]
    odd = [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (403, [math.inf] * 6), (404, [math.nan] * 6), (405, [9.0]), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = [(i, np.array([math.floor(256 * x) for x in v])) for i, v in rows]
    want = Counter()
    for q, v in whole[::50]:
        best = sorted((-int(v @ w), i) for i, w in whole if i != q)[:5]
        want.update((q, r + 1, i, -s) for r, (s, i) in enumerate(best))
    assert found(topk_search.top_k(vectors, vectors.where("vec_id % 50 = 0 and vec_id < 320"))) == want
    assert topk_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_weak_labels_agree_with_held_out_labels(spark, docs, nothing, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    judged = weak_labels.classify(spark.read.parquet(f"{root}/documents.parquet"))
    rows = judged.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.4
    assert weak_labels.classify(docs).count() == docs.count() and weak_labels.classify(nothing).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, docs):
    import corpus_pipeline

    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, "")
        assert out.columns == docs.columns
        rows = spark.createDataFrame(out.collect(), docs.schema)
    assert 0 < rows.count() < docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() > 0


@pytest.mark.parametrize("slice_sets", [256, 3])
def test_sketched_duplicates_equal_all_pairs(docs, nothing, monkeypatch, slice_sets):
    monkeypatch.setattr(setsketch, "SLICE_SETS", slice_sets)
    monkeypatch.setattr(blocks, "SLICE_SETS", slice_sets)
    rows = setsketch.near_duplicates(docs, 4, 80)
    assert found(rows.drop("kept")) == shingle_classes(made_up_rows(), 4, 80)
    assert rows.where("doc_id is not null and kept <> (doc_id = component_id)").count() == 0
    if slice_sets > 3:
        assert setsketch.near_duplicates(nothing).count() == 0


def test_registers_merge_and_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(4)
    for size in (5, 40, 3000):
        agree = []
        for _ in range(40):
            both, one, two = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (size * 8 // 10, size // 10 or 1, size // 10 or 1))
            sets = [np.append(both, one), np.append(both, two), np.concatenate([both, one, two])]
            a, b, union = setsketch.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            assert (np.maximum(a, b) == union).all()
            agree.append((a == b).mean() - len(both) / len(sets[2]))
        assert abs(np.mean(agree)) < 0.02


def test_pairs_at_the_least_similarity_stay_possible():
    rng = np.random.default_rng(6)
    missed = far = 0
    for _ in range(300):
        both, one, two, other = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (80, 5, 15, 100))
        sets = [np.append(both, one), np.append(both, two), np.append(both[:40], other)]
        a, b, c = setsketch.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        sizes = np.array([len(s) for s in sets])
        missed += not setsketch.possible((a > b).sum(), (a < b).sum(), sizes[0], sizes[1], 80)
        far += bool(setsketch.possible((a > c).sum(), (a < c).sum(), np.array(100), np.array(100), 80))
    assert missed == 0 and far == 0


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[best(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if members[k] else entry for k, entry in enumerate(book)]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(8)
    rows = [(i * 2, [float(x) for x in rng.normal(size=8) / 3]) for i in range(400)]
    rows += [(801 + i, rows[i % 5][1]) for i in range(15)]
    odd = [(3, None), (5, [1.0, None] * 4), (7, [math.inf] * 8), (9, [math.nan] * 8)]
    labelled = [(*r, i % 3 or None, "own") for i, r in enumerate(rows + odd)]
    vectors = spark.createDataFrame(labelled, "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    codes, books = vector_codes.compress(vectors, parts=4, entries=20)
    want, want_books = plain_codes(rows, 4, 20, 4)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want and books.tolist() == want_books
    sums = Counter()
    for i, (vec_id, *_) in enumerate(rows):
        sums[i % 3 or None] += want[vec_id][1]
    labels = {r[0]: r[2] for r in labelled}
    assert {r.vec_id: r.label_error for r in vector_codes.with_label_errors(codes).collect()} == {i: sums[labels[i]] for i in want}
    decoded = {r.vec_id: r.embedding for r in vector_codes.decode(codes, books).collect()}
    assert np.allclose(decoded[0][:2], np.array(want_books[0][int(want[0][0][:2], 16)]) / 1024)
    few, none = (vector_codes.compress(vectors.where(w), parts=4, entries=20) for w in ("vec_id < 8", "false"))
    assert sorted(r.error for r in few.codes.collect()) == [0] * 4 and none.codes.count() == 0


def test_ball_k_means_finds_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(9)
    entries = rng.integers(-6, 7, (60, 3)).astype(float)  # with ties and equal entries
    points = rng.integers(-8, 9, (3000, 3)).astype(float)
    codes, away = vector_codes.Balls(entries).reassign(points, rng.integers(0, 60, 3000))
    assert (codes == vector_codes.nearest(points, entries)).all()
    assert (away == ((points - entries[codes]) ** 2).sum(1)).all()


def plain_fill(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if doc_id is None or not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_plain_cuts(spark, docs, nothing):
    rows = [(r[0], r[1] or "") for r in made_up_rows()]
    rows += [(1000 + i, t) for i, t in enumerate(["a <P> b", "x<M>", "é漢" * 50_000 + "end", "word" * 40_000, "<S", "\0 nul"])]
    rows += [(2000 + i, f"short text {i}") for i in range(2 * fill_middle.ROWS + 1)]
    more = spark.createDataFrame(rows[len(made_up_rows()) :], "doc_id long, text string")
    filled = fill_middle.fill_in_middle(fill_middle.frame_texts(docs.select("doc_id", "text").union(more).coalesce(1)))
    want = [plain_fill(*r) for r in rows]
    digests = Counter((*w[:5], *(hashlib.sha256(t.encode()).hexdigest() for t in (w[5], r[1]))) for w, r in zip(want, rows))
    assert found(fill_middle.digests(filled)) == digests
    assert found(fill_middle.unpack_texts(filled)) == Counter((w[0], w[5]) for w in want)
    assert {w[2] for w in want} == {"plain", "psm", "spm"} and fill_middle.fill_in_middle(fill_middle.frame_texts(nothing)).count() == 0


def test_framed_text_is_cut_and_read_at_any_place():
    text = "One two, drei é漢 <x> four--5 " * 3
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    data = text.encode()
    for limit in (4, 7, 1000):
        framed = FramedText.pack([data[:10], data[10:]], limit)
        assert (framed.bytes, framed.chars, framed.units) == (len(data), len(text), len(units))
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert framed.place(k) == (len(before.encode()), len(before))
            assert b"".join(framed.read(k, 2 * k)) == data[k : 2 * k]
        assert framed.find(b"four", 5) == data.find(b"four", 5) and framed.find(b"absent") == -1
