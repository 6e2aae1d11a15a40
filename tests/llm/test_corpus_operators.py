"""Operators that compare documents, against brute force over the same rows."""

from __future__ import annotations

import hashlib
import math
import pickle
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewtally.llm import decontaminate, line_spread, maxent, mixing, ngram_join, suffix_dedup, toxicity
from viewtally.llm.components import components

from corpus_text import prose


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_mix_comes_near_its_targets_and_repeats_itself(docs, corpus, no_docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    got = mixing.mix_sources(sized, block_docs=8).collect()
    assert Counter((x.doc_id, x.size) for x in got) == Counter((i, len(split(text))) for i, text, _ in corpus)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(sized.repartition(5), block_docs=8).collect()))
    taken, size, target = Counter(), Counter(), {}
    for x in got:
        assert x.taken == x.copies * x.size <= 2 * x.size
        taken[x.source] += x.taken
        size[x.source] += x.size
        target[x.source] = x.target
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in target)
    free = {s: target[s] / w for s, w in zip(["s0", "s1", "s2", "s3", None], [3, 1, 2, 3, 1]) if target[s] < 2 * size[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    largest = max(x.size for x in got)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    assert mixing.mix_sources(no_docs.select("doc_id", "source", F.lit(1).alias("size"))).count() == 0


def test_flight_keeps_totals():
    rng = np.random.default_rng(1)
    size, p = rng.integers(1, 500, 300), rng.random(300)
    out = mixing.fly(size, p, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert math.isclose(out.sum(), p.sum()) and math.isclose((out * size).sum(), (p * size).sum())


@pytest.mark.parametrize("many", [suffix_dedup.MANY, 2, 0])
def test_repeated_strings_match_brute_force(docs, corpus, no_docs, many):
    got = {(x.doc_id, x.n_bytes): x for x in suffix_dedup.remove_repeated_strings(docs, many).collect()}
    seen = set()
    for i, text in sorted({(i, text or "") for i, text, _ in corpus}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        x = got[i, len(data)]
        assert (x.n_removed, x.kept, x.kept_sha256) == (gone.sum(), kept, hashlib.sha256(kept).hexdigest())
        assert x.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert suffix_dedup.remove_repeated_strings(no_docs, many).count() == 0


def test_merge_yields_all_suffixes_in_order():
    rng = np.random.default_rng(5)
    runs = [sorted(bytes(rng.integers(0, 2, suffix_dedup.WIDE, np.uint8)) for _ in range(n)) for n in (7, 0, 30, 1, 12)]
    heads = [iter([(0 if i == 0 else next((k for k, (a, b) in enumerate(zip(x, run[i - 1])) if a != b), len(x)), x)
                   for i, x in enumerate(run)]) for run in runs]
    assert [x for _, _, x in suffix_dedup.merge_runs(heads)] == sorted(x for run in runs for x in run)


def test_similar_groups_match_brute_force(docs, corpus, no_docs):
    sets = {}
    for i, text, _ in corpus:
        own = split(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(len(own) - 4, min(1, len(own))))}
    lead = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    got = ngram_join.similar_groups(docs).collect()
    assert len(got) == len(corpus)
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == {i: (len(sets[i]), lead[i]) for i in sets}
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.collect()) == sorted({lead[i] for i in lead})
    assert ngram_join.similar_groups(no_docs).count() == 0


def test_count_tree_loses_no_pair():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(0, 9, (60, ngram_join.GROUPS)), 3, axis=0) + rng.integers(0, 2, (180, ngram_join.GROUPS))
    tree = ngram_join.CountTree(points)
    for point in points[::7]:
        shared = np.minimum(points, point).sum(1)
        near = np.flatnonzero(100 * shared >= 75 * (points.sum(1) + point.sum() - shared))
        assert set(tree.search(point)) == set(near)


def test_band_trees_send_each_possible_link_once():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.integers(0, 4, (12, ngram_join.GROUPS)), 3, axis=0).astype(np.int32)
    points[1::3, ::9] += 1
    keys = np.arange(36 * ngram_join.BANDS).reshape(36, -1)
    keys[:, 4], keys[:, 7] = -1, -2  # all meet in two bands
    bucket = pa.table({"doc_id": np.arange(36), "component": np.arange(36) // 2 * 2, "bands": keys.tolist(),
                       "counts": [x.tobytes() for x in points]})
    sent = [(x["a"], x["b"]) for band in (-1, -2)
            for x in ngram_join._tree_pairs((pa.scalar(band),), bucket).to_pylist()]
    possible = {(a, b) for a in range(36) for b in range(a) if a // 2 != b // 2
                and 100 * (shared := np.minimum(points[a], points[b]).sum()) >= 75 * (points[a].sum() + points[b].sum() - shared)}
    assert possible and sorted(sent) == sorted(possible)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7)], "a long, b long")
    assert {x.node: x.component for x in components(links).collect()} == {**dict.fromkeys(range(51), 0), 99: 99, 100: 99}


def test_widespread_lines_leave_but_for_the_first(spark, no_docs):
    rows = [(i, f"own line {i}\nshared by all\nshared by few" if i < 5 else f"own {i}\nshared by all", f"site{i}") for i in range(30)]
    rows += [(40, None, "site1"), (41, "", None), (42, "shared by all", "site2")]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {x.doc_id: x for x in line_spread.remove_widespread_lines(made, min_sites=10).collect()}
    assert got[0].text == rows[0][1] and got[1].text == "own line 1\nshared by few" and got[20].text == "own 20"
    assert (got[40].text, got[41].text, got[42].text, got[42].n_removed_lines) == (None, "", "", 1)
    assert len(got) == len(rows)
    assert line_spread.remove_widespread_lines(no_docs).count() == 0


def test_exact_site_counts_decide_near_the_threshold(spark):
    for sites in (9, 10, 11):
        made = spark.createDataFrame([(i, "a line", f"s{i % sites}") for i in range(60)], "doc_id long, text string, source string")
        assert line_spread.widespread_lines(line_spread.site_lines(made), 10).count() == (sites >= 10)


def test_benchmark_passages_are_found_whole_and_changed(spark, docs, no_docs):
    items = [(i, prose(1000 + i, 14 + i)) for i in range(60)] + [(98, None), (99, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, prose(i, 90) + " " + items[i][1].upper() + "\n" + prose(i + 50, 40)) for i in range(60)]
    changed = items[59][1].split()
    changed[-10] = "else"
    rows += [(200, prose(5, 70) + " " + " ".join(changed)), (201, None), (202, ""), (203, prose(9, 2000))]
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {*((i, i) for i in range(60)), (200, 59)}
    assert all(x.first_word == 90 and x.similarity == 1 for x in found if x.doc_id < 60)
    assert decontaminate.without_benchmark(docs, benchmark).count() == docs.count()
    assert decontaminate.benchmark_passages(no_docs, benchmark).count() == 0
    assert decontaminate.benchmark_passages(docs, benchmark.where("false")).count() == 0


def test_benchmark_passages_in_capitals(spark):
    item = " ".join(f"é{word}ж" for word in prose(71, 30).split())
    docs = spark.createDataFrame([(1, prose(72, 40) + " " + item.upper())], "doc_id long, text string")
    found = decontaminate.benchmark_passages(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [tuple(x) for x in found.collect()] == [(1, 5, 40, 30, 1.0)]


def test_benchmark_passages_without_their_first_or_last_words(spark):
    items = [(i, prose(2000 + i, n)) for i, n in enumerate([20, 40, 59, 100, 400, 1000] * 5)]
    rows = []
    for i, text in items:
        own = text.split()
        lost = len(own) // 9
        rows += [(3 * i, " ".join([prose(i, 150), *own[lost:], prose(-i, 150)])), (3 * i + 1, " ".join(own[lost:])),
                 (3 * i + 2, " ".join([prose(i, 150), *own[:-lost], prose(-i, 150)]))]
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(doc, doc // 3) for doc, _ in rows}


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    bad = ["blorfing", "snarkle", "grumbox", "vexid"]  # made-up words that mark toxic texts here
    text = lambda i: " ".join([prose(i, 60), *(bad[k % 4] + "s" * (i % 2) for k in range(i, i + 3)), prose(-i, 20)]) if i % 5 == 0 else prose(i, 80)
    rows = [(i, text(i), int(i % 5 == 0)) for i in range(1200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(made, made.where("doc_id < 900").select("doc_id", "toxic"))
    got = {x.doc_id: x.score for x in toxicity.toxicity_scores(made, model).collect()}
    right = [(got[i] >= toxicity.THRESHOLD) == bool(label) for i, _, label in rows if i >= 900]
    assert sum(right) >= 0.97 * len(right)
    scores = toxicity.toxicity_scores(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= x.score <= 1 for x in scores)
    assert toxicity.toxicity_scores(no_docs, model).count() == 0
    untaught = toxicity.train(made, made.where("false").select("doc_id", "toxic"))
    assert toxicity.toxicity_scores(made, untaught).count() == len(rows)


def test_language_scores(docs, corpus, no_docs):
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 10 == 0
    rows = [(i, [*split(text), None], zlib.crc32(str(i).encode()) % 10 == 0) for i, text, _ in corpus]
    counts = Counter(x for _, own, out in rows if not out for x in own)
    total, kinds = sum(counts.values()), len(counts)
    want = defaultdict(list)
    for i, own, out in rows:
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (kinds + 1))) for x in own)
        want[i].append((out, len(own), sum(counts[x] > 0 for x in own), total, round(base, 4)))
    got = defaultdict(list)
    for x in maxent.language_scores(docs, held_out).collect():
        got[x.doc_id].append((x.held_out, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 4)))
        assert x.score <= 0
    assert got == want
    assert maxent.language_scores(no_docs, held_out).count() == 0


def test_word_probabilities_add_up_in_any_case(spark, monkeypatch):
    """With equal odds for all classes, the words of a class and one unseen word share all of it."""
    monkeypatch.setattr(maxent, "ROUNDS", 0)
    vocabulary = [f"{a}{b}ts" for a in "bdfgk" for b in "aeiou"]
    cased = lambda i, word: (word, word.upper(), word.title())[i % 3]
    train = [(i, " ".join(cased(i + k, w) for k, w in enumerate(vocabulary) for _ in range(1 + (i * k) % 4))) for i in range(20)]
    asked = [(1000 + i, cased(i, w)) for i, w in enumerate([*vocabulary, "zuts"])] + [(2000, "")]
    docs = spark.createDataFrame(train + asked, "doc_id long, text string")
    score = {x.doc_id: x.score for x in maxent.language_scores(docs, F.col("doc_id") >= 1000).collect()}
    shares = [maxent.CLASSES * 10 ** (score[i] - score[2000]) for i, _ in asked[:-1]]
    assert sum(math.isclose(x, 1, rel_tol=1e-6) for x in shares) == maxent.OWN_CLASS
    assert math.isclose(sum(shares), maxent.OWN_CLASS + 1, rel_tol=1e-6)


def test_context_chooses_the_word_within_its_class(spark):
    """Of words that share a class and are equally frequent, the one that usually follows is likelier."""
    pairs = [(f"{a}o", f"{a}{b}ts") for a in "bdfgk" for b in "aeiou"]
    text = lambda i: " ".join(x for k in range(200) for x in (f"w{k % 12}", *pairs[(i + 7 * k) % len(pairs)], f"w{i % 12}"))
    asked = [(1000 + i, f"w1 {a} {pairs[(i + shift) % len(pairs)][1]} w2") for shift in (0, 5) for i, (a, _) in enumerate(pairs[:5], 50 * shift)]
    docs = spark.createDataFrame([(i, text(i)) for i in range(100)] + asked, "doc_id long, text string").coalesce(1)
    score = {x.doc_id: x.score for x in maxent.language_scores(docs, F.col("doc_id") >= 1000).collect()}
    assert all(score[1000 + i] > score[1250 + i] + 0.5 for i in range(5))


def test_words_of_a_class_share_all_of_it_in_every_context():
    kind, r = np.arange(2000) % maxent.CLASSES, np.random.default_rng(5)
    ways = maxent.word_ways(kind, r.integers(1, 1000, len(kind)), np.full(maxent.CLASSES, 50))
    weights = r.normal(size=1 << 19).astype(np.float32)
    for own in range(maxent.OWN_CLASS + 1, maxent.CLASSES):
        leaves = np.append(np.flatnonzero(kind == own), len(kind) + own)
        for context in r.integers(0, 1 << 32, (3, len(maxent.BACK), 1), np.uint32):
            logs = maxent.word_logs(ways, weights, np.repeat(context, len(leaves), 1), leaves)
            assert math.isclose(np.exp(logs).sum(), 1, rel_tol=1e-4)


def test_weight_rows_grow_with_the_corpus():
    assert [maxent.feature_bits(n) for n in (0, 10**6, 10**9, 10**15)] == [14, 14, 17, 20]
    weights, squares = np.zeros((1 << 17, maxent.CLASSES), np.float32), np.ones((1 << 17, maxent.CLASSES), np.float32)
    rows = np.array([[1, 70_000], [2, 2]])
    maxent.learn(weights, squares, rows, np.array([3, 4]))
    assert np.flatnonzero(weights.any(1)).tolist() == [1, 2, 70_000] and weights[70_000].argmax() == 4


def test_rows_of_a_group_add_up_however_many_there_are():
    r = np.random.default_rng(3)
    x, sizes = r.normal(size=(500, maxent.CLASSES)).astype(np.float32), np.array([1, 3000, 2, 16, 17, 1, 256, 257])
    order, group = r.integers(0, len(x), sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)
    want = np.zeros((len(sizes), maxent.CLASSES))
    np.add.at(want, group, x[order])
    assert np.allclose(maxent.group_sums(x, order, np.cumsum(sizes) - sizes), want, atol=1e-3)


def test_words_are_learned_as_fast_from_trees_that_were_sent_to_a_task():
    kind, r = np.arange(5000) % maxent.CLASSES, np.random.default_rng(5)
    ways = maxent.word_ways(kind, r.integers(1, 1000, len(kind)), np.full(maxent.CLASSES, 50))
    context, leaf = r.integers(0, 1 << 32, (len(maxent.BACK), 20_000), np.uint32), r.integers(0, len(kind), 20_000)
    weights, squares, push = np.zeros(1 << 19, np.float32), np.ones(1 << 19, np.float32), np.zeros(1 << 19, np.float32)
    sent, took = pickle.loads(pickle.dumps(ways)), {"here": [], "sent": []}
    for _ in range(7):
        for name, own in (("here", ways), ("sent", sent)):
            began = time.process_time()
            maxent.learn_words(own, weights, squares, push, context, leaf)
            took[name].append(time.process_time() - began)
    assert min(took["sent"]) < 2 * min(took["here"])


def test_frequent_words_are_found_though_many_hashes_begin_alike():
    r = np.random.default_rng(4)
    near = np.uint64(7 << 60) + r.integers(0, 1000, 300).astype(np.uint64)
    hashes = np.concatenate([near, r.integers(0, 1 << 64, 5000, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)])
    for known in (np.unique(hashes[::2]), np.unique(near[:100]), hashes[:1]):
        at, found = maxent.look_up(known, maxent.slots_of(known), hashes)
        assert at.tolist() == np.minimum(np.searchsorted(known, hashes), len(known) - 1).tolist()
        assert found.tolist() == np.isin(hashes, known).tolist()


@pytest.mark.parametrize("buckets", [1, 7, 100_000])
def test_rare_words_of_many_texts_make_one_item_for_each_bucket(buckets):
    r = np.random.default_rng(6)
    hashes, row, tail = r.integers(0, 500, 3000).astype(np.uint64), np.sort(r.integers(0, 90, 3000)), r.integers(0, 19, 3000)
    ids, train = r.permutation(90) - 45, r.random(90) < 0.8
    items = maxent.pack_by_bucket(hashes, tail, row, ids, train, buckets).to_pylist()
    assert sorted(x["bucket"] for x in items) == sorted({int(x) % buckets for x in hashes})
    got = []
    for x in items:
        own, n = np.frombuffer(x["ids"], np.int64), np.frombuffer(x["runs"], np.int32)
        words, tails = np.frombuffer(x["words"], np.uint64), np.frombuffer(x["tails"], np.uint8)
        assert len(set(own.tolist())) == len(own) and set((words % np.uint64(buckets)).tolist()) == {x["bucket"]}
        got += zip(np.repeat(own, abs(n)).tolist(), np.repeat(n > 0, abs(n)).tolist(), words.tolist(), tails.tolist(), strict=True)
    assert sorted(got) == sorted(zip(ids[row].tolist(), train[row].tolist(), hashes.tolist(), tail.tolist()))


@pytest.mark.parametrize("bits", [10, 20])
def test_a_step_moves_words_alike_whether_few_or_most_weights_are_hit(bits):
    kind, r = np.arange(500) % maxent.CLASSES, np.random.default_rng(5)
    ways = maxent.word_ways(kind, r.integers(1, 1000, len(kind)), np.full(maxent.CLASSES, 50))
    context, leaf = r.integers(0, 1 << 32, (len(maxent.BACK), 5000), np.uint32), r.integers(0, len(kind), 5000)
    weights, squares, push = np.zeros(1 << bits, np.float32), np.ones(1 << bits, np.float32), np.zeros(1 << bits, np.float32)
    _, places, side, odds = maxent._turns(ways, weights, context, leaf)
    want = sum(np.bincount(x, side / (1 + np.exp(odds)), 1 << bits) for x in places)
    maxent.learn_words(ways, weights, squares, push, context, leaf)
    assert np.allclose(weights, maxent.STEP * want / np.sqrt(1 + want ** 2), atol=1e-4)
    assert np.allclose(squares, 1 + want ** 2, rtol=1e-3) and not push.any()


def test_large_groups_of_suffixes_are_compared_alike():
    """Texts around one anchor, with few different letters far from it; some come twice or end early."""
    r = np.random.default_rng(2)
    group = []
    for i in range(700):
        after, before = (int(r.integers(60, 101)), int(r.integers(0, 69))) if i % 3 else (100, 68)
        rest = np.where(r.random(136) < 0.01, 98, 97).astype(np.uint8).tobytes()
        suffix = (b"x" * 32 + rest[:68])[:after].ljust(100, b"\0") + rest[68:][:before].ljust(68, b"\0")
        group.append(((int(r.integers(0, 90)), 5, 1000 * i, after, before), suffix))
    group += group[::50]
    want = sorted(set(suffix_dedup.repeated_spans(group)))
    assert len(want) > 100 and sorted(set(suffix_dedup.spans_of_large_group(group))) == want


def test_suffixes_of_a_frequent_phrase_still_meet():
    """An anchor with 12,000 places needs no row for each string around it."""
    pieces = pa.table({"batch": [0, 1], "bucket": [0, 0], "hashes": [np.array([7], np.uint64).tobytes()] * 2,
                       "counts": [np.array([6000], np.uint32).tobytes()] * 2})
    assert suffix_dedup._in_other_batches(pieces, suffix_dedup.MANY)["often"].null_count == 2


def test_a_line_on_every_text_leaves_one_row_a_batch():
    """However many texts of a batch start with it, each of its strings is sent once under its own key."""
    head = (prose(1, 60)[:150] + "\n").encode()
    rows = [head + prose(i, 30).encode() for i in range(10, 310)]
    data, offsets = np.frombuffer(b"".join(rows), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in rows])])
    at, value = suffix_dedup.anchors(data, offsets)
    often = np.isin(value, [v for v, n in Counter(value.tolist()).items() if n > 100])
    docs = np.arange(len(rows))
    known, string, check, doc, _, start, end = suffix_dedup.strings_around(data, offsets, docs, docs, at[often])
    sent = Counter(zip(known.tolist(), string.tolist(), check.tolist()))
    assert max(sent.values()) == 1
    assert set(doc[known].tolist()) == set(range(1, len(rows)))
    assert all(a == 0 and b >= len(head) for a, b in zip(start[known], end[known]))
