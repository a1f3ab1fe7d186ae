"""Rearranging, mixing and hard negatives against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import fill_in_middle, hard_negatives, source_mix


def expected_form(key, text: str):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["the", "A", " ", "é", "漢", "😀", "<", "P>", "<S", ">", "\n", "9"]) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "x" * 100_000, "é" * 50_000, "word " * 300_000, "a<P>b", "same", "same"]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "no key here", "other"), (3, texts[3], "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle.restore(fill_in_middle.rearrange(df)).collect()
    assert Counter((r.doc_id, r.units, r.form, r.prefix_chars, r.middle_chars, r.text, r.restored) for r in got) == Counter(
        (key, *expected_form(key, text or ""), text or "") for key, text, _ in rows
    )
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_fill_in_middle_of_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restore(fill_in_middle.rearrange(empty)).count() == 0


def test_fill_reaches_the_largest_sum():
    rng = random.Random(3)
    for _ in range(200):
        sizes = sorted(rng.sample(range(1, 30), rng.randrange(1, 6)))
        counts = [rng.randrange(4) for _ in sizes]
        budget = rng.randrange(80)
        sums = {0}
        for s, n in zip(sizes, counts):
            sums = {x + s * k for x in sums for k in range(n + 1)}
        taken = source_mix.fill(sizes, counts, budget)
        assert all(taken.get(s, 0) <= n for s, n in zip(sizes, counts))
        assert sum(s * n for s, n in taken.items()) == max(x for x in sums if x <= budget)
    assert source_mix.fill([1000, 3001], [5, 5], 9003, cells=100) in ({3001: 2, 1000: 2}, {1000: 5, 3001: 1}, {3001: 2, 1000: 3}, {3001: 1, 1000: 5})


def test_mix(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([0, 1, 2, 7, 7, 7, 40, rng.randrange(200)]), rng.choice(["a"] * 8 + ["b", "é", None])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "only empty"), (2002, "one huge text " * 50_000, "z"), (5, rows[5][1], rows[5][2])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    sizes = source_mix.document_sizes(df)
    sources = source_mix.numbered_sources(sizes)
    assert [r.source for r in sources.orderBy("position").collect()] == ["a", "b", "only empty", "z", "é", None]
    assert [r.position for r in sources.orderBy("position").collect()] == list(range(6))
    targets = source_mix.shared_targets(sources.withColumn("weight", F.col("position") % 3 + 1), 1.5)
    got = source_mix.mix(sizes, targets, slot_rows=20)
    assert sorted(map(str, got.collect())) == sorted(map(str, source_mix.mix(sizes.repartition(5), targets, slot_rows=20).collect()))

    size_of, words = defaultdict(int), [len((t or "").split()) for _, t, _ in rows]
    for (_, _, s), n in zip(rows, words):
        size_of[s] += n
    weight = {s: i % 3 + 1 for i, s in enumerate(["a", "b", "only empty", "z", "é", None])}
    low, high = 0.0, 1e9  # by bisection: the level at which the capped shares add up
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(2 * size_of[s], mid * w) for s, w in weight.items()) < 1.5 * sum(words) else (low, mid)
    want = {s: min(2 * size_of[s], low * w) for s, w in weight.items()}
    source_of, taken = {i: s for i, _, s in rows}, defaultdict(int)
    result = got.collect()
    assert Counter((r.key, r.size) for r in result) == Counter((i, n) for (i, _, _), n in zip(rows, words))
    for r in result:
        s = source_of[r.key]
        assert 0 <= r.copies <= 2 and r.source_size == size_of[s] and r.target == pytest.approx(want[s], abs=1e-3)
        taken[s] += r.copies * r.size
    for s in ("a", "b", "é", None):
        assert abs(taken[s] - want[s]) <= 1, s
    assert taken["z"] <= want["z"]


def test_mix_of_no_rows(spark):
    sizes = source_mix.document_sizes(spark.createDataFrame([], "doc_id long, text string, source string"))
    targets = source_mix.shared_targets(source_mix.numbered_sources(sizes).withColumn("weight", F.lit(1)), 1.5)
    assert source_mix.mix(sizes, targets).count() == 0


def brute_force_negatives(rows, anchors, positives=5, k=10):
    usable = [(i, [math.floor(256 * x) for x in v], l) for i, v, l in rows if l is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in usable:
        if a not in anchors:
            continue
        near = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in usable if i != a and len(v) == len(va))
        for p, pid, _ in [r for r in near if r[2] == la][:positives]:
            window = [r for r in near if r[2] != la and 30 * -p <= 100 * -r[0] <= 90 * -p][:k]
            out += [(a, pid, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 600)  # several blocks of anchors
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((4, 6))
    rows = [(i, [float(x) for x in np.round(centre[i % 4] + rng.standard_normal(6), 1)], int(rng.integers(4))) for i in range(400)]
    rows += [(400, None, 1), (401, [1.0] * 6, None), (402, [float("nan")] * 6, 1), (403, [None] * 6, 1), (404, [float("inf")] * 6, 1), (405, [], 1)]
    rows += [(410 + i, [0.5, -0.5, 1.0], i % 2) for i in range(9)] + [(500, [0.0] * 6, 9), (510, rows[7][1], 2), (520, [-9.0] * 6, 8), (530, [9.0] * 6, 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(1)).repartition(5)
    got = hard_negatives.mine(df, df.where("vec_id % 10 = 0"))
    want = brute_force_negatives(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(empty, empty).count() == 0


def test_scores_beyond_doubles_are_exact():
    a = np.array([[2.0**30, 3.0], [1.0, 2.0]])
    assert hard_negatives.scores(a, a)[0, 0] == 2**60 + 9
