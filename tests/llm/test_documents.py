"""Document operators compared with brute-force versions on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridegrid.llm import benchmark_leaks, blocks, near_lines, ppm, repeated_passages, shingle_join

SCHEMA = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "x " * 120), (904, "x " * 300)]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def passages(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = [a + b for a in "abcdéfg" for b in "xyz漢"]
    shared = [[rng.choice(vocabulary) for _ in range(rng.choice([49, 50, 51, 90]))] for _ in range(8)]
    make = lambda: sum(([rng.choice(vocabulary) for _ in range(rng.randrange(30))] + rng.choice(shared)[rng.randrange(4) :] for _ in range(rng.randrange(4))), [])
    return [(i, rng.choice([" ", "\n", " \t"]).join(make())) for i in range(60)]


def test_repeated_passages(spark):
    documents = passages(1) + ODD
    first, want = {}, {}
    for i, text in sorted(documents):
        own = words(text)
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    for i, text in documents:
        own, gone = words(text), set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        want[i] = len(own), len(gone), hashlib.sha256(left.encode()).hexdigest(), left
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame(documents, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.text) for r in got} == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(24, 50))) for _ in range(25)]

    def edited(line):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(line))
            line = rng.choice([line[:i] + line[i + 1 :], line[:i] + "x" + line[i:], line[:i] + "q" + line[i + 1 :]])
        return line

    documents = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(1, 5)))) for i in range(70)] + [(900, None), (901, ""), (902, "ab\nab\n\n\nab")]
    lines = [(d, i, line) for d, t in documents if t is not None for i, line in enumerate(t.split("\n")) if line.strip()]
    near = lambda a, b: a == b or (min(len(a), len(b)) >= near_lines.MIN_CHARS and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2)
    want = {(d, i) for k, (d, i, line) in enumerate(lines) if any(near(line, other) for _, _, other in lines[:k])}
    df = spark.createDataFrame(documents, SCHEMA)
    assert {(r.doc_id, r.line_no) for r in near_lines.repeated_lines(df).collect()} == want
    cut = {r.doc_id: r for r in near_lines.drop_repeated_lines(df).collect()}
    assert cut[900].text is None and cut[902].text == "ab\n\n" and len(cut) == len(documents)


def test_repeated_lines_of_repeated_ids(spark):
    line = "a line that is long enough to be compared"
    df = spark.createDataFrame([(1, line), (2, f"{line}!\nown"), (2, f"own too, and quite a long line\n{line}"), (3, "x"), (3, "x")], SCHEMA)
    got = sorted(r.text for r in near_lines.drop_repeated_lines(df).collect())
    assert got == sorted([line, "own", "own too, and quite a long line", "x", "x"])


def test_near_duplicates(spark):
    rng = random.Random(2)
    base = [[rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(rng.choice([1, 3, 5, 8, 12, 40]))] for _ in range(20)]

    def edited(text):
        text = list(text)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = "Q"
        return " ".join(text)

    documents = [(i, edited(rng.choice(base))) for i in range(150)] + ODD
    sets = {}
    for i, text in documents:
        own = words((text or "").translate(LOWER))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = shingle_join.near_duplicates(spark.createDataFrame(documents, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_meet_in_few_pairs(spark, monkeypatch):
    rng = random.Random(5)
    origin = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    documents = []
    for i in range(150):  # texts made up for the test, each with one word of its own
        copy = list(origin)
        copy[rng.randrange(300)] = f"own{i}"
        documents.append((i, " ".join(copy)))
    pairs, linked = [], shingle_join._linked
    monkeypatch.setattr(shingle_join, "_linked", lambda found, *more: pairs.append(found.count()) or linked(found, *more))
    got = shingle_join.near_duplicates(spark.createDataFrame(documents, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(pairs) < len(documents)


def test_shingles_of_all_documents_are_counted(spark):
    documents = [(i, f"a b c d e {i} {i} {i} {i} {i}") for i in range(300)]
    times = shingle_join._times(shingle_join._summaries(spark.createDataFrame(documents, SCHEMA)))
    import pyarrow as pa

    sets = [found for _, found, _ in shingle_join.shingle_sets(pa.array([text for _, text in documents]))]
    shared = next(shingle_join.shingle_sets(pa.array(["a b c d e"])))[1]
    assert times.sum() == sum(map(len, sets))
    assert times[int(shared[0]) % len(times)] >= 300


def test_language_model(spark):
    documents = passages(3) + ODD
    training = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in ppm.score_documents(spark.createDataFrame(documents, SCHEMA), training).collect()}
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in documents}
    counts = Counter(x for i, own in tokens.items() if i % 3 for x in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def byte_contexts(text):
    """Each token of a text as (context, byte) pairs; the last token is a lone space."""
    before, tokens = b"\n\n\n\n\n ", []
    for word in [*words((text or "").translate(LOWER)), ""]:
        tokens.append([])
        for byte in word.encode() + b" ":
            tokens[-1].append((before[-6:], byte))
            before += bytes([byte])
    return tokens


def matched_score(training, text):
    """Score of a text by a model that keeps every count; training maps texts to how often they occur."""
    seen = [{} for _ in range(7)]
    for known, times in training.items():
        for context, byte in sum(byte_contexts(known), []):
            for j in range(7):
                after = seen[j].setdefault(context[6 - j :], Counter())
                after[byte] += times
    discounts = []
    for level in seen:
        once, twice = (sum(n == k for after in level.values() for n in after.values()) for k in (1, 2))
        discounts.append(min(max(once / (once + 2 * twice), 0.5), 0.9) if once else 0.5)

    def chance(context, byte):
        p, known = 1.0, set()
        for j in range(6, -1, -1):
            after = {b: n for b, n in seen[j].get(context[6 - j :], {}).items() if b not in known}
            if byte in after:
                return p * (after[byte] - discounts[j]) / sum(after.values())
            if after:
                p *= discounts[j] * len(after) / sum(after.values())
            known.update(after)
        return p / (256 - len(known))

    own, used, score = words((text or "").translate(LOWER)), Counter(), 0.0
    for place, token in enumerate(byte_contexts(text)):
        p = math.prod(chance(*x) for x in token) * (1 - ppm.REPEATED if place else 1)
        if place < len(own):
            p += ppm.REPEATED * used[own[place]] / max(place, 1)
            used[own[place]] += 1
        score += math.log10(p)
    return score


def test_language_model_scores(spark):
    documents = passages(3) + ODD
    got = ppm.score_documents(spark.createDataFrame(documents, SCHEMA), F.col("doc_id") % 3 != 0).collect()
    training = Counter(text for i, text in documents if i % 3)
    texts = dict(documents)
    for r in sorted(got)[::9] + [r for r in got if r.doc_id >= 900]:
        assert r.score == pytest.approx(matched_score(training, texts[r.doc_id]), rel=1e-5)


def test_added_counts_take_little_memory():
    held = np.arange(0, 4_000_000, 4), np.ones(1_000_000, np.int64)
    more = np.arange(0, 4_000_000, 400) + np.arange(10_000) % 2, np.full(10_000, 5)
    expected = Counter(dict(zip(*(x.tolist() for x in held), strict=True))) + Counter(dict(zip(*(x.tolist() for x in more), strict=True)))
    tracemalloc.start()
    keys, values = ppm._added(held, more)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(zip(keys.tolist(), values.tolist(), strict=True)) == sorted(expected.items())
    assert peak < 1.5 * (keys.nbytes + values.nbytes)


def test_known_scores_are_sorted_in_little_memory():
    events = np.random.default_rng(6).permutation(1_000_000) * 3
    scores = (events / 7).astype(np.float32)
    parts = [np.sort(part) for part in np.split(events, 10)]
    answers = pa.table({"events": [ppm.packed(np.diff(part, prepend=0)) for part in parts], "scores": [ppm.packed((part / 7).astype(np.float32)) for part in parts]})
    tracemalloc.start()
    got = ppm.known_scores(answers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got[0] == np.sort(events)).all() and (got[1] == np.sort(scores)).all()
    assert peak < 2.2 * (events.nbytes + scores.nbytes)


def test_events_of_each_text_are_gathered_once(spark, monkeypatch):
    calls, gather = [], ppm.gather_events
    monkeypatch.setattr(ppm, "gather_events", lambda *more: calls.append(1) or gather(*more))
    assert ppm.score_documents(spark.createDataFrame(passages(3)[:5], SCHEMA), F.lit(True)).count() == 5
    assert len(calls) == 1


@pytest.mark.parametrize("step", [1, 1000])
def test_blocks_are_even(spark, step):
    rows = spark.range(0, 12_000 * step, step).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    sizes = [r["count"] for r in rows.groupBy(blocks.block_of(rows).alias("block")).count().collect()]
    assert len(sizes) >= 12 and max(sizes) <= 12_000 / 12


def test_every_key_has_a_block(spark):
    rows = spark.createDataFrame([(None, "a"), (-3, "b"), (-3, None), (4, "c")], SCHEMA)
    assert {r.block >= 0 for r in rows.select(blocks.block_of(rows).alias("block")).collect()} == {True}


def test_rare_words_count_in_a_large_corpus(spark):
    common, times, rare = "ab cd " * 5000, 600, "quartz vexing"
    documents = spark.range(times).select(F.col("id").alias("doc_id"), F.lit(common).alias("text")).union(spark.createDataFrame([(1000, rare), (1001, "quartz")], SCHEMA))
    got = ppm.score_documents(documents, F.col("doc_id") != 1001).where("doc_id >= 1000").collect()
    training = {common: times, rare: 1}
    assert {r.doc_id: r.score for r in got} == pytest.approx({1000: matched_score(training, rare), 1001: matched_score(training, "quartz")}, rel=1e-5)


def test_word_order_matters_to_the_language_model(spark):
    fluent, shuffled = "the cat sat on a mat", "mat the on cat a sat"
    documents = [(i, fluent) for i in range(20)] + [(100, fluent), (101, shuffled)]
    score = {r.doc_id: r.score for r in ppm.score_documents(spark.createDataFrame(documents, SCHEMA), F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 1


def test_byte_probabilities_sum_to_one():
    import numpy as np
    import pyarrow as pa

    run = next(ppm.word_runs(pa.array([text for _, text in passages(4)]), lower=True))
    events, counts = np.unique(ppm.byte_events(run)[0], return_counts=True)
    nodes = ppm.nodes_of(events, counts)
    levels = ppm.context_tree(nodes, [ppm.discount((n == 1).sum(), (n == 2).sum()) for _, n in nodes])
    for context in (b"\n\n\n\n\n ", b"\n\n\n\n a", b"zqxwzz"):
        events = int.from_bytes(context, "big") << 8 | np.arange(256)
        assert (10 ** ppm.event_scores(levels, events)).sum() == pytest.approx(1)


def test_benchmark_leaks(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(800)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(rng.randrange(20, 60)) for _ in range(10)]
    clean = [(i, " ".join(text(200))) for i in range(60)]
    leaked = [(100 + k, " ".join(text(90) + [w.upper() for w in item] + text(70))) for k, item in enumerate(items)]
    reworded = [(200 + k, " ".join(text(50) + [w if j % 8 else "other" for j, w in enumerate(item)] + text(50))) for k, item in enumerate(items)]
    benchmark = spark.createDataFrame([*((k, ", ".join(item)) for k, item in enumerate(items)), (98, None), (99, "")], "item_id long, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(clean + leaked + reworded + ODD, SCHEMA), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert {(100 + k, k) for k in range(10)} <= found
    assert found <= {(base + k, k) for k in range(10) for base in (100, 200)} and len(found) >= 18


def test_latent_space_is_fitted_to_all_passages(spark):
    import numpy as np
    import pyarrow as pa

    texts = [" ".join(f"w{i * k % 97}" for k in range(1, 150)) for i in range(1, 40)]
    idf = np.random.default_rng(4).random(benchmark_leaks.FEATURES) + 0.5
    passages = []
    for text in texts:
        hashes = next(benchmark_leaks.word_runs(pa.array([text]), punctuation=False)).hashes()
        for at in range(0, len(hashes), benchmark_leaks.PASSAGE_WORDS):
            feature = benchmark_leaks._features(hashes[at : at + benchmark_leaks.PASSAGE_WORDS])
            passages.append(np.bincount(feature, idf[feature], benchmark_leaks.FEATURES) / np.linalg.norm(idf[feature]))
    product, start = benchmark_leaks._fitted(spark.createDataFrame([(text,) for text in texts], "text string"), idf)
    assert np.allclose(product, np.array(passages).T @ (np.array(passages) @ start), atol=1e-5)


def test_copies_are_found_whatever_their_cosine():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    copied = [text(n) for n in (1, 3, 12, 40)]
    blind = benchmark_leaks.LatentSpace(np.random.default_rng(1).random(benchmark_leaks.FEATURES), np.zeros((benchmark_leaks.FEATURES, benchmark_leaks.DIMENSIONS), np.float32))
    items = benchmark_leaks.Items(list(range(4)), pa.array([" ".join(x) for x in copied]), blind)
    documents = [" ".join(text(60) + x + text(60)) for x in copied] + ["", " ".join(copied[3])]
    found = {x[:2] for x in benchmark_leaks.search_texts(pa.array(documents), items, blind)}
    assert {(0, 0), (1, 1), (2, 2), (3, 3), (5, 3)} <= found


def test_benchmark_is_fetched_in_parts(spark, monkeypatch):
    items = [(i, " ".join(f"{word}{i}" for word in ("one", "two", "three", "four", "five", "six"))) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fetched, fetch = [], type(benchmark).toArrow

    def counted(df):
        fetched.append(fetch(df))
        return fetched[-1]

    monkeypatch.setattr(type(benchmark), "toArrow", counted)
    monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_SEARCH", 20)
    got = benchmark_leaks.find_leaks(spark.createDataFrame(items, SCHEMA), benchmark).collect()
    assert {(i, i) for i in range(40)} <= {(r.doc_id, r.item_id) for r in got}
    assert sum(x.num_rows for x in fetched) == 40 and max(x.num_rows for x in fetched) < 40


def test_pipeline_hands_long_texts_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "bytes"])

    spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 2000).alias("text")).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, folder: docs.mapInArrow(sizes, "n long, bytes long"))])
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.n for r in got) == 3000
    assert max(r.bytes for r in got) < 2 << 20


@pytest.mark.parametrize("operator", [repeated_passages.drop_repeated_passages, near_lines.drop_repeated_lines, shingle_join.near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
