"""Encoding, archives, page text, search and toxicity on small inputs made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ridegrid.llm import byte_bpe, collision_search, main_text, toxicity, warc


def test_byte_bpe_equals_tiktoken():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        ranks = byte_bpe.read_ranks(lines)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", "a" * 3000, "<|endoftext|>", *("".join(rng.choice("aaab  \n\t'sté😀漢0123!?the ing") for _ in range(rng.randrange(60))) for _ in range(3000))]
    codec = byte_bpe.Codec(ranks)
    ids = [x.tolist() for x in codec.encode(texts)]
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert [codec.decode(x).decode() for x in ids] == texts


def test_warc_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.example/x y", long), (2, None, long), (5, "http://b.example", long), (3, "u", "short"), (4, "u", "short"), (6, "u", None), (None, "u", long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "out"))
    records = warc.read_archives(spark, str(tmp_path / "out"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.resolved_payloads(records).collect()}
    size = len(long.encode())
    assert got == {1: ("revisit", 5, size), 2: ("revisit", 5, size), 5: ("response", None, size), None: ("response", None, size), 3: ("response", None, 5), 4: ("response", None, 5), 6: ("response", None, 0)}


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First
      line.<p>Ti.<script>var x = "</p>";</script></article><section id="comments"><p>Nice!</p></section><footer>f</footer></body></html>"""
    assert main_text.main_text(page) == "A & B\nFirst line.\nTi."
    assert main_text.main_text(None) == main_text.main_text("") == ""
    prose = "It was the best of times and it was the worst of times for all that lived in the city by the sea at the end of the age of the old kings. " * 2
    assert main_text.main_text(f"<div><a href=1>one</a> <a href=2>two</a></div><h2>Title</h2><div>{prose}</div><div>Short.</div><div>{prose}</div>").count("\n") == 3


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p title=don't>Hello</p>", "Hello"),
        ('<article><div class="article-header"><h1>Title</h1></div><p>Text</p><div class="share">Share</div></article>', "Title\nText"),
        ('<article><div title="the hidden truth">Seen</div><div hidden>a</div><div style="color:red; display: none">b</div><div hidden="">c</div></article>', "Seen"),
        ('<article><p data-x="a > b" class=\'x\'>1 < 2</p></article>', "1 < 2"),
        ('<div class="page-header">Site</div><article><p>Text</p></article>', "Text"),
    ],
)
def test_main_text_of_unusual_markup(html, text):
    assert main_text.main_text(html) == text


def test_main_text_of_many_blocks():
    assert main_text.main_text("<p>short</p>" * 40_000).count("\n") == 39_999


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collision_search.nearest(df, df.where("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        cosine = units @ units[q]
        cosine[q] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5] and all(abs(s - cosine[i]) < 1e-9 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 60


@pytest.mark.parametrize(("name", "step"), [("sf0.01", 5), ("sf0.1", 50)])
def test_recall_on_embeddings(name, step):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], name, "embeddings.parquet"))
    ids, vectors = table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist(), np.float64)
    asked = np.flatnonzero(ids % step == 0)
    found = collision_search.search_shard(vectors, ids, vectors[asked], ids[asked], 5)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosine = units[asked] @ units.T
    cosine[np.arange(len(asked)), asked] = -2
    fifth = dict(zip(ids[asked].tolist(), np.sort(cosine, axis=1)[:, -5], strict=True))
    assert sum(score >= fifth[query] - 1e-12 for query, _, score in found) >= 0.95 * 5 * len(asked)


def test_windows_open_near_the_width_of_the_last_query(monkeypatch):
    """Few widths are tried, and each query gets the vectors of the first width that is enough for it."""
    rng = np.random.default_rng(3)
    vectors = np.r_[np.repeat(rng.standard_normal((300, 16)), 2, axis=0), rng.standard_normal((100, 16)) + 3]  # with copies and a dense group
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    index, tried, colliding = collision_search.ProjectionIndex(units), [], collision_search.ProjectionIndex.colliding
    monkeypatch.setattr(collision_search.ProjectionIndex, "colliding", lambda self, centre, width, needed: (tried.append(width), colliding(self, centre, width, needed))[1])
    found = [index.candidates(u, 140, 76).tolist() for u in units[:600]]
    assert len(tried) < 4 * 600
    for unit, got in zip(units[:600], found, strict=True):
        apart = np.abs((units - unit) @ index.lines)
        enough = (np.flatnonzero((apart <= width).sum(1) >= 76) for width in collision_search.WIDTHS)
        assert got == next(x for x in enough if len(x) >= 140).tolist()


def test_neighbours_of_tiny_and_huge_vectors():
    vectors = np.array([[1e-200, 0], [1e-200, 1e-201], [1e200, 0], [0, 5e-324]])
    found = collision_search.search_shard(vectors, np.arange(4), vectors[:1], np.arange(1), 5)
    assert [i for _, i, _ in found] == [2, 1, 3] and found[0][2] == 1


def test_toxicity_on_held_out_texts():
    rng = random.Random(4)
    plain = ["".join(rng.choice(["ba", "do", "ki", "lu"]) for _ in range(3)) for _ in range(60)]
    make = lambda toxic: " ".join(rng.choice(plain) for _ in range(rng.randrange(5, 90))) + (" zzork" + rng.choice("abcdef") + " " + rng.choice(plain) if toxic else "")
    labels = [i % 3 == 0 for i in range(400)]
    texts = [make(x) for x in labels]
    model = toxicity.train(texts[:300], [int(x) for x in labels[:300]], steps=200)
    scores = toxicity.score_texts(model, pa.array([*texts[300:], None, ""]))
    assert np.mean((scores[:100] >= 0.5) == labels[300:]) >= 0.95 and ((scores >= 0) & (scores <= 1)).all()
    assert toxicity.train(["a"], [1]) is None


@pytest.mark.parametrize("count", [0, 1])
def test_few_vectors(spark, count):
    df = spark.createDataFrame([(50, [1.0, 2.0])][:count], "vec_id long, embedding array<double>")
    assert collision_search.nearest(df, df).count() == 0


def test_telling_windows_of_many_texts_take_little_memory():
    rng = np.random.default_rng(5)
    words, texts, each = 20_000, 2_000, 10
    tokens = rng.integers(1, words + 1, (texts * each, toxicity.WINDOW))
    bounds = np.arange(words + 1) * 6
    arguments = np.repeat(np.arange(texts), each), rng.integers(0, 2, texts), rng.integers(1, toxicity.WORD_BUCKETS, words), rng.integers(1, toxicity.TRIGRAM_BUCKETS, words * 6), bounds
    tracemalloc.start()
    chosen = toxicity._telling_windows(tokens, *arguments)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (chosen // each == np.arange(texts)).all()
    assert peak < 10 * tokens.nbytes
