"""Corpus operators against brute force on small rows, odd ones among them. All texts are made up."""

import json
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableguard.llm import bpe, hamming, lines, mixing, packing, pages, similar, tokens, toxicity, voronoi
from tableguard.llm.frames import mapped, tokenizer_definition

DOCS = "doc_id long, text string, source string, n_chars int, row string, near long"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_definition())


@pytest.fixture(scope="module")
def texts():
    """Random words in which texts repeat whole, in part and with changes; NULL, empty and blank ones too."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(["th", "er", "on", "é", "A", "7", "'s", "ß"], k=draw.randint(1, 4)))
    made = [None, "", "   ", "one", "One", "two words", "\n\n\n", "x" * 5000, "a  b\t\n c <|endoftext|> d"]
    for _ in range(60):
        made.append("".join(word() + draw.choice([" "] * 9 + ["\n", "  "]) for _ in range(draw.randint(3, 400))))
    for k in range(9, 40):
        parts = made[k].split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        made += [made[k], " ".join(parts), " ".join(parts[: len(parts) // 2])]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "a", "b", "ä"][k % 4], len(t or ""), "clash", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def test_token_counts_equal_the_library(docs, texts, library):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.token_counts(docs, tokenizer_definition(), 100).collect()}
    for k, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[k] == (len((t or "").encode()), n, n > 100)


def test_chunk_maps_compose_to_the_whole(texts, library, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_CHARS", 13)
    counter = bpe.TokenCounter(tokenizer_definition())
    for t in filter(None, texts[:40]):
        assert counter.count(t) == len(library.encode(t, add_special_tokens=False).ids)


def test_mix_meets_targets_and_repeats(docs):
    mix = mixing.mixed_words(docs, ["doc_id", "source"]).select("row.*", "size", "source_size", "target", "taken")
    rows = mix.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mix.collect()), key=repr)
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert r.source_size > 0
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS * 2 and target[s] <= 3 * size[s] for s in target)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    held = Counter(map(tuple, copies.collect()))
    assert set(held) <= set(map(tuple, docs.collect()))  # whole rows only
    cut = [r for r in rows if r.taken % max(r["size"], 1)]
    assert len(cut) <= len(size) and abs(sum(n * len((r[1] or "").split()) for r, n in held.items()) - sum(taken.values())) <= sum(r["size"] for r in cut) / 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_highest_quotients_win_the_seats(spark):
    rows = spark.createDataFrame([(0, k, w, 23) for k, w in enumerate([53, 24, 23, 1, 0, 7])], "g int, k int, w int, s int")
    won = Counter(k for _, k in sorted(((-w / (2 * j + 1), k) for k, w in enumerate([53, 24, 23, 1, 0, 7]) for j in range(30) if w))[:23])
    assert {r.k: r.quota for r in mixing.apportion(rows, ["g"], "w", "s", "k").collect()} == {k: won[k] for k in range(6)}


def test_segments_are_the_maximal_ones():
    model = toxicity.ToxicityModel({"x": 4.0, "y": 1.5, "n": -3.0}, -1.0)
    assert toxicity.segments(list("..xx.y...n.x"), model) == [(2, 6, 8.5), (11, 12, 4.0)]
    assert toxicity.segments([], model) == []


def test_unspaced_scripts_are_scored_to_their_end():
    assert toxicity.stems("Rivers 河流入大海。ok Älteste") == ["river", "河流", "流入", "入大", "大海", "海", "ok", "ältes"]
    assert toxicity.stems("x河y") == ["x", "河", "y"]


def test_toxic_texts_are_told_apart(spark):
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(["calm", "tree", "water", "stone", "light"], k=80) + ["vilething"] * (2 * (k % 4 == 0))), int(k % 4 == 0)) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text"), labels.filter("doc_id < 240"))
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all(got[k] == t for k, _, t in rows) and got[900] == got[901] == 0
    assert toxicity.without_toxic(docs, model).count() == 227
    assert toxicity.judged("any", toxicity.fit(docs, labels.limit(0)))[0] < 0.5


def test_a_smaller_sample_keeps_the_odds_of_toxic(spark):
    draw = random.Random(2)
    # Made-up labels: one clean text in ten has the word too, so most texts that have it are clean.
    rows = [(k, " ".join(draw.choices(["calm", "tree", "water", "stone", "light"], k=40) + ["vilething"] * 2 * (k < 100 or k % 10 == 0)), int(k < 100)) for k in range(3100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    text = " ".join(["calm tree water stone light"] * 8 + ["vilething"] * 2)
    whole, part = (toxicity.judged(text, toxicity.fit(docs, docs, most))[0] for most in (5000, 300))
    assert whole == pytest.approx(0.25, abs=0.05) and part == pytest.approx(whole, abs=0.1)


def test_later_windows_of_three_lines_go(spark):
    rows = [(1, "a\nb\nc\nd", 0), (2, "x\nb\nc\nd\ny", 0), (3, "a\nb", 0), (4, None, 0), (5, "", 0), (6, "b\n\nc\nd", 0), (7, "q\nq\nq\nq\nq", 0)]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, starts int")).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: None, 5: "", 6: "", 7: "q"}


def test_pages_keep_the_article_only():
    body = "The river runs to the sea and it is as old as the hills that stand by it in the north of the land."
    page = (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use it.</div>"
            f"<article><h1>Rivers &amp; seas</h1><p>{body}<br>More<p>Short.</article><section class=comments><p>{body}</section><footer>&copy; {body}</footer>")
    assert pages.main_text(page) == f"Rivers & seas {body} More Short."
    assert pages.main_text(f"<div><a href=1>one</a> <a href=2>two</a></div><p>{body}</p><p>Short.</p>") == f"{body} Short."
    assert pages.main_text("") == "" and pages.main_text("<") == ""


BODY = "The river runs to the sea and it is as old as the hills that stand by it in the north of the land."


@pytest.mark.parametrize("page", [
    f"<head><link id='cookie-notice-css' href=x></head><body><p>{BODY}</p>",
    f"<article><img class=banner src=x><p>{BODY}</p></article>",
    f"<p>{BODY}</p><hr class='ad'>",
    f"<div><p class=notice>We use it.<p>{BODY}</div>",
    f"<ul><li class=share>Share it<li>{BODY}</ul>",
    f"<div><div class=ad>Buy <span>it</div></div><p>{BODY}</p>",
    f"<body><form action=x><input name=q><article><p>{BODY}</p></article></form>",
    f"<body><form action=x><div><p>{BODY}</p></div></form>",
])
def test_pages_go_on_after_elements_without_an_end_tag_and_in_forms(page):
    assert pages.main_text(page) == BODY


@pytest.mark.parametrize("start", [
    "<div class='content has-sidebar'><article>", "<article class='post comments-open'>", "<main class='site-main no-sidebar'>",
    "<div id=page class=ad-free>", "<div class=widget><div class=text>"])
def test_names_that_only_mention_a_hint_keep_their_text(start):
    comments = f"<div class='user-comments'><p>{BODY}</p></div><aside><p>{BODY}</p></aside>" if "widget" not in start else ""
    assert pages.main_text(f"<nav>Home</nav>{start}<p>{BODY}</p>{comments}") == BODY


def test_linked_headings_and_items_of_an_article_stay():
    link = "<a href=x>Old hills</a>"
    assert pages.main_text(f"<article><h2>{link}</h2><p>{BODY}</p><ul><li>{link}<li>By the sea</ul></article>") == f"Old hills {BODY} Old hills By the sea"
    assert pages.main_text(f"<article><p>{BODY}</p><ul>{'<li>' + link}{'<li>' + link}{'<li>' + link}</ul></article>") == BODY


def test_every_page_has_a_row(spark):
    page = f"<article><p>{BODY}"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (None, "v", "", "x"), (4, "w", page + f" {BODY}" * 30000, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, pages.extracted(table).collect()), key=repr)
    long = " ".join([BODY] * 30001)
    assert got == sorted([(1, "u", BODY, len(BODY))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (4, "w", long, len(long))], key=repr)
    assert pages.extracted(table.limit(0)).count() == 0


def test_articles_are_one_sign_among_others():
    cards = "<article><h3>More hills</h3><p>Read on</p></article>" * 3
    assert pages.main_text(f"<div><p>{BODY}</p><p>{BODY}</p></div>{cards}") == f"{BODY} {BODY}"
    assert pages.main_text(f"<article><p>{BODY}</p><p>{BODY}</p></article><div>{BODY}</div>") == f"{BODY} {BODY}"
    assert pages.main_text(f"<article><p>{BODY}</p></article><div>{BODY} {BODY} {BODY}</div>").count(BODY) == 4


def test_pages_in_other_languages_keep_their_text():
    text = "Река течёт к морю, и она так же стара, как холмы, которые стоят у неё на севере этой земли."
    assert pages.main_text(f"<nav><a href=x>Дом</a></nav><div><p>{text}</p><p>Коротко.</p></div><footer>{text}</footer>") == f"{text} Коротко."


@pytest.fixture(scope="module")
def vectors(spark):
    made = np.random.default_rng(2).normal(size=(700, 12)).round(1)
    made[100:300] = made[7]  # many equal vectors, so many ties
    rows = [(k, v.tolist()) for k, v in enumerate(made)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [1.0])]
    return made, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _nearest(made, k):
    scores = made[::20] @ made.T
    return {(q * 20, n + 1): i for q, row in enumerate(scores)
            for n, i in enumerate([i for i in np.lexsort((np.arange(len(row)), -row)).tolist() if i != q * 20][:k])}


def test_exact_search_equals_brute_force(vectors):
    made, table = vectors
    rows = voronoi.usable(table).withColumn("x", F.transform("x", lambda v: F.floor(v * 64).cast("double")))
    found = voronoi.nearest_exact(rows, rows.filter("vec_id % 20 = 0"), 5).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == _nearest(np.floor(made * 64), 5)
    assert voronoi.nearest_exact(rows.limit(0), rows.limit(0), 5).count() == 0


def test_hashed_search_finds_nine_in_ten(vectors):
    made, table = vectors
    made, rows = np.delete(made, slice(100, 300), 0), hamming.usable(table).filter("vec_id not between 100 and 299")
    rows = rows.withColumn("vec_id", F.when(F.col("vec_id") < 100, F.col("vec_id")).otherwise(F.col("vec_id") - 200))
    found = {(r.query_id, r.vec_id) for r in hamming.nearest_hashed(rows, rows.filter("vec_id % 20 = 0"), 10).collect()}
    true = {(q, i) for (q, _), i in _nearest(made, 10).items()}
    assert len(found & true) >= 0.9 * len(true)
    assert hamming.nearest_hashed(rows.limit(0), rows.limit(0), 5).count() == 0


def test_hashed_search_is_exact_where_the_sample_is_the_table(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BLOCK_ROWS", 16)  # entries of the index in several parts
    draw = np.random.default_rng(8)
    made = np.concatenate([np.repeat(draw.normal(size=(1, 12)), 90, 0), draw.normal(size=(110, 12))])
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made)], "vec_id long, x array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in hamming.nearest_hashed(rows, rows.filter("vec_id % 10 = 0"), 7).collect()}
    assert found == {(q, n): i for q in range(0, 200, 10) for n, i in enumerate(
        sorted((i for i in range(200) if i != q), key=lambda i: (-round(float(made[q] @ made[i]), 9), i))[:7], 1)}


def test_hashed_search_fills_queries_far_from_all_clusters(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(20, 16))
    made = np.concatenate([np.repeat(centres, 40, 0) + draw.normal(size=(800, 16)) * 1e-3, draw.normal(size=(8, 16)) * 0.7])
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made)], "vec_id long, x array<double>")
    found = hamming.nearest_hashed(rows, rows.filter("vec_id >= 790"), 10).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(range(790, 808), 10)
    assert {(r.query_id, r["rank"]) for r in found} == {(q, n) for q in range(790, 808) for n in range(1, 11)}


def test_similar_documents_equal_brute_force(docs, texts, monkeypatch):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    top = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    expected = {(k, len(s), top[k]) for k, s in enumerate(sets)}
    assert {tuple(r) for r in similar.similar_documents(docs).collect()} == expected
    monkeypatch.setattr(similar, "BLOCK_SETS", 2)  # neighbourhoods in several parts
    assert {tuple(r) for r in similar.similar_documents(docs).collect()} == expected
    kept = similar.one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(top)
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_sets_too_far_apart_in_size_do_not_meet(spark):
    text = lambda n: " ".join(f"w{k}" for k in range(n + 4))
    sizes = [*range(20, 28), 100, 125, 130, 300, 300]
    docs = spark.createDataFrame([(k, text(n)) for k, n in enumerate(sizes)], "doc_id long, text string")
    held = similar.profiles(docs, np.zeros(0, np.uint64)).withColumn("first", F.array(F.lit(1).cast("long")))
    size = {r.set_id: r.n_shingles for r in held.collect()}
    assert sorted(size, key=size.get) == sorted(size)
    met = {(size[r.near], size[r.set_id]) for r in similar.neighbourhoods(held).collect()}
    assert met == {(20, n) for n in range(20, 28)} | {(100, n) for n in (100, 125, 130)}


def test_sets_that_share_a_few_first_shingles_by_chance_do_not_meet(spark):
    rows = [(10, [1, 2, 3, 14]), (11, [1, 2, 3, 24]), (12, [31, 32, 33, 34]), (12, [31, 32, 33, 34]), (13, [31, 32, 33, 34, 35])]
    held = spark.createDataFrame(rows, "set_id long, first array<long>")
    assert sorted(map(tuple, similar.neighbourhoods(held).collect())) == [(12, 12), (12, 13)]


def test_workers_keep_little_from_task_to_task(spark):
    memo = bpe.WordMemo(len, re.compile("(?!)"))
    memo.of(" ".join(f"w{k}" for k in range(400_000)))
    assert len(memo) <= 150_000
    docs = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = mapped(docs, lambda b: pa.record_batch([pa.array([b.nbytes])], ["size"]), "size long").collect()
    assert sum(r["size"] for r in sizes) >= 30_000_000 and max(r["size"] for r in sizes) < 10_000_000


def test_one_of_each_keeps_rows_without_an_id_and_one_row_an_id(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (3, "g h i j k l"), (4, None), (4, None)]
    kept = similar.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[1], rows[2], rows[4], rows[6]], key=repr)


def test_packing_round_trip(docs, texts, library):
    size, places, held = 256, defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_definition(), size).collect():
        places[r.sequence_id].append((r.offset, r.length))
        held[r.doc_id].append(r)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    total = 0
    for k, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        total, at = total + len(ids), 0
        for r in sorted(held[k], key=lambda r: r.piece):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert len(places) <= -(-total // size) + 3
    assert packing.pack_documents(docs.limit(0), tokenizer_definition()).count() == 0


def test_packed_ids_equal_the_library(texts, library):
    draw = random.Random(7)
    letters = ["a", "th", "É", "ß", "水", "й", "क्", "7", "²", "'ll", "'", "!", "\n", "\t", " ", " ", "  ", "\x1c", "\x85", "\u3000", "😀", "\0", "<|endoftext|>"]
    made = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(500)]
    encode = packing.encoder_for(tokenizer_definition())
    for t in [*filter(None, texts), *made, " " * 1_000_000 + "a", "ab" * 900 + "aab" * 301]:
        assert encode(t) == np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes(), repr(t)[:200]


def test_packing_takes_other_vocabularies(library):
    lower = json.loads(tokenizer_definition()) | {"normalizer": {"type": "Lowercase"}}
    swapped = json.loads(tokenizer_definition())
    swapped["model"]["merges"].reverse()
    for parts in (lower, swapped):
        other, text = Tokenizer.from_str(json.dumps(parts)), "The Other THING, then"
        ids = other.encode(text, add_special_tokens=False).ids
        assert ids != library.encode(text, add_special_tokens=False).ids
        assert packing.encoder_for(json.dumps(parts))(text) == np.array(ids, "<u4").tobytes()


def test_packing_encodes_new_words_faster_than_the_library(library):
    draw = random.Random(9)
    text = " ".join("".join(draw.choices(["th", "er", "on", "in", "ea", "st"], k=6)) for _ in range(40_000))
    encode, seconds = packing.encoder_for(tokenizer_definition()), []
    for work in (encode, lambda t: library.encode(t, add_special_tokens=False).ids):
        start = time.process_time()
        work(text)
        seconds.append(time.process_time() - start)
    assert seconds[0] < seconds[1] / 2


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    assert corpus_pipeline.run(spark, root).count() > 0
