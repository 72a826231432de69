"""Encoding and decoding against the tokenizer library. All texts are made up."""

import base64
import hashlib
import random

import pytest
import tiktoken

from tableguard.llm import codec
from tableguard.llm.bpe import WORD_PATTERN
from tableguard.llm.frames import tokenizer_definition


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_definition(name=codec.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks):
    held = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=held, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    letters = ["a", "b", "th", "er", "ß", "é", "水", "河流", "й", "क्", "ไทย", "7", "'s", "'", "!", "\n", "\t", " ", " ", " ", "  ", " ", "\x1c", "\x85", "　", "😀", "\0"]
    made = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(400)]
    return [None, "", " ", "  ", " a", "a ", "a  ", "<|endoftext|>", "x" * 5003, "=" * 70_001, " " * 3000 + "a", "ab" * 900 + "aab" * 301,
            "".join(draw.choices("etaoinsrh", k=3000)), "word other " * 40_000, *made, *made[:9]]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, ranks, library):
    rows = [(k, t, "clash", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, place int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in codec.encoded(docs, ranks).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for k, t in enumerate(texts):
        ids = library.encode_ordinary(t or "")
        assert got[k] == (len(ids), digest(",".join(map(str, ids))), digest(t or "")), repr(t)[:200]
    assert codec.encoded(docs.limit(0), ranks).count() == 0


def test_texts_longer_than_a_slice(texts, ranks, library, monkeypatch):
    monkeypatch.setattr(codec, "SLICE_PARTS", 7)
    monkeypatch.setattr(codec, "SEEN_PARTS", 50)
    monkeypatch.setattr(codec, "BLOCK_BYTES", 40)
    whole, part = codec.Codec(ranks), texts[14:80]
    ids = [""] * len(part)
    for held in codec.slices(part, whole):
        for text, _, more, _ in whole.run(held):
            ids[text] += "," * bool(ids[text]) + more
    assert ids == [",".join(map(str, library.encode_ordinary(t))) for t in part]
