"""The comparison of sources against a plain count with exact integers. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tableguard.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def expected(rows, least, ranks):
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for (_, _, lang, source, *_), found in zip(rows, words, strict=True):
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    result = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept}
        p, parts = share(own), {"pair": [], "term": []}
        for (other, item), theirs in counts.items():
            if other == lang and item != source:
                q = share(theirs)
                parts["pair"].append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item.encode()))
        q = share(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        parts["term"] = sorted((-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t])[:ranks]
        for part, found in parts.items():
            result |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(found), 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [a + b for a in ("river", "Hill", "Äther", "été", "水") for b in ("", "s", "x", "é", "Q", "zz")]
    made = [(k, " ,1".join(draw.choices(words[: draw.randint(3, 30)], k=draw.randint(0, 40))), draw.choice(["en", "de", None]),
             draw.choice(["a", "b", "ä", "", None, "c"]), "clash", 1) for k in range(150)]
    return [*made, made[3], made[3], (900, None, "en", "empty", None, None), (901, "once only", "xx", "solo", None, None),
            (902, "7 ; 8", "xx", "other", None, None), (903, "long " * 30000, "en", "a", None, None)]


@pytest.mark.parametrize("digest", ["xxhash64(term)", "xxhash64(term) % 7"], ids=["64 bits", "terms that share digests"])
def test_divergence_equals_a_plain_count(spark, rows, digest):
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 3, 5, digest).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 3, 5)


def test_counts_of_terms_are_shuffled_once(spark):
    rows = [("en", "a", "one", 2, 2, 7), ("en", "a", "one", 1, 1, 7), ("en", "b", "one", 5, 1, 7), ("en", "a", "two", 9, 3, 7), ("de", "a", "one", 9, 3, 7)]
    kept = divergence.kept_terms(spark.createDataFrame(rows, "lang string, source string, term string, n long, docs long, digest long"), 4)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, kept.collect())) == [(7, "en", "one", "a", 3, 1), (7, "en", "one", "b", 5, 0)]


def test_no_documents_no_sources(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
