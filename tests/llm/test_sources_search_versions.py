"""Source comparison, ranked search and fingerprints against brute force over small invented tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import divergence, fingerprints, search

DOCS = "doc_id long, text string, lang string, source string, term string, n string, score int, item long"
SYLLABLES = "an the or in ti re es on ha wh nd ble st ou ing é ß".split()


def texts(rng, n, vocabulary=60, most=80):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(vocabulary)]
    return [", ".join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, k=rng.randint(0, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = texts(rng, 150) + [None, "", "  ", "7 8", "THE the The\0the", "x" * 40_000 + " the", " ".join(["an"] * 30_000)]
    out = [(i, t, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None]), "x", "y", 1, 2) for i, t in enumerate(made)]
    return out + [(900, "", "xx", "lonely", None, None, None, None), (901, "word", "yy", "s1", None, None, None, None),
                  (902, None, "yy", "s2", None, None, None, None), out[3], out[3], (None, made[5], "en", "a", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_divergence(rows, least_docs, most):
    used, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        groups[lang].add(source)
        used[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def rates(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        whole = rates(sum((used[lang, s] for s in sources), Counter()))
        each = {s: rates(used[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(gap(each[s][t], each[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            words = [(-gap(each[s][t], whole[t]), t.encode()) for t in kept if used[lang, s][t] and each[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:most])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("bits", [64, 4])
def test_sources_compared_exactly_also_when_digests_clash(docs, none, rows, bits):
    got = [tuple(r) for r in divergence.source_divergence(docs, digest_bits=bits).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, 10, 10)
    assert divergence.source_divergence(none, digest_bits=bits).count() == 0


def test_many_sources_are_compared_in_blocks(spark, monkeypatch, rows):
    monkeypatch.setattr(divergence, "SOURCES_AT_ONCE", 3)
    many = [(i, r[1], "en", f"s{i % 10}", *r[4:]) for i, r in enumerate(rows)]
    got = {tuple(r) for r in divergence.source_divergence(spark.createDataFrame(many, DOCS), least_docs=3).collect()}
    assert got == expected_divergence(many, 3, 10)


def expected_search(docs, items, k=10):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counted = [(r[0], Counter(re.findall(pattern, lower(r[1] or "")))) for r in docs]
    total, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, count in counted:
            score, pull = 0, 10 + 90 * sum(count.values()) * total // length
            for t in set(re.findall(pattern, lower(text or ""))) & set(count):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * count[t] // (1000 * count[t] + 8 * pull))
            if score:
                scored.append((-score, (doc is not None, doc)))
        out += [(item, i + 1, doc[1], -score) for i, (score, doc) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("block", [4096, 7])
def test_search_equals_scoring_every_document(spark, docs, none, rows, monkeypatch, block):
    monkeypatch.setattr(search, "DOCS_PER_BLOCK", block)
    monkeypatch.setattr(search, "ITEMS_PER_GROUP", 20 if block == 7 else 1024)
    rng = random.Random(12)
    asked = [(i, rows[rng.randrange(150)][1][:200]) for i in range(40)] + [(50, None), (51, "nowhere at all"), (52, ""), (53, "THE"), (None, "the an")]
    items = spark.createDataFrame([(i, t, 5) for i, t in asked], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in search.search(docs, items).collect()]
    assert sorted(got, key=str) == sorted(expected_search(rows, asked), key=str)
    assert search.search(none, items).count() == 0 and search.search(docs, items.limit(0)).count() == 0


def test_differences_equal_those_of_the_passage_sets():
    rng = random.Random(13)
    old = [*texts(rng, 60, 400, 900), "", "", "same", "ab" * 3000, "\0\0\n\n", "é" * 500]
    new = [t[:len(t) * 3 // 4] + u[:len(t) // 4] for t, u in zip(old[:60], old[1:61])] + ["", "x", "same", "ab" * 3001, "\0\n\n", "é" * 400]
    first, second = fingerprints.passages(old), fingerprints.passages(new)
    sets = [[set(d[o == i].tolist()) for i in range(len(old))] for d, o in (first, second)]
    assert fingerprints.differing(first, second, len(old)).tolist() == [len(a ^ b) for a, b in zip(*sets)]
    assert [len(s) for s in sets[0]] == np.bincount(first[1], minlength=len(old)).tolist()


def test_passages_do_not_depend_on_neighbours_and_long_texts_are_cut(monkeypatch):
    rng = random.Random(14)
    made = texts(rng, 5, 300, 2000)
    alone = [fingerprints.passages([t])[0].tolist() for t in made]
    digests, owners = fingerprints.passages(made)
    assert [digests[owners == i].tolist() for i in range(5)] == alone
    monkeypatch.setattr(fingerprints, "PIECE", 1000)
    pieces = fingerprints.passages(made)[1]
    assert all(abs(n - m) <= len(t.encode()) // 250 for n, m, t in zip(map(len, alone), np.bincount(pieces), made))


def test_versions_are_compared(spark):
    rng = random.Random(15)
    base = ". ".join(texts(rng, 4, 300, 300))
    pairs = [(1, base, base, "k"), (2, base, base[:-40] + "something new at the end of it", "k"), (3, None, "", None), (4, "", base, "k"),
             (5, base, texts(random.Random(16), 1, 300, 900)[0], "k"), (1, base, base, "k")]
    frame = spark.createDataFrame(pairs, "doc_id int, text string, other string, near string")
    got = sorted(fingerprints.compare_versions(frame, "text", ["other"]).collect(), key=lambda r: r.doc_id)
    assert [r.near_other for r in got][:2] == [1, 1] and 0.9 < got[2].near_other < 1
    assert [r.near_other for r in got][3:5] == [1, 0] and got[5].near_other < 0.2
    assert got[0].fingerprint == got[0].other_fingerprint == got[2].fingerprint and got[0].near == "k"
    digests = set(fingerprints.passages([pairs[1][1]])[0].tolist()) ^ set(fingerprints.passages([pairs[1][2]])[0].tolist())
    assert set(fingerprints.recover(got[2].fingerprint, got[2].other_fingerprint).tolist()) == digests
    assert fingerprints.recover(got[5].fingerprint, got[5].other_fingerprint) is None
    assert fingerprints.compare_versions(frame.limit(0), "text", ["other"]).count() == 0
