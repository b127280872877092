"""Exact and near duplicates and boilerplate lines against brute force. All texts are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from velocitas.llm import exact_dedup, line_dedup, near_dedup
from velocitas.llm.components import connected_components
from velocitas.llm.fingerprints import golomb_decode, golomb_encode

SCHEMA = "doc_id long, text string, source string, id long, chunk string, size string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", 0, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(40))
    out = [None, "", " \n\t", "one two", "ONE  two", "one two three", "Ä b c d e f", "ä b c d e f"]
    passage = " ".join(word() for _ in range(12))
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(8, 90))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy) + (" " + passage if rng.random() < 0.4 else ""))
    return out + out[20:30] + ["word " * 3000]


@pytest.fixture(scope="module")
def changed_copies():
    """Many copies of one text, most of them too different to link, some of which share their changes."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    out = []
    for _ in range(70):
        copy = list(base)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(60)] = f"x{rng.randrange(3)}"
        for _ in range(rng.randrange(1, 5)):
            again = list(copy)
            again[rng.randrange(60)] = f"y{rng.randrange(1000)}"
            out.append(" ".join(again[rng.randrange(4) :]))
    return out


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [7], [0, 2**64 - 1], [3, 4, 5], rng.integers(0, 2**63, 5000)):
        values = np.unique(np.array(values, "uint64"))
        first, *coded = golomb_encode(values)
        assert (golomb_decode(len(values), first, *coded) == values).all()


def test_exact_duplicates_match_brute_force(spark, texts):
    got = {r.id: r for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_key_keeps_one_row(spark):
    rows = exact_dedup.exact_duplicates(spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")).collect()
    assert sorted(r.kept for r in rows) == [False, True]


@pytest.mark.parametrize("table", ["texts", "changed_copies"])
def test_near_duplicates_match_brute_force(spark, table, request):
    texts, sets = request.getfixturevalue(table), []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 50 for i in [*range(50, 60), 100]}


def test_boilerplate_lines(spark):
    rows = [(i, f"menu\nown {i}\n\nfooter {i % 2}") for i in range(20)] + [(20, None), (21, ""), (22, "menu")]
    docs = spark.createDataFrame([(i, t, "site", "old") for i, t in rows] + [(30, "menu\nx", None, "old"), (31, "menu\ny", "small", "old")], "doc_id long, text string, source string, lines_dropped string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_boilerplate_lines(docs, max_share=0.5).collect()}
    assert got[3] == ("own 3\n\nfooter 1", 1)
    assert got[20] == (None, 0) and got[21] == ("", 0)
    assert got[22] == ("menu", 0)  # a page of nothing else is a copy, not furniture
    assert got[30] == ("menu\nx", 0) and got[31] == ("menu\ny", 0)


def test_furniture_on_a_tenth_of_the_pages_goes_from_every_site(spark):
    pages = [(site, i, "\n".join([f"own {i}"] + ["subscribe"] * (i % 100 < 8 + site) + ["good morning"] * (i % 100 >= 95))) for site in range(5) for i in range(200)]
    docs = spark.createDataFrame([(1000 * s + i, t, f"site{s}") for s, i, t in pages], "doc_id long, text string, source string")
    got = [r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()]
    assert not any("subscribe" in t for t in got)
    assert sum("good morning" in t for t in got) == 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert near_dedup.near_duplicates(docs).count() == 0
    assert line_dedup.drop_boilerplate_lines(docs).count() == 0
