"""Tokenizing, packing, personal data, secrets, toxicity, URLs and vectors. All texts and numbers are made up for the test."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from velocitas.llm import packing, pii, toxicity, url_filter, vector_search, word_lexicon

TEXTS = [None, "", " ", "It's a test, isn't IT? 1234", "a  b\n\nc \t d", "Œuvre naïve — “quoted” ΑΣ 漢字 é", "<|endoftext|> x <|startoftext|>", "the the the " * 500, "end "]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_word_tokenizer_matches_library(spark):
    content = _file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    docs = _docs(spark, TEXTS)
    rows = word_lexicon.encode_and_decode(docs, content, word_lexicon.build_lexicon(docs, content, words=3)).collect()
    for r in rows:
        want = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_lexicon_finds_exactly_its_words():
    entries = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "abs", "tabs", "tab", "é"])}
    lexicon = word_lexicon.Lexicon(word_lexicon.compile_lexicon(entries))
    words = [*entries, b"", b"t", b"absx", b"zz"]
    assert [None if f is None else list(f) for f in lexicon.find(words)] == [*entries.values(), None, None, None, None]
    assert word_lexicon.Lexicon(word_lexicon.compile_lexicon({})).find([b"a"]) == [None]


def test_pieces_hold_the_library_ids(spark):
    content = _file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    rows = packing.tokenize_documents(_docs(spark, TEXTS), content, length=64).orderBy("id", "piece").collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.id == i]
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.length == 64 for r in own[1:]) and own[0].length <= 64


def test_long_white_space_gives_the_same_ids(monkeypatch):
    encoder = packing.ByteEncoder(_file("byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = ["".join(rng.choice([" ", " ", "\n", "\t", "\xa0", "\x1c", "a", "B.", "7"]) for _ in range(60)) for _ in range(500)]
    usual = [encoder.encode(text) for text in texts]
    monkeypatch.setattr(packing, "LONG_BLANK", re.compile(packing.LONG_BLANK.pattern.replace("10000", "2")))
    assert [encoder.encode(text) for text in texts] == usual
    monkeypatch.undo()
    assert len(encoder.encode("a" + " " * 1_000_000 + "b")) > 0


@pytest.mark.parametrize("lengths", [[5] * 7, [12], [7, 7, 7], list(range(1, 12)) * 9])
def test_packing_fills_without_gaps(spark, lengths):
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = packing.pack_pieces(pieces, length=12).collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 12


def test_local_search_empties_a_bin():
    lengths = np.array([6, 3, 5, 4, 4, 2])  # 9, 9 and 6 of 12: swaps can fill two bins
    found = packing.improve(np.array([0, 0, 1, 1, 2, 2]), lengths, 12)
    assert len(set(found)) == 2 and max(np.bincount(found, lengths)) <= 12


def test_personal_data(spark):
    texts = [None, "", "é a@b.com_x@y.org 1.2.3.4 300.1.1.1 +49 (30) 1234-5678.", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "IBAN GB82 WEST 1234 5698 7654 32", "9" * 50_000]
    rows = {r.doc_id: r.personal_data for r in pii.find_personal_data(_docs(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[2]] == [("email", 2, 9), ("email", 9, 17), ("ip", 18, 25), ("phone", 36, 54)]
    assert [(s.kind, s.value) for s in rows[3]] == [("card", "4111 1111 1111 1111")]
    assert [s.kind for s in rows[4]] == ["iban"] and rows[0] == rows[1] == rows[5] == []
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(_docs(spark, texts)).collect()}
    assert masked[2] == "é <EMAIL><EMAIL> <IP> 300.1.1.1 <PHONE>." and masked[0] is None


@pytest.mark.parametrize("after", ["", ".", " BIC: COBADEFF", " Bank", " 2024", " X", " GB82 WEST 1234 5698 7654 32"])
def test_account_numbers_end_where_their_country_says(spark, after):
    # Specimen numbers; the first four characters only look like a Belgian account's.
    text = "BE12 DE89 3704 0044 0532 0130 00" + after
    found = [s for s in pii.find_personal_data(_docs(spark, [text])).first().personal_data if s.kind == "iban"]
    assert [(s.start, s.value) for s in found] == [(5, "DE89 3704 0044 0532 0130 00")] + [(33, after[1:])] * ("GB" in after)
    assert "3704" not in pii.mask_personal_data(_docs(spark, [text])).first().text


def test_toxicity_learns_from_document_labels(spark):
    rng = np.random.default_rng(2)
    calm = lambda: " ".join(rng.choice("river stone cloud meadow garden winter letter simple".split(), 6)) + "."
    rows = [(i, " ".join([calm(), calm(), "You grumblefoo." if i % 3 == 0 else calm(), calm()])) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)] + [(200, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    for r in scored:
        toxic = r.doc_id % 3 == 0 and r.doc_id != 999
        assert (r.toxicity.score >= 0.7) == toxic
        assert [s.sentence for s in r.toxicity.sentences] == (["you grumblefoo."] if toxic else [])


def test_long_clean_texts_are_not_toxic():
    rng = np.random.default_rng(4)
    words = [a + b for a in "ba ke lo mi nu ra se to".split() for b in "lan mer dis fot gur pek".split()]
    calm = lambda n: " ".join(" ".join(rng.choice(words, 6)) + "." for _ in range(n))
    toxic = np.arange(400) % 4 == 0
    texts = [calm(rng.integers(1, 12)) + " You grumblefoo." * int(t) for t in toxic]
    model = toxicity.fit_on_rows(texts, toxic, decision=0.7)
    score = lambda text: model.score(text, model.word_scores())[0]
    assert max(score(calm(n)) for n in (1, 10, 100, 5000)) < 0.7
    assert score(calm(2500) + " You grumblefoo. " + calm(2500)) >= 0.7


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow")]
    urls = [None, "nothing", "http://X.a.NET/en/1?q", "http://ba.net/en/1", "http://net", "ftp://a.net/EN/#x", *[f"http://good.a.net/en/{i}" for i in range(50)], *[f"http://bad.net/buy/{i}" for i in range(50)], "http://good.org/en/7", "http://bad.org/buy/7"]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert [g[:3] for g in got[:6]] == [("", "", None), ("", "", None), ("x.a.net", "/en/1", "a.net/en/"), ("ba.net", "/en/1", "net/"), ("net", "", None), ("a.net", "/EN/", "net/")]
    assert [g[3] for g in got[-2:]] == ["allow", "block"]
    assert all(re.fullmatch("allow|block", g[3]) for g in got)


def test_url_contexts_never_share_counts(spark):
    rng = np.random.default_rng(3)
    urls = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 300)) for _ in range(1200)]
    model = url_filter.fit_url_model(spark.createDataFrame([(u, i % 2 == 0) for i, u in enumerate(urls)], "url string, accepted boolean"))
    _, contexts, grams = url_filter._keys(urls)
    assert len(np.unique(contexts[3])) == len({("\0" * 3 + u)[i : i + 3] for u in urls for i in range(len(u) + 1)})
    assert len(model.keys) > 1 << 20 and np.isin(model.keys, np.concatenate([contexts.ravel(), grams.ravel()])).all()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(600, 8)).astype("float32")
    table[100:300] = table[100]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [1.0])]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", recall=1.0).collect()
    wide = table.astype("float64")
    hits = 0
    for q in range(0, 600, 50):
        score = (wide * wide[q]).sum(1) / np.sqrt((wide**2).sum(1) * (wide[q] ** 2).sum())
        score[q] = -2
        want = np.lexsort([np.arange(600), -np.round(score, 12)])[:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(want.tolist()))
    assert len(found) == 60 and hits >= 54


def _ranks(found):
    return {q: sorted(r.rank for r in found if r.query_id == q) for q in {r.query_id for r in found}}


def test_lonely_vectors_get_all_their_neighbours(spark):
    rng = np.random.default_rng(6)
    # One dense cluster, and single vectors far from it and from each other.
    table = np.concatenate([[1.0] + [0.0] * 15 + 0.05 * rng.normal(size=(1500, 16)), np.eye(16)[1:], -np.eye(16)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(rows, "vec_id % 50 = 0 or vec_id >= 1500", recall=0.5).collect()
    assert _ranks(found) == {q: [1, 2, 3, 4, 5] for q in [*range(0, 1500, 50), *range(1500, 1531)]}


def test_blocks_of_queries_and_vectors_give_the_same_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)))], "vec_id long, embedding array<double>")
    whole = vector_search.nearest_neighbours(rows, "vec_id % 3 = 0").collect()
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    assert sorted(vector_search.nearest_neighbours(rows, "vec_id % 3 = 0").collect()) == sorted(whole)


def test_vectors_without_queries_or_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert vector_search.nearest_neighbours(rows, "vec_id = 7").count() == 0
    assert vector_search.nearest_neighbours(rows.where("vec_id > 2"), "vec_id = 1").count() == 0
    assert _ranks(vector_search.nearest_neighbours(rows, "vec_id = 1").collect()) == {1: [1]}
