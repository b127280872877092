"""Line-wise quality rules, the Merkle manifest and the conversation trie, each against a plain version."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from velocitas.llm import line_quality, merkle, prefix_trie, queries

# Sentences made up for these tests.
PROSE = "The river rose slowly through the night and by morning it had reached the lower fields."


def judged(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_quality.judge_lines(docs).orderBy("doc_id").collect()
    return [row["line_quality"] for row in rows]


def test_failed_lines_are_cut_and_documents_that_lose_much_are_rejected(spark):
    menu = "Home | News | Sport | Contact | About us"
    prose = [PROSE, "Nobody on the farm had seen water so high since the old bridge was taken down.", "They moved the sheep before noon, and waited."]
    mostly_good = "\n".join([menu, *prose, "We use cookies."])
    mostly_menu = "\n".join([prose[0], " | ".join(f"Section{n}" for n in range(30))])
    good, bad = judged(spark, [mostly_good, mostly_menu])
    assert good["kept"] and good["cut_lines"] == ["menu", "furniture"]
    assert good["text"] == "\n".join(prose)
    assert not bad["kept"] and not bad["base_failed"] and bad["lost_share"] > 0.3


def test_odd_texts_have_a_defined_report(spark):
    long = " ".join(f"word{n}" for n in range(200_000)) + "."
    none, empty, blank, short, long = judged(spark, [None, "", " \n\t\r\n", "Too short.", long])
    for report in (none, empty, blank):
        assert (report["n_words"], report["word_chars"], report["base_failed"], report["kept"]) == (0, 0, True, False)
    assert short["n_words"] == 2 and short["base_failed"]
    assert long["n_words"] == 200_000 and long["kept"]
    assert judged(spark, []) == []


def test_counts(spark):
    text = "a # b\na # b\n\n\nA $x\x1cé"
    (report,) = judged(spark, [text])
    assert (report["n_words"], report["word_chars"], report["n_symbols"], report["n_dup_lines"]) == (8, 11, 3, 1)


def test_repeated_words_equal_a_count_of_all_runs():
    rng = random.Random(3)
    for _ in range(400):
        words = [rng.choice("ab") for _ in range(rng.randrange(50))]
        words += words[rng.randrange(len(words) + 1) :]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) for k in range(8) if runs[tuple(words[i : i + 8])] > 1}
        assert line_quality.repeated_words(words) == len(covered)


def plain_tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        level = levels[-1]
        levels.append([sha256("".join(level[i : i + 8]).encode()).hexdigest() for i in range(0, len(level), 8)])
    return levels


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {None: 9, "": 1, "é": 70, "b": 4100}])
def test_manifest_equals_a_plain_tree_and_detects_changes(spark, sizes):
    rows = [(n, group, f"{group}{n}") for group, size in sizes.items() for n in range(size)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, body string").withColumn("leaf", merkle.row_digest("doc_id", "body"))
    found = merkle.build_manifest(docs).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof")))
    found = found.withColumn("forged", merkle.fold_proof(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert len(found) == len(rows)

    leaves = defaultdict(list)
    for row in sorted(found, key=lambda r: r["doc_id"]):
        leaves[row["lang"]].append(row["leaf"])
    subroots = {g: plain_tree(leaves[g])[-1][0] for g in sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))}
    root = plain_tree(list(subroots.values()))[-1][0]
    for row in found:
        assert (row["subroot"], row["root"], row["folded"]) == (subroots[row["lang"]], root, root)
        assert row["forged"] != root


def test_manifest_of_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.build_manifest(empty).collect() == []
    # Null and repeated keys, repeated rows, and columns named like those of the operator.
    rows = [(None, None, "x", 1), (None, None, "x", 2), (7, None, "y", 3), (7, None, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, body string, place int").withColumn("leaf", merkle.row_digest("doc_id", "body"))
    docs = docs.withColumns({"row": F.lit(1), "tree": F.lit("t"), "root": F.lit("old")})
    found = merkle.build_manifest(docs).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["place"] for r in found) == [1, 2, 3, 4]
    assert all(r["folded"] == r["root"] for r in found) and len({r["root"] for r in found}) == 1


def test_row_digest_tells_null_from_text_and_keeps_columns_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "abc")], "a string, b string")
    digests = [r[0] for r in rows.select(merkle.row_digest("a", "b")).collect()]
    assert digests[0] == sha256(b"2:ab1:c").hexdigest() and digests[2] == sha256(b"-3:abc").hexdigest()
    assert len(set(digests)) == 5


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = {}
    for start, own in members.items():
        below = [other for other in members if other[: len(start)] == start]
        children = [other for other in below if len(other) == len(start) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in below if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(start))))
        parent = min(members[start[:-1]]) if start else None
        rows[min(own), len(start)] = (parent, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest())
    return rows


def trie(spark, rows, **kwargs):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = queries.conversation_trie(turns, **kwargs).collect()
    result = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found}
    assert len(result) == len(found)
    return result


def test_trie_equals_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_TOGETHER", 5)
    rng = random.Random(5)
    # Made-up chats over three short texts, so that many start alike; one is very long.
    chats = {c: [("user", rng.choice(["a", "bb", "ccc"])) for _ in range(rng.randrange(1, 5))] for c in range(80)}
    chats[41] = chats[40] + [("bot", "dddd")] * 300
    rows = [(c, n, *turn) for c, turns in chats.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert trie(spark, rows) == plain_trie(chats)


def test_trie_of_odd_conversations(spark):
    # Made-up turns: null order, role, text and id, a repeated row, and a conversation without turns.
    rows = [(1, 5, "u", "x"), (1, None, None, None), (2, None, "", ""), (2, 5, "u", "x"), (2, 5, "u", "x"), (None, 1, "u", "x")]
    more = spark.createDataFrame([(0,), (1,)], "conv_id long")
    want = {0: [], 1: [("", ""), ("u", "x")], 2: [("", ""), ("u", "x"), ("u", "x")]}
    assert trie(spark, rows, conversations=more) == plain_trie(want)
    assert trie(spark, []) == {}
