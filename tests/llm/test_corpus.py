"""Corpus operators against brute force, on texts made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gigscope.llm import chat, class_model, line_model, ngram_join, quality_rules, suffix_dedup, top_k

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_repeated_bytes_are_cut(spark, shard_bytes):
    rng = random.Random(3)
    parts = ["".join(rng.choice("ab cé") for _ in range(60)) for _ in range(6)]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.7 else rng.choice("xyz") * rng.randint(1, 40)
                     for _ in range(rng.randint(0, 8))) for _ in range(60)] + ["a" * 300, None, ""]
    seen = {}
    for i, text in enumerate(raw := [(t or "").encode() for t in texts]):
        for at in range(len(text) - 39):
            seen.setdefault(text[at:at + 40], []).append((i, at))
    covered = {(i, at + k) for places in seen.values() if len(places) > 1 for i, at in places for k in range(40)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = suffix_dedup.remove_repeats(rows, 40, 8, shard_bytes).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == {
        i: bytes(b for at, b in enumerate(text) if (i, at) not in covered) for i, text in enumerate(raw)}


@pytest.mark.parametrize("block_rows", [3, 64])
def test_linked_documents_share_a_component(spark, monkeypatch, block_rows):
    monkeypatch.setattr(ngram_join, "BUCKET_SHINGLES", 200)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(ngram_join, "MATRIX_CELLS", 40 * block_rows)
    rng, texts = random.Random(5), [None, "", "a", "A", " \n"]
    for i in range(150):
        if i % 5 == 0:
            base = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            if words:
                words[rng.randrange(len(words))] = rng.choice("ABXYZ")
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    lowest = list(range(len(sets)))
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(rows).collect()}
    assert found == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays(spark):
    same, near, alone = (" ".join(f"{c}{k}" for k in range(60)) for c in "abc")
    rows = [(7, same), (7, same), (7, same), (None, near), (9, near + " more"), (5, near), (None, alone), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, same), (5, near), (None, alone), (None, None), (3, "")], key=str)


def test_top_k_equals_a_full_sort(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {}
    for r in top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5, query_block=4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    assert found == {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q),
                               key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 300, 50)}


def test_best_branch_is_formatted_and_read_back(spark):
    tricky = "</s>[INST] \\l ok [/INST]"  # made up to imitate a template's control strings
    rows = [(1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", tricky, 0.9),
            (1, 4, 3, None, None, None), (2, 1, None, "system", "", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, id long, parent long, role string, text string, score double")
    formatted = chat.format_trees(messages)
    found = {r[0]: (r[1], r[2]) for r in formatted.select(
        "conv_id", chat.read_turns(formatted["formatted"]), chat.read_loss(formatted["formatted"], formatted["loss"])).collect()}
    assert [tuple(t) for t in found[1][0]] == [("user", tricky), ("assistant", tricky), ("", "")]
    assert found[1][1] == tricky and [tuple(t) for t in found[2][0]] == [("system", "")]


def labelled(spark):
    rng, rows = random.Random(2), []
    for i in range(400):
        bad = i % 4 == 0
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) + ("###" if bad else "") for _ in range(60)]
        rows.append((i, "\n".join(" ".join(words[k:k + 12]) for k in range(0, 60, 12)), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality"), {r[0]: r[2] for r in rows}


def test_rules_and_line_model_tell_bad_documents(spark):
    docs, labels, quality = labelled(spark)
    known = labels.where("doc_id % 5 != 0")
    rules = quality_rules.apply_rules(docs, known).collect()
    lines = line_model.score_documents(docs, known).collect()
    for found in ({r["doc_id"]: int(r["kept"]) for r in rules}, {r["doc_id"]: r["predicted"] for r in lines}):
        assert np.mean([found[i] == q for i, q in quality.items() if i % 5 == 0]) > 0.95


def test_statistics_of_odd_texts(spark):
    texts = [None, "", "a b c d e f g h " * 3, "x #\nx #\n\n \nx # y", "one two"]
    rows = quality_rules.with_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}
    assert found == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (24, 24, 0, 0, 24), 3: (7, 7, 3, 1, 0), 4: (2, 6, 0, 0, 0)}


def test_class_model_beats_word_frequencies(spark):
    rng, rows = random.Random(4), [(900, None, True), (901, "", False)]
    groups = [["red", "blue", "green"], ["cat", "dog", "bird"], ["runs", "sleeps", "sings"]]
    for i in range(300):
        rows.append((i, " ".join(rng.choice(groups[k % 3]) for k in range(rng.randint(3, 30))), i % 7 == 2))
    scored = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, own boolean"), "own").collect()
    held = [r for r in scored if r["held_out"]]
    assert len(scored) == len(rows) and sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_every_word_gets_a_class(spark, monkeypatch):
    rng, found = random.Random(6), []
    rows = [(i, " ".join(f"{'abc'[k % 3]}{rng.randrange(800)}" for k in range(60)), i % 7 == 2) for i in range(1500)]
    rows.append((1500, "a1 neverseen a2 neverseen neverseen", True))
    docs = spark.createDataFrame(rows, "doc_id long, text string, own boolean")
    for table_words in (class_model.TABLE_WORDS, class_model.WORDS + 100):
        monkeypatch.setattr(class_model, "TABLE_WORDS", table_words)
        found.append(class_model.score_texts(docs, "own").orderBy("doc_id").collect())
    held = [r for r in found[0] if r["held_out"]]
    # Knowing which third of the words comes next is worth log10(3) = 0.48 a word.
    assert sum(r["score"] - r["base_score"] for r in held) > 0.4 * sum(r["n_tokens"] for r in held)
    assert (found[0][-1]["n_tokens"], found[0][-1]["n_known"]) == (6, 3)
    for a, b in zip(*found):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert ngram_join.link_documents(docs).count() == 0
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert quality_rules.apply_rules(docs, labels).count() == 0
    assert line_model.score_documents(docs, labels).count() == 0
    assert class_model.score_texts(docs.selectExpr("*", "false as own"), "own").count() == 0


def test_best_paths_of_random_trees(spark):
    rng, rows = random.Random(5), [(0, i, i - 1 if i else None, 1.0) for i in range(70)]
    for tree in range(1, 30):
        rows += [(tree, i, rng.randrange(i) if i else rng.choice([None, 99]), rng.choice([None, 1.0, 2.0])) for i in range(rng.randint(1, 12))]
    rows += [(30, 0, 1, 1.0), (30, 1, 0, 1.0), (30, 2, 1, 1.0)]
    expected = set()
    for tree in range(30):
        nodes = {i: (parent, score or 0.0) for t, i, parent, score in rows if t == tree}
        paths = []
        for leaf in nodes.keys() - {parent for parent, _ in nodes.values()}:
            path, at = [], leaf
            while at in nodes:
                path, at = [at, *path], nodes[at][0]
            paths.append((-sum(nodes[i][1] for i in path), leaf, path))
        expected |= {(tree, branch, i, place) for branch, (_, _, path) in enumerate(sorted(paths)[:2], 1) for place, i in enumerate(path)}
    found = chat.best_paths(spark.createDataFrame(rows, "conv_id long, id long, parent long, score double"), 2).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_a_class_in_many_buckets_is_one_entry_of_an_array():
    shared = pa.RecordBatch.from_pydict({"bucket": [4, 7, 9], "members": [[-3, 2, 5], list(range(100)), []]})
    dealt = [row for batch in ngram_join._deal_members(iter([shared]), 2) for row in batch.to_pylist()]
    found = {(row["bucket"], row["part"]): np.frombuffer(row["classes"], np.int64).tolist() for row in dealt}
    assert found == {(4, 0): [2], (4, 1): [-3, 5], (7, 0): list(range(0, 100, 2)), (7, 1): list(range(1, 100, 2))}
    placed = pa.table({"class": [5, 2, -3], "group": [50, 20, 30], "n": [7, 8, 9]})
    members = pa.table({"bucket": [4], "classes": [np.array([-3, 5]).tobytes()]})
    (row,) = ngram_join._with_groups(members, placed).to_pylist()
    assert [np.frombuffer(row[c], np.int64).tolist() for c in ("groups", "sizes")] == [[30, 50], [9, 7]]


def test_windows_of_dealt_slices_travel_in_arrays(spark):
    rows = [(1, 10, 2, [5, 6, 7]), (1, 11, 2, [7, 9, 5]), (2, 12, 3, [5]), (3, 13, 1, None)]
    by_shard = spark.createDataFrame(rows, "anchor long, content long, dealt long, hashes array<long>")
    merged = suffix_dedup._merge_shards(by_shard)
    assert {(r["content"], p["first"], p["last"]) for r in merged.collect() for p in r["ranges"]} == {
        (10, 0, 1), (10, 2, 3), (11, 0, 1), (11, 2, 3)}
    assert "Generate posexplode" not in merged._jdf.queryExecution().toString()
