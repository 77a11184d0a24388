"""Whole-table queries and their digests against plain Python, on tables made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from gigscope.llm import line_model, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and the texts by document id."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 8))) for _ in range(60)] + ["#a", "<b>", "C|d", "$"]
    shared = " ".join(rng.choice(words) for _ in range(130))
    texts = {3: None, 4: "", 7: " \n\t", 9: "one", 11: shared, 12: shared, 13: shared + " end"}
    for i in range(20, 120):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 9))]
        if i % 3 == 0:
            lines += rng.choices(lines, k=4)
        if i % 10 == 0:
            lines.insert(1, shared)
        texts[i] = "\n".join(lines)
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 != 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: text or "" for i, text in texts.items()}


def fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def little(ids):
    return np.array(ids, "<u4").tobytes()


def library_ids(texts, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def test_rule_statistics(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in queries.rule_verdicts(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and not (r.base_failed and r.kept)


def test_token_digests(spark, corpus):
    folder, texts = corpus
    ids, start = library_ids(texts, "byte_bpe_50k.json"), 0
    files = {r.doc_id: r for r in queries.token_id_files(spark, folder).collect()}
    coded = {r.doc_id: r for r in queries.byte_bpe_round_trip(spark, folder).collect()}
    links = {r.doc_id: r for r in queries.token_links(spark, folder).collect()}
    assert files.keys() == coded.keys() == links.keys() == texts.keys()
    for i in sorted(texts):
        own = [*ids[i], 2]
        assert (files[i].start, files[i].n_tokens, files[i].ids_crc32) == (start, len(own), zlib.crc32(little(own)))
        start += len(own)
        assert (coded[i].n_tokens, coded[i].ids_sha256) == (len(ids[i]), hashlib.sha256(little(ids[i])).hexdigest())
        assert coded[i].decoded_sha256 == hashlib.sha256(texts[i].encode()).hexdigest()
        assert (links[i].groups_sha256 == "") == (links[i].n_a == 0) and links[i].n_links == links[i].n_a + links[i].n_b - links[i].n_groups
        assert bool(links[i].n_a) == bool(texts[i])


def test_packed_pieces(spark, corpus):
    folder, texts = corpus
    ids = {i: [*own, 2] for i, own in library_ids(texts, "word_bpe_49k.json").items()}
    pieces = sorted((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in queries.packed_documents(spark, folder).collect())
    ends = dict.fromkeys(texts, 0)
    for i, start, length, crc, total in pieces:
        assert start == ends[i] and total == len(ids[i]) and crc == zlib.crc32(little(ids[i][start:start + length]))
        ends[i] += length
    assert ends == {i: len(own) for i, own in ids.items()}


def test_repeated_spans(spark, corpus):
    folder, texts = corpus
    raw, places = {i: text.encode() for i, text in texts.items()}, {}
    for i, text in raw.items():
        for at in range(len(text) - 399):
            places.setdefault(text[at:at + 400], []).append((i, at))
    removed = {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(400)}
    assert removed
    for r in queries.repeated_spans_removed(spark, folder).collect():
        gone = [(r.doc_id, at) in removed for at in range(len(raw[r.doc_id]))]
        kept = bytes(b for b, cut in zip(raw[r.doc_id], gone) if not cut)
        spans = sum(cut and not before for before, cut in zip([False, *gone], gone))
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(gone), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_language_model_base(spark, corpus):
    folder, texts = corpus
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text)), None] for i, text in texts.items()}
    counts = Counter(t for i, own in tokens.items() if fold(i, 7) != 2 for t in own)
    total = sum(counts.values())
    found = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_line_scores(spark, corpus):
    folder, texts = corpus
    rows = queries.line_quality_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: fold(i, 5) == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(5)
    lengths = [1, 4, 2, 6, 1]
    first, moves = np.append(0, np.cumsum(lengths)), rng.normal(size=(2, 2))
    scores = rng.normal(size=first[-1]) * 2
    single, pairs = line_model.chain_marginals(scores, moves, first)
    for start, end in zip(first, first[1:]):
        weights = {states: math.exp(sum(s * x for s, x in zip(states, scores[start:end])) + sum(moves[a, b] for a, b in zip(states, states[1:])))
                   for states in product((0, 1), repeat=end - start)}
        total = sum(weights.values())
        for k in range(end - start):
            assert math.isclose(single[start + k], sum(w for s, w in weights.items() if s[k]) / total)
            for a, b in product((0, 1), repeat=2) if k else ():
                assert math.isclose(pairs[start + k, a, b], sum(w for s, w in weights.items() if s[k - 1:k + 1] == (a, b)) / total)
