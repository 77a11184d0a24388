"""Hard negatives, fingerprints and token alignment against brute force, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gigscope.llm import hard_negatives, multiset_hash, token_alignment


def test_products_are_exact_at_every_size():
    rng = np.random.default_rng(4)
    for size, length in [(3, 5), (2 ** 12, 1500), (2 ** 26, 64)]:
        a, b = (rng.integers(-size, size + 1, (n, length)) for n in (7, 9))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


@pytest.mark.parametrize("tile", [7, 1024])
def test_hard_negatives_equal_a_full_sort(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(size=4).round(1)]) for i in range(200)]
    rows += [(200 + i, i % 2, [1.0, 1.0, 1.0, 1.0]) for i in range(60)]  # one vector repeated under two labels
    odd = [(900, None, [1.0] * 4), (910, 1, None), (920, 1, [1.0, None] * 2), (930, 1, [float("nan")] * 4), (940, 1, []),
           (None, 1, [1.0] * 4), (950, 1, [2.0, 1.0]), (951, 1, [2.0, 1.0]), (952, 2, [2.0, 0.9])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    vectors = hard_negatives.labelled_vectors(table)
    found = {}
    for r in hard_negatives.mine_hard_negatives(vectors, vectors.where("id % 10 = 0"), 3, 4, anchor_block=6).collect():
        found[r["anchor_id"], r["positive_id"], r["rank"]] = r["negative_id"], r["positive_score"], r["negative_score"]
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows + odd[-3:]}
    expected = {}
    for anchor in (i for i in whole if i % 10 == 0):
        label, vector = whole[anchor]
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in whole.items() if i != anchor and len(v) == len(vector))
        for top, positive, _ in [s for s in scores if s[2] == label][:3]:
            fits = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top]
            for rank, (score, i, _) in enumerate(fits[:4], 1):
                expected[anchor, positive, rank] = i, -top, -score
    assert found == expected and any(key[0] == 950 for key in found)


def test_no_vectors_have_no_negatives(spark):
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))
    assert hard_negatives.mine_hard_negatives(vectors, vectors).count() == 0


def test_fingerprints_add_up_over_paragraphs(spark):
    rng = random.Random(3)
    lines = [" ".join("".join(rng.choice("abcdef") for _ in range(4)) for _ in range(30)) for _ in range(9)]
    texts = ["\n".join(lines[:8]), "\n".join(lines[7::-1]), "\n".join(lines[:6]), "\n".join(lines[6:8]), lines[8], None, "",
             "a", "b", "a" * 100_000, "word " * 50_000, "\n".join(lines[:8]) + "\n"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(20, texts[2], ""), (20, texts[3], "")],
                                 "doc_id long, text string, fingerprint string")
    found = {r[0]: r[1] for r in multiset_hash.fingerprint_texts(rows, ["doc_id"]).collect()}
    assert len(found) == 13 and all(len(v) == multiset_hash.LANES for v in found.values())
    assert found[0] == found[1] == found[20] and found[5] == found[6]
    assert len({tuple(v) for v in found.values()}) == 10
    table = spark.createDataFrame([(found[0], found[2], found[3], found[4])], "a array<smallint>, b array<smallint>, c array<smallint>, d array<smallint>")
    r = table.select(multiset_hash.combined("b", "c"), multiset_hash.without("a", "c"), multiset_hash.likeness("a", "a"),
                     multiset_hash.likeness("a", "b"), multiset_hash.likeness("a", "d"), multiset_hash.as_text("a")).first()
    assert r[0] == found[0] and r[1] == found[2] and r[2] == 1
    # Six of eight paragraphs are 12 of 14 parts; nothing is shared with the last text.
    assert abs(r[3] - 12 / 14) < 0.15 and r[4] < 0.35 and len(r[5]) == 4 * multiset_hash.LANES



def model_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_alignment(text):
    """Tokens of both sides with their byte ranges, from the libraries."""
    a_path, b_path = model_files()
    tokenizer, model = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    tokenizer.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = dict(zip(map(chr, visible), visible)) | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    a = [(i, bytes(symbols[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    return tuple([(i, end - len(x), end) for (i, x), end in zip(side, np.cumsum([len(x) for _, x in side]).tolist())] for side in (a, b))


@pytest.mark.parametrize("chunk", [50, 1 << 20])
def test_alignment_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    texts = [None, "", " ", "   ", "The cat's 12 hats!  They'LL\n\n go ", "né é 中文字 😀\u0085x", "<s> </s> <|endoftext|> <0x41> ▁x", "a" * 3000,
             "unbelievable internationalisation of tokenizers", "The cat sat on the mat. " * 40, "\tx y", "The cat sat on the mat. " * 40]
    texts += ["".join(random.Random(i).choices("ab cdé.,THE \n", k=60)) for i in range(40)]
    sides = [brute_alignment(t or "") for t in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    counts, best = {}, {}
    for pair in (p for found in links for p in found):
        counts[pair] = counts.get(pair, 0) + 1
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    found = token_alignment.count_links(token_alignment.align_texts(docs, *model_files())).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for r, (a, b), own in zip(found, sides, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        assert r["groups"] == ";".join(groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(cuts), len(own))
        assert (r["n_best"], r["count_sum"]) == (sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own))


def test_no_texts_are_aligned_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.count_links(token_alignment.align_texts(docs, *model_files())).count() == 0
