"""Token files, byte-level BPE and packing against the tokenizer libraries, on texts made up for the tests."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gigscope.llm import byte_bpe, packing, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["The cat's 12 hats!  They'LL\n\n go ", None, "", "   ", "né é 中文字 😀\u0085x", "İstanbul ΑΣ ß 'tis ''s",
         "<|endoftext|>", "a" * 9000, "word " * 6000, "The cat's 12 hats!  They'LL\n\n go "]


def file_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name):
    tokenizer = Tokenizer.from_file(file_of(name))
    tokenizer.encode_special_tokens = True
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.mark.parametrize("highest", [2, 300, 50_000, 2 ** 32])
def test_packed_words_round_trip(highest):
    rng = np.random.default_rng(highest)
    lengths = rng.integers(0, 900, 30)
    values = rng.integers(0, highest, lengths.sum()).astype(np.uint64)
    values[::97] = 2 ** 63 + 5
    offsets = np.append(0, np.cumsum(lengths))
    words, starts, first = token_files.pack(values, offsets)
    blocks = np.diff(first)
    within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    sizes = np.minimum(token_files.BLOCK, np.repeat(lengths, blocks) - within * token_files.BLOCK)
    assert (token_files.unpack(words, starts[:-1], sizes) == values).all()


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    for name, rows in (("full", docs), ("none", docs.limit(0))):
        path = str(tmp_path / name)
        token_files.write_token_files(rows, path, file_of("byte_bpe_50k.json"), 2, 3)
        found = token_files.read_token_files(spark, path).orderBy("start").collect()
        want = expected("byte_bpe_50k.json") if name == "full" else []
        assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == want
        assert [r["start"] for r in found] == np.cumsum([0] + [len(w) for w in want])[:-1].tolist()


def test_byte_bpe_equals_the_library_and_decodes(docs):
    with open(file_of("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_texts(docs, file_of("byte_bpe_50k.tiktoken")).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_pieces_fill_windows_without_gaps(docs):
    rows = packing.pack_pieces(packing.cut_documents(docs, file_of("word_bpe_49k.json"), 2, 64), 64).collect()
    want = expected("word_bpe_49k.json")
    for i, ids in enumerate(want):
        own = sorted((r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows if r["doc_id"] == i)
        assert [x for _, piece in own for x in piece] == ids
    windows = {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in windows.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_lengths_outside_the_window_have_no_place(spark):
    rows = spark.createDataFrame([(None,), (0,), (9,), (3,), (5,)], "length long")
    placed = {r["length"]: r["sequence_id"] for r in packing.pack_pieces(rows, 8).collect()}
    assert placed == {None: None, 0: None, 9: None, 3: 0, 5: 0}
