"""The corpus pipeline, stage by stage and as a whole, on texts made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def prose(rng, n, letters="abcdefghijklmnop"):
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(n)]
    return "\n".join(" ".join(words[k:k + 12]) + "." for k in range(0, n, 12))


def tables(spark, folder, n):
    rng, rows = random.Random(8), []
    for i in range(n):
        text = prose(rng, 120)
        rows.append((i, text if i % 4 else text.replace(" ", " ## $$ "), "en", "x", len(text), int(bool(i % 4))))
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality int"
    table = spark.createDataFrame(rows, schema)
    table.drop("quality").write.parquet(f"{folder}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_repeated_passages_of_fifty_words_go(spark):
    rng = random.Random(1)
    passages = [" ".join(prose(rng, n).split()) for n in (51, 55, 60)]
    texts = [prose(rng, 150) + "\n" for _ in range(30)]
    planted = [text + (passages[i % 3] + "\n" if i < 12 else "") + str(i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(planted)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    found = corpus_pipeline.cut_repeated_spans(spark, docs, "").orderBy("doc_id").collect()
    for i, r in enumerate(found):
        left = planted[i] if i >= 12 else r["text"]
        assert r["text"] == left and r["n_chars"] == len(left)
        assert i >= 12 or len(r["text"]) <= len(texts[i]) + 4 and r["text"].startswith(texts[i][:-9])  # neighbours may match too


def test_stages_keep_columns_that_share_an_operators_names(spark, tmp_path):
    tables(spark, str(tmp_path), 80)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn("text", F.when(F.col("doc_id") != 5, F.col("text")))
    for name in ("score", "features", "_s", "kept", "n_words", "_row", "spans", "n_bytes", "others", "a b", "class"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        for r in found.collect():
            assert all(r[name] == f"{name}{r['doc_id']}" for name in ("score", "_s", "kept", "_row", "spans", "others", "a b"))


def test_whole_run_on_small_and_empty_tables(spark, tmp_path):
    rows = tables(spark, str(tmp_path / "some"), 160)
    found = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    kept = {r["doc_id"] for r in found}
    good = {r[0] for r in rows if r[5]}
    assert len(kept & good) > 0.9 * len(good) and len(kept - good) < 0.1 * len(rows)
    tables(spark, str(tmp_path / "none"), 0)
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
