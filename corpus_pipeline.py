"""Turn raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)``.  All but the last return the
columns of ``docs``.  Each result is written as Parquet and read again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.llm import line_model, ngram_join, quality_rules, queries, suffix_dedup
from gigscope.session import new_run_dir


# Passages of more than 50 words rarely take fewer bytes than this.
PASSAGE_BYTES = 240


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all further columns in one, so that no name clashes with an operator's own."""
    others = [F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(docs.columns)
              if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("whole"), *others).alias("others"))


def unpacked(rows: DataFrame, names: list[str]) -> DataFrame:
    """The columns of the documents that ``packed`` was given."""
    return rows.select(*(F.col(name) if name in ("doc_id", "text") else F.col(f"others.c{k}").alias(name)
                         for k, name in enumerate(names)))


def keep_good_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose lines look good to the quality classifier."""
    judged = line_model.score_documents(packed(docs), queries.read_table(spark, data_dir, "labels"))
    return unpacked(judged.where("predicted = 1"), docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that neither the base limits nor a learned rule reject."""
    judged = quality_rules.apply_rules(packed(docs), queries.read_table(spark, data_dir, "labels"))
    return unpacked(judged.where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, the lowest-numbered document's.

    Rows have keys of their own, as ``doc_id`` may repeat or be null.  The keys are
    written down, so every later read sees the same ones.
    """
    path = new_run_dir(spark, "keyed-documents")
    packed(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path + "/rows")
    keyed = spark.read.parquet(path + "/rows")
    linked = ngram_join.link_documents(keyed.select(F.col("_row").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("_row"), "component_id")
    kept = linked.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return unpacked(keyed.join(kept, "_row", "left_semi"), docs.columns)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that also occur elsewhere out of the texts.

    A character that a cut splits becomes the replacement character.  ``n_chars``,
    if there is one, becomes the length of what is left.
    """
    cut = suffix_dedup.remove_repeats(packed(docs), PASSAGE_BYTES)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    left = unpacked(cut.withColumn("text", text), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack them into training windows."""
    return queries.pack_table(docs)


STAGES = [
    ("quality classifier", keep_good_lines),
    ("quality rules", keep_by_rules),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_spans),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs, path = queries.read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{step}")
        docs = spark.read.parquet(f"{path}/{step}")
    return docs
