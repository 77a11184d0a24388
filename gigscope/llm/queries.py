"""Each corpus operator applied to a whole table under a data folder, with digests of what it produced."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.llm import (byte_bpe, chat, class_model, hard_negatives, line_model, multiset_hash, ngram_join, packing,
                          quality_rules, suffix_dedup, token_alignment, token_files, top_k)
from gigscope.session import new_run_dir

END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files, read them back and give each document's place and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "token-files")
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), END_ID, partitions)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with byte-level BPE; digests of the ids and of the decoded bytes."""
    coded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens; one row per piece with its place and checksum."""
    return pack_table(read_table(spark, data_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repeated_spans_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every byte string of 400 bytes or more that occurs twice out of all documents; what is left of each."""
    cut = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents that share three quarters of their five-word shingles; the component of each."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all others."""
    vectors = top_k.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors, vectors.where("id % 100 = 0"), 10)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, text under the loss mask and length of each."""
    formatted = chat.format_trees(chat.chains(conversations))
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss(F.col("formatted"), F.col("loss")).alias("learnt"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def id_remainder(divisor: int) -> Column:
    """A stable fold number from a document's id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by learned threshold rules on their statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs, read_table(spark, data_dir, "labels")).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return class_model.score_texts(docs.withColumn("held_out", id_remainder(7) == 2), "held_out")


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality by their lines, learning from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(id_remainder(5) != 0)
    return line_model.score_documents(docs, labels).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector: five for each of its five best vectors of the same label."""
    vectors = hard_negatives.labelled_vectors(embeddings)
    return hard_negatives.mine_hard_negatives(vectors, vectors.where("id % 100 = 0"))


def compared_fingerprints(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited versions of them, and how alike they and their neighbours are.

    ``docs`` has ``doc_id`` and ``text``; ``edited`` has them too, the neighbour as
    ``next_id``, and columns that are returned with the result.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "fingerprints")
    keys = [c for c in edited.columns if c != "text"]
    multiset_hash.fingerprint_texts(docs, ["doc_id"]).write.parquet(f"{path}/whole")
    multiset_hash.fingerprint_texts(edited, keys).withColumnRenamed("fingerprint", "edited").write.parquet(f"{path}/edited")
    whole, changed = spark.read.parquet(f"{path}/whole"), spark.read.parquet(f"{path}/edited")
    following = whole.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))
    return whole.join(changed, "doc_id").join(following, "next_id").select(
        *keys, multiset_hash.as_text("fingerprint").alias("fingerprint"),
        multiset_hash.as_text("edited").alias("edited_fingerprint"),
        multiset_hash.likeness("fingerprint", "edited").alias("near_edited"),
        multiset_hash.likeness("fingerprint", "following").alias("near_next"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers over all documents: groups, links and how common each document's id pairs are."""
    aligned = token_alignment.align_texts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                          tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
