"""Readers for the Parquet tables the jobs start from, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigscope import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres")


def artist_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_terms")


def term_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_files")


def event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_pages")


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")
