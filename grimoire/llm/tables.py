"""Reading corpus tables and writing the intermediate tables of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.session import run_folder

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """df written to the shared folder and read back, so that later steps and retries start there."""
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def drawn(*columns: str, seed: int) -> Column:
    """A number above 0 and up to 1 for each row, evenly spread and the same in every run."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) + 1) / float(2**53)


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but blanks; 0 for null."""
    marks = F.regexp_replace(text, r"[^ \t-\r]+", "w")
    return F.coalesce(F.length(F.translate(marks, BLANKS, "")), F.lit(0)).cast("long")
