"""From raw documents to packed token sequences, one written table after another.

``run`` applies ``STAGES`` in order. Each stage works on all that the one before
it kept, written as Parquet and read again, so a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.decontamination import without_contaminated
from tideline.llm.near_duplicates import keep_one_of_each_group
from tideline.llm.packing import pack
from tideline.llm.quality_classifier import good_documents
from tideline.llm.queries import table, tokenizer_file
from tideline.llm.repeated_passages import without_repeats
from tideline.llm.tables import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts lose passages that other places have too; their lengths follow."""
    name = max(docs.columns, key=len) + "_cut"  # longer than any column's name, so it is a new one
    cut = without_repeats(docs, whole_characters=True, result=name)
    removed = F.col(f"`{name}`.n_removed") > 0
    text = F.when(removed, F.decode(f"`{name}`.kept", "UTF-8")).otherwise(F.col("text"))
    shorter = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(removed, F.length("text"))
                                     .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
