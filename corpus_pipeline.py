"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  Stages take the session, the
documents so far and the folder of the source tables, and return documents again;
the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.lines import drop_repeated_lines
from amity.llm.mixing import mix_sources
from amity.llm.packing import default_tokenizer, pack_examples
from amity.llm.quality import resample
from amity.llm.simhash import near_duplicates
from amity.workspace import checkpoint_root, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality sample keeps."""
    judged = resample(docs, read_table(spark, folder, "labels"))
    return docs.join(judged.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return drop_repeated_lines(docs).drop("_dropped").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def repeat_by_source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the source mix takes it."""
    return (mix_sources(docs).where("_mix.copies > 0")
            .withColumn("_mix", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_mix.copies"))))
            .select(*docs.columns))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their ids and their place in a training sequence."""
    # the workers also hold what earlier stages left in memory
    return pack_examples(docs, default_tokenizer(), remembered=600_000)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", repeat_by_source_mix),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` through all stages, each written and read again."""
    out = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
