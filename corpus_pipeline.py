"""A training corpus from raw documents: clean, deduplicated, decontaminated, mixed and sharded.

Each stage takes the documents that the one before it kept and returns a DataFrame, which is
written as Parquet and read again for the next. All but the last return the columns of the input;
the last adds each document's shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import without_benchmark_passages
from orderlake.llm.mixing import mixed_documents
from orderlake.llm.near_duplicates import without_near_duplicates
from orderlake.llm.sharding import sharded_documents
from orderlake.llm.toxicity import without_toxic_documents
from orderlake.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return without_toxic_documents(docs, labels, spark.read.parquet(f"{source_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deal the mix into shards of near equal size."""
    return sharded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
