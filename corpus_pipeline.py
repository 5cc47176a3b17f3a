"""Clean a corpus and lay it out for training: five stages over the documents table.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it is written as Parquet in the shared
checkpoint folder and read again for the next one, so a lost executor costs no more than its own stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stresslab.llm.decontamination import drop_leaked
from stresslab.llm.mixing import repeat_to_weights
from stresslab.llm.near_duplicates import keep_one_of_each
from stresslab.llm.sharding import shard_documents
from stresslab.llm.toxicity import drop_toxic
from stresslab.session import scratch_path
from stresslab.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("mixing", repeat_to_weights),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents after all stages, with the shard and slot of each row."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
