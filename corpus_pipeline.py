"""Corpus pipeline: run raw documents through four filters, then pack them into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from portledger.llm import stages
from portledger.llm.corpus import read_corpus_table
from portledger.workspace import materialize

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("quality_rules", stages.remove_low_quality),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return each packed chunk's position.

    Each stage's output is materialized as Parquet on the cluster's shared storage and read back by
    the next stage, so losing an executor never causes an earlier stage to be recomputed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
