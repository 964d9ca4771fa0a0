"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the previous one kept, as a stored table, and returns the documents it keeps; the last
returns their token ids. ``run`` applies all stages to the ``documents`` table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.llm import bpe, decontaminate, quality_model, quality_rules, simhash
from atopica.plans.common import store
from atopica.session import run_dir


def drop_rejected_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judge_quality(docs, quality_rules.trusted_ids(spark, sf_dir))
    return judged.where("kept").select(*docs.columns)


def drop_rejected_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the byte network does not score as poor. It learns from all documents that have a label."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = quality_model.fit_quality_model(known, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.withColumn("_score", quality_model.quality_score(net, F.col("text")))
    return scored.where(F.col("_score") >= quality_model.KEEP_AT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; ``n_chars`` follows the shortened texts."""
    clean = decontaminate.remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), bpe.read_vocabulary())


STAGES = [
    ("quality rules", drop_rejected_by_rules),
    ("quality classifier", drop_rejected_by_model),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each stage's result."""
    path = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{path}/stage-{n}")
    return docs
