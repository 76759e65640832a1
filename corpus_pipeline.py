"""A training corpus from raw documents: screened, deduplicated, decontaminated and packed.

Each stage takes the documents that the one before it kept, as written to
storage, and returns a DataFrame.  All but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmarks import drop_contaminated
from tidemark.llm.components import stored
from tidemark.llm.lines import remove_repeated_lines
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import pack_documents, read_tokenizer
from tidemark.llm.toxicity import drop_toxic, fit_lexicon


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a lexicon learned from the labelled ones scores as toxic."""
    return drop_toxic(docs, fit_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines alike to earlier ones.  Documents that lose every line with a word go."""
    kept = remove_repeated_lines(docs)
    kept = kept.where((F.col("_gone") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("_gone")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokenised documents in training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", reject_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table.  Every stage's result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
