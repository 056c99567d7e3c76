"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last are filters that leave the remaining rows unchanged, including any extra columns. The first stage drops null and
blank texts. Rows with a null ID cannot be identified as duplicates, so both deduplication stages keep them. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.exact_copies import drop_exact_duplicates
from tidewell.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tidewell.llm.language import fit_language_dictionaries, predict_language
from tidewell.llm.quality import drop_low_quality, fit_quality_model
from tidewell.llm.queries import build_packing_plan, read_documents, read_labels
from tidewell.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects based on text, source and the source's language section."""
    model = fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose compression-based language prediction is ambiguous. No-op if none has a language label."""
    dictionaries = fit_language_dictionaries(docs)
    return (
        docs.filter(~predict_language(F.col("text"), dictionaries)["rejected"])
        if dictionaries
        else docs
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
