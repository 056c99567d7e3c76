"""Queries that run each operator with production settings on a folder's ``documents``, ``labels`` and ``embeddings``.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.cross_entropy import cross_entropy_difference
from tidewell.llm.exact_copies import group_exact_duplicates
from tidewell.llm.frames import broadcast_if_small
from tidewell.llm.jaccard import SimilarityConfig, find_similar_components
from tidewell.llm.language import fit_language_dictionaries, identify_languages
from tidewell.llm.licenses import scan_licenses
from tidewell.llm.neighbours import NNDescentConfig, find_near_duplicate_vectors
from tidewell.llm.packing import SequenceCapacity, tokenize_and_chunk, pack_chunks
from tidewell.llm.quality import fit_quality_model, score_quality
from tidewell.llm.segmentation import encode_documents, load_bpe_model
from tidewell.llm.toxicity import fit_toxicity, score_toxicity
from tidewell.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source`` and any additional columns."""
    return spark.read.parquet(table_path(folder, "documents"))


def read_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read column ``name`` of the labels table as ``doc_id, label``."""
    return spark.read.parquet(table_path(folder, "labels")).select(
        "doc_id", F.col(name).alias("label")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the quarter excluded from training for evaluation."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_dictionaries(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.9 on three-word shingles)."""
    return find_similar_components(
        read_documents(spark, folder), SimilarityConfig(words=3, percent=90)
    )


def dropout_segmentations(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and flag whether they decode back to its text."""
    model = load_bpe_model(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    return encode_documents(read_documents(spark, folder), model, dropout=0.1)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licences mentioned in each document and their positions."""
    return scan_licenses(read_documents(spark, folder))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's near-duplicate edges and group within its label (cosine similarity >= 0.93)."""
    return find_near_duplicate_vectors(
        spark.read.parquet(table_path(folder, "embeddings")),
        NNDescentConfig(threshold=0.93),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as the one to keep."""
    return group_exact_duplicates(read_documents(spark, folder), keep="largest")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity probability. ``held_out`` flags the third reserved for evaluation."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(1, 3)
    model = fit_toxicity(
        documents, read_labels(spark, folder, "toxic").filter(~held_out)
    )
    scored = score_toxicity(documents, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being high quality. ``held_out`` flags the fifth reserved for evaluation.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents = read_documents(spark, folder)
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        documents, read_labels(spark, folder, "quality").filter(~held_out)
    )
    scored = score_quality(documents, model, host=F.col("source"), path=F.col("lang"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "kept",
        "evidence",
        "host_rate",
        "path_rate",
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's bigram cross-entropy under the high-quality subset minus that under the full corpus."""
    target_labels = read_labels(spark, folder, "quality").filter("label = 1").distinct()
    documents = read_documents(spark, folder).select("doc_id", "text")
    return cross_entropy_difference(
        documents.join(broadcast_if_small(target_labels), "doc_id", "left"),
        F.col("label") == 1,
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_documents(spark, folder), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        documents,
        _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SequenceCapacity(SEQUENCE_TOKENS),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _resolve_tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
