"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewise.llm import packing, web_archives
from axlewise.llm.decontamination import find_contamination
from axlewise.llm.embedding_dedup import near_duplicate_vectors
from axlewise.llm.frames import store, repartition_if_small, utf8
from axlewise.llm.minhash import MinHash, near_duplicate_groups
from axlewise.llm.quality import QualityModel, fit_quality, score_quality
from axlewise.llm.sharding import shard_by_curve
from axlewise.llm.suffix_dedup import find_repeats
from axlewise.llm.toxicity import fit_toxicity, score_toxicity
from axlewise.sources.datasets import load
from axlewise.sources.files import work_folder

SHARDS = 16
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.7


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return the position of each chunk."""
    return packing.pack_pieces(
        checksummed_pieces(_load_documents(spark, data_dir), tokenizer_file).drop(
            "token_ids"
        )
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at a cosine similarity of at least 0.9, its component and its ``kept`` flag."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to positions in shards of equal row count, clustered by language, source and length."""
    cluster_columns = ["lang", "source", "n_chars"]
    size = (F.length(utf8("text")) + 1).cast("long")
    checksum = F.crc32(utf8("text"))
    documents = load(spark, data_dir, "documents")
    metadata = store(
        documents.select(
            "doc_id", size.alias("size"), checksum.alias("text_crc32"), *cluster_columns
        )
    )
    return shard_by_curve(
        metadata, cluster_columns, SHARDS, ties=["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte spans of the corpus, with a digest of the rest."""
    size = F.length(utf8("text")).cast("long")
    return find_repeats(_load_documents(spark, data_dir)).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the labels is held out from training for evaluation."""
    held_out = _assign_fold(3) == 1
    model = fit_toxicity(
        load(spark, data_dir, "documents"),
        _load_labels(spark, data_dir, "toxic").where(~held_out),
    )
    return _select_predictions(
        score_toxicity(_load_documents(spark, data_dir), model), held_out, MIN_TOXICITY
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. One fifth of the labels is held out from training for evaluation."""
    model = quality_model(load(spark, data_dir, "documents"), data_dir)
    return _select_predictions(
        score_quality(_load_documents(spark, data_dir), model),
        _assign_fold(5) == 0,
        MIN_QUALITY,
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to ZIP-packaged web archives, read them back and return metadata for each record."""
    pages = load(spark, data_dir, "pages")
    archives = web_archives.write_archives(pages, work_folder(spark, folder).path)
    records = web_archives.read_records(web_archives.read_index(archives))
    page_id = F.col("page_id").cast(pages.schema["page_id"].dataType)
    metadata = records.select(
        F.when(F.col("error").isNull(), page_id)
        .otherwise(F.raise_error(F.col("error")))
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return web_archives.resolve_revisits(metadata, "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and summarize the matching items."""
    return find_contamination(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, based on word bigrams, and its ``kept`` flag."""
    return near_duplicate_groups(
        _load_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and chunk ``documents``, adding a checksum of each chunk's token ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    chunks = packing.chunk_documents(documents, tokenizer_file)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``documents`` using the labels in ``data_dir``, excluding the held-out fold."""
    return fit_quality(
        documents,
        _load_labels(documents.sparkSession, data_dir, "quality").where(
            _assign_fold(5) != 0
        ),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def _load_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return load(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(utf8(F.col("doc_id").cast("string"))) % num_folds


def _select_predictions(
    scored: DataFrame, held_out: Column, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
