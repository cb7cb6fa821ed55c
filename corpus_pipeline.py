"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the
last preserve the schema of ``documents``. Usage::

    spark-submit --conf spark.checkpoint.dir=hdfs:///corpus/scratch corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from axlewise.llm import jobs
from axlewise.llm.decontamination import drop_contaminated
from axlewise.llm.frames import store, repartition_if_small
from axlewise.llm.minhash import drop_near_duplicates
from axlewise.llm.packing import pack_pieces
from axlewise.llm.quality import drop_low_quality
from axlewise.llm.suffix_dedup import remove_repeats
from axlewise.session import build_session
from axlewise.sources.datasets import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by their nearest labelled neighbors."""
    return drop_low_quality(
        repartition_if_small(docs), jobs.quality_model(docs, sf_dir), jobs.MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(repartition_if_small(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate substrings of at least 100 bytes, and drop documents left empty."""
    return remove_repeats(repartition_if_small(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return drop_contaminated(
        repartition_if_small(docs), load(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its position and token IDs."""
    packed = pack_pieces(jobs.checksummed_pieces(repartition_if_small(docs)))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
