"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage takes a session, the previous stage's output and the data folder. Its result is materialized as Parquet,
so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input schema,
including any extra columns. Null text is treated as empty, long texts are not truncated, null and duplicate ids
are supported, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from claimloom import build_session
from claimloom.llm import jobs
from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.packing import assemble_sequences, pack
from claimloom.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a model trained on the labelled documents in ``sf_dir``."""
    return jobs.train_standard_toxicity_model(spark, sf_dir).keep_clean(
        docs, jobs.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest doc_id per group."""
    return find_exact_duplicates(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint, and keep one row with the smallest doc_id per cluster."""
    return jobs.find_standard_near_duplicates(docs).kept_documents()


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source meets its target. Copies share the same doc_id."""
    return jobs.build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and its position in a sequence."""
    return pack(jobs.build_standard_chunks(docs), jobs.SEQUENCE_CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    assemble_sequences(run(build_session(), data_folder)).write.parquet(output_folder)
