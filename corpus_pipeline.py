"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous stage, which is materialized first.
All stages process untruncated text and return empty output for empty input. All but the last pass
extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.credentials import redact_secrets
from claimlake.llm.frames import read_table, ensure_parallelism
from claimlake.llm.jaccard import drop_near_duplicates
from claimlake.llm.mixing import mix_sources
from claimlake.llm.packing import pack_documents
from claimlake.llm.quality import filter_by_quality
from claimlake.llm.queries import default_tokenizer_file
from claimlake.session import build_session
from claimlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source.

    Null and empty texts count as short. A null language or source forms its own group, and
    duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null IDs sort last, and duplicate rows are kept once. Documents with no words are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and recompute `n_chars` (0 for null text). No documents are dropped."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.expr("bigint(coalesce(length(text), 0))")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighting each by the square root of its size. Upsampled documents keep their IDs.

    A null source forms its own group, and sources with no text are dropped. Identical rows are
    sampled the same number of times.
    """
    return mix_sources(docs, copy=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token IDs and their checksum.

    Null or empty text yields only the EOS token. Rows sharing an ID, including null, are numbered by `copy`.
    """
    return pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents.parquet` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = ensure_parallelism(materialize(stage(spark, docs, sf_dir)))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
