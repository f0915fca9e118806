"""The operators as jobs over a corpus folder, which holds `documents.parquet` and `pages.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.credentials import CERTAIN_KINDS, find_secrets
from claimlake.llm.extraction import extract_main_text
from claimlake.llm.frames import read_table
from claimlake.llm.jaccard import JaccardJoin
from claimlake.llm.languages import fit_language_model, identify_languages
from claimlake.llm.mixing import mix_sources
from claimlake.llm.packing import pack_documents
from claimlake.llm.quality import evaluate_quality
from claimlake.llm.warc import index_captures, read_archives, write_archives
from claimlake.sources.scratch import create_scratch_path


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base rule and cohort outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file or default_tokenizer_file()).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of high-confidence secrets and the spans of all findings.

    Secret values are never included in the output. A high-confidence span covers the full match, so
    for an assignment it starts at the variable name.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    span = "struct(if(x.certain, x.match_start, x.start) AS start, NOT x.certain AS weak, place, x.kind, x.end)"
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return findings.selectExpr(
        "doc_id", f"array_sort(transform(secrets, (x, place) -> {span})) AS secrets"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, x -> x.kind = '{kind}'))) AS n_{kind}"
            for kind in CERTAIN_KINDS
        ),
        f"sha2({format_spans('filter(secrets, x -> NOT x.weak)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).groups()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out <=> true AS held_out",
        "lang_pred",
        "score",
        "size(segments) AS n_segments",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to scratch storage, then read them back and index them. Fail on a corrupt archive."""
    pages = read_table(spark, data_dir, "pages")
    folder = create_scratch_path(spark, "archives")
    write_archives(pages, folder)
    id_type = pages.schema["page_id"].dataType
    captures = index_captures(read_archives(spark, folder, strict=True)).drop("url")
    return captures.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
