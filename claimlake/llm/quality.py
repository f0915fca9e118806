"""Quality filtering: reject documents whose statistics are outliers for their language and source.

`with_statistics` computes text statistics, `fit_quality_model` estimates their distribution, and
`apply_quality_model` flags the documents to keep. `evaluate_quality` and `filter_by_quality` run all
three steps.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import join_as_struct, unused_column_name, whole_text
from claimlake.llm.outliers import chi_square_quantile, fit_mcd, squared_distance
from claimlake.llm.words import Words, sizes_to_offsets, mix64
from claimlake.llm.workers import with_arrow_columns
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.sources.scratch import materialize

BASE_RULE_FAILS = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Real data has heavier tails than a normal distribution, so the cutoff is an extreme quantile.
DEFAULT_LEVEL = 1 - 1e-7

# The bytes that each statistic counts. Every UTF-8 code point has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        set(range(256)) - set(string.whitespace.encode()) - set(range(0x80, 0xC0))
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_CLASSES = np.array(
    [[byte in members for members in _COUNTED_BYTES.values()] for byte in range(256)]
)
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


def _arcsine_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the variance-stabilizing arcsine square root transform of a proportion."""
    return f"asin(sqrt({numerator} / ({denominator} + 1)))"


# Maps each feature expression to its scale: the typical variation within any kind of prose.
_FEATURE_SCALES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.08,
    _arcsine_ratio("n_symbols", "word_chars"): 0.03,
    _arcsine_ratio("n_capitals", "word_chars"): 0.04,
    _arcsine_ratio("n_digits", "word_chars"): 0.10,
    _arcsine_ratio("n_punctuation", "word_chars"): 0.04,
    _arcsine_ratio("n_dup_lines", "n_lines"): 0.15,
    _arcsine_ratio("n_repeat_words", "n_words"): 0.15,
}
_FEATURE_VECTOR = f"array({', '.join(f'{feature} / {scale}D' for feature, scale in _FEATURE_SCALES.items())})"


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    hashes, is_complete = words.windows(3)
    text_salts = np.repeat(
        mix64(np.arange(len(words.counts), dtype=np.uint64)), words.counts
    )
    starts = np.flatnonzero(is_complete)
    keys = (hashes ^ text_salts)[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.diff(sizes_to_offsets(is_repeated)[words.bounds])


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    byte_counts, line_counts = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        byte_counts.append(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
        lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts.append((len(lines), len(lines) - len(set(lines))))
    words = Words(texts)
    char_counts = np.array(byte_counts) @ _BYTE_CLASSES
    return [
        words.counts,
        *char_counts.T,
        *np.array(line_counts).T,
        _count_repeated_words(words),
    ]


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the count columns listed in `STATISTICS`, which are all 0 for a null or blank text.

    `word_chars` counts code points in words; capitals, digits and punctuation are ASCII only. Blank
    lines are ignored, and `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words`
    counts words in trigrams that occur more than once in the text, including the first occurrence.
    """
    return with_arrow_columns(
        docs,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        whole_text(text_column),
    )


def fit_quality_model(statistics: DataFrame, min_cohort_size: int = 50) -> DataFrame:
    """Fit a robust location and covariance estimate for each (`lang`, `source`) pair.

    All documents that pass the base rule are used, but feature vectors are deduplicated so that copies
    cannot bias the estimate. A pair with fewer than `min_cohort_size` distinct vectors falls back to the
    estimate for its language, then for the whole corpus. Null is treated as a regular language or source.
    """
    passing = statistics.filter(f"NOT ({BASE_RULE_FAILS})")
    features = materialize(
        passing.selectExpr("lang", "source", f"{_FEATURE_VECTOR} AS vector").distinct()
    )
    cohort_keys = "array(to_json(array(string(lang), string(source))), to_json(array(lang)), '[]')"
    candidates = aggregate(features, ["lang", "source"], size="count(*)").selectExpr(
        "*", f"posexplode({cohort_keys}) AS (breadth, cohort)"
    )
    cohort_sizes = aggregate(candidates, ["cohort"], total="sum(size)")
    eligible = lookup(candidates, cohort_sizes, "cohort").filter(
        f"total >= {min_cohort_size} OR breadth = 2"
    )
    assignments = materialize(
        aggregate(eligible, ["lang", "source"], cohort="min_by(cohort, breadth)")
    )
    assigned_cohorts = assignments.select("cohort").distinct()
    members = lookup(
        features.selectExpr(f"explode({cohort_keys}) AS cohort", "vector"),
        assigned_cohorts,
        "cohort",
        how="semi",
    )
    return materialize(
        lookup(
            assignments, fit_mcd(materialize(members), len(_FEATURE_SCALES)), "cohort"
        )
    )


def apply_quality_model(
    statistics: DataFrame, model: DataFrame, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Add `base_failed`, the Mahalanobis `distance` and the `kept` flag.

    The base rule rejects texts with fewer than 50 words, including null and empty texts, and texts that
    are more than 50% repetition. The rest are kept if their squared distance is within the chi-square
    quantile at `level`, or if the distance is null because the model lacks their (`lang`, `source`) pair.
    """
    max_distance = chi_square_quantile(level, len(_FEATURE_SCALES)) ** 0.5
    model_column = unused_column_name(statistics)
    joined = join_as_struct(
        statistics,
        model,
        {"lang": F.col("lang"), "source": F.col("source")},
        model_column,
    )
    vector_column = unused_column_name(joined)
    squared_distance_sql = squared_distance(
        vector_column,
        f"{model_column}.center",
        f"{model_column}.whitener",
        len(_FEATURE_SCALES),
    )
    scored = joined.withColumn(vector_column, F.expr(_FEATURE_VECTOR)).withColumns(
        {
            "base_failed": F.expr(BASE_RULE_FAILS),
            "distance": F.expr(f"round(sqrt({squared_distance_sql}), 6)"),
        }
    )
    should_keep = F.expr(
        f"NOT base_failed AND coalesce(distance <= {max_distance}, true)"
    )
    return scored.withColumn("kept", should_keep).drop(model_column, vector_column)


def _materialize_statistics(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    return materialize(
        with_statistics(docs).select(
            *passthrough_columns, "lang", "source", *STATISTICS
        )
    )


def evaluate_quality(
    docs: DataFrame, min_cohort_size: int = 50, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `source`, statistics and quality results, without its text."""
    statistics = _materialize_statistics(docs, "doc_id")
    return apply_quality_model(
        statistics, fit_quality_model(statistics, min_cohort_size), level
    )


def filter_by_quality(
    docs: DataFrame, min_cohort_size: int = 50, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Duplicate rows get the same result.

    Statistics are computed twice, which is cheaper than joining the texts to their quality results.
    """
    model = fit_quality_model(_materialize_statistics(docs), min_cohort_size)
    wrapped = docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    return (
        apply_quality_model(with_statistics(wrapped), model, level)
        .filter("kept")
        .select("row.*")
    )
