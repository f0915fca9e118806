"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, so the highest-scoring contiguous region of a page has
dense text and little markup. Weights are learned from labelled pages. A page counts as labelled if it has
exactly one `<article>`, and any page can be labelled manually by wrapping its main text in one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import stratified_sample, whole_text
from claimlake.llm.markup import (
    FURNITURE_WORDS,
    INLINE_TAGS,
    LINK_WORDS,
    TEXT_BLOCK_TAGS,
    WORDS,
    Token,
    tokenize,
)
from claimlake.llm.workers import vectorize_row_function, with_arrow_columns

# Prior probability that a word or tag belongs to the main text.
_WORD_PRIORS = {WORDS: 0.9, LINK_WORDS: 0.1, FURNITURE_WORDS: 0.001}
_TAG_PRIORS = {
    **dict.fromkeys(INLINE_TAGS, 0.99),
    **dict.fromkeys(TEXT_BLOCK_TAGS, 0.96),
    "a": 0.9,
}
_CONTAINER_PRIOR = 0.4
_PRIOR_TOKENS = 50
_FULL_TAG_COST = 4.0
_MIN_WEIGHT = 1e-4
_MAX_STEP_SIZE = 0.25


def _estimate_weight(
    feature: str, main_count: float = 0, total_count: float = 0
) -> float:
    """Weight a word by its probability of being main text; penalize a tag by its probability of being outside it."""
    prior = _WORD_PRIORS.get(feature) or _TAG_PRIORS.get(
        feature[1:-1], _CONTAINER_PRIOR
    )
    probability = (main_count + prior * _PRIOR_TOKENS) / (total_count + _PRIOR_TOKENS)
    return (
        probability if feature in _WORD_PRIORS else _FULL_TAG_COST * (probability - 1)
    )


class Weights(dict[str, float]):
    """Maps features to weights. Features not seen in training fall back to the prior for their type."""

    def __missing__(self, feature: str) -> float:
        return _estimate_weight(feature)


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm), empty if no score is positive."""
    best_sum = 0.0
    region = (0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = (start, position + 1)
    return region


def _predict_region(tokens: Sequence[Token], weights: Weights) -> tuple[int, int]:
    return find_max_subarray(
        [weights[token.feature] * token.amount for token in tokens]
    )


def _expand_to_blocks(tokens: Sequence[Token], start: int, end: int) -> tuple[int, int]:
    while 0 < start < end and tokens[start - 1].text is not None:
        start -= 1
    while start < end < len(tokens) and tokens[end].text is not None:
        end += 1
    return start, end


def main_text(html: str, weights: Weights) -> str:
    """Return the text blocks that overlap the highest-scoring region, one per line, excluding boilerplate."""
    tokens = tokenize(html)
    texts = (
        token.text
        for token in tokens[
            slice(*_expand_to_blocks(tokens, *_predict_region(tokens, weights)))
        ]
    )
    blocks = (
        "".join(group)
        for is_text, group in groupby(texts, lambda text: text is not None)
        if is_text
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _find_labelled_region(tokens: Sequence[Token]) -> tuple[int, int] | None:
    word_indices = [
        i
        for i, token in enumerate(tokens)
        if token.article and token.text and token.amount
    ]
    return (
        (word_indices[0], word_indices[-1] + 1)
        if len({tokens[i].article for i in word_indices}) == 1
        else None
    )


def _count_features(tokens: Sequence[Token]) -> Counter[str]:
    counts: Counter[str] = Counter()
    for token in tokens:
        counts[token.feature] += token.amount
    return counts


def _update_weights(
    weights: Weights, labelled: Sequence[Token], predicted: Sequence[Token]
) -> None:
    """Apply a passive-aggressive update favouring the labelled region over the predicted one, preserving signs."""
    count_diffs = _count_features(labelled)
    count_diffs.subtract(_count_features(predicted))
    loss = 1 - sum(weights[feature] * diff for feature, diff in count_diffs.items())
    del count_diffs[WORDS]
    step_size = min(
        _MAX_STEP_SIZE, loss / (1 + sum(diff**2 for diff in count_diffs.values()))
    )
    for feature, diff in count_diffs.items():
        new_weight = weights[feature] + step_size * diff
        weights[feature] = (
            max(new_weight, _MIN_WEIGHT)
            if feature in _WORD_PRIORS
            else min(new_weight, -_MIN_WEIGHT)
        )


def learn_weights(labelled_html: Sequence[str], epochs: int = 10) -> Weights:
    """Initialize weights from feature counts, refine them with perceptron-style updates and keep the best epoch."""
    pages = [
        (tokens, region)
        for tokens in map(tokenize, labelled_html)
        if (region := _find_labelled_region(tokens))
    ]
    all_tokens = [token for tokens, _ in pages for token in tokens]
    main_counts = _count_features(
        [
            token
            for token in all_tokens
            if token.article and token.feature != FURNITURE_WORDS
        ]
    )
    weights = Weights(
        {
            name: _estimate_weight(name, main_counts[name], total)
            for name, total in _count_features(all_tokens).items()
        }
    )

    def is_mispredicted(tokens: Sequence[Token], region: tuple[int, int]) -> bool:
        return _expand_to_blocks(
            tokens, *_predict_region(tokens, weights)
        ) != _expand_to_blocks(tokens, *region)

    best_weights, min_errors = weights, len(pages) + 1
    for _ in range(epochs + 1):
        mispredicted = [page for page in pages if is_mispredicted(*page)]
        if len(mispredicted) < min_errors:
            best_weights = Weights(weights)
            min_errors = len(mispredicted)
        if not mispredicted:
            break
        for tokens, region in mispredicted:
            if is_mispredicted(tokens, region):
                _update_weights(
                    weights,
                    tokens[slice(*region)],
                    tokens[slice(*_predict_region(tokens, weights))],
                )
    return best_weights


def fit_extractor(
    pages: DataFrame, max_pages: int = 1000, max_bytes: int = 32 << 20
) -> Weights:
    """Learn weights from a deterministic sample of labelled pages, capped at `max_pages` and `max_bytes` of HTML."""
    labelled_df = pages.filter(F.col("html").rlike(r"<(?i:article)[\s>]")).select(
        whole_text("html").alias("html")
    )
    sample_df = stratified_sample(labelled_df, F.lit(0), ["html"], max_pages)
    running_bytes = "sum(octet_length(html)) OVER (ORDER BY xxhash64(html) ROWS UNBOUNDED PRECEDING) AS filled"
    eligible_df = sample_df.filter(f"octet_length(html) <= {max_bytes}").selectExpr(
        "html", running_bytes
    )
    return learn_weights(
        [row.html for row in eligible_df.filter(f"filled <= {max_bytes}").collect()]
    )


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add the main `text` of each page's `html`. If `weights` is omitted, it is learned from these pages.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. Null, empty and boilerplate-only pages produce an empty string.
    """
    weights = fit_extractor(pages) if weights is None else Weights(weights)
    extract = vectorize_row_function(lambda html: (main_text(html, weights),))
    return with_arrow_columns(pages, extract, "text string", whole_text("html"))
