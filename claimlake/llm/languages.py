"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, byte n-grams and lexicon entry, and learned transitions
resolve ambiguous words from context. Code-switched text is split into segments, and its primary language
is the one with the highest expected word count.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.crf import Posterior
from claimlake.llm.frames import stratified_sample, whole_text
from claimlake.llm.words import Words, concat_ranges, mix64
from claimlake.llm.workers import with_arrow_columns
from claimlake.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (2, 3)
_TEMPLATE_MULTIPLIERS = (
    mix64(np.arange(2 * len(_AFFIX_BYTES) + len(_GRAM_BYTES) + 2, dtype=np.uint64)) | 1
)
_LEXICON_MIN_COUNT = 3
_PASSAGE = r"(?s).{1,240}(?=\s|\z)|\S{240}"
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_STEP = 1000
_LEARNING_RATE = 0.15


@dataclass
class LanguageModel:
    """CRF parameters. `lexicon` holds sorted hashes of frequent words, and `listed` each one's most common language."""

    languages: list[str]
    lexicon: np.ndarray
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


class _WordBatch:
    """The words in a batch of texts that contain a letter. Features are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = Words(pc.utf8_lower(texts))
        self._examples, word_ids = self.words.distinct()
        has_letter = pc.match_substring_regex(self.words.spell(self._examples), r"\pL")
        self.positions = np.flatnonzero(
            has_letter.to_numpy(zero_copy_only=False)[word_ids]
        )
        self.kinds = word_ids[self.positions].astype(np.intp)
        self.texts = np.repeat(np.arange(len(texts)), self.words.counts)[self.positions]

    def features(self, model: LanguageModel) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return parallel arrays of distinct-word ids and hashed feature ids for each feature template."""
        words, indices = self.words, self._examples
        starts = words.starts[indices]
        sizes = words.sizes[indices]
        hashes = words.hashes[indices]
        entries = np.searchsorted(model.lexicon, hashes, side="right") - 1
        entries[model.lexicon[entries] != hashes] = 0
        affix_lengths = [np.minimum(sizes, length) for length in _AFFIX_BYTES]
        word_features = [
            model.lexicon[entries],
            model.listed[entries],
            *(words.load(starts, length) for length in affix_lengths),
            *(words.load(starts + sizes - length, length) for length in affix_lengths),
        ]
        word_ids = np.arange(len(indices))
        offsets = concat_ranges(starts, sizes)
        byte_word_ids = np.repeat(word_ids, sizes)
        suffixes = words.load(offsets, (starts + sizes)[byte_word_ids] - offsets)
        raw_features = [(word_ids, values) for values in word_features]
        raw_features += [
            (byte_word_ids, suffixes & (1 << 8 * length) - 1) for length in _GRAM_BYTES
        ]
        return [
            (ids, (values * multiplier >> 64 - _FEATURE_BITS).view(np.int64))
            for (ids, values), multiplier in zip(
                raw_features, _TEMPLATE_MULTIPLIERS, strict=True
            )
        ]

    def posterior(
        self, model: LanguageModel, features: Sequence[tuple], sequence_ids: np.ndarray
    ) -> Posterior:
        """Run forward-backward over the words. `sequence_ids` gives each word's sequence, in ascending order."""
        scores = [
            sum(
                np.bincount(word_ids, weights[feature_ids], len(self._examples))
                for word_ids, feature_ids in features
            )
            for weights in model.weights
        ]
        emissions = np.stack(scores).take(self.kinds, axis=1)
        return Posterior(
            emissions, model.transitions, np.diff(sequence_ids, prepend=-1) != 0
        )


def _build_code_switched_runs(
    passages: Sequence[tuple[str, str]],
) -> list[tuple[str, str]]:
    """Split each passage into two labelled runs of words and shuffle all runs to simulate code-switching."""
    rng, runs = random.Random(0), []
    for language, passage in passages:
        words = passage.split()
        split_index = rng.randint(0, len(words))
        runs += [
            (language, " ".join(words[:split_index])),
            (language, " ".join(words[split_index:])),
        ]
    rng.shuffle(runs)
    return runs


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return frequent word hashes and each one's most common label (1-based). Entry 0 is out-of-vocabulary."""
    pairs, counts = np.unique(
        np.stack([hashes, labels.astype(np.uint64) + 1], 1), axis=0, return_counts=True
    )
    order = np.lexsort((counts, pairs[:, 0]))
    entries = np.insert(pairs[order[counts[order] >= _LEXICON_MIN_COUNT]], 0, 0, axis=0)
    return tuple(entries[np.append(entries[1:, 0] != entries[:-1, 0], True)].T.copy())


def train_language_model(
    passages: Sequence[tuple[str, str]], epochs: int = 4
) -> LanguageModel:
    """Train the CRF by maximum likelihood with AdaGrad, on text spliced from (language, passage) pairs."""
    languages = sorted({language for language, _ in passages})
    n_langs, batches = len(languages), []
    for runs in batched(_build_code_switched_runs(passages), _RUNS_PER_STEP):
        batch = _WordBatch(pa.array([text for _, text in runs]))
        batches.append(
            (
                batch,
                np.array([languages.index(language) for language, _ in runs])[
                    batch.texts
                ],
            )
        )
    hashes = np.concatenate(
        [np.empty(0, np.uint64), *(b.words.hashes[b.positions] for b, _ in batches)]
    )
    lexicon = _build_lexicon(
        hashes, np.concatenate([[], *(labels for _, labels in batches)])
    )
    model = LanguageModel(
        languages, *lexicon, np.zeros((n_langs, 1 << _FEATURE_BITS)), np.eye(n_langs)
    )
    squared_grad_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]

    for batch, labels, features in [
        (batch, labels, batch.features(model)) for batch, labels in batches
    ] * epochs:
        sequence_ids = batch.texts // _RUNS_PER_SEQUENCE
        posterior = batch.posterior(model, features, sequence_ids)
        errors = (labels == np.arange(n_langs)[:, None]) - posterior.marginals()
        word_ids, feature_ids = map(np.concatenate, zip(*features))
        word_errors = (
            np.bincount(batch.kinds, error, word_ids.max(initial=0) + 1)
            for error in errors
        )
        weight_gradient = np.stack(
            [
                np.bincount(feature_ids, err[word_ids], 1 << _FEATURE_BITS)
                for err in word_errors
            ]
        )
        observed = np.bincount(
            (labels[:-1] * n_langs + labels[1:])[np.diff(sequence_ids) == 0],
            minlength=n_langs**2,
        )
        transition_gradient = (
            observed.reshape(n_langs, n_langs) - posterior.expected_transitions()
        )
        squared_grad_sums[0] += weight_gradient**2
        squared_grad_sums[1] += transition_gradient**2
        model.weights += (
            _LEARNING_RATE * weight_gradient / np.sqrt(squared_grad_sums[0])
        )
        model.transitions += transition_gradient / np.sqrt(squared_grad_sums[1])
    return model


def fit_language_model(
    labelled_docs: DataFrame, sample_size: int = 1000, max_languages: int = 128
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Sampling is bounded and deterministic: up to `sample_size` documents per language, then up to that
    many distinct passages of at most 240 characters from anywhere in those documents.
    """
    valid_docs = labelled_docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    sample = stratified_sample(valid_docs, F.col("lang"), ["text"], sample_size)
    chunks = sample.select(
        "lang",
        F.explode(F.regexp_extract_all(whole_text("text"), F.lit(_PASSAGE), 0)).alias(
            "text"
        ),
    )
    passages = chunks.filter(F.col("text").rlike(r"\p{L}")).distinct()
    sampled_passages = top_n_per_group(
        passages, ["lang"], ["xxhash64(text)"], sample_size, "rank"
    ).drop("rank")
    rows = sampled_passages.limit(sample_size * max_languages + 1).collect()
    if len({row.lang for row in rows}) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages are labelled; raise max_languages"
        )
    return train_language_model(sorted(map(tuple, rows)))


def _build_segments(
    batch: _WordBatch, labels: np.ndarray, languages: np.ndarray
) -> pa.Array:
    """Group each text's consecutive words with the same label into segments."""
    keys = batch.texts * len(languages) + labels
    first_idx = np.flatnonzero(np.diff(keys, prepend=-1))
    last_idx = np.flatnonzero(np.diff(keys, append=-1))
    words = batch.words
    text_ids = batch.texts[first_idx]
    offsets = np.stack(
        [
            words.starts[batch.positions[first_idx]],
            (words.starts + words.sizes)[batch.positions[last_idx]],
        ]
    )
    starts, ends = words.code_points(offsets, text_ids).astype(np.int32)
    langs = pa.array(languages[labels[first_idx]], pa.string())
    segments = pa.StructArray.from_arrays(
        [langs, starts, ends], ["lang", "start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(words.bounds))), segments
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its expected fraction of the words as `score`, and per-language `segments`.

    Segment offsets are in code points and end-exclusive. Words without letters are ignored. If a text
    has no letters or the model has no languages, the result is `und` with score 0 and no segments.
    Ties go to the language that sorts first.
    """
    langs = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: pa.Array) -> tuple:
        batch = _WordBatch(texts)
        if not (model.languages and len(batch.texts)):
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
        marginals = batch.posterior(
            model, batch.features(model), batch.texts
        ).marginals()
        totals = np.stack(
            [
                np.zeros(len(texts)),
                *(np.bincount(batch.texts, row, len(texts)) for row in marginals),
            ]
        )
        scores = totals.max(axis=0) / np.maximum(totals.sum(axis=0), 1)
        return (
            langs[totals.argmax(axis=0)],
            scores.round(6),
            _build_segments(batch, marginals.argmax(axis=0), langs[1:]),
        )

    schema = "lang_pred string, score double, segments array<struct<lang string, start int, end int>>"
    return with_arrow_columns(docs, predict_batch, schema, whole_text(text_col))
