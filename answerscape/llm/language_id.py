"""Identify languages in two steps: first the family, then the language within it.

Both steps use linear support vector machines (SVMs) over hashed byte n-grams. One-vs-rest
classifiers select the family. Within a family, one-vs-one classifiers learn only what distinguishes
each pair of languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from answerscape.bounded import collect_bounded, create_broadcast_df
from answerscape.functions.constants import typed_literal
from answerscape.llm.arrays import owners, concat_ranges, normalise_rows
from answerscape.llm.expressions import as_valid_text
from answerscape.llm.tasks import Columns, apply_text_udf, share, with_struct_fields
from answerscape.llm.texts import Texts
from answerscape.llm.training import count_features, fetch_texts, text_key
from answerscape.session import checkpoint

UNDETERMINED = "und"

# Closely related languages, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 4
_EXCERPT_WORDS = 8
_SPARSE_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f2")])
# Sigmoid slope mapping a margin to a confidence: 0.5 at the decision boundary, 0.98 at margin 1.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages. ``duels`` holds one-vs-one SVMs, positive for each pair's first language."""

    languages: tuple[str, ...]
    against_rest: np.ndarray
    duels: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its minimum pairwise margin.

        Ties are broken by the highest minimum margin, then alphabetically.
        """
        votes = np.zeros((len(features), len(self.languages)))
        min_margins = np.full_like(votes, np.inf)
        pairs = combinations(range(len(self.languages)), 2)
        for pair, margin in zip(pairs, self.duels @ features.T):
            for lang_idx, lang_margin in zip(pair, (margin, -margin)):
                votes[:, lang_idx] += lang_margin > 0
                min_margins[:, lang_idx] = np.minimum(
                    min_margins[:, lang_idx], lang_margin
                )
        min_margins[votes < votes.max(axis=1, keepdims=True)] = -np.inf
        return np.array(self.languages, object)[
            min_margins.argmax(axis=1)
        ], min_margins.max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Classifiers for every language family present in the training data."""

    families: tuple[LanguageFamily, ...]

    def predict(self, texts: Texts) -> Columns:
        """Return the predicted language and confidence score for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            strings = texts.to_arrow(pa.large_string())
            has_letters = pc.match_substring_regex(strings, r"\pL").to_numpy(
                zero_copy_only=False
            )
            features = _extract_features(strings).astype(np.float64)
            family_margins = (
                features @ np.array([family.against_rest for family in self.families]).T
            )
            for index, family in enumerate(self.families):
                rows = np.flatnonzero(
                    has_letters & (family_margins.argmax(axis=1) == index)
                )
                languages[rows], lang_margins = family.decide(features[rows])
                scores[rows] = _confidence(family_margins[rows, index]) * _confidence(
                    lang_margins
                )
        return {"lang_pred": languages, "score": scores.round(9)}


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on at most ``sample_rows`` distinct texts, using ``lang`` as the label.

    The sample is stratified with an equal quota per language. Rows with no label or no letters are
    ignored. Each classifier is fitted in a Spark task, and only its weights are collected. The
    feature vectors sent to that task are at most 16 KiB each, regardless of text length.
    """
    spark = docs.sparkSession
    valid_docs = docs.filter(col("lang").isNotNull() & as_valid_text().rlike(r"\p{L}"))
    keys = checkpoint(
        valid_docs.select(col("lang").cast("string"), text_key()).distinct()
    )
    lang_counts = dict(
        collect_bounded(keys.groupBy("lang").count(), "languages", sample_rows)
    )
    if not lang_counts:
        return LanguageModel(())
    groups = _group_by_family(sorted(lang_counts), families)

    sample = _sample_keys_per_language(
        keys, lang_counts, sample_rows // len(lang_counts)
    )
    labels = create_broadcast_df(
        spark,
        _assign_classifier_labels(groups),
        "family int, machine int, lang string, sign int",
    )
    vectors = apply_text_udf(lambda: _training_vectors, "whole binary, excerpt binary")
    texts = fetch_texts(docs, sample, sample_rows)
    examples = with_struct_fields(texts, vectors).drop("text").join(labels, "lang")
    fitted = examples.groupBy("family", "machine").applyInArrow(
        _fit_classifier, "family int, machine int, weights binary"
    )

    weights = [[] for _ in groups]
    for family_idx, _, weight_bytes in sorted(
        collect_bounded(fitted, "support vector machines")
    ):
        weights[family_idx].append(np.frombuffer(weight_bytes))
    return LanguageModel(
        tuple(
            LanguageFamily(languages, classifiers[0], np.array(classifiers)[1:])
            for languages, classifiers in zip(groups, weights)
        )
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both based only on the text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    empty. Ids may be null or duplicated. No shuffle is required.
    """
    return with_struct_fields(docs, _build_prediction_column(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``, unchanged.

    If the model is empty, only texts with no letters are dropped.
    """
    if not model.families:
        return docs.filter(as_valid_text().rlike(r"\p{L}"))
    prediction = _build_prediction_column(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    load_model = share(spark, model)
    return apply_text_udf(
        lambda: load_model().predict, "lang_pred string, score double"
    )


def _sample_keys_per_language(
    keys: DataFrame, lang_counts: Mapping[str, int], quota: int
) -> DataFrame:
    """Take the lowest ``quota`` keys per language. Keys are uniform, so a prefilter limits the sort."""
    fractions = {
        language: (2 * quota + 64) / count for language, count in lang_counts.items()
    }
    quantile = col("text_key") / 2.0**64 + 0.5
    candidates = keys.filter(
        quantile <= typed_literal(fractions, "map<string, double>")[col("lang")]
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("text_key"))
    return (
        candidates.withColumn("turn", row_number)
        .filter(col("turn") <= quota)
        .drop("turn")
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    family_by_code = {
        code: tuple(codes) for codes in families.values() for code in codes
    }
    groups: dict[tuple[str, ...], list[str]] = {}
    for language in languages:
        groups.setdefault(family_by_code.get(language, (language,)), []).append(
            language
        )
    return [tuple(group) for group in groups.values()]


def _assign_classifier_labels(
    groups: Sequence[tuple[str, ...]],
) -> list[tuple[int, int, str, int]]:
    """Return (family, classifier, language, label) rows. Each family's classifier 0 is one-vs-rest."""
    labels = []
    for family_idx, family_codes in enumerate(groups):
        labels += [
            (family_idx, 0, code, 1 if code in family_codes else -1)
            for codes in groups
            for code in codes
        ]
        for classifier_idx, (positive, negative) in enumerate(
            combinations(family_codes, 2), start=1
        ):
            labels += [
                (family_idx, classifier_idx, positive, 1),
                (family_idx, classifier_idx, negative, -1),
            ]
    return labels


def _extract_features(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return unit vectors of square-rooted counts of hashed 2- to 4-byte n-grams.

    Each text is first lowercased and padded with a space at both ends.
    """
    space = pa.scalar(" ", strings.type)
    separator = pa.scalar("", strings.type)
    texts = Texts.of(
        pc.binary_join_element_wise(space, pc.utf8_lower(strings), space, separator)
    )
    rows = owners(texts.lengths)
    ngrams = texts.codes.astype(np.uint32)
    # N-grams that cross a text boundary are counted in an extra row, which is discarded.
    counts = np.zeros((len(texts) + 1, _FEATURES), np.float32)
    for offset in range(1, _LONGEST_NGRAM):
        ngrams = ngrams[:-1] << 8 | texts.codes[offset:]
        tail_lengths = texts.lengths.clip(max=offset)
        rows[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = len(texts)
        buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        counts += count_features(rows[: len(ngrams)], buckets, counts.shape)
    return normalise_rows(np.sqrt(counts[:-1]))


def _training_vectors(texts: Texts) -> Columns:
    """Extract features from each text and a short middle excerpt, so training covers short texts."""

    def extract_excerpt(text: pa.Scalar) -> str:
        words = text.as_py().split()
        return " ".join(words[len(words) // 2 :][: 1 + len(words) % _EXCERPT_WORDS])

    def encode_sparse(vector: np.ndarray) -> bytes:
        indices = np.flatnonzero(vector)
        return np.rec.fromarrays(
            [indices, vector[indices]], dtype=_SPARSE_DTYPE
        ).tobytes()

    strings = texts.to_arrow(pa.large_string())
    views = {
        "whole": strings,
        "excerpt": pa.array(map(extract_excerpt, strings), strings.type),
    }
    return {
        name: list(map(encode_sparse, _extract_features(view)))
        for name, view in views.items()
    }


def _fit_classifier(examples: pa.Table) -> pa.Table:
    """Fit one SVM on the full-text and excerpt vectors of its training examples."""
    examples = examples.sort_by([("text_key", "ascending"), ("lang", "ascending")])
    features = np.zeros((2 * len(examples), _FEATURES), np.float16)
    for row, encoded in zip(features, chain(examples["whole"], examples["excerpt"])):
        vector = np.frombuffer(encoded.as_py(), _SPARSE_DTYPE)
        row[vector["feature"]] = vector["value"]
    weights = _fit_linear_svm(features, examples["sign"].to_pylist() * 2)
    classifier_key = examples.select(["family", "machine"])[:1]
    return classifier_key.append_column("weights", [[weights.tobytes()]])


def _fit_linear_svm(
    features: np.ndarray, labels: Sequence[int], cost: float = 1.0, epochs: int = 8
) -> np.ndarray:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1])
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(features)).tolist():
            vector = features[row].astype(np.float64)
            dual = min(
                max(duals[row] + 1 - labels[row] * float(vector @ weights), 0), cost
            )
            if dual != duals[row]:
                weights += (dual - duals[row]) * labels[row] * vector
                duals[row] = dual
    return weights


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_MARGIN_SLOPE * margins / 2)) / 2
