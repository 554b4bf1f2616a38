"""Score text quality with a k-nearest-neighbours classifier in a latent space.

Features are word counts, character-class trigrams and n-gram repetition counts. Latent semantic
analysis of a labelled sample reduces the weighted counts to a low-dimensional vector. The labelled
vectors are broadcast, and documents are compared against all of them in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from answerscape.llm.arrays import normalise_rows
from answerscape.llm.tasks import Columns, apply_text_udf, share, with_struct_fields
from answerscape.llm.texts import Terms, Texts
from answerscape.llm.training import count_features, fetch_texts, text_key

# ASCII character classes. Remaining symbols and non-ASCII bytes form two additional classes.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\r\n", ".,;:'\"()-")
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        6 + (byte > 127),
    )
    for byte in range(256)
)

_WORD_FEATURES = 504
_SHAPE_FEATURES = 8**3
_REPEAT_NGRAM_SIZES = (1, 2, 3, 5)
_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES + 2 * len(_REPEAT_NGRAM_SIZES)
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    """Term weights, the latent-space projection, and the labelled unit vectors in that space."""

    term_weights: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: Texts) -> np.ndarray:
        """Return the latent unit vector of each text."""
        return normalise_rows(
            _term_frequencies(texts) * self.term_weights @ self.projection
        )

    def vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity.

        All examples tied with the k-th neighbour are included. A vector with no positive similarity
        to any example gets the mean of all labels, or 0.5 if there are none.
        """
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - n_neighbours, 0)
        for start in range(0, len(vectors), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            cutoff = np.partition(similarities, kth, axis=1)[:, [kth]]
            neighbour_indices = np.flatnonzero(
                similarities >= (cutoff - 1e-12).clip(min=1e-12)
            )
            row, example = np.divmod(neighbour_indices, len(self.labels))
            weights = similarities[row, example]
            weight_sums = np.bincount(row, weights, len(similarities))
            votes = np.bincount(row, weights * self.labels[example], len(similarities))
            np.divide(
                votes,
                weight_sums,
                out=scores[start : start + _BLOCK_ROWS],
                where=weight_sums > 0,
            )
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, dimensions: int = 48
) -> QualityModel:
    """Fit on at most ``sample_rows`` distinct texts whose ``doc_id`` has a ``quality`` label.

    Labels other than 0 and 1 are ignored, as are labels with null or unmatched ids. A text with
    conflicting labels gets 0.5. One fixed-size vector per sampled text is collected to the driver.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    sample = (
        docs.select("doc_id", text_key())
        .join(valid_labels, "doc_id")
        .groupBy("text_key")
        .agg(((F.min("quality") + F.max("quality")) / 2).alias("label"))
        .orderBy("text_key")
        .limit(sample_rows)
    )
    terms = apply_text_udf(lambda: _packed_frequencies, "terms binary")["terms"]
    texts = fetch_texts(docs, sample, sample_rows)
    examples = (
        texts.select("text_key", "label", terms.alias("terms"))
        .toArrow()
        .sort_by("text_key")
    )

    matrix = np.frombuffer(Texts.of(examples["terms"]).data, np.float16).reshape(
        -1, _FEATURES
    )
    idf = np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    term_weights = (1 + idf).astype(np.float32)
    matrix = normalise_rows(matrix * term_weights)
    _, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    projection = eigenvectors[:, -dimensions:]
    vectors = normalise_rows((matrix @ projection).astype(np.float64))
    return QualityModel(
        term_weights,
        projection.astype(np.float64),
        vectors,
        examples["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Both depend only on the text. A null or empty text has no neighbours and gets the mean training
    label. Ids may be null or duplicated. No shuffle is needed.
    """
    if n_neighbours < 1:
        raise ValueError("neighbours must be positive")
    load_model = share(docs.sparkSession, model)

    def make_scorer():
        fitted_model = load_model()

        def score_batch(texts: Texts) -> Columns:
            scores = fitted_model.vote(fitted_model.embed(texts), n_neighbours)
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return score_batch

    return with_struct_fields(
        docs, apply_text_udf(make_scorer, "score double, predicted int")
    )


def _packed_frequencies(texts: Texts) -> Columns:
    rows = _term_frequencies(texts).astype(np.float16)
    return {"terms": pa.array([row.tobytes() for row in rows], pa.binary())}


def _term_frequencies(texts: Texts) -> np.ndarray:
    """Return square-root-scaled word, shape and repetition counts, L2-normalised per group."""
    words = Terms.words(texts)
    buckets = (words.hashes % np.uint64(_WORD_FEATURES)).view(np.int64)
    word_counts = count_features(words.owners, buckets, (len(texts), _WORD_FEATURES))
    feature_groups = (word_counts, _shape_counts(texts), _repeat_counts(words))
    return np.hstack([normalise_rows(np.sqrt(counts)) for counts in feature_groups])


def _shape_counts(texts: Texts) -> np.ndarray:
    """Count the character-class trigrams in each text."""
    class_ids = np.frombuffer(
        texts.data.translate(_BYTE_TO_CHAR_CLASS), np.uint8
    ).astype(np.uint16)
    trigrams = class_ids[:-2] << 6 | class_ids[1:-1] << 3 | class_ids[2:]
    counts = np.zeros((len(texts), _SHAPE_FEATURES), np.float32)
    for row in np.flatnonzero(texts.lengths > 2):
        row_trigrams = trigrams[texts.offsets[row] : texts.offsets[row + 1] - 2]
        counts[row] = np.bincount(row_trigrams, minlength=_SHAPE_FEATURES)
    return counts


def _repeat_counts(words: Terms) -> np.ndarray:
    """Count the distinct and duplicate word n-grams in each text, for each n-gram size."""
    columns = []
    for size in _REPEAT_NGRAM_SIZES:
        ngrams = words.ngrams(size)
        distinct_counts = ngrams.distinct().counts
        columns += [distinct_counts, ngrams.counts - distinct_counts]
    return np.column_stack(columns).astype(np.float32)
