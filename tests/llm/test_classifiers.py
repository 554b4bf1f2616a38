"""Test held-out accuracy and edge-case handling of the language and quality classifiers."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from answerscape.llm.arrays import normalise_rows
from answerscape.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from answerscape.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.helpers import (
    documents,
    sort_rows,
    get_physical_plan,
    make_text,
    make_vocabulary,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic languages. Languages in the same family share 90% of their vocabulary.
NORTHERN = make_vocabulary(1, 450, "aeghknrstø")
SOUTHERN = make_vocabulary(2, 450, "aceilmnoós")
LANGUAGES = {
    "da": NORTHERN + make_vocabulary(3, 50, "aedgvæ"),
    "no": NORTHERN + make_vocabulary(4, 50, "aejkyå"),
    "sv": NORTHERN + make_vocabulary(5, 50, "aefxäö"),
    "es": SOUTHERN + make_vocabulary(6, 50, "aeñuyz"),
    "pt": SOUTHERN + make_vocabulary(7, 50, "aeçãõh"),
    "xx": make_vocabulary(8, 500, "абвгдежз"),
}


def make_multilingual_documents(seeds):
    return [
        (n, make_text(n, 150, words), lang)
        for lang, words in LANGUAGES.items()
        for n in seeds
    ]


def make_quality_examples(seeds):
    for n in seeds:
        words = make_text(n, 80).split()
        low_quality_text = (
            " | ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * 60,
        )[n % 3]
        yield from ((2 * n, " ".join(words), 1), (2 * n + 1, low_quality_text, 0))


@pytest.fixture(scope="module")
def language_model(spark):
    invalid_rows = [(None, None, "da"), (1, "123", "zz"), (2, "no label", None)]
    return fit_language_model(
        documents(
            spark,
            make_multilingual_documents(range(60)) * 2 + invalid_rows,
            LABELLED_DOCUMENTS_SCHEMA,
        )
    )


def test_groups_related_languages_into_families_with_pairwise_classifiers(
    language_model,
):
    assert [
        (family.languages, len(family.duels)) for family in language_model.families
    ] == [
        (("da", "no", "sv"), 3),
        (("es", "pt"), 1),
        (("xx",), 0),
    ]


def test_distinguishes_related_languages_on_held_out_texts(spark, language_model):
    docs_df = documents(
        spark, make_multilingual_documents(range(100, 150)), LABELLED_DOCUMENTS_SCHEMA
    )
    predictions_df = identify_languages(docs_df, language_model)
    rows = predictions_df.collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, language_model):
    non_alphabetic_rows = [(1, None), (2, ""), (3, "12 + 3 😀")]
    long_rows = [(None, make_text(0, 50_000, LANGUAGES["pt"]))] * 2
    docs_df = documents(spark, non_alphabetic_rows + long_rows)
    actual = identify_languages(docs_df, language_model).collect()
    assert sort_rows((row.lang_pred, row.score > 0) for row in actual) == sort_rows(
        [("und", False)] * 3 + [("pt", True)] * 2
    )
    assert (
        filter_by_language_score(docs_df, language_model).collect()
        == documents(spark, long_rows).collect()
    )


def test_model_fitted_on_bounded_sample_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, make_multilingual_documents(range(20)), LABELLED_DOCUMENTS_SCHEMA
    )
    model, repartitioned_model = (
        fit_language_model(df, 30) for df in (docs_df, docs_df.repartition(7))
    )
    for left, right in zip(model.families, repartitioned_model.families, strict=True):
        assert np.array_equal(left.against_rest, right.against_rest)


def test_handles_zero_or_one_training_language(spark):
    docs_df = documents(
        spark, [(1, "words", None), (2, None, "en")], LABELLED_DOCUMENTS_SCHEMA
    )
    empty_model = fit_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]
    assert (
        identify_languages(
            docs_df.limit(0), fit_language_model(docs_df.limit(0))
        ).count()
        == 0
    )
    monolingual_model = fit_language_model(docs_df.withColumn("lang", lit("en")))
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, monolingual_model).collect()
    ] == [1]


def test_knn_vote_matches_brute_force():
    rng = np.random.default_rng(0)
    examples, vectors = (
        normalise_rows(rng.normal(size=(num_rows, 6))) for num_rows in (90, 300)
    )
    labels = rng.integers(0, 2, 90).astype(float)
    scores = QualityModel(None, None, examples, labels).vote(vectors, 7)
    for vector, score in zip(vectors, scores):
        nearest = np.argsort(examples @ vector)[-7:]
        weights = examples[nearest] @ vector
        assert score == pytest.approx(
            np.average(labels[nearest], weights=weights), abs=1e-8
        )


def test_knn_vote_includes_all_tied_neighbours():
    model = QualityModel(None, None, np.ones((4, 1)), np.array([1.0, 0.0, 0.0, 0.0]))
    assert model.vote(np.ones((1, 1)), 1).tolist() == [0.25]


def test_predicts_held_out_quality_and_uses_class_prior_for_empty_texts(spark):
    train_rows = list(make_quality_examples(range(90)))
    docs_df = documents(
        spark, [row[:2] for row in train_rows] * 2 + [(None, "no id"), (-1, None)]
    )
    labels = [(n, label) for n, _, label in train_rows] * 2 + [
        (None, 1),
        (-1, None),
        (999, 0),
        (0, 7),
    ]
    model = fit_quality_model(docs_df, documents(spark, labels, LABELS_SCHEMA))
    assert len(model.labels) == len(train_rows)

    held_out_rows = [row[1:] for row in make_quality_examples(range(100, 130))] + [
        (make_text(0, 50_000), 1)
    ]
    scored_df = score_quality(
        documents(spark, held_out_rows, "text string, quality int"), model
    )
    assert all(row.predicted == row.quality for row in scored_df.collect())
    assert "Exchange" not in get_physical_plan(scored_df)
    empty_text_rows = score_quality(
        documents(spark, [(1, None), (1, "")]), model
    ).collect()
    assert [(row.score, row.predicted) for row in empty_text_rows] == [(0.5, 1)] * 2


def test_label_sample_is_bounded_and_may_be_empty(spark):
    train_rows = list(make_quality_examples(range(20)))
    docs_df = documents(spark, [row[:2] for row in train_rows])
    labels_df = documents(
        spark, [(n, label) for n, _, label in train_rows], LABELS_SCHEMA
    )
    assert len(fit_quality_model(docs_df, labels_df, sample_rows=9).labels) == 9
    empty_model = fit_quality_model(docs_df, labels_df.limit(0))
    assert {row.score for row in score_quality(docs_df, empty_model).collect()} == {0.5}
    assert score_quality(docs_df.limit(0), empty_model).count() == 0
