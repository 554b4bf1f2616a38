"""Compare reports and statistics with Python references on data with ties, nulls and duplicates.

Each ``@expected`` function yields the expected rows of the same-named query. Model fits are cached.
"""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cache
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from answerscape.queries.catalog import get_all_queries
from tests import brute_force
from tests.helpers import group_by_key, sort_rows, rows

EXPECTED = {}


def expected(columns):
    def register(function):
        EXPECTED[function.__name__] = columns.split(), function
        return function

    return register


class ReferenceResults(brute_force.Truth):
    """Input tables with cached reference model fits and the cluster labels derived from them."""

    @cache
    def threads(self):
        return brute_force.threads(self.posts)

    def threads_of(self, language):
        return {
            qid: thread
            for qid, thread in self.threads().items()
            if thread.question.tag == language
        }

    def study(self, name):
        return sorted(model for model in self.settings.values() if model.study == name)

    @cache
    def placed(self, name):
        return brute_force.points(
            self.posts, self.languages, self.settings[name].spread
        )

    @cache
    def fit(self, name):
        model = self.settings[name]
        values = list(self.placed(name).values())
        return brute_force.fit(
            values, self.start(name).values(), model.eta, model.max_iter
        )

    def labels(self, name, points=None, fitted=True):
        """Map each question id to the ``(slot, squared distance)`` of its nearest centroid."""
        points = points or self.placed(name)
        initial_centroids = self.start(name)
        centroids = (
            self.fit(name).centres if fitted else list(initial_centroids.values())
        )
        indices, distances = brute_force.find_nearest_centres(
            points.values(), centroids
        )
        return dict(
            zip(
                points,
                zip(np.array(list(initial_centroids))[indices].tolist(), distances),
            )
        )

    def members(self, name, fitted=True):
        """Return the question ids assigned to each cluster, keyed by slot."""
        assignments = (
            (slot, qid) for qid, (slot, _) in self.labels(name, fitted=fitted).items()
        )
        return {
            slot: [qid for _, qid in group]
            for slot, group in group_by_key(assignments, 0).items()
        }

    def language(self, qid):
        return self.threads()[qid].question.tag

    def score(self, qid):
        return self.points[qid][1]


def mean(values):
    return fmean(values) if values else None


@expected("qid tag lang_index")
def encode_language(known):
    posts_with_dummy_answers = known.posts + [
        (-1, 2, None, post.id, 0, None) for post in known.posts
    ]
    for qid, (question, _) in brute_force.threads(posts_with_dummy_answers).items():
        if question.tag in known.languages:
            yield qid, question.tag, known.languages.index(question.tag)


@expected("model_name slot size")
def cluster_sizes(known):
    for name in known.settings:
        yield from (
            (name, slot, len(qids)) for slot, qids in known.members(name, False).items()
        )


@expected("model_name slot cx cy members new_cx new_cy")
def update_centroids(known):
    for name in known.settings:
        initial_centroids = known.start(name)
        qids_by_centroid = {
            initial_centroids[slot]: qids
            for slot, qids in known.members(name, False).items()
        }
        for slot, centroid in initial_centroids.items():
            points = [
                known.placed(name)[qid] for qid in qids_by_centroid.get(centroid, [])
            ]
            new_centroid = [
                sum(axis) // len(points) for axis in zip(*points)
            ] or centroid
            yield name, slot, *centroid, len(points), *new_centroid


@expected("slot language questions language_pct dominant")
def cluster_language_mix(known):
    for slot, qids in known.members("spread10").items():
        counts = Counter(map(known.language, qids))
        dominant_language = max(known.languages, key=counts.__getitem__)
        for language, count in counts.items():
            yield slot, language, count, float(
                100 * count // len(qids)
            ), language == dominant_language


@expected("slot size min_score p25 p75 max_score mean_score sse sse_share")
def cluster_score_bands(known):
    labels = known.labels("k45")
    for slot, qids in known.members("k45").items():
        scores, sse = sorted(map(known.score, qids)), float(
            sum(labels[qid][1] for qid in qids)
        )
        quartiles = (
            scores[math.ceil(quantile * len(qids)) - 1] for quantile in (0.25, 0.75)
        )
        sse_share = sse / sum(distance for _, distance in labels.values())
        yield slot, len(qids), scores[0], *quartiles, scores[-1], mean(
            scores
        ), sse, sse_share


@expected("slot exemplar_rank qid language y dist2")
def cluster_exemplars(known):
    labels = known.labels("k45")
    for slot, qids in known.members("k45").items():
        for rank, (distance, qid) in enumerate(
            sorted((labels[q][1], q) for q in qids)[:3], 1
        ):
            yield slot, rank, qid, known.language(qid), known.score(qid), float(
                distance
            )


@expected("outlier_rank qid language y slot dist2 error_share")
def cluster_outliers(known):
    labels = known.labels("k45")
    total_sse = sum(distance for _, distance in labels.values())
    for rank, qid in enumerate(
        sorted(labels, key=lambda qid: (-labels[qid][1], qid))[:100], 1
    ):
        slot, distance = labels[qid]
        point = known.language(qid), known.score(qid)
        yield rank, qid, *point, slot, float(distance), distance / total_sse


@expected("old_slot new_slot questions")
def cluster_migration(known):
    updated_points = brute_force.points(
        brute_force.merged(known.posts, known.changes), known.languages
    )
    old_labels = known.labels("k45")
    new_labels = known.labels("k45", updated_points)
    migrations = Counter(
        (old_labels.get(qid, [-1])[0], new_labels.get(qid, [-1])[0])
        for qid in old_labels | new_labels
    )
    return ((*migration, count) for migration, count in migrations.items())


@expected("language node size min_score max_score mean_score is_leaf")
def bisecting_score_tiers(known):
    def compute_sse(scores):
        return sum(y * y for y in scores) - Fraction(sum(scores) ** 2, len(scores))

    def build_tiers(node, scores):
        splits = [
            i for i in range(1, len(scores)) if scores[i - 1] < scores[i] and node < 16
        ]
        yield node, len(scores), scores[0], scores[-1], mean(scores), not splits
        if splits:
            best_split = min(
                splits, key=lambda i: compute_sse(scores[:i]) + compute_sse(scores[i:])
            )
            yield from (
                *build_tiers(2 * node, scores[:best_split]),
                *build_tiers(2 * node + 1, scores[best_split:]),
            )

    for language in known.languages:
        scores = sorted(map(known.score, known.threads_of(language)))
        yield from ((language, *tier) for tier in build_tiers(1, scores))


@expected("model_name iterations converged clusters mixed_clusters purity sse")
def settings_sweep(known):
    for name, *_ in known.study("tuning"):
        language_counts = [
            Counter(map(known.language, qids)) for qids in known.members(name).values()
        ]
        purity = sum(max(counts.values()) for counts in language_counts) / len(
            known.points
        )
        fit = known.fit(name)
        sse = float(sum(d for _, d in known.labels(name).values()))
        mixed_clusters = sum(len(counts) > 1 for counts in language_counts)
        yield name, len(fit.movements), fit.converged, len(
            language_counts
        ), mixed_clusters, purity, sse


@expected("model_name k clusters silhouette")
def silhouette_by_k(known):
    def compute_silhouette(point, cluster, clusters):
        if len(cluster) == 1:
            return 0
        intra_distance = np.square(cluster - point).sum() / (len(cluster) - 1)
        inter_distance = min(
            np.square(c - point).sum() / len(c) for c in clusters if c is not cluster
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    for name, _, k, *_ in known.study("k_sweep"):
        members = known.members(name).values()
        clusters = [np.array([known.points[qid] for qid in qids]) for qids in members]
        coefficients = [
            compute_silhouette(point, cluster, clusters)
            for cluster in clusters
            for point in cluster
        ]
        yield name, k, len(clusters), mean(coefficients)


@expected("model_a model_b adjusted_rand")
def model_agreement(known):
    same_cluster_pairs = {
        name: {
            pair
            for qids in known.members(name).values()
            for pair in combinations(qids, 2)
        }
        for name, *_ in known.study("k_sweep")
    }
    for (model_a, a), (model_b, b) in combinations(same_cluster_pairs.items(), 2):
        expected_index = len(a) * len(b) / math.comb(len(known.points), 2)
        yield model_a, model_b, (len(a & b) - expected_index) / (
            (len(a) + len(b)) / 2 - expected_index
        )


@expected("model_name k train_points holdout_points train_mse holdout_mse")
def holdout_sse(known):
    datasets = known.values, known.dump_values
    for name, _, k, *_ in known.study("k_sweep"):
        mse_values = (
            brute_force.sse(values, known.fit(name).centres) / len(values)
            for values in datasets
        )
        yield name, k, *map(len, datasets), *mse_values


@expected("language old_points new_points distance drifted")
def score_drift(known):
    for index, language in enumerate(known.languages):
        old_scores, new_scores = (
            np.array([y for x, y in values if x == index * brute_force.SPREAD])
            for values in (known.values, known.dump_values)
        )
        ks_statistic = float(
            max(
                abs(np.mean(old_scores <= y) - np.mean(new_scores <= y))
                for y in {*old_scores, *new_scores}
            )
        )
        critical_value = 1.628 * math.sqrt(1 / len(old_scores) + 1 / len(new_scores))
        yield language, len(old_scores), len(
            new_scores
        ), ks_statistic, ks_statistic > critical_value


@expected("id fault row_count")
def posting_integrity(known):
    posts_by_id = group_by_key(known.posts, 0)
    question_ids = {post.id for post in known.posts if post.posting_type == 1}
    answer_keys = {
        (post.id, post.parent_id) for post in known.posts if post.posting_type == 2
    }
    counts = Counter()
    for post_id, posting_type, accepted_id, parent_id, *_ in known.posts:
        has_invalid_accepted_id = (
            accepted_id is not None and (accepted_id, post_id) not in answer_keys
        )
        faults = {
            "repeated": len(posts_by_id[post_id]) > len(set(posts_by_id[post_id])) == 1,
            "conflicting": len(set(posts_by_id[post_id])) > 1,
            "other_type": posting_type not in (1, 2),
            "no_parent": posting_type == 2 and parent_id is None,
            "orphan": posting_type == 2 and parent_id not in question_ids | {None},
            "bad_accepted": posting_type == 1 and has_invalid_accepted_id,
        }
        counts.update((post_id, fault) for fault, found in faults.items() if found)
    return ((*fault, count) for fault, count in counts.items())


@expected("tag questions top_score likely_language")
def unlisted_tags(known):
    tags = {thread.question.tag for thread in known.threads().values()}
    for tag in tags - {None, *known.languages}:
        scores = list(map(brute_force.high_score, known.threads_of(tag).values()))
        normalized_tag = tag.strip(" ").encode().lower()
        matches = (
            language
            for language in known.languages
            if language.encode().lower() == normalized_tag
        )
        yield tag, len(scores), max(scores), next(matches, None)


@expected("language questions answered answers answered_share mean_high_score")
def language_answer_stats(known):
    question_counts = Counter(tag for _, tag, _ in encode_language(known))
    for language in known.languages:
        threads = known.threads_of(language)
        answer_count = len(
            {(qid, row.id) for qid, thread in threads.items() for row in thread.answers}
        )
        answered_share = len(threads) / question_counts[language]
        scores = list(map(known.score, threads))
        yield language, question_counts[language], len(
            threads
        ), answer_count, answered_share, mean(scores)


@expected("language high_score questions cumulative_share")
def language_score_distribution(known):
    for language in known.languages:
        scores = list(map(known.score, known.threads_of(language)))
        for score, count in Counter(scores).items():
            yield language, score, count, mean([y <= score for y in scores])


@expected("language question_rank qid high_score answers best_answer_id")
def top_questions_per_language(known):
    for language in known.languages:
        threads = known.threads_of(language)
        for rank, qid in enumerate(
            sorted(threads, key=lambda q: (-known.score(q), q))[:10], 1
        ):
            answers = threads[qid].answers
            best_answer = min(answers, key=lambda row: (-row.score, row.id))
            yield language, rank, qid, known.score(qid), len(
                {row.id for row in answers}
            ), best_answer.id


@expected("language answered accepted accepted_is_best mean_gap")
def accepted_versus_best(known):
    for language in known.languages:
        threads = known.threads_of(language).values()
        gaps = []
        for question, answers in threads:
            if accepted_scores := [
                row.score for row in answers if row.id == question.accepted_answer
            ]:
                gaps.append(max(row.score for row in answers) - max(accepted_scores))
        yield language, len(threads), len(gaps), gaps.count(0), mean(gaps)


@expected("month_start language questions share month_rank growth")
def language_trends(known):
    first_inserts = {}
    for _, op, timestamp, _, post_id, posting_type, *_, tag in sorted(
        known.changes, key=lambda c: (c[2], c[0])
    ):
        if (op, posting_type) == ("insert", 1):
            first_inserts.setdefault(post_id, (timestamp.date().replace(day=1), tag))
    counts = Counter(
        month_tag
        for month_tag in first_inserts.values()
        if month_tag[1] in known.languages
    )
    for month in {month for month, _ in counts}:
        totals = [counts[month, language] for language in known.languages]
        for language, count in zip(known.languages, totals):
            prev_count = counts[(month - timedelta(days=1)).replace(day=1), language]
            rank = 1 + sum(n > count for n in totals)
            growth = count / prev_count if prev_count else None
            yield month, language, count, count / sum(totals), rank, growth


@pytest.fixture(scope="module")
def known(awkward_tables):
    return ReferenceResults(awkward_tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(spark, known, name):
    columns, compute_expected = EXPECTED[name]
    expected_rows = sort_rows(compute_expected(known))
    assert expected_rows
    actual_rows = rows(get_all_queries()[name](spark, known.folder), *columns)
    assert actual_rows == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]
