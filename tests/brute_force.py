"""A brute-force, single-machine reference implementation for validating the Spark jobs."""

import re
import statistics
from collections import Counter, defaultdict, namedtuple
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from answerscape.schemas import POST_COLUMNS

SPREAD = 50_000

Post = namedtuple("Post", POST_COLUMNS)
Thread = namedtuple("Thread", "question answers")
Settings = namedtuple("Settings", "model_name study per_language spread eta max_iter")
Fit = namedtuple("Fit", "centres movements converged")


def parse_line(line):
    """Parse a line into a post, or return None if it is malformed."""
    fields = line.rstrip(",").split(",")
    numbers = []
    for index, (text, bits) in enumerate(zip(fields, (32, 64, 64, 64, 32))):
        if re.fullmatch("[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
            text
        ) < 2 ** (bits - 1):
            numbers.append(int(text))
        elif index in (2, 3) and not text:
            numbers.append(None)
    if len(numbers) < 5:
        return None
    return Post(numbers[1], numbers[0], *numbers[2:], [*fields, None][5])


def threads(posts):
    """Return answered threads by question id, keeping the smallest of duplicate question rows."""
    questions = defaultdict(list)
    answers = defaultdict(list)
    for post in map(Post._make, posts):
        if post.posting_type == 1:
            questions[post.id].append(post)
        elif post.posting_type == 2:
            answers[post.parent_id].append(post)

    def nulls_first(post):
        return [(value is not None, value) for value in post]

    return {
        qid: Thread(min(versions, key=nulls_first), answers[qid])
        for qid, versions in questions.items()
        if qid in answers
    }


def high_score(thread):
    return max(0, *(answer.score for answer in thread.answers))


def points(posts, languages, spread=SPREAD):
    """Return ``(x, y)`` points keyed by question id."""
    return {
        qid: (languages.index(thread.question.tag) * spread, high_score(thread))
        for qid, thread in threads(posts).items()
        if thread.question.tag in languages
    }


def merged(posts, changes):
    """Return the posts after applying ``(change_id, op, changed_at, logged_at, *post)`` changes."""
    posts_by_id = defaultdict(list)
    for post in posts:
        posts_by_id[post[0]].append(tuple(post))
    for _, op, _, _, *post in sorted(
        changes, key=lambda change: (change[2], change[0])
    ):
        posts_by_id[post[0]] = [] if op == "delete" else [tuple(post)]
    return [post for versions in posts_by_id.values() for post in versions]


def find_nearest_centres(values, centres, power=2):
    """Return the index of and distance to each value's nearest centre, by exhaustive search."""
    offsets = np.array(list(values)).reshape(-1, 1, 2) - np.array(centres)
    if np.abs(offsets).max(initial=0) >= 2**31:
        offsets = offsets.astype(object)
    distances = (np.abs(offsets) ** power).sum(axis=2)
    return distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()


def clusters(values, centres, power=2):
    """Group values by the index of their nearest centre."""
    members = defaultdict(list)
    for value, index in zip(values, find_nearest_centres(values, centres, power)[0]):
        members[index].append(value)
    return dict(members)


def sse(values, centres):
    return sum(find_nearest_centres(values, centres)[1])


def fit(values, centres, eta=20.0, max_iter=120, medians=False):
    centre_fn = statistics.median if medians else statistics.mean
    centres, movements = list(map(tuple, centres)), []
    while len(movements) < max_iter and not (movements and movements[-1] < eta):
        updates = {
            centres[index]: tuple(int(centre_fn(axis)) for axis in zip(*members))
            for index, members in clusters(values, centres, 1 if medians else 2).items()
        }
        new_centres = [updates.get(centre, centre) for centre in centres]
        movements.append(
            int(np.square(np.subtract(new_centres, centres).astype(object)).sum())
        )
        centres = new_centres
    return Fit(centres, movements, movements[-1] < eta)


def profiles(values, centres, languages, spread=SPREAD):
    """Return ``(size, language, language_pct, median_score)`` for each centre."""
    cluster_profiles = [(0, None, None, None)] * len(centres)
    for index, members in clusters(values, centres).items():
        x, count = Counter(sorted(x for x, _ in members)).most_common(1)[0]
        median = int(statistics.median(y for _, y in members))
        language_pct = float(100 * count // len(members))
        cluster_profiles[index] = (
            len(members),
            languages[x // spread],
            language_pct,
            median,
        )
    return cluster_profiles


def is_standard_start(centres, values, language_count, k):
    """Whether each language gave ``k`` of its values, without replacement if it has enough."""
    if len(centres) != language_count * k:
        return False
    for index in range(language_count):
        population = Counter(value for value in values if value[0] == index * SPREAD)
        sample = Counter(centres[index * k : (index + 1) * k])
        if not (
            sample <= population
            if population.total() >= k
            else sample.keys() <= population.keys()
        ):
            return False
    return True


class Truth:
    """Input data and expected results for a folder of tables, loaded without Spark."""

    def __init__(self, folder):
        self.folder = folder

    @cached_property
    def languages(self):
        return [
            name
            for _, name in sorted(self._read("languages", "lang_index", "lang_name"))
        ]

    @cached_property
    def posts(self):
        return list(map(Post._make, self._read("postings", *POST_COLUMNS)))

    @cached_property
    def points(self):
        return points(self.posts, self.languages)

    @cached_property
    def values(self):
        return list(self.points.values())

    @cached_property
    def dump_values(self):
        posts = (
            parse_line(line) for (line,) in self._read("posting_lines", "line_text")
        )
        return list(points(filter(None, posts), self.languages).values())

    @cached_property
    def changes(self):
        metadata_cols = ("change_id", "op", "changed_at", "logged_at")
        return self._read("posting_changes", *metadata_cols, *POST_COLUMNS)

    @cached_property
    def settings(self):
        return {
            row[0]: Settings(*row)
            for row in self._read("fit_settings", *Settings._fields)
        }

    def start(self, model_name):
        """Return a model's stored initial centres, keyed by slot in ascending order."""
        rows = sorted(self._read("start_centres", "model_name", "slot", "cx", "cy"))
        return {slot: (cx, cy) for name, slot, cx, cy in rows if name == model_name}

    @cached_property
    def default_start(self):
        return self.start("k45")

    @cached_property
    def default_fit(self):
        return fit(self.values, self.default_start.values())

    def _read(self, name, *columns):
        table = pq.read_table(f"{self.folder}/{name}.parquet", columns=list(columns))
        return list(zip(*table.to_pydict().values()))
