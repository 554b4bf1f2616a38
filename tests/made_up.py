"""Small test tables covering edge cases. All rows, including malformed lines, are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1
LANGUAGES = ("Java", "C#", "java", "Übersprache mit langem Namen")
OTHER_TAGS = (
    None,
    "",
    " Java ",
    "JAVA",
    "c#",
    "C♯",
    "Java|C#",
    "\tJava",
    "Rust",
    "🐛",
    "x" * 3000,
)

MALFORMED_LINES = (
    "",
    ",,,,,",
    "posting_type,id,accepted_answer,parent_id,score,tag",
    "1,5,,",
    "1,5,,,",
    "1,5,,,,Java",
    "1,x,,,1,Java",
    "1, 5,,,1,Java",
    "1,5,,,1 ,Java",
    "1,5,NULL,,1,Java",
    '2,"6",,5,1,',
    "2;6;;5;1;",
    "2,6,,5,1.0,",
    "2,6,,5,1e1,",
    "2,6,,5,+,",
    "2,6,,5,−1,",
    "2,6,,5,٣,",
    "2,6,,5,1 ",
    f"2,6,,5,{INT_MAX + 1},",
    f"{INT_MAX + 1},6,,5,1,",
    f"2,{BIGINT_MAX + 1},,5,1,",
    f"2,6,,{BIGINT_MAX + 1},1,",
    f"1,5,{BIGINT_MAX + 1},,1,Java",
)

# Maps each raw line to its expected parsed post: id, type, accepted answer, parent, score, tag.
EDGE_CASE_LINES = {
    "2,5,,4,1": (5, 2, None, 4, 1, None),
    "2,5,,4,1,,,,": (5, 2, None, 4, 1, None),
    "2,5,,,1,": (5, 2, None, None, 1, None),
    "1,5,,,1,Java,PHP": (5, 1, None, None, 1, "Java"),
    "1,5,,,1,,x": (5, 1, None, None, 1, ""),
    "1,5,,,1,,,, ": (5, 1, None, None, 1, ""),
    '1,5,,,1,"Java"': (5, 1, None, None, 1, '"Java"'),
    "1,5,,,1, Java": (5, 1, None, None, 1, " Java"),
    f"+01,{'0' * 30}5,+7,-0,-003,C#": (5, 1, 7, 0, -3, "C#"),
    f"9,{BIGINT_MAX},,,{-INT_MAX - 1},": (
        BIGINT_MAX,
        9,
        None,
        None,
        -INT_MAX - 1,
        None,
    ),
    f"9,{-BIGINT_MAX - 1},,,{INT_MAX},": (
        -BIGINT_MAX - 1,
        9,
        None,
        None,
        INT_MAX,
        None,
    ),
}

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_POST_SCHEMA = {
    "id": _LONG,
    "posting_type": _INT,
    "accepted_answer": _LONG,
    "parent_id": _LONG,
    "score": _INT,
    "tag": _TEXT,
}
_SCHEMAS = {
    "postings": _POST_SCHEMA,
    "posting_lines": {"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT},
    "posting_changes": {
        "change_id": _LONG,
        "op": _TEXT,
        "changed_at": _TIME,
        "logged_at": _TIME,
        **_POST_SCHEMA,
    },
    "languages": {"lang_index": _LONG, "lang_name": _TEXT},
    "fit_settings": {
        "model_name": _TEXT,
        "study": _TEXT,
        "per_language": _INT,
        "spread": _INT,
        "eta": pa.float64(),
        "max_iter": _INT,
    },
    "start_centres": {"model_name": _TEXT, "slot": _LONG, "cx": _LONG, "cy": _LONG},
}

_MODELS = (
    ("k25", "k_sweep", 2, 50_000, 20.0, 120),
    ("k35", "k_sweep", 3, 50_000, 20.0, 120),
    ("k45", "k_sweep", 5, 50_000, 20.0, 120),
    ("spread1", "tuning", 2, 1, 0.5, 120),
    ("spread10", "tuning", 3, 10, 20.0, 120),
    ("quick", "tuning", 3, 50_000, 20.0, 2),
    ("vast", "tuning", 2, INT_MAX, 2000.0, 120),
)
_FILE_NAMES = ("posts 1+1=2%.csv", "007", "_hidden.csv", "bücher[1].csv")
_DELAY_SECONDS = (0, 1, 2, 60, 86_400, 86_400.001, 900_000, -3_000_000)


def question(post_id, tag="Java", score=0, accepted=None):
    return post_id, 1, accepted, None, score, tag


def answer(post_id, parent_id, score=0):
    return post_id, 2, None, parent_id, score, None


def change(change_id, op, post, day=0, delay=timedelta()):
    changed_at = datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
    return change_id, op, changed_at, changed_at + delay, *post


def make_scored_threads(scores_by_tag):
    """Build one question with a single answer for each score of each tag."""
    tag_scores = [
        (tag, score) for tag, scores in scores_by_tag.items() for score in scores
    ]
    return [
        post
        for i, (tag, score) in enumerate(tag_scores)
        for post in (question(2 * i, tag), answer(2 * i + 1, 2 * i, score))
    ]


def as_line(post):
    post_id, posting_type, *rest = post
    return ",".join(
        "" if value is None else str(value) for value in (posting_type, post_id, *rest)
    )


def awkward_tables(seed=1):
    """Generate rows for all six tables, with duplicate ids, invalid references and outliers."""
    rng = random.Random(seed)
    lines = [*map(as_line, _generate_posts(rng)), *MALFORMED_LINES, *EDGE_CASE_LINES]
    rng.shuffle(lines)
    return {
        "postings": _generate_posts(rng),
        "posting_lines": [
            (i, rng.choice(_FILE_NAMES), line) for i, line in enumerate(lines)
        ],
        "posting_changes": _generate_changes(rng),
        "languages": list(enumerate(LANGUAGES))[::-1],
        "fit_settings": _MODELS,
        "start_centres": [
            row for model in _MODELS for row in _centres(rng, *model[:4])
        ],
    }


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        records = [dict(zip(_SCHEMAS[name], row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_post(rng):
    post_type = rng.choices((1, 2, 7), (35, 60, 5))[0]
    post_id = rng.randrange(260) if post_type == 1 else rng.randrange(240, 900)
    score = rng.choice(
        (rng.randint(-3, 6), rng.randint(-3, 6), int(rng.paretovariate(0.7)) % 9000)
    )
    tag = rng.choice(LANGUAGES[:3] if rng.random() < 0.75 else OTHER_TAGS)
    parent_id = rng.choices((rng.randrange(280), 3, None, post_id), (75, 18, 5, 2))[0]
    accepted = rng.choice((None, rng.randrange(240, 900)))
    if post_type == 1:
        return (
            post_id,
            post_type,
            accepted,
            parent_id if rng.random() < 0.1 else None,
            score,
            tag,
        )
    return (
        post_id,
        post_type,
        None,
        parent_id,
        score,
        tag if rng.random() < 0.1 else None,
    )


def _generate_posts(rng):
    posts = [_generate_post(rng) for _ in range(900)]
    rare_language = [
        question(2000, LANGUAGES[3], accepted=2001),
        answer(2001, 2000, -4),
    ]
    score_above_spread = [
        question(2**40, "C#", -INT_MAX - 1),
        answer(-5, 2**40, 400_000),
    ]
    lowest_score_accepted = [
        question(3000, "java", accepted=3001),
        answer(3001, 3000, -INT_MAX - 1),
        answer(3002, 3000, 90_000),
    ]
    long_thread = [
        question(4000),
        *(answer(4001 + n % 700, 4000, n % 3) for n in range(2300)),
    ]
    return (
        posts
        + posts[:40]
        + rare_language
        + score_above_spread
        + lowest_score_accepted
        + long_thread
    )


def _generate_changes(rng):
    changes = []
    for change_id in range(900):
        # Use whole-day offsets to produce tied timestamps and wait times exactly at the limit.
        day = rng.choice((*range(45), *range(100, 110)))
        changed_at = datetime(2025, 2, 20, 2, tzinfo=timezone.utc) + timedelta(days=day)
        op = rng.choices(("insert", "update", "delete"), (65, 25, 10))[0]
        logged_at = changed_at + timedelta(seconds=rng.choice(_DELAY_SECONDS))
        changes.append((change_id, op, changed_at, logged_at, *_generate_post(rng)))
    return changes + rng.sample(changes, 60)


def _centres(rng, model_name, _study, per_language, spread):
    for i in range(per_language * len(LANGUAGES)):
        cy = rng.choice((0, 0, 1, 2, 4, 6, 30, 5000, -2))
        yield model_name, i * 2 + 1, rng.randrange(len(LANGUAGES)) * spread, cy
