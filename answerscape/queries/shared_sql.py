"""Shared CTEs from which the ``*_sql`` modules build their DuckDB statements.

These are straightforward reference implementations, such as a brute-force nearest-centre search,
used to validate the optimisations in the Spark jobs.
"""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into a ``WITH RECURSIVE`` statement."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)} {select}"


PARSED_CTES = """
fields AS (SELECT *, string_split(rtrim(line_text, ','), ',') AS f FROM posting_lines),
numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS BIGINT) END
               FOR v IN f[1:5]] AS n
    FROM fields),
parsed AS (
    SELECT line_id, file_name, n[2] AS id, try_cast(n[1] AS INT) AS posting_type,
           n[3] AS accepted_answer, n[4] AS parent_id, try_cast(n[5] AS INT) AS score, f[6] AS tag,
           len(f) >= 5 AND id IS NOT NULL AND posting_type IS NOT NULL AND score IS NOT NULL
               AND (f[3] = '' OR n[3] IS NOT NULL) AND (f[4] = '' OR n[4] IS NOT NULL) AS sound
    FROM numbers),
dump_posts AS (SELECT * EXCLUDE (line_id, sound) FROM parsed WHERE sound)"""

MERGED_CTES = """
latest AS (
    SELECT * FROM posting_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT id, posting_type, accepted_answer, parent_id, score, tag
    FROM postings WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT id, posting_type, accepted_answer, parent_id, score, tag
    FROM latest WHERE op <> 'delete')"""

DEDUP_ORDER = (
    "accepted_answer NULLS FIRST, parent_id NULLS FIRST, score, tag NULLS FIRST"
)


def points(posts_table: str = "postings", prefix: str = "") -> str:
    """Build the ``questions``, ``answers``, ``scored``, ``points`` and ``cells`` CTEs."""
    return f"""
{prefix}questions AS (
    SELECT id AS qid, accepted_answer, score AS question_score, tag
    FROM {posts_table} WHERE posting_type = 1
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {DEDUP_ORDER}) = 1),
{prefix}answers AS (
    SELECT parent_id AS qid, id AS answer_id, score AS answer_score
    FROM {posts_table} WHERE posting_type = 2 AND parent_id IS NOT NULL),
{prefix}scored AS (
    SELECT q.*, greatest(max(answer_score), 0) AS high_score
    FROM {prefix}questions q JOIN {prefix}answers USING (qid) GROUP BY ALL),
{prefix}points AS MATERIALIZED (
    SELECT qid, lang_index, tag AS language, lang_index * 50000 AS x, high_score::BIGINT AS y
    FROM {prefix}scored JOIN languages ON tag = lang_name),
{prefix}cells AS MATERIALIZED (
    SELECT lang_index, y, count(*) AS weight FROM {prefix}points GROUP BY ALL)"""


def single_model_ctes(model_name: str = "k45", spread: int = 50_000) -> str:
    """Build ``models`` and ``starts`` CTEs for one stored model with default stopping criteria."""
    return f"""
models AS (SELECT '{model_name}' AS model_name, {spread} AS spread, 20.0 AS eta, 120 AS max_iter),
starts AS (SELECT * FROM start_centres SEMI JOIN models USING (model_name))"""


def configured_models_ctes(condition: str = "true") -> str:
    """Build ``models`` and ``starts`` CTEs for the ``fit_settings`` rows matching ``condition``."""
    return f"""
models AS (SELECT *, per_language AS k FROM fit_settings WHERE {condition}),
starts AS (SELECT * FROM start_centres SEMI JOIN models USING (model_name))"""


SQUARED_DISTANCE = (
    "(lang_index * spread - cx)::HUGEINT * (lang_index * spread - cx)"
    " + (y - cy)::HUGEINT * (y - cy)"
)
MANHATTAN_DISTANCE = "abs(lang_index * spread - cx) + abs(y - cy)"
WEIGHTED_MEAN = "sum({0}::HUGEINT * weight) // sum(weight)"
WEIGHTED_MEDIAN = "trunc(list_median(flatten(list(repeat([{0}], weight)))))"


def _nearest_centre_sql(cells: str, centres: str, distance: str) -> str:
    return f"""
    SELECT model_name, lang_index, x, y, weight, unnest(centre) FROM (
        SELECT model_name, lang_index, lang_index * spread AS x, y, weight,
               min({{'dist2': {distance}, 'slot': slot, 'cx': cx, 'cy': cy}}) AS centre
        FROM {cells}, {centres} JOIN models USING (model_name) GROUP BY ALL)"""


def fitted(
    initial_centres: str = "starts",
    prefix: str = "",
    distance: str = SQUARED_DISTANCE,
    middle: str = WEIGHTED_MEAN,
) -> str:
    """Build the ``steps`` (centres per iteration, from 0) and ``fitted`` (final centres) CTEs."""
    active_centres = f"""(SELECT s.* FROM {prefix}steps s JOIN models USING (model_name)
                 WHERE NOT converged AND iterations < max_iter)"""
    return f"""
{prefix}steps AS (
    SELECT model_name, slot, cx, cy, 0 AS iterations, false AS converged FROM {initial_centres}
    UNION ALL
    SELECT model_name, slot, coalesce(nx, cx), coalesce(ny, cy), iterations + 1,
           sum(coalesce((nx - cx) ^ 2 + (ny - cy) ^ 2, 0)) OVER (PARTITION BY model_name) < eta
    FROM {active_centres} JOIN models USING (model_name) LEFT JOIN (
        SELECT model_name, cx, cy,
               ({middle.format("x")})::BIGINT AS nx, ({middle.format("y")})::BIGINT AS ny
        FROM ({_nearest_centre_sql(f"{prefix}cells", active_centres, distance)}) GROUP BY ALL
    ) USING (model_name, cx, cy)),
{prefix}fitted AS MATERIALIZED (
    SELECT * FROM {prefix}steps
    QUALIFY iterations = max(iterations) OVER (PARTITION BY model_name))"""


def labelled(centres: str, prefix: str = "") -> str:
    """Build the ``labelled`` CTE, which assigns each point to its nearest centre in each model."""
    return f"""
{prefix}labelled AS MATERIALIZED (
    SELECT model_name, qid, lang_index, language, n.x, y, slot, dist2
    FROM {prefix}points JOIN ({_nearest_centre_sql(f"{prefix}cells", centres, SQUARED_DISTANCE)}) n
    USING (lang_index, y))"""


PROFILES_CTES = """
mix AS (
    SELECT model_name, slot, language, count(*) AS questions,
           (questions * 100 // sum(questions) OVER cluster)::DOUBLE AS language_pct,
           row_number() OVER (cluster ORDER BY questions DESC, lang_index) = 1 AS dominant
    FROM labelled GROUP BY model_name, slot, language, lang_index
    WINDOW cluster AS (PARTITION BY model_name, slot)),
profiles AS (
    SELECT model_name, slot,
           (row_number() OVER (PARTITION BY model_name ORDER BY median_score DESC, slot))::INT
               AS report_rank,
           size, language, language_pct, median_score
    FROM mix JOIN (
        SELECT model_name, slot, count(*) AS size, trunc(median(y))::BIGINT AS median_score
        FROM labelled GROUP BY ALL
    ) USING (model_name, slot)
    WHERE dominant)"""

DEFAULT_FIT_CTES = ",".join(
    [points(), single_model_ctes(), fitted(), labelled("fitted")]
)
SWEEP_FITS_CTES = ",".join(
    [
        points(),
        configured_models_ctes("study = 'k_sweep'"),
        fitted(),
        labelled("fitted"),
    ]
)
