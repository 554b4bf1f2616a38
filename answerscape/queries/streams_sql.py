"""DuckDB statements for the final output tables of the queries in ``streams``."""

from answerscape.queries import shared_sql as sql
from answerscape.queries.dumps_sql import PARSE_POSTINGS_SQL

_DELIVERED_CTE = """
delivered AS (
    SELECT DISTINCT *, epoch_us(logged_at) - epoch_us(changed_at) > 86400000000 AS late
    FROM posting_changes)"""

STREAM_INGEST_POSTINGS_SQL = PARSE_POSTINGS_SQL

STREAM_MERGE_POSTINGS_SQL = sql.build_statement(
    sql.MERGED_CTES,
    "SELECT * EXCLUDE (op, logged_at), op = 'delete' AS deleted FROM latest",
)

STREAM_HIGH_SCORES_SQL = sql.build_statement(
    sql.points(), "SELECT qid, tag, high_score FROM scored"
)

STREAM_QUESTION_ANSWERS_SQL = sql.build_statement(
    _DELIVERED_CTE,
    """inserts AS (
        SELECT *, epoch_us(changed_at) AS micros
        FROM delivered WHERE op = 'insert' AND NOT late)""",
    """SELECT q.change_id AS question_change, a.change_id AS answer_change, q.id AS qid, q.tag,
           a.id AS answer_id, a.score AS answer_score,
           (a.micros - q.micros) // 1000000 AS wait_seconds
    FROM inserts q JOIN inserts a ON a.parent_id = q.id
    WHERE q.posting_type = 1 AND a.posting_type = 2
      AND a.micros - q.micros BETWEEN 0 AND 168 * 3600000000""",
)

STREAM_LANGUAGE_ACTIVITY_SQL = sql.build_statement(
    _DELIVERED_CTE,
    """SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS activity_date, tag AS language,
           count(*) FILTER (NOT late AND op = 'insert') AS asked,
           count(*) FILTER (NOT late AND op = 'update') AS edited,
           count(*) FILTER (NOT late AND op = 'delete') AS deleted,
           count(*) FILTER (late) AS late_changes
    FROM delivered JOIN languages ON tag = lang_name WHERE posting_type = 1 GROUP BY ALL""",
)

STREAM_CLUSTER_REPORT_SQL = sql.build_statement(
    sql.MERGED_CTES,
    sql.points("merged"),
    sql.single_model_ctes(),
    sql.labelled("starts"),
    sql.PROFILES_CTES,
    "SELECT slot, size, language, language_pct, median_score FROM profiles",
)

STREAM_KMEANS_SQL = sql.build_statement(
    sql.single_model_ctes(),
    """feed AS (
        SELECT *, date_trunc('month', logged_at AT TIME ZONE 'UTC')::DATE AS month_start
        FROM posting_changes)""",
    """months AS MATERIALIZED (
        SELECT month_start, row_number() OVER (ORDER BY month_start) AS n
        FROM (SELECT DISTINCT month_start FROM feed))""",
    """posts AS (
        SELECT n, feed.* FROM months JOIN feed ON feed.month_start <= months.month_start
        QUALIFY op <> 'delete'
            AND row_number() OVER (PARTITION BY n, id ORDER BY changed_at DESC, change_id DESC) = 1
    )""",
    """points AS MATERIALIZED (
        SELECT n, q.id, lang_index * 50000 AS x, greatest(max(a.score), 0) AS y
        FROM posts q JOIN posts a USING (n) JOIN languages ON q.tag = lang_name
        WHERE q.posting_type = 1 AND a.posting_type = 2 AND a.parent_id = q.id GROUP BY ALL)""",
    """steps AS (
        SELECT 0::BIGINT AS n, slot, cx, cy FROM starts
        UNION ALL
        SELECT n + 1, slot, coalesce(nx, cx)::BIGINT, coalesce(ny, cy)::BIGINT
        FROM steps LEFT JOIN (
            SELECT c.cx, c.cy, sum(x) // count(*) AS nx, sum(y) // count(*) AS ny
            FROM (SELECT x, y,
                         min({'d': (x - cx)::HUGEINT * (x - cx) + (y - cy)::HUGEINT * (y - cy),
                              'slot': slot, 'cx': cx, 'cy': cy}) AS c
                  FROM points p JOIN steps s ON p.n = s.n + 1 GROUP BY id, x, y)
            GROUP BY c.cx, c.cy
        ) USING (cx, cy)
        WHERE n < (SELECT max(n) FROM months))""",
    """SELECT month_start, slot, cx, cy,
           (SELECT count(*) FROM points WHERE points.n = months.n) AS points
    FROM months JOIN steps USING (n)""",
)
