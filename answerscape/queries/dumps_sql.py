"""DuckDB reference SQL for the queries in ``dumps``."""

from answerscape.queries import shared_sql as sql

SCAN_POSTING_LINES_SQL = "SELECT file_name, line_text FROM posting_lines"

VALIDATE_DUMP_FILES_SQL = sql.build_statement(
    sql.PARSED_CTES,
    """SELECT file_name, count(*) AS line_count,
           count(*) FILTER (NOT sound) AS malformed,
           count(*) FILTER (sound AND posting_type = 1) AS questions,
           count(*) FILTER (sound AND posting_type = 2) AS answers,
           count(*) FILTER (sound AND posting_type NOT IN (1, 2)) AS other_posts,
           count(*) FILTER (sound AND posting_type = 2 AND parent_id IS NULL) AS parentless_answers,
           min(line_id) FILTER (NOT sound OR posting_type = 2 AND parent_id IS NULL)
               AS first_bad_line,
           first_bad_line IS NULL AS accepted
    FROM parsed GROUP BY file_name""",
)

PARSE_POSTINGS_SQL = sql.build_statement(sql.PARSED_CTES, "SELECT * FROM dump_posts")

PREPARE_POINTS_SQL = sql.build_statement(
    sql.PARSED_CTES, sql.points("dump_posts"), "SELECT qid, language, x, y FROM points"
)

BAD_LINE_REASONS_SQL = sql.build_statement(
    sql.PARSED_CTES,
    """reasons AS (
        SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                       WHEN try_cast(n[1] AS INT) IS NULL THEN 'bad_posting_type'
                       WHEN n[2] IS NULL THEN 'bad_id'
                       WHEN f[3] <> '' AND n[3] IS NULL THEN 'bad_accepted_answer'
                       WHEN f[4] <> '' AND n[4] IS NULL THEN 'bad_parent_id'
                       WHEN try_cast(n[5] AS INT) IS NULL THEN 'bad_score'
                       WHEN n[1] = 2 AND f[4] = '' THEN 'parentless_answer' END AS reason
        FROM numbers)""",
    """SELECT file_name, reason, count(*) AS line_count, min(line_id) AS first_line
    FROM reasons WHERE reason IS NOT NULL GROUP BY ALL""",
)
