"""DuckDB statements for the queries in ``languages``."""

from answerscape.queries import shared_sql as sql

LANGUAGE_ANSWER_STATS_SQL = sql.build_statement(
    sql.points(),
    """threads AS (
        SELECT qid, count(DISTINCT answer_id) AS n, greatest(max(answer_score), 0) AS best
        FROM answers GROUP BY qid)""",
    """SELECT lang_name AS language, count(qid) AS questions, count(n) AS answered,
           coalesce(sum(n), 0)::BIGINT AS answers,
           count(n) / nullif(count(qid), 0) AS answered_share, avg(best) AS mean_high_score
    FROM languages LEFT JOIN questions ON tag = lang_name LEFT JOIN threads USING (qid)
    GROUP BY lang_name""",
)

LANGUAGE_SCORE_DISTRIBUTION_SQL = sql.build_statement(
    sql.points(),
    """SELECT DISTINCT language, y AS high_score,
           count(*) OVER (PARTITION BY language, y) AS questions,
           cume_dist() OVER (PARTITION BY language ORDER BY y) AS cumulative_share
    FROM points""",
)

TOP_QUESTIONS_PER_LANGUAGE_SQL = sql.build_statement(
    sql.points(),
    """ranked AS (
        SELECT *, row_number() OVER (PARTITION BY language ORDER BY y DESC, qid) AS place
        FROM points)""",
    """SELECT language, place::INT AS question_rank, qid, y AS high_score,
           count(DISTINCT answer_id) AS answers,
           first(answer_id ORDER BY answer_score DESC, answer_id) AS best_answer_id
    FROM ranked JOIN answers USING (qid) WHERE place <= 10 GROUP BY ALL""",
)

ACCEPTED_VERSUS_BEST_SQL = sql.build_statement(
    sql.points(),
    """gaps AS (
        SELECT language,
               max(answer_score)::BIGINT - max(answer_score) FILTER (answer_id = accepted_answer)
                   AS gap
        FROM points JOIN questions USING (qid) JOIN answers USING (qid) GROUP BY language, qid)""",
    """SELECT language, count(*) AS answered, count(gap) AS accepted,
           count(*) FILTER (gap = 0) AS accepted_is_best, avg(gap) AS mean_gap
    FROM gaps GROUP BY language""",
)

LANGUAGE_TRENDS_SQL = sql.build_statement(
    """first_inserts AS (
        SELECT id, tag, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS month_start
        FROM posting_changes WHERE op = 'insert' AND posting_type = 1
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) = 1)""",
    "asked AS (SELECT * FROM first_inserts JOIN languages ON tag = lang_name)",
    """monthly AS (
        SELECT month_start, lang_name AS language, count(id) AS questions
        FROM (SELECT DISTINCT month_start, l.lang_name FROM asked, languages l)
        LEFT JOIN asked USING (month_start, lang_name) GROUP BY ALL)""",
    """SELECT m.*, m.questions / sum(m.questions) OVER (PARTITION BY m.month_start) AS share,
           (rank() OVER (PARTITION BY m.month_start ORDER BY m.questions DESC))::INT AS month_rank,
           m.questions / nullif(p.questions, 0) AS growth
    FROM monthly m LEFT JOIN monthly p
    ON p.language = m.language AND p.month_start + INTERVAL 1 MONTH = m.month_start""",
)

UNLISTED_TAGS_SQL = sql.build_statement(
    sql.points(),
    """letters AS (
        SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, 'abcdefghijklmnopqrstuvwxyz' AS small)""",
    """SELECT tag, count(*) AS questions, max(high_score) AS top_score,
           (SELECT arg_min(lang_name, lang_index) FROM languages, letters
            WHERE translate(lang_name, big, small) = translate(trim(tag, ' '), big, small))
               AS likely_language
    FROM scored WHERE tag NOT IN (SELECT lang_name FROM languages) GROUP BY tag""",
)
