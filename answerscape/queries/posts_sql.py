"""DuckDB statements for the queries in ``posts``."""

from answerscape.queries import shared_sql as sql

SELECT_QUESTIONS_SQL = """
    SELECT id AS qid, accepted_answer, score AS question_score, tag
    FROM postings WHERE posting_type = 1"""

SELECT_ANSWERS_SQL = sql.build_statement(sql.points(), "SELECT * FROM answers")

SPLIT_POSTINGS_SQL = """
    SELECT 'question' AS kind, id AS qid, id, accepted_answer, score, tag
    FROM postings WHERE posting_type = 1
    UNION ALL
    SELECT 'answer', parent_id, id, accepted_answer, score, tag
    FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL"""

JOIN_QUESTION_ANSWERS_SQL = sql.build_statement(
    sql.points(), f"SELECT * FROM ({SELECT_QUESTIONS_SQL}) JOIN answers USING (qid)"
)

GROUP_THREADS_SQL = sql.build_statement(
    sql.points(),
    """paged AS (
        SELECT *, count(*) OVER (PARTITION BY qid) AS answer_count,
               (row_number() OVER (PARTITION BY qid ORDER BY answer_id, answer_score) - 1) // 1000
                   AS page
        FROM answers)""",
    """SELECT qid, page::INT AS page, accepted_answer, question_score, tag, answer_count,
           list(answer_id ORDER BY answer_id, answer_score) AS answer_ids,
           list(answer_score ORDER BY answer_id, answer_score) AS answer_scores
    FROM questions JOIN paged USING (qid) GROUP BY ALL""",
)

SCORE_STORED_THREADS_SQL = sql.build_statement(
    sql.points(),
    """SELECT scored.*, (count(*) + 999) // 1000 AS pages
    FROM scored JOIN answers USING (qid) GROUP BY ALL""",
)

HIGH_SCORE_SQL = sql.build_statement(sql.points(), "SELECT * FROM scored")

ENCODE_LANGUAGE_SQL = sql.build_statement(
    sql.points(),
    """SELECT qid, tag, lang_index::INT AS lang_index
    FROM questions JOIN languages ON tag = lang_name""",
)

QUESTION_POINTS_SQL = sql.build_statement(
    sql.points(), "SELECT qid, language, x, y FROM points"
)

POINT_COUNT_CHECK_SQL = sql.build_statement(
    sql.points(),
    """classified AS (
        SELECT qid, CASE WHEN qid NOT IN (SELECT qid FROM answers) THEN 'unanswered'
                         WHEN tag IS NULL THEN 'no_tag'
                         WHEN tag NOT IN (SELECT lang_name FROM languages) THEN 'unlisted_tag'
                         ELSE 'point' END AS outcome
        FROM questions)""",
    """SELECT outcome, count(qid) AS questions
    FROM (VALUES ('unanswered'), ('no_tag'), ('unlisted_tag'), ('point')) outcomes(outcome)
    LEFT JOIN classified USING (outcome) GROUP BY outcome""",
)

POSTING_INTEGRITY_SQL = """
    SELECT id, count(*) AS row_count,
           CASE count(DISTINCT (posting_type, accepted_answer, parent_id, score, tag))
               WHEN 1 THEN 'repeated' ELSE 'conflicting' END AS fault
    FROM postings GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT id, count(*), 'other_type' FROM postings WHERE posting_type NOT IN (1, 2) GROUP BY id
    UNION ALL
    SELECT id, count(*), 'no_parent' FROM postings
    WHERE posting_type = 2 AND parent_id IS NULL GROUP BY id
    UNION ALL
    SELECT id, count(*), 'orphan' FROM postings
    WHERE posting_type = 2 AND parent_id IS NOT NULL
      AND parent_id NOT IN (SELECT id FROM postings WHERE posting_type = 1)
    GROUP BY id
    UNION ALL
    SELECT id, count(*), 'bad_accepted' FROM postings q
    WHERE posting_type = 1 AND accepted_answer IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM postings a
        WHERE a.posting_type = 2 AND a.id = q.accepted_answer AND a.parent_id = q.id)
    GROUP BY id"""
