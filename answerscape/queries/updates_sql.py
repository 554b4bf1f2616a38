"""DuckDB statements for the queries in ``updates``."""

from answerscape.queries import shared_sql as sql

_UPDATED_POINTS_CTES = ",".join([sql.MERGED_CTES, sql.points("merged", "new_")])

MERGE_POSTING_CHANGES_SQL = sql.build_statement(sql.MERGED_CTES, "SELECT * FROM merged")

EXPORT_POSTING_DUMP_SQL = sql.build_statement(
    sql.MERGED_CTES,
    r"""SELECT id,
           CASE WHEN posting_type = 2 AND parent_id IS NULL THEN 'no_parent'
                WHEN regexp_matches(tag, '[,\r\n]') THEN 'bad_tag' END AS reason,
           CASE WHEN reason IS NULL THEN concat(
               posting_type, ',', id, ',', accepted_answer, ',', parent_id, ',', score, ',', tag)
           END AS line_text
    FROM merged""",
)

REFRESH_POINTS_SQL = sql.build_statement(
    sql.points(),
    _UPDATED_POINTS_CTES,
    """SELECT qid,
           CASE WHEN o.x IS NULL THEN 'added' WHEN n.x IS NULL THEN 'removed' ELSE 'moved' END
               AS change_kind,
           o.x AS old_x, o.y AS old_y, n.x AS new_x, n.y AS new_y
    FROM points o FULL JOIN new_points n USING (qid)
    WHERE o.x IS DISTINCT FROM n.x OR o.y IS DISTINCT FROM n.y""",
)

REFIT_AFTER_CHANGES_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    _UPDATED_POINTS_CTES,
    sql.fitted("fitted", "new_"),
    """SELECT slot, o.cx AS old_cx, o.cy AS old_cy, n.cx, n.cy,
           (n.cx - o.cx) ^ 2 + (n.cy - o.cy) ^ 2 AS drift, n.iterations
    FROM fitted o JOIN new_fitted n USING (slot)""",
)

CLUSTER_MIGRATION_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    _UPDATED_POINTS_CTES,
    sql.labelled("fitted", "new_"),
    """SELECT coalesce(o.slot, -1) AS old_slot, coalesce(n.slot, -1) AS new_slot,
           count(*) AS questions
    FROM labelled o FULL JOIN new_labelled n USING (qid) GROUP BY ALL""",
)

BACKFILL_CLUSTER_HISTORY_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    "days AS (SELECT DISTINCT changed_at::DATE AS report_date FROM posting_changes)",
    """so_far AS (
        SELECT * FROM days JOIN posting_changes ON changed_at::DATE <= report_date
        QUALIFY row_number() OVER (
            PARTITION BY report_date, id ORDER BY changed_at DESC, change_id DESC) = 1)""",
    """daily AS MATERIALIZED (
        SELECT * FROM (FROM days, postings) ANTI JOIN so_far USING (report_date, id)
        UNION ALL BY NAME
        SELECT * FROM so_far WHERE op <> 'delete')""",
    f"""daily_points AS MATERIALIZED (
        SELECT report_date, lang_index, tag, y
        FROM (SELECT * FROM daily WHERE posting_type = 1 QUALIFY row_number() OVER (
                  PARTITION BY report_date, id ORDER BY {sql.DEDUP_ORDER}) = 1)
        JOIN (SELECT report_date, parent_id AS id, greatest(max(score), 0)::BIGINT AS y
              FROM daily WHERE posting_type = 2 GROUP BY report_date, parent_id)
            USING (report_date, id)
        JOIN languages ON tag = lang_name)""",
    f"""slots AS (
        SELECT lang_index, y, first(slot ORDER BY {sql.SQUARED_DISTANCE}, slot) AS slot
        FROM (SELECT DISTINCT lang_index, y FROM daily_points), fitted, models GROUP BY ALL)""",
    """members AS (
        SELECT *, count(*) OVER (PARTITION BY report_date, slot, tag) AS alike
        FROM daily_points JOIN slots USING (lang_index, y))""",
    """SELECT report_date, slot, count(*) AS size,
           first(tag ORDER BY alike DESC, lang_index) AS language,
           (max(alike) * 100 // count(*))::DOUBLE AS language_pct,
           trunc(median(y))::BIGINT AS median_score
    FROM members GROUP BY report_date, slot""",
)

RESUME_SWEEP_SQL = sql.build_statement(
    sql.SWEEP_FITS_CTES,
    """SELECT model_name, slot, s.cx AS saved_cx, s.cy AS saved_cy,
           f.cx, f.cy, f.iterations, f.converged
    FROM fitted f JOIN steps s USING (model_name, slot)
    WHERE s.iterations = least(f.iterations, 10)""",
)

LABEL_NEW_DUMP_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    sql.PROFILES_CTES,
    sql.PARSED_CTES,
    sql.points("dump_posts", "new_"),
    sql.labelled("fitted", "new_"),
    """SELECT qid, x, y, slot, dist2::DOUBLE AS dist2,
           p.language AS cluster_language, median_score AS cluster_median
    FROM new_labelled LEFT JOIN profiles p USING (slot)""",
)

SCORE_DRIFT_SQL = sql.build_statement(
    sql.points(),
    sql.PARSED_CTES,
    sql.points("dump_posts", "new_"),
    """both_sets AS (
        SELECT language, y, true AS old FROM points
        UNION ALL
        SELECT language, y, false FROM new_points)""",
    """gaps AS (
        SELECT language,
               count(*) FILTER (old) AS old_points, count(*) FILTER (NOT old) AS new_points,
               abs(avg((y <= cut)::INT) FILTER (old) - avg((y <= cut)::INT) FILTER (NOT old)) AS gap
        FROM both_sets JOIN (SELECT DISTINCT language, y AS cut FROM both_sets) USING (language)
        GROUP BY language, cut)""",
    """SELECT language, old_points, new_points, max(gap) AS distance,
           distance > 1.628 * sqrt(1 / old_points + 1 / new_points) AS drifted
    FROM gaps GROUP BY language, old_points, new_points""",
)
