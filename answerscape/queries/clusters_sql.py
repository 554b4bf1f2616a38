"""DuckDB reference SQL for the queries in ``clusters``."""

from answerscape.queries import shared_sql as sql

_STORED_PROFILES_CTES = ",".join(
    [
        sql.points(),
        sql.configured_models_ctes(),
        sql.labelled("starts"),
        sql.PROFILES_CTES,
    ]
)

ASSIGN_CLUSTERS_SQL = sql.build_statement(
    sql.points(),
    sql.single_model_ctes(),
    sql.labelled("starts"),
    "SELECT qid, x, y, slot, dist2::DOUBLE AS dist2 FROM labelled",
)

UPDATE_CENTROIDS_SQL = sql.build_statement(
    _STORED_PROFILES_CTES,
    """means AS (
        SELECT model_name, cx, cy, count(*) AS members,
               sum(x) // members AS nx, sum(y) // members AS ny
        FROM labelled JOIN starts USING (model_name, slot) GROUP BY model_name, cx, cy)""",
    """SELECT model_name, slot, cx, cy, coalesce(members, 0) AS members,
           coalesce(nx, cx)::BIGINT AS new_cx, coalesce(ny, cy)::BIGINT AS new_cy
    FROM starts LEFT JOIN means USING (model_name, cx, cy)""",
)

KMEANS_FIT_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES, "SELECT * EXCLUDE (model_name) FROM fitted"
)

KMEANS_TRACE_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    """moves AS (
        SELECT b.iterations AS iteration, a.slot, a.cx, a.cy, b.cx AS new_cx, b.cy AS new_cy,
               (b.cx - a.cx) ^ 2 + (b.cy - a.cy) ^ 2 AS shift
        FROM steps a JOIN steps b ON a.slot = b.slot AND a.iterations + 1 = b.iterations)""",
    """SELECT *, sum(shift) OVER (PARTITION BY iteration) AS total_shift,
           total_shift < 20 AS converged
    FROM moves""",
)

CLUSTERING_SSE_SQL = sql.build_statement(
    _STORED_PROFILES_CTES,
    """SELECT model_name, count(qid) AS points, coalesce(sum(dist2), 0)::DOUBLE AS sse
    FROM models LEFT JOIN labelled USING (model_name) GROUP BY model_name""",
)

CLUSTER_REPORT_SQL = sql.build_statement(
    _STORED_PROFILES_CTES, "SELECT * FROM profiles"
)

CLUSTER_SIZES_SQL = sql.build_statement(
    _STORED_PROFILES_CTES, "SELECT model_name, slot, size FROM profiles"
)

CLUSTER_DOMINANT_LANGUAGE_SQL = sql.build_statement(
    _STORED_PROFILES_CTES, "SELECT model_name, slot, language FROM profiles"
)

CLUSTER_LANGUAGE_SHARE_SQL = sql.build_statement(
    _STORED_PROFILES_CTES, "SELECT model_name, slot, language_pct FROM profiles"
)

CLUSTER_MEDIAN_SCORE_SQL = sql.build_statement(
    _STORED_PROFILES_CTES, "SELECT model_name, slot, median_score FROM profiles"
)

CLUSTER_LANGUAGE_MIX_SQL = sql.build_statement(
    sql.points(),
    sql.single_model_ctes("spread10", spread=10),
    sql.fitted(),
    sql.labelled("fitted"),
    sql.PROFILES_CTES,
    "SELECT * EXCLUDE (model_name) FROM mix",
)

WRITE_CLUSTER_REPORT_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    sql.PROFILES_CTES,
    """SELECT report_rank + 3 AS line_no,
           format('{:>7}  {:<17} {:>7}', median_score, language, size) AS line_text
    FROM profiles
    UNION ALL
    VALUES (1, 'CLUSTER INFORMATION:'), (2, '  Score  Language Questions'), (3, repeat('=', 48))""",
)

CLUSTER_SCORE_BANDS_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    "placed AS (SELECT *, cume_dist() OVER (PARTITION BY slot ORDER BY y) AS share FROM labelled)",
    """SELECT slot, count(*) AS size, min(y) AS min_score,
           min(y) FILTER (share >= 0.25) AS p25, min(y) FILTER (share >= 0.75) AS p75,
           max(y) AS max_score, avg(y) AS mean_score, sum(dist2)::DOUBLE AS sse,
           sse / nullif((SELECT sum(dist2) FROM labelled), 0) AS sse_share
    FROM placed GROUP BY slot""",
)

CLUSTER_EXEMPLARS_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    """SELECT slot,
           (row_number() OVER (PARTITION BY slot ORDER BY dist2, qid))::INT AS exemplar_rank,
           qid, language, y, dist2::DOUBLE AS dist2
    FROM labelled QUALIFY exemplar_rank <= 3""",
)

CLUSTER_OUTLIERS_SQL = sql.build_statement(
    sql.DEFAULT_FIT_CTES,
    """SELECT (row_number() OVER (ORDER BY dist2 DESC, qid))::INT AS outlier_rank,
           qid, language, y, slot, dist2::DOUBLE AS dist2,
           dist2 / nullif(sum(dist2) OVER (), 0) AS error_share
    FROM labelled QUALIFY outlier_rank <= 100""",
)
