"""DuckDB statements for the queries in ``tuning`` that do not use random sampling."""

from answerscape.queries import shared_sql as sql

_SSE_CURVE_CTE = """
curve AS (
    SELECT model_name, k, iterations, converged, coalesce(sum(dist2), 0)::DOUBLE AS sse
    FROM models JOIN (SELECT DISTINCT model_name, iterations, converged FROM fitted)
    USING (model_name) LEFT JOIN labelled USING (model_name) GROUP BY ALL)"""

SSE_CURVE_SQL = sql.build_statement(
    sql.SWEEP_FITS_CTES, _SSE_CURVE_CTE, "SELECT * FROM curve"
)

SELECT_K_SQL = sql.build_statement(
    sql.SWEEP_FITS_CTES,
    _SSE_CURVE_CTE,
    """differences AS (
        SELECT *, sign * (sse - lag(sse) OVER (PARTITION BY rule ORDER BY k, model_name)) AS d
        FROM curve, (VALUES ('signed', 1), ('gain', -1)) rules(rule, sign))""",
    """flagged AS (
        SELECT *, coalesce(d < 0.1 * max(d) OVER (PARTITION BY rule), false) AS flat
        FROM differences)""",
    """SELECT rule, k, sse FROM flagged
    QUALIFY row_number() OVER (
        PARTITION BY rule ORDER BY flat DESC, if(flat, 0, sse) DESC, k, model_name) = 1""",
)

SETTINGS_SWEEP_SQL = sql.build_statement(
    sql.points(),
    sql.configured_models_ctes("study = 'tuning'"),
    sql.fitted(),
    sql.labelled("fitted"),
    sql.PROFILES_CTES,
    _SSE_CURVE_CTE,
    """SELECT model_name, iterations, converged, count(DISTINCT slot) AS clusters,
           count(DISTINCT slot) FILTER (NOT dominant) AS mixed_clusters,
           sum(questions) FILTER (dominant) / sum(questions) AS purity, sse
    FROM curve LEFT JOIN mix USING (model_name) GROUP BY ALL""",
)

SILHOUETTE_BY_K_SQL = sql.build_statement(
    sql.SWEEP_FITS_CTES,
    "spots AS (SELECT model_name, slot, x, y, count(*) AS weight FROM labelled GROUP BY ALL)",
    """to_cluster AS (
        SELECT p.*, o.slot = p.slot AS own, sum(o.weight) AS size,
               sum(o.weight * ((p.x - o.x) ^ 2 + (p.y - o.y) ^ 2)) AS total
        FROM spots p JOIN spots o USING (model_name)
        GROUP BY model_name, p.slot, p.x, p.y, p.weight, o.slot)""",
    """sides AS (
        SELECT model_name, slot, weight, min(total / nullif(size - 1, 0)) FILTER (own) AS a,
               min(total / size) FILTER (NOT own) AS b
        FROM to_cluster GROUP BY model_name, slot, x, y, weight)""",
    """SELECT model_name, k, count(DISTINCT slot) AS clusters,
           CASE WHEN clusters > 1
               THEN sum(weight * coalesce((b - a) / greatest(a, b), 0)) / sum(weight)
           END AS silhouette
    FROM models LEFT JOIN sides USING (model_name) GROUP BY model_name, k""",
)

MODEL_AGREEMENT_SQL = sql.build_statement(
    sql.SWEEP_FITS_CTES,
    """alone AS (
        SELECT model_name, sum(n * (n - 1) // 2) AS pairs
        FROM (SELECT model_name, count(*) AS n FROM labelled GROUP BY model_name, slot)
        GROUP BY model_name)""",
    """shared AS (
        SELECT model_a, model_b, sum(n * (n - 1) // 2) AS pairs
        FROM (SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n
              FROM labelled a JOIN labelled b USING (qid)
              GROUP BY model_a, model_b, a.slot, b.slot)
        GROUP BY model_a, model_b)""",
    """counts AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, t.pairs AS together,
               a.pairs * b.pairs / nullif((SELECT count(*) * (count(*) - 1) // 2 FROM points), 0)
                   AS by_chance,
               (a.pairs + b.pairs) / 2 AS at_best
        FROM (FROM models LEFT JOIN alone USING (model_name)) a
        JOIN (FROM models LEFT JOIN alone USING (model_name)) b ON a.model_name < b.model_name
        LEFT JOIN shared t ON t.model_a = a.model_name AND t.model_b = b.model_name)""",
    """SELECT model_a, model_b,
           coalesce((together - by_chance) / nullif(at_best - by_chance, 0), 1) AS adjusted_rand
    FROM counts""",
)

HOLDOUT_SSE_SQL = sql.build_statement(
    sql.SWEEP_FITS_CTES,
    sql.PARSED_CTES,
    sql.points("dump_posts", "new_"),
    sql.labelled("fitted", "new_"),
    """SELECT model_name, k, coalesce(t.n, 0) AS train_points, coalesce(h.n, 0) AS holdout_points,
           t.mse AS train_mse, h.mse AS holdout_mse
    FROM models
    LEFT JOIN (SELECT model_name, count(*) AS n, avg(dist2) AS mse FROM labelled GROUP BY ALL) t
    USING (model_name)
    LEFT JOIN (SELECT model_name, count(*) AS n, avg(dist2) AS mse FROM new_labelled GROUP BY ALL) h
    USING (model_name)""",
)
