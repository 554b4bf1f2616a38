"""DuckDB statements for the queries in ``variants`` that have a unique expected result."""

from answerscape.queries import shared_sql as sql

KMEDIANS_FIT_SQL = sql.build_statement(
    sql.points(),
    sql.single_model_ctes(),
    sql.fitted(distance=sql.MANHATTAN_DISTANCE, middle=sql.WEIGHTED_MEDIAN),
    "SELECT * EXCLUDE (model_name) FROM fitted",
)

BISECTING_SCORE_TIERS_SQL = sql.build_statement(
    sql.points(),
    """tree AS (
        SELECT *, 1 AS node FROM cells
        UNION ALL
        SELECT lang_index, y, weight, 2 * node + (y > cut)::INT
        FROM tree JOIN (
            SELECT lang_index, node, cut
            FROM (SELECT lang_index, node, c.y AS cut,
                         sum(p.weight) FILTER (p.y <= c.y) AS n1,
                         sum(p.weight * p.y) FILTER (p.y <= c.y) AS s1,
                         sum(p.weight) FILTER (p.y > c.y) AS n2,
                         sum(p.weight * p.y) FILTER (p.y > c.y) AS s2
                  FROM tree c JOIN tree p USING (lang_index, node)
                  WHERE node < 16 GROUP BY lang_index, node, c.y HAVING n2 > 0)
            QUALIFY row_number() OVER (
                PARTITION BY lang_index, node
                ORDER BY (s1 * s1 * n2 + s2 * s2 * n1) * 1000000 // (n1 * n2) DESC, cut) = 1
        ) USING (lang_index, node))""",
    """SELECT lang_name AS language, node, sum(weight)::BIGINT AS size, min(y) AS min_score,
           max(y) AS max_score, sum(y * weight) / size AS mean_score,
           node >= 16 OR min_score = max_score AS is_leaf
    FROM tree JOIN languages USING (lang_index) GROUP BY lang_name, node""",
)
