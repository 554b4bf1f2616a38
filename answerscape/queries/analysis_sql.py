"""DuckDB reference SQL for the queries in ``analysis`` that do not use random sampling."""

from answerscape.queries import shared_sql as sql

REPLAY_LANGUAGE_CLUSTERS_SQL = sql.build_statement(
    sql.PARSED_CTES,
    sql.points("dump_posts"),
    sql.single_model_ctes(),
    sql.fitted(),
    sql.labelled("fitted"),
    sql.PROFILES_CTES,
    """SELECT slot, report_rank, cx, cy, size, language, language_pct, median_score
    FROM profiles JOIN fitted USING (slot)""",
)
