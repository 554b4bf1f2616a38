"""Schemas of the stored tables. Passing one to a reader avoids a schema inference job."""

POST_COLUMNS = ("id", "posting_type", "accepted_answer", "parent_id", "score", "tag")

POSTINGS_SCHEMA = "id bigint, posting_type int, accepted_answer bigint, parent_id bigint, score int, tag string"
POSTING_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
POSTING_CHANGES_SCHEMA = f"change_id bigint, op string, changed_at timestamp, logged_at timestamp, {POSTINGS_SCHEMA}"
ROUTED_LINES_SCHEMA = (
    f"file_name string, {POSTINGS_SCHEMA}, line_text string, status string"
)
LATEST_CHANGES_SCHEMA = (
    f"{POSTINGS_SCHEMA}, change_id bigint, changed_at timestamp, deleted boolean"
)
LEDGER_ENTRIES_SCHEMA = f"{POSTINGS_SCHEMA}, copies bigint"
DATED_ENTRIES_SCHEMA = f"{LATEST_CHANGES_SCHEMA}, copies bigint"
CELLS_SCHEMA = "lang_index int, y bigint, weight bigint"
VECTORS_SCHEMA = "qid bigint, language string, x bigint, y bigint"

LANGUAGES = "lang_name string, lang_index bigint"
FIT_SETTINGS_SCHEMA = "model_name string, study string, per_language int, spread int, eta double, max_iter int"
START_CENTRES_SCHEMA = "model_name string, slot bigint, cx bigint, cy bigint"
