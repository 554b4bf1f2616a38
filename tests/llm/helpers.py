"""Synthetic text generators and pure-Python reference implementations for the operator tests."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row node root key size position variant part parts digest base spans leaks sanitised score "
    "predicted lang_pred n_bytes n_tokens piece pieces length offset sequence_id winner count term "
    "vector copies label sign turn text_key family"
).split()


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    table = spark.createDataFrame(list(rows), schema).toArrow()
    for name in CONFLICTING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(name, table.column(0).cast("string"))
    return spark.createDataFrame(table).coalesce(3)


def make_vocabulary(seed, size=2000, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(size)]


WORDS = make_vocabulary(0)


def make_text(seed, num_words, vocabulary=WORDS):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def edited(text, seed, num_edits):
    """Return the text after ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def get_component_min_ids(ids, edges):
    """Return the minimum non-null id in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[i] for i in members} - {None}, default=None) for members in components
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
