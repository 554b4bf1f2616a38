"""Test helpers for building DataFrames from tuples and comparing tables regardless of row order."""

import io
import math
import os
import uuid
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile

import duckdb
from pyspark import TaskContext

from answerscape import schemas
from answerscape.bounded import create_local_df
from answerscape.model import Model
from answerscape.operators.points import Histogram
from answerscape.settings import FitSettings

TABLE_NAMES = (
    "postings",
    "posting_lines",
    "posting_changes",
    "languages",
    "fit_settings",
    "start_centres",
)
CORPUS_TABLE_NAMES = ("documents", "embeddings")


def make_postings(spark, posts):
    return create_local_df(spark, posts, schemas.POSTINGS_SCHEMA)


def make_points(spark, values):
    """Create a points DataFrame from ``(lang_index, y)`` pairs, with ``qid`` starting at 0."""
    indexed_rows = [(qid, *value) for qid, value in enumerate(values)]
    return create_local_df(spark, indexed_rows, "qid bigint, lang_index int, y bigint")


def make_histogram(spark, values):
    return Histogram.of_points(make_points(spark, values))


def make_model(centres, name="model", **settings):
    indexed_centres = [(slot, *centre) for slot, centre in enumerate(centres)]
    return Model.of(name, indexed_centres, settings=FitSettings(**settings))


def make_changes(spark, changes):
    return create_local_df(spark, changes, schemas.POSTING_CHANGES_SCHEMA)


def write_dump(directory, files):
    """Write ``{file name: lines}`` as text files and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def inject_task_failures(df, attempts):
    """Wrap ``df`` so the first ``attempts`` attempts of each task fail after emitting their rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < attempts:
            raise OSError("this task is made to fail")

    return df.mapInArrow(emit_then_fail, df.schema)


def track_rows_read(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_and_emit(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_and_emit, df.schema), rows_read


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def extract_scan_stages(plan):
    """Return the plan lines of each file scan and its downstream operators up to the next shuffle."""
    stages, path = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        path = [
            (depth, operator),
            *(ancestor for ancestor in path if ancestor[0] < depth),
        ]
        if "FileScan" in operator:
            operators = (text for _, text in path)
            stages.append(
                list(takewhile(lambda text: not text.startswith("Exchange"), operators))
            )
    return stages


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in sorted(tracker.getJobIdsForGroup(job_group)):
        stage_ids = sorted(tracker.getJobInfo(job_id).stageIds)
        task_counts += [
            tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
        ]


def sort_rows(records):
    """Sort rows null-safely. Doubles are compared last because they may differ slightly."""

    def sort_key(row):
        fields = [(value is None, value) for value in row]
        return sorted(
            fields, key=lambda field: isinstance(field[1], (float, type(None)))
        )

    return sorted(
        map(tuple, records), key=lambda row: ([v is None for v in row], sort_key(row))
    )


def rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[item[key]].append(item)
    return dict(groups)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    corpus_tables = [
        name
        for name in CORPUS_TABLE_NAMES
        if os.path.exists(f"{data_dir}/{name}.parquet")
    ]
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*TABLE_NAMES, *corpus_tables):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring order."""
    columns = sorted(actual.column_names)
    assert columns == sorted(expected.column_names)
    for name in columns:
        assert _type_name(actual[name].type) == _type_name(expected[name].type), name
    actual_rows, expected_rows = (
        sort_rows(zip(*t.select(columns).to_pydict().values()))
        for t in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{columns}: {left} != {right}"


def _type_name(data_type):
    return (
        f"list of {data_type.value_type}"
        if hasattr(data_type, "value_type")
        else str(data_type)
    )


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-11)
    return one == other
