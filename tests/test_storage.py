"""Tests for versioned tables, output writes, model persistence and scratch storage."""

import shutil
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, repeat

from answerscape.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    estimate_size,
)
from answerscape.errors import DataQualityError, SizeLimitError
from answerscape.queries import dumps, streams
from answerscape.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    default_settings,
    new_scratch_path,
    get_shared_folder,
)
from answerscape.sources.model_store import ModelStore
from answerscape.sources.outputs import BACKUP_FOLDER, write_table
from answerscape.sources.tables import Tables
from answerscape.sources.versioned import VersionedTable
from tests import made_up
from tests.helpers import inject_task_failures, make_model, rows

SCHEMA = "key bigint, value string"


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=3)
    assert rows(table.read()) == []
    initial_rows = [(1, "old"), (1, "old"), (2, "old"), (2, "too"), (3, "old")]
    table.replace(create_local_df(spark, initial_rows, SCHEMA))
    history = [initial_rows]
    for upsert in (
        {2: "new", 4: "new"},
        {3: None, 9: None},
        {4: None},
        {3: "back"},
        {},
    ):
        changes_df = create_local_df(spark, upsert.items(), SCHEMA)
        table.upsert(changes_df, deleted=changes_df.value.isNull())
        unchanged_rows = [row for row in history[-1] if row[0] not in upsert]
        history.append(
            sorted([*unchanged_rows, *(row for row in upsert.items() if row[1])])
        )
        assert rows(table.read()) == history[-1]
    assert [
        rows(table.read(as_of=version)) for version in range(len(history))
    ] == history

    superseded_paths = [Path(path.removeprefix("file:")) for path in table.superseded()]
    assert len(superseded_paths) == 2 * 4
    for path in superseded_paths:
        remove = shutil.rmtree if path.is_dir() else Path.unlink
        remove(path)
    assert [rows(table.read(as_of=4)), rows(table.read())] == history[-2:]


def test_append_with_explicit_version_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, max_deltas=2)
    committed = [
        table.append(create_local_df(spark, [(n, "row")], SCHEMA), n)
        for n in (1, 1, 2, 2, 3)
    ]
    assert committed == [True, False, True, False, True]
    assert rows(table.read(), "key") == [(1,), (2,), (3,)]
    assert rows(table.delta(2), "key") == [(2,)]


@pytest.mark.parametrize("write", [VersionedTable.replace, VersionedTable.upsert])
def test_versioned_table_write_is_atomic(spark, tmp_path, write):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_local_df(spark, [(1, "old")], SCHEMA))
    new_df = create_local_df(spark, [(1, "new")], SCHEMA)
    with pytest.raises(Exception, match="made to fail"):
        write(table, inject_task_failures(new_df, attempts=99))
    assert rows(table.read()) == [(1, "old")]
    write(table, inject_task_failures(new_df, attempts=1))
    assert rows(table.read()) == [(1, "new")]


def test_failed_write_preserves_previous_output_and_leaves_no_temp_files(
    spark, tmp_path
):
    old_df, new_df = (
        create_local_df(spark, [(1, value)], SCHEMA) for value in ("old", "new")
    )
    write_table(old_df, str(tmp_path), "points")
    with pytest.raises(Exception, match="made to fail"):
        write_table(inject_task_failures(new_df, attempts=99), str(tmp_path), "points")
    assert [path.name for path in tmp_path.iterdir()] == ["points"]
    assert rows(spark.read.parquet(str(tmp_path / "points"))) == [(1, "old")]
    assert rows(write_table(new_df, str(tmp_path), "points")) == [(1, "new")]
    (backup_path,) = (tmp_path / BACKUP_FOLDER).iterdir()
    assert rows(spark.read.parquet(str(backup_path))) == [(1, "old")]


@pytest.mark.parametrize(
    "query", [dumps.prepare_points, streams.stream_ingest_postings]
)
def test_staged_input_files_are_deleted_after_use(spark, sample_tables, query):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_dir.rglob("*.txt"))
    assert query(spark, sample_tables).count() > 0
    assert set(shared_dir.rglob("*.txt")) == files_before


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirs()
            for file in Path(str(local_dir)).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(5)
    checkpointed_df = checkpoint(shuffled_df)
    deadline = time.monotonic() + 3
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert len(checkpointed_df.collect()) == len(shuffled_df.collect()) == 1000


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    def is_broadcast(width):
        df = spark.range(2000).withColumn("tag", repeat(lit("x"), width))
        return broadcast_if_small(df, *estimate_size(df)) is not df

    assert is_broadcast(10)
    assert not is_broadcast(100_000)


def test_model_store_round_trip(spark, tmp_path):
    def model_to_tuple(model):
        state = (model.name, model.k, model.settings, model.iterations, model.converged)
        return *state, model.slots.tolist(), model.centres.tolist()

    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    edge_case_model = make_model(
        [(7, -1), (7, -1)], "ü", spread=7, eta=0.1, max_iter=3, medians=True
    )
    models = [
        make_model([(0, 2**40)]),
        replace(edge_case_model, k=2, iterations=2, converged=True),
    ]
    store.save([make_model([(0, 0)], "earlier")], ["Go"])
    store.save(models, ["C#", ""])
    loaded = store.load()
    assert list(map(model_to_tuple, loaded.models)) == list(map(model_to_tuple, models))
    assert loaded.languages == ("C#", "")
    with pytest.raises(ValueError, match="expected one saved model, found 2"):
        loaded.only_model()


def test_settings_tables_are_validated(spark, tmp_path):
    invalid_tables = {"languages": [(0, "C"), (2, "D")], "start_centres": []}
    tables_dir = made_up.write_tables(tmp_path, invalid_tables)
    with pytest.raises(DataQualityError, match="without gaps"):
        list(Tables(spark, tables_dir).languages)
    with pytest.raises(DataQualityError, match="no starting centres for model: k45"):
        Tables(spark, tables_dir).start_model("k45")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(SizeLimitError, match="at most 5 rows of numbers"):
        collect_bounded(spark.range(6), "numbers", limit=5)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_scratch_paths_use_session_checkpoint_directory(spark, tmp_path):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    other_session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    for session in (other_session, spark):
        assert session.conf.get(CHECKPOINT_DIR_KEY) in new_scratch_path(
            session, "anything"
        )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_non_local_master_requires_checkpoint_directory(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(session)
