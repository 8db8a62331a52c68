"""Test upserts, stored models and scratch tables."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.plans.maintenance import (
    CurrentNotesTable,
    PurgeableNoteStore,
    VerdictRegistry,
    extend_vocabulary,
    build_vocabulary,
)
from notetriage.queries import maintenance
from notetriage.session import run_concurrently
from notetriage.sources.incremental import AppendTable, KeyedTable
from notetriage.sources.scratch import ScratchTable, scratch_scope, get_checkpoint_dir
from notetriage.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_tables_equal, run_sql


def test_upserts_across_snapshots(spark, frame, tmp_path):
    schema = "name string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], snapshot_every=3)
    expected = {}
    for commit, changes in enumerate(
        [{"a": 1, None: 2}, {"b": 3, None: None}, {"b": 4}, {}, {"a": 5}]
    ):
        table.upsert(frame(list(changes.items()), schema), commit=commit)
        expected |= changes
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 2

    table.upsert(frame([("replayed", 0)], schema), commit=4)
    assert dict(table.read().collect()) == expected
    with pytest.raises(ConfigurationError):
        table.upsert(frame([], schema), commit=0)


def test_append_is_idempotent_and_ignores_incomplete_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(50).write.options(**no_success_marker).parquet(str(tmp_path / "load=0"))
    assert table.read().count() == 0
    for load_id in (0, 0, 1):
        table.append(load_id, spark.range(3))
    assert table.read().count() == 6


def test_old_loads_are_read_from_one_compacted_copy(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long", compact_every=2)
    for load_id in range(5):
        table.append(load_id, spark.range(load_id, load_id + 1))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "3",
        "load=4",
    }


def test_purge_retry_after_partial_failure_removes_sensitive_data(
    frame, tmp_path, monkeypatch
):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    loaded_at = datetime(2024, 1, 1)
    schema = "batch_date date, doc_id long, revision_date timestamp_ntz, loaded_at timestamp_ntz"
    schema += ", pt_id long, text string"
    reviewed_rows = [
        (day, 1, None, loaded_at, 7, "secret") for day in (monday, monday, tuesday)
    ]
    store = PurgeableNoteStore(
        frame([*reviewed_rows, (tuesday, 2, None, loaded_at, 8, "open")], schema),
        str(tmp_path),
    )
    decisions_df = frame(
        [(1, loaded_at, 0)], "doc_id long, reviewed_at timestamp_ntz, label int"
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "_replace_batches", None)
        store.purge(decisions_df, tuesday)
    assert [store.purge(decisions_df, tuesday) for _ in range(2)] == [3, 0]
    assert store.log.read().count() == 3
    rows_on_disk = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {(row.get("pt_id"), row.get("text")) for row in rows_on_disk} == {
        (8, "open"),
        (None, None),
    }


def test_revision_merge_is_order_independent_and_idempotent(
    spark, tables, scans, tmp_path
):
    current_notes = CurrentNotesTable(spark, str(tmp_path))
    notes_df = scans["clinical_notes"]
    is_late = F.dayofmonth("loaded_at") >= 30
    for load_df in (
        notes_df.filter(is_late),
        notes_df.filter(~is_late),
        notes_df.filter(~is_late),
    ):
        current_notes.merge(load_df)
    assert_tables_equal(
        current_notes.read(), run_sql(maintenance.CURRENT_NOTES_SQL, tables.folder)
    )


def test_older_decision_does_not_overwrite_newer_one(spark, tables, scans, tmp_path):
    registry = VerdictRegistry(spark, str(tmp_path))
    decisions_df = scans["review_decisions"]
    registry.merge_decisions(decisions_df)
    registry.merge_known(scans["known_documents"])
    registry.merge_decisions(decisions_df.filter(F.dayofmonth("reviewed_at") < 30))
    assert_tables_equal(
        registry.read(), run_sql(maintenance.VERDICT_REGISTRY_SQL, tables.folder)
    )


def test_stored_model_requires_intercept_and_terms(spark, tables, tmp_path):
    with pytest.raises(MissingInputError):
        tables.scorer("never saved")
    made_up.write_warehouse(tmp_path, model_terms=[])
    with pytest.raises(MissingInputError):
        Warehouse(spark, str(tmp_path)).scorer()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope() as scope:
        retained_table = scope.keep(ScratchTable(spark.range(3)))
        (temp_table,) = run_concurrently(
            spark, [lambda: ScratchTable(spark.range(3), total=F.sum("id"))]
        )
        assert temp_table.totals == {"total": 3}
    assert Path(retained_table.folder.path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert retained_table.rows.count() == 3
    assert not Path(temp_table.folder.path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
