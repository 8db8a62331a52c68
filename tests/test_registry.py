"""Test that every registry layout returns the same rows without shuffling the registry's IDs."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.plans.maintenance import register_documents
from notetriage.sources.registry import IdRange, Registry

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 2**63 - 1]
KNOWN_IDS = [*range(0, 3000, 3), *range(0, 300, 6), *BOUNDARY_IDS]
INCOMING_IDS = [None, None, -64, -2, 3, 3, 4, 4, 2997, 5000]


@pytest.fixture(scope="module")
def notes(frame):
    return frame(
        [(doc_id, "note") for doc_id in INCOMING_IDS], "doc_id long, text string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def registries(spark, frame, tmp_path_factory):
    """Return plain and bucketed registries. Only the bucketed registry contains a null ID."""
    base_dir = tmp_path_factory.mktemp("a registry's")
    known_df = frame([(n,) for n in [*KNOWN_IDS, None, None]], "doc_id long")
    known_df.dropna().coalesce(2).write.parquet(str(base_dir / "plain"))
    bucketed = Registry.in_buckets(known_df.coalesce(2), str(base_dir / "bucketed"), 5)
    return {"plain": Registry(spark, str(base_dir / "plain")), "bucketed": bucketed}


def get_operators_after_scan(frame, capsys):
    """Return the operators from each file scan up to the root of the physical plan."""
    capsys.readouterr()
    frame.explain()
    lines = [
        re.match("([ :+-]*)(.*)", line).groups()
        for line in capsys.readouterr().out.splitlines()
    ]
    path, paths = [], []
    for indent, op in lines:
        path = [
            (depth, ancestor) for depth, ancestor in path if depth < len(indent)
        ] + [(len(indent), op)]
        if op.startswith("FileScan"):
            paths.append([ancestor for _, ancestor in reversed(path)])
    return paths


@pytest.mark.parametrize("max_broadcast", [0, 100])
@pytest.mark.parametrize("layout", ["plain", "bucketed"])
def test_all_layouts_and_join_strategies_return_same_rows(
    registries, notes, layout, max_broadcast
):
    known_ids = {*KNOWN_IDS, None} if layout == "bucketed" else set(KNOWN_IDS)
    actual_df = registries[layout].unknown(notes, IdRange.of(notes), max_broadcast)
    assert Counter(actual_df.collect()) == Counter(
        (doc_id, "note") for doc_id in INCOMING_IDS if doc_id not in known_ids
    )
    assert registries[layout].id_count().collect() == [(len(known_ids),)]


@pytest.mark.parametrize(
    ("layout", "max_broadcast"), [("plain", 100), ("bucketed", 100), ("bucketed", 0)]
)
def test_registry_joins_incoming_ids_before_any_exchange(
    registries, notes, configure, capsys, layout, max_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    id_ops, null_ops = get_operators_after_scan(
        registries[layout].unknown(notes, IdRange.of(notes), max_broadcast), capsys
    )
    assert "Join" in next(op for op in id_ops if re.search("Join|Exchange", op))
    assert (
        "GreaterThanOrEqual(doc_id,-64)" in id_ops[0]
        and "IsNull(doc_id)" in null_ops[0]
    )


def test_bucketed_id_count_shuffles_only_partial_counts(registries, capsys):
    (operators,) = get_operators_after_scan(registries["bucketed"].id_count(), capsys)
    assert [op.split(",")[0] for op in operators if "Exchange" in op] == [
        "Exchange SinglePartition"
    ]


def test_bucketing_survives_catalog_drop_and_new_registrations(
    spark, frame, notes, tmp_path
):
    path = str(tmp_path / "a registry's folder")
    existing_tables = {table.name for table in spark.catalog.listTables()}
    Registry.in_buckets(
        frame([(3, None)], "doc_id long, recorded_at timestamp_ntz"), path, 2
    )
    (created_table,) = {
        table.name for table in spark.catalog.listTables()
    } - existing_tables
    spark.sql(f"DROP TABLE {created_table}")

    n_files = len(list(Path(path).glob("part-*")))
    assert [register_documents(notes, path, date(2024, 1, 31)) for _ in range(2)] == [
        5,
        0,
    ]
    assert len(list(Path(path).glob("part-*"))) <= n_files + 2
    registry = Registry(spark, path)
    assert registry.is_bucketed and spark.read.parquet(path).count() == 6
    assert (
        registry.unknown(notes, IdRange.of(notes), max_broadcast=0).collect()
        == [(None, "note")] * 2
    )


def test_raises_on_missing_registry_or_existing_target_directory(
    spark, registries, tmp_path
):
    for location in (str(tmp_path / "absent"), "no_such_table"):
        with pytest.raises(MissingInputError):
            Registry(spark, location)
    with pytest.raises(ConfigurationError):
        Registry.in_buckets(registries["plain"].read(), registries["bucketed"].location)
