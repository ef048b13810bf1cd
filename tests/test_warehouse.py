"""Test versioning, large-table upserts, compaction, the materialized star and scratch tables."""

from pathlib import Path

import pytest

from starloom.operators import upsert as upserts
from starloom.operators.star import build_star
from starloom.operators.upsert import filter_changed_rows, keyed, upsert
from starloom.plans import ingest
from starloom.plans.load import ErrorMode
from starloom.plans.maintenance import compact
from starloom.plans.star_table import STAR_CHANGES, STAR_TABLE, refresh_star
from starloom.sources.feed import feed_path
from starloom.sources.scratch import create_scratch_folder, scratch_scope
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import ConcurrentLoadError, MissingTableError, Warehouse
from tests.support import rows_of


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a one-table warehouse (IDs 0 to 39 in four files) at a path that needs escaping."""
    warehouse = Warehouse(spark, f"{tmp_path}/shop [1] 50%+é")
    draft = warehouse.begin()
    draft.replace(
        "numbers", spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS value")
    )
    draft.publish("filled")
    return warehouse


def make_batch(spark, *rows: tuple):
    return keyed(spark.createDataFrame(list(rows), "id bigint, value string"), ["id"])


def test_draft_is_not_visible_until_published(spark, warehouse):
    draft = warehouse.begin()
    draft.append("more", spark.range(3))
    with pytest.raises(MissingTableError):
        warehouse.current()["more"]
    draft.publish("added")
    assert warehouse.current()["more"].count() == 3


def test_rejects_second_concurrent_writer(warehouse):
    first_draft = warehouse.begin()
    second_draft = warehouse.begin()
    first_draft.publish("first")
    with pytest.raises(ConcurrentLoadError):
        second_draft.publish("second")
    assert warehouse.current().notes["summary"] == "first"


def test_restore_rolls_back_and_keeps_later_versions_readable(spark, warehouse):
    draft = warehouse.begin()
    upsert(draft, "numbers", make_batch(spark, (99, "new")))
    draft.publish("changed")
    warehouse.restore(1)
    assert [warehouse.at(version)["numbers"].count() for version in (1, 2, 3)] == [
        40,
        41,
        40,
    ]


def test_fork_does_not_overwrite_existing_warehouse(spark, warehouse, awkward_shop):
    with pytest.raises(FileExistsError):
        Warehouse(spark, awkward_shop).fork(warehouse.root)


@pytest.mark.parametrize(("small_table_bytes", "files_kept"), [(0, 2), (2**20, 0)])
def test_upsert_rewrites_only_affected_files_of_large_table(
    spark, warehouse, monkeypatch, small_table_bytes, files_kept
):
    monkeypatch.setattr(upserts, "SMALL_TABLE_BYTES", small_table_bytes)
    before = warehouse.current()
    draft = warehouse.begin()
    upsert(draft, "numbers", make_batch(spark, (35, None), (99, "new")))
    batch_with_delete = make_batch(spark, (0, "gone"), (1, "new"))
    upsert(
        draft,
        "numbers",
        batch_with_delete.with_rows(batch_with_delete.rows.filter("id > 0")),
    )
    after = draft.publish("changed")

    expected = dict.fromkeys(range(1, 40), "old") | {1: "new", 35: None, 99: "new"}
    assert rows_of(after["numbers"]) == list(expected.items())
    shared_files = set(before["numbers"].inputFiles()) & set(
        after["numbers"].inputFiles()
    )
    assert len(shared_files) == files_kept
    assert after.unshared(before, "numbers").count() == 40 - 10 * files_kept


def test_change_detection_excludes_unchanged_rows(spark, warehouse):
    batch = make_batch(spark, (1, "old"), (2, None), (99, "old"))
    assert rows_of(filter_changed_rows(warehouse.current()["numbers"], batch).keys) == [
        (2,),
        (99,),
    ]


def test_compaction_merges_small_files_and_preserves_rows(spark, warehouse):
    draft = warehouse.begin()
    draft.append(
        "numbers", spark.range(100, 9_000, 1, 1).selectExpr("id", "string(id) AS value")
    )
    before = draft.publish("added a file of a good size")
    assert compact(warehouse, small_file_bytes=10_000) == {"numbers": 4}
    after = warehouse.current()
    assert len(after["numbers"].inputFiles()) == 2
    assert rows_of(after["numbers"]) == rows_of(before["numbers"])
    assert compact(warehouse, small_file_bytes=10_000) == {}
    assert warehouse.latest_version() == after.version


def test_incremental_star_refresh_matches_full_rebuild(spark, awkward_shop):
    warehouse = Warehouse(spark, awkward_shop).fork()
    source = FeedSource(feed_path(awkward_shop), "parquet")
    refresh_star(warehouse)
    for run_date in ("20250616", "20250617"):
        ingest.load_day(spark, run_date, source, warehouse, ErrorMode.QUARANTINE)
    tables = refresh_star(warehouse)
    assert rows_of(tables[STAR_TABLE]) == rows_of(build_star(tables))
    assert not tables[STAR_CHANGES].isEmpty()
    assert refresh_star(warehouse)[STAR_CHANGES].isEmpty()


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner_dir = Path(create_scratch_folder(spark, "inner"))
        assert inner_dir.exists() and inner_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.exists() and not inner_dir.exists()
