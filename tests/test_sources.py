"""Test schema validation, store versioning and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from duedesk.plans.changes.catalogue import merge_catalogue_updates
from duedesk.plans.changes.deletions import cascade_delete
from duedesk.plans.changes.loading import publish_tables, table_scan
from duedesk.schemas import (
    CATALOGUE,
    FINES,
    INTAKE,
    LOANS,
    MEMBER_CHANGES,
    MEMBERS,
    PERSON_INSERTS,
)
from duedesk.sources import store as store_module
from duedesk.sources.exports import SchemaMismatchError, read_export
from duedesk.sources.manifest import ConcurrentPublishError, load_manifest
from duedesk.sources.scratch import clear_scratch, materialise, shared_folder
from duedesk.sources.store import Store
from duedesk.sources.tables import read_tables
from tests.rows import member_deletion, fine, insert, intake, item, loan, member
from tests.support import make_dataframe, rows_of, to_arrow, write_export


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path / "export", {CATALOGUE: [item(1), item(9)], LOANS: [loan(4, 1, 9)]}
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "the library's store")


def keys(spark, column, *values):
    return make_dataframe(spark, f"{column} bigint", [(value,) for value in values])


def test_rejects_missing_or_mistyped_column(spark, tmp_path):
    fines = to_arrow(FINES, [fine(1, 1, "0.5")]).drop_columns(
        ["repayment_method", "fine_owed"]
    )
    pq.write_table(
        fines.append_column("fine_owed", pa.array([0.5])),
        tmp_path / "fine_repayments.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match=r"fine_owed is double, not decimal\(19,4\); repayment_method is missing",
    ):
        table_scan(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not one of the stored tables"):
        table_scan(spark, str(tmp_path), "checkouts")


def write_export_with_corrupt_file(export_dir, table, rows, corrupt_fn):
    """Write an export with twenty files for one table, applying `corrupt_fn` to the twelfth."""
    export = write_export(export_dir, {}, live=[table])
    rows = to_arrow(table, rows)
    for index in range(20):
        pq.write_table(
            corrupt_fn(rows) if index == 11 else rows,
            export_dir / f"{table.name}.parquet" / f"{index}.parquet",
        )
    return export


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        *(
            (FINES, fine(1, 1, "0.5"), name)
            for name in ("loan_id", *FINES.input_columns[3:])
        ),
        *(
            (CATALOGUE, item(1), name)
            for name in ("year_of_publication", "lost_or_removed_date")
        ),
        *(
            (PERSON_INSERTS, insert(1, 1, member(1), to_archive=True), name)
            for name in ("password_hash", "to_archive")
        ),
    ],
)
def test_rejects_file_with_missing_column_of_any_type(
    spark, tmp_path, table, row, column
):
    export = write_export_with_corrupt_file(
        tmp_path, table, [row], lambda rows: rows.drop_columns(column)
    )
    with pytest.raises(SchemaMismatchError, match=f"11.parquet .* {column} is missing"):
        read_export(spark, export, table)


@pytest.mark.parametrize("job", [table_scan, publish_tables])
def test_schema_mismatch_in_one_file_fails_job(spark, tmp_path, job):
    corruptions = {
        "missing": lambda rows: rows.drop_columns("amount_repaid"),
        "different types|is double": lambda rows: rows.set_column(
            2, "fine_owed", pa.array([0.5])
        ),
    }
    for index, (error_pattern, corrupt_fn) in enumerate(corruptions.items()):
        with pytest.raises(SchemaMismatchError, match=error_pattern):
            job(
                spark,
                write_export_with_corrupt_file(
                    tmp_path / str(index), FINES, [fine(1, 1, "0.5")], corrupt_fn
                ),
            )


def test_extreme_values_and_all_null_columns_pass_validation(spark, tmp_path):
    export = write_export_with_corrupt_file(
        tmp_path, FINES, [fine(1, 1 - 2**63, "0.5")], lambda rows: rows
    )
    assert table_scan(spark, export).count() == 20


def test_reads_partitioned_export_with_special_characters_in_path(spark, tmp_path):
    export = tmp_path / "50% + the rest"
    items = to_arrow(CATALOGUE, [item(1), item(2, item_type="Music CD")])
    pq.write_to_dataset(
        items, export / "catalogue.parquet", partition_cols=["item_type"]
    )
    scanned_df = table_scan(spark, str(export), "catalogue")
    assert scanned_df.schema == CATALOGUE.schema
    assert rows_of(scanned_df, "item_id", "item_type") == [(1, "Book"), (2, "Music CD")]


def test_reads_support_snapshot_isolation_and_time_travel(spark, export, store_dir):
    store = Store(spark, export, store_dir)
    store.remove(CATALOGUE, keys(spark, "item_id", 1))
    store.publish()
    store.remove(CATALOGUE, keys(spark, "item_id", 9))
    store.remove(LOANS, keys(spark, "item_id", 9))

    def get_row_counts(version=None):
        return [
            df.count()
            for df in read_tables(spark, store_dir, CATALOGUE, LOANS, version=version)
        ]

    assert get_row_counts() == [1, 1]
    store.publish()
    assert (get_row_counts(), get_row_counts(version=1)) == ([0, 0], [1, 1])
    assert load_manifest(spark, store_dir).last_keys == {"catalogue": 9, "loans": 4}


def test_failed_write_publishes_nothing(spark, export, store_dir):
    store = Store(spark, export, store_dir)
    store.remove(CATALOGUE, keys(spark, "item_id", 1))
    store.replace(
        "broken",
        spark.range(1).select(raise_error(lit("disk full")).cast("int").alias("value")),
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.publish()
    assert load_manifest(spark, store_dir) is None
    assert Store(spark, export, store_dir).read(CATALOGUE).count() == 2


def test_rejects_concurrent_publish(spark, export, store_dir):
    first_writer = Store(spark, export, store_dir)
    second_writer = Store(spark, export, store_dir)
    first_writer.replace("numbers", spark.range(1))
    second_writer.replace("numbers", spark.range(2))
    first_writer.publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()
    second_writer.catch_up()
    assert second_writer.read("numbers").count() == 1


def test_changes_are_written_incrementally_and_compacted_periodically(
    spark, export, store_dir, monkeypatch
):
    store, expected = Store(spark, export, store_dir), dict.fromkeys(range(40), 0)
    store.replace(
        "numbers", spark.range(0, 40, 1, 16).withColumn("value", lit(0).cast("long"))
    )
    store.publish()
    base_files = set(store.read("numbers").inputFiles())
    for batch_id in range(1, 9):
        store.upsert(
            "numbers",
            keys(spark, "id", batch_id, 15, 99).withColumn(
                "value", lit(batch_id).cast("long")
            ),
            "id",
        )
        store.remove("numbers", keys(spark, "value", 2))
        store.publish()
        expected = {
            key: value
            for key, value in (
                expected | dict.fromkeys([batch_id, 15, 99], batch_id)
            ).items()
            if value != 2
        }
        assert rows_of(store.read("numbers")) == sorted(expected.items())
    assert (
        base_files < set(store.read("numbers").inputFiles())
        and len(store.paths("numbers")) <= 10
    )

    monkeypatch.setattr(store_module, "MAX_REMOVED_BYTES", 0)
    store.remove("numbers", keys(spark, "id", 99))
    store.publish()
    assert (
        len(store.paths("numbers")) == 1
        and rows_of(store.read("numbers")) == sorted(expected.items())[:-1]
    )

    store.append("numbers", keys(spark, "id", 7).withColumn("value", col("id")))
    store.publish()
    rows_before_compaction = rows_of(store.read("numbers"))
    store.compact()
    store.publish()
    assert (
        len(store.paths("numbers")) == 1
        and rows_of(store.read("numbers")) == rows_before_compaction
    )


def test_republishing_updates_catalog_entries_and_preserves_last_key(
    spark, export, store_dir
):
    first_result = rows_of(publish_tables(spark, export, store_dir, "branch"))
    assert rows_of(publish_tables(spark, export, store_dir, "branch")) == first_result
    store = Store(spark, export, store_dir)
    store.remove(CATALOGUE, keys(spark, "item_id", 9))
    store.publish()
    publish_tables(spark, export, store_dir, "branch")
    assert rows_of(spark.sql("SELECT item_id FROM branch.catalogue")) == [(1,)]
    assert spark.table("branch.loans").columns == LOANS.columns
    assert (
        spark.sql("SHOW TBLPROPERTIES branch.catalogue ('last_key')").first().value
        == "9"
    )


def test_catalog_entries_reflect_later_commits_in_another_session(
    spark, tmp_path, store_dir
):
    tables = {
        MEMBERS: [member(1), member(2)],
        CATALOGUE: [item(1)],
        LOANS: [loan(1, 1, 1), loan(2, 2, 1)],
        FINES: [fine(1, 1, "1"), fine(2, 2, "2")],
        MEMBER_CHANGES: [member_deletion(1, 1)],
        INTAKE: [intake(1, 1, item_title="Corrected")],
    }
    export = write_export(tmp_path / "export", tables)
    reader_session = spark.newSession()
    sql = """SELECT loan_id, item_title, desk.loans_on_date(loan_date), desk.overdue_days(loan_date, due_date),
                    desk.fine_owed(loan_date, due_date, 1), (SELECT count(*) FROM search_catalogue('corr')),
                    (SELECT count(*) FROM desk.members), (SELECT count(*) FROM desk.archived_members)
             FROM desk.loan_history"""
    publish_tables(spark, export, store_dir, "desk")
    reader_session.sql("USE desk")
    assert rows_of(reader_session.sql(sql)) == [
        (key, "Title 1", 2, 65, 65, 0, 2, 0) for key in (1, 2)
    ]
    cascade_delete(spark, export, store_dir)
    merge_catalogue_updates(spark, export, store_dir)
    Store(spark, export, store_dir).remove(MEMBERS, keys(spark, "member_id", 2))
    assert rows_of(reader_session.sql(sql)) == [(2, "Corrected", 1, 65, 65, 1, 1, 1)]


def test_dry_run_uses_own_namespace_and_can_rerun_after_scratch_cleanup(spark, export):
    first_result = rows_of(publish_tables(spark, export))
    clear_scratch(spark)
    assert rows_of(publish_tables(spark, export)) == first_result
    assert not spark.catalog.databaseExists("circulation")


def test_scratch_uses_checkpoint_dir_and_clears_only_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "of-another-application").touch()
    (scratch_file,) = (
        Path(path.removeprefix("file://"))
        for path in materialise(spark.range(0, 1, 1, 1)).inputFiles()
    )
    assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    clear_scratch(spark)
    assert (
        not scratch_file.exists()
        and (checkpoint_dir / "of-another-application").exists()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
