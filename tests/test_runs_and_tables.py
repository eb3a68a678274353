"""Tests for run directories, versioned tables and incremental loads, with a focus on failure recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5
from pyspark.sql.types import StructType

from tallyhouse.session import (
    run_concurrently,
    durable,
    ensure_shared_dir,
    temporary_checkpoints,
)
from tallyhouse.sources.delimited import parse_csv_lines
from tallyhouse.sources.key_value import sink_kv_text
from tallyhouse.sources.loading import (
    QUARANTINE_SCHEMA,
    QUARANTINED,
    LoadCountMismatchError,
    load_new_files,
)
from tallyhouse.sources.runs import (
    Run,
    list_completed_runs,
    get_latest_run,
    resume_run,
    start_run,
)
from tallyhouse.sources.stored import VersionedTable
from tallyhouse.storage import Location
from tests.support import (
    assert_rows_equal,
    snapshot_files,
    make_df,
    make_numbered_lines_df,
    stopped_at,
)

COUNTS_SCHEMA = "key string, n bigint"
parse_numbers = partial(parse_csv_lines, layout="n bigint")


def counts_table(spark, folder, **options) -> VersionedTable:
    return VersionedTable(
        spark, folder, StructType.fromDDL(COUNTS_SCHEMA), ["key"], **options
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_unconfigured_session(master: str):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_is_required_only_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(make_unconfigured_session("yarn"))
    local_session = make_unconfigured_session("local[2]")
    shared_dir = ensure_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_output_defaults_to_shared_dir(spark):
    assert str(start_run(spark, None, "job").folder).startswith(
        ensure_shared_dir(spark)
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed


def test_temporary_checkpoints_cleanup_skips_unrelated_threads(spark):
    make_checkpoint = partial(durable, spark.range(3))
    with temporary_checkpoints(), ThreadPoolExecutor(1) as pool:
        scoped_dfs = [make_checkpoint(), *run_concurrently(spark, [make_checkpoint])]
        unrelated_df = pool.submit(make_checkpoint).result()
    assert [
        Location.of_checkpoint(df).exists() for df in (*scoped_dfs, unrelated_df)
    ] == [False, False, True]


def test_run_dirs_are_unique_and_named_by_epoch_seconds(spark, output):
    start_time = int(time.time())
    names = [Path(str(start_run(spark, output, "job").folder)).name for _ in range(3)]
    run_ids = [int(name.removeprefix("job-")) for name in names]
    assert start_time <= run_ids[0] < run_ids[1] < run_ids[2] <= time.time() + 2


def test_writing_to_an_existing_run_fails_and_leaves_it_intact(spark, output):
    sink_kv_text(
        make_df(spark, [("a", 1)], COUNTS_SCHEMA), "key", "n", output, "job", run_id=7
    )
    before = snapshot_files(output)
    with pytest.raises(FileExistsError):
        sink_kv_text(
            make_df(spark, [("b", 2)], COUNTS_SCHEMA),
            "key",
            "n",
            output,
            "job",
            run_id=7,
        )
    assert snapshot_files(output) == before


def test_interrupted_run_is_ignored_and_does_not_block_new_runs(spark, output):
    df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    with stopped_at(Run, "write_json"):
        sink_kv_text(df, "key", "n", output, "job")
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, output, "job")
    path = sink_kv_text(df, "key", "n", output, "job")
    assert [
        run.path("report") for run in list_completed_runs(spark, output, "job")
    ] == [path]


def test_resumes_only_interrupted_runs_with_matching_arguments(spark, output):
    def resolve_run_dir(**arguments) -> str:
        return str(resume_run(spark, output, "job", arguments).folder)

    interrupted_dir = resolve_run_dir(day=1)
    assert resolve_run_dir(day=1) == interrupted_dir
    with resume_run(spark, output, "job", {"day": 2}) as completed_run:
        assert str(completed_run.folder) != interrupted_dir
    assert resolve_run_dir(day=2) not in (interrupted_dir, str(completed_run.folder))


def test_upserts_replace_by_key_across_compactions(spark, output):
    table = counts_table(spark, output, max_changes=2)
    expected = {}
    assert table.read().count() == 0
    for batch_id in range(7):
        changes = {None: batch_id, f"key {batch_id % 4}": batch_id}
        table.upsert(
            f"delivery {batch_id}", make_df(spark, changes.items(), COUNTS_SCHEMA)
        )
        expected |= changes
        assert_rows_equal(counts_table(spark, output).read(), expected.items())
    assert [
        run.read_table().count()
        for run in list_completed_runs(spark, output, "version")
    ] == [2, 2, 2, 5, 2, 2, 5]


def test_upsert_is_atomic_and_idempotent(spark, output, either_size):
    first_df = make_df(spark, [("a", 1), (None, 1)], COUNTS_SCHEMA)
    second_df = make_df(spark, [(None, 2), ("b", 2)], COUNTS_SCHEMA)
    open_table = partial(counts_table, spark, output, merge=add_up)
    open_table().upsert("first", first_df)
    with stopped_at(Run, "write_json"):
        open_table().upsert("second", second_df, faulty=second_df)
    assert_rows_equal(open_table().read(), [("a", 1), (None, 1)])
    for _ in range(2):
        open_table().upsert("second", second_df, faulty=second_df)
    assert_rows_equal(open_table().read(), [("a", 1), (None, 3), ("b", 2)])
    assert (open_table().deliveries(), open_table().quarantined().count()) == (
        ["first", "second"],
        2,
    )


@pytest.mark.parametrize("merge, last_total", [(None, 1), (add_up, 8)])
def test_small_upserts_read_one_commit_marker_and_skip_large_base_version(
    spark, output, merge, last_total
):
    open_table = partial(counts_table, spark, output, merge=merge, max_changes=2)
    open_table().upsert(
        "base",
        spark.range(20_000)
        .select(md5(col("id").cast("string")), "id")
        .toDF("key", "n"),
    )
    base_dir = str(get_latest_run(spark, output, "version").folder)
    with (
        mock.patch.object(
            Run, "read_table", autospec=True, side_effect=Run.read_table
        ) as read_spy,
        mock.patch.object(
            Run, "saved_notes", autospec=True, side_effect=Run.saved_notes
        ) as marker_spy,
    ):
        for batch_id in range(8):
            open_table().upsert(
                str(batch_id), make_df(spark, [("hot", 1)], COUNTS_SCHEMA)
            )
    assert marker_spy.call_count == 8 and base_dir not in {
        str(call.args[0].folder) for call in read_spy.call_args_list
    }
    assert len(get_latest_run(spark, output, "version").saved_notes()["live"]) <= 3
    assert (
        open_table().read().count(),
        open_table().read().filter("key = 'hot'").first().n,
    ) == (20_001, last_total)


def test_step_is_complete_only_with_commit_marker(spark, output):
    run = start_run(spark, output, "job")
    # Simulate a killed process: partial step output with no commit marker.
    spark.range(1).write.parquet(run.path("numbers/table"))
    for n_rows in (3, 5):
        run.steps({"numbers": lambda step: step.write_table(spark.range(n_rows))})
    assert run.step("numbers").read_table().count() == 3


def test_load_ingests_each_file_once_and_reconciles_line_counts(spark, output):
    first_file_df = make_numbered_lines_df(spark, "N", "1", "1", "x", file_name="a")
    both_files_df = first_file_df.union(
        make_numbered_lines_df(spark, "N", "2", file_name="b")
    )
    load_new_files(first_file_df, parse_numbers, output, "load")
    run = get_latest_run(spark, output, "load")
    assert run.saved_notes() == {
        "n_lines": 4,
        "n_headers": 1,
        "n_loaded": 2,
        "n_rejected": 1,
    }
    assert_rows_equal(
        run.read_table(QUARANTINED, QUARANTINE_SCHEMA), [("a", 4, "bad_n", "x")]
    )
    with stopped_at(Run, "write_json"):
        load_new_files(both_files_df, parse_numbers, output, "load")
    for _ in range(2):
        assert_rows_equal(
            load_new_files(both_files_df, parse_numbers, output, "load"),
            [("a", 2, 1), ("a", 3, 1), ("b", 2, 2)],
        )


def test_load_ingests_appended_lines_and_warns_on_edited_file(spark, output):
    def load(*lines: str):
        return load_new_files(
            make_numbered_lines_df(spark, "N", *lines, file_name="log"),
            parse_numbers,
            output,
            "load",
        ).select("n")

    load("1", "2")
    assert_rows_equal(load("1", "2", "3"), zip([1, 2, 3]))
    with pytest.warns(UserWarning, match="log"):
        assert_rows_equal(load("1", "5"), zip([1, 2, 3, 1, 5]))


def test_load_fails_on_line_count_mismatch(spark, output):
    lines_df = make_numbered_lines_df(spark, "N", "1", "2")
    with pytest.raises(LoadCountMismatchError):
        load_new_files(
            lines_df, lambda df: parse_numbers(df).filter("n = 1"), output, "load"
        )
    assert list_completed_runs(spark, output, "load") == []
