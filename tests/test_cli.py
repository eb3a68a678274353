from datetime import date, datetime
from unittest import mock

import pytest

from tallyhouse import cli
from tallyhouse.session import durable
from tallyhouse.sources.runs import get_latest_run
from tallyhouse.storage import Location
from tests.support import (
    assert_rows_equal,
    get_single_run_dir,
    write_files,
    read_output_lines,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_publishing_job_receives_output_directory(source, output):
    cli.main(
        [
            "topk_words",
            write_files(source, {"a.txt": ["b a b"]}),
            "--output",
            str(output),
            "--k",
            "1",
        ]
    )
    assert read_output_lines(get_single_run_dir(output) / "report") == ["b\t2"]


def test_job_removes_only_its_own_checkpoints(spark, source, output):
    checkpointed_df = durable(spark.range(3))
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.names())
    cli.main(
        [
            "word_count",
            write_files(source, {"a.txt": ["b a b"]}),
            "--output",
            str(output),
        ]
    )
    assert (
        set(checkpoint_dir.names()) <= existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_non_publishing_job_result_is_written_as_table_or_printed(
    spark, source, output, capsys
):
    command = ["word_count_stats", write_files(source, {"a.txt": ["b a b"]})]
    cli.main([*command, "--output", str(output)])
    assert_rows_equal(
        get_latest_run(spark, output, "word_count_stats").read_table(), [(1, 3, 2, 1)]
    )
    cli.main(command)
    assert "n_distinct" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, options, expected",
    [
        (
            "cost_by_zone",
            ["--grain", "key", "--truncate"],
            {"grain": "key", "truncate": True},
        ),
        (
            "merge_user_versions",
            ["--cutoffs", "2025-02-01"],
            {"cutoffs": [date(2025, 2, 1)]},
        ),
        (
            "transit_earliest_arrival",
            ["--start", "2025-03-06T08:30"],
            {"start": datetime(2025, 3, 6, 8, 30)},
        ),
        (
            "route_files_by_name",
            ["--defaults", '{"inbox": "orders"}'],
            {"defaults": {"inbox": "orders"}},
        ),
        ("stream_word_count", ["--max-files", "3"], {"max_files": 3}),
    ],
)
def test_options_are_parsed_as_their_declared_types(
    spark, monkeypatch, name, options, expected
):
    mock_job = mock.create_autospec(cli.JOBS[name])
    mock_job.__doc__ = cli.JOBS[name].__doc__
    monkeypatch.setitem(cli.JOBS, name, mock_job)
    cli.main([name, "somewhere", *options])
    mock_job.assert_called_once_with(spark, "somewhere", **expected)


def test_invalid_option_value_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(["topk_words", "somewhere", "--k", "1.5"])
    assert "invalid int value" in capsys.readouterr().err
