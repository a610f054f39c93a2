"""Tests for the command-line interface."""

import pytest

from shopstream import catalog
from shopstream.cli import main
from tests.support.frames import collect_sorted_tuples


@pytest.mark.parametrize("job", catalog.jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", job, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "names"), [("run", catalog.jobs), ("query", catalog.queries)]
)
def test_help_lists_all_jobs_and_queries(command, names, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names()) <= set(capsys.readouterr().out.split())


def test_invalid_option_is_rejected_before_job_starts(capsys):
    with pytest.raises(SystemExit):
        main(["run", "hot_pages", "in", "--output", "out", "--windows-size-s", "0"])
    assert "size and slide must be positive" in capsys.readouterr().err


def test_job_runs_on_text_input_with_custom_options(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    (landing_dir / "clicks.csv").write_text(
        "1,2,north,town,10\n" * 3 + "1,3,south,town,70\n"
    )
    options = ["--cap-clicks", "2", "--windows-size-s", "60", "--windows-slide-s", "60"]
    main(
        [
            "run",
            "ad_province",
            str(landing_dir),
            "--text-input",
            "--output",
            output_dir,
            *options,
        ]
    )

    main(
        ["show", f"{output_dir}/province_counts", "--output", str(tmp_path / "export")]
    )
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert collect_sorted_tuples(exported_df) == [(60, "north", 2), (120, "south", 1)]
    main(["show", f"{output_dir}/warnings"])
    assert "click over 2 times" in capsys.readouterr().out


def test_query_output_respects_row_limit(spark, sample_dir, capsys):
    main(["query", "pv_hourly", sample_dir, "--rows", "3"])
    stdout = capsys.readouterr().out
    assert "window_end" in stdout and "only showing top 3 rows" in stdout


def test_loads_and_counts_text_files_from_multiple_feeds(spark, tmp_path, empty_dir):
    landing_dir = tmp_path / "landing"
    archive_dir = str(tmp_path / "archive")
    counts_dir = tmp_path / "counts"
    for feed, text in {
        "ad": "1,2,a,b,10\n1,2,,,57601\n",
        "behavior": "1,2,3,pv,5\n",
    }.items():
        (landing_dir / feed).mkdir(parents=True)
        (landing_dir / feed / "first.log").write_text(text)

    main(
        [
            "run",
            "load_archive",
            str(landing_dir),
            empty_dir,
            "--text-input",
            "--output",
            archive_dir,
        ]
    )
    assert collect_sorted_tuples(
        catalog.queries()["pv_hourly"](spark, archive_dir)
    ) == [(3600, 1)]
    main(
        [
            "run",
            "expiring_counts",
            str(landing_dir),
            "--text-input",
            "--output",
            str(counts_dir),
        ]
    )
    clicks_df = spark.read.parquet(str(counts_dir / "daily_clicks"))
    assert collect_sorted_tuples(
        clicks_df, "period_end", "user_id", "ad_id", "cnt"
    ) == [(57600, 1, 2, 1)]
