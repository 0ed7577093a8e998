import pytest

from hazardlake import __main__ as command_line
from hazardlake.defaults import SAMPLE_API_KEY
from hazardlake.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_writes_output_for_as_of_date(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    command_line.main(
        ["fire_activity", awkward_dir, "--as-of", "2024-03-05", "--output", output]
    )
    active_df = spark.read.parquet(output).filter("is_active")
    assert {str(row["activity_date"]) for row in active_df.collect()} == {"2024-03-03"}


@pytest.mark.parametrize(
    "option", [["--lake", "somewhere"], ["--secret-variable", "NO_SUCH_VARIABLE"]]
)
def test_rejects_inapplicable_option(awkward_dir, option):
    with pytest.raises(SystemExit):
        command_line.main(["raw_inventory", awkward_dir, *option])


@pytest.mark.parametrize(
    ("job", "hint"),
    [("raw_inventry", "did you mean raw_inventory"), ("raw_inventory", "absent")],
)
def test_invalid_arguments_print_short_hint(capsys, tmp_path, job, hint):
    with pytest.raises(SystemExit):
        command_line.main([job, str(tmp_path / "absent")])
    assert hint in capsys.readouterr().err.splitlines()[-1]


def test_job_that_writes_diagnostics_requires_secret(capsys, awkward_dir):
    with pytest.raises(SystemExit):
        command_line.main(["quarantine_sink", awkward_dir])
    assert "--secret-variable" in capsys.readouterr().err.splitlines()[-1]


def test_failed_verification_exits_nonzero_after_loading_valid_files(
    capsys, monkeypatch, awkward_dir, lake
):
    monkeypatch.setenv("FIRE_API_KEY", SAMPLE_API_KEY)
    with pytest.raises(SystemExit) as exc_info:
        command_line.main(
            [
                "fire_ingest_batch",
                awkward_dir,
                "--lake",
                lake.path,
                "--secret-variable",
                "FIRE_API_KEY",
            ]
        )
    assert exc_info.value.code == 1 and "FEED_A" in capsys.readouterr().err
    assert lake.read("bronze", "fires").count() > 0
