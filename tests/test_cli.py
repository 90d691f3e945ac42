"""Tests for the CLI and job configuration files."""

import inspect
import re
from pathlib import Path

import pytest

from nearcast import schemas
from nearcast.cli import main, get_queries
from nearcast.config import JOBS, JobFile
from nearcast.sources.tables import ParquetTable
from tests.helpers import FileFeed, TopicFeed, make_campaign_message, collect_sorted

EXAMPLE_CONFIG_PATHS = sorted(Path(__file__).parents[1].glob("jobs/*.toml"))

NOTIFY_JOB_CONFIG = """
job = "notify"
checkpoint = "${HOME_OF_JOB}/checkpoint"
now = 100
messages = { kind = "folder_topic", path = "${HOME_OF_JOB}/messages" }
subscribers = { kind = "parquet", path = "${HOME_OF_JOB}/subscribers" }
feedback = [{ kind = "numbered_parquet", path = "${HOME_OF_JOB}/feedback" }, { kind = "console" }]
"""


def test_job_runs_from_config_and_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("HOME_OF_JOB", str(tmp_path))
    (tmp_path / "job.toml").write_text(NOTIFY_JOB_CONFIG)
    FileFeed(tmp_path / "subscribers", schemas.SUBSCRIBER_SCHEMA, ("ann", "diner"))
    messages = TopicFeed(tmp_path / "messages")
    for campaign in ("lunch", "supper"):
        messages.send(90, make_campaign_message(campaign, "diner", 0, 200))
        main(["run", str(tmp_path / "job.toml")])
    feedback_rows = collect_sorted(
        ParquetTable(str(tmp_path / "feedback")).read(spark),
        "id",
        "adv_campaign_id",
        "client_id",
    )
    assert feedback_rows == [(1, "lunch", "ann"), (2, "supper", "ann")]
    assert re.findall("lunch|supper", capsys.readouterr().out) == ["lunch", "supper"]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('job = "unheard_of"', "job must be one of"),
        ('job = "notify"', "missing a required argument"),
        ('job = "notify"\nmessages = { kind = "pigeon" }', "kind must be one of"),
        ('job = "notify"\ncheckpoint = "${NEVER_SET}"', "NEVER_SET is not set"),
    ],
)
def test_invalid_config_exits_with_error_message(tmp_path, capsys, text, complaint):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["run", str(tmp_path / "job.toml")])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("path", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.stem)
def test_example_configs_match_job_signatures(monkeypatch, path):
    # The addresses and credentials are placeholders; no connections are made.
    for env_var in re.findall(r"\$\{(\w+)\}", path.read_text()):
        monkeypatch.setenv(env_var, "made-up")
    job_file = JobFile.parse(path.read_text())
    inspect.signature(job_file.job).bind(None, **job_file.arguments)


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    main(["query", "ping_dedup", awkward_dir, "--output", str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted(output_df) == collect_sorted(
        get_queries()["ping_dedup"](spark, awkward_dir)
    )


def test_list_command_describes_every_job_and_query(capsys):
    main(["list"])
    assert re.findall(r"^  (\w+): \w", capsys.readouterr().out, re.MULTILINE) == [
        *JOBS,
        *get_queries(),
    ]
