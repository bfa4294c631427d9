"""Tests for the command-line interface."""

import pytest

from paysieve import cli
from paysieve.functions.stability import BinningConfig
from paysieve.models.classifiers import GradientBoostingLearner
from paysieve.settings import Policy
from paysieve.sources.outputs import VersionedTable
from tests.support import records


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        ("account_velocity data --hours 2 48", "hours", [2, 48]),
        ("stratified_sample data --size 7", "size", 7),
        ("reduced_schema_features data --no-interactions", "interactions", False),
        ("cost_curve data --candidates 0.2 0.7", "candidates", [0.2, 0.7]),
        ('psi_bins data --binning {"bins":4}', "binning", BinningConfig(bins=4)),
        (
            'score_requests data --output-dir o --policy {"review_threshold":0.1}',
            "policy",
            Policy(0.1),
        ),
        (
            'train_boosted_trees data --output-dir o --boosted-b {"trees":3}',
            "boosted_b",
            GradientBoostingLearner(3, row_share=0.8),
        ),
    ],
)
def test_parses_options_into_job_parameters(arguments, name, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), name) == value


@pytest.mark.parametrize("job", ["score_requests"])
def test_publishing_job_requires_output_dir(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "data"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())


def test_job_runs_and_saves_result(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    cli.main(
        [
            "decision_cost",
            awkward,
            "--costs",
            '{"fn_cost": 1}',
            "--save-result",
            str(tmp_path),
        ]
    )
    rows = records(VersionedTable(spark, str(tmp_path)).read())
    assert [row["total_loss"] - 25 * row["fp"] - row["fn"] for row in rows] == [0, 0]
