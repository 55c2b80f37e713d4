import pytest

from flatlens.__main__ import build_parser, main
from flatlens.catalog import JOBS
from tests.support import collect_sorted_tuples


def test_job_parameters_are_exposed_as_cli_options(spark, data_dir, tmp_path, capsys):
    options = [
        "--districts",
        "Bleak",
        "South",
        "--count",
        "1",
        "--result",
        f"{tmp_path}/best",
    ]
    main(["recommend_single_buyer", data_dir, *options])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/best"), "listing_id"
    ) == [(77,)]
    assert "score_total" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(JOBS) <= set(help_tokens)
