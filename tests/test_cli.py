import pytest

from furrow import cli


def parse(*argv):
    return cli.build_parser().parse_args(argv)


def test_every_job_requires_only_data_dir():
    for name in cli.JOBS:
        assert parse(name, "data").data_dir == "data"


def test_prints_or_saves_result(spark, tiny, out, capsys):
    cli.main(["mean_yield_by_year", tiny, "--order-by", "crop_year", "--show", "1"])
    assert "1952" in capsys.readouterr().out
    cli.main(["county_centroids", tiny, "--save", out])
    assert spark.read.parquet(out).count() == 5
