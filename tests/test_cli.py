"""The command line runs a job by name and stores results when given an output folder."""

import os

from starfit import cli


def test_cli_prints_a_report(spark, sf0001, capsys):
    cli.main(["top_items_all_ratings", "--data", sf0001, "--show", "3"])
    out = capsys.readouterr().out
    assert "movie_id" in out and "b_i" in out


def test_cli_passes_the_output_folder_to_storing_jobs(spark, sf0001, out_dir):
    cli.main(["save_run", "--data", sf0001, "--out", out_dir])
    assert os.path.isdir(os.path.join(out_dir, "run"))
