from dugout.__main__ import main


def test_runs_a_query(spark, capsys):
    from helpers import sf_dir
    assert main(["team_salaries", sf_dir("sf0.001"), "--show", "2"]) == 0
    assert "TEX" in capsys.readouterr().out


def test_writes_a_result(spark, tmp_dir):
    import os

    from helpers import sf_dir
    out = os.path.join(tmp_dir, "winning")
    assert main(["winning_teams", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["name", "HR", "yearID"]
