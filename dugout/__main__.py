"""Run one query or job from the command line.

    python -m dugout QUERY DATA_DIR [--master local[*]] [--show 20 | --output PATH]

DATA_DIR holds one ``<table>.parquet`` per staging table.  ``--output`` writes
the result as Parquet (the folder must not exist yet); otherwise the first
rows are printed.  ``python -m dugout --list`` names the queries.
"""

from __future__ import annotations

import argparse
import sys

from dugout.plans import (
    analysis, careers, college, cross_league, jobs, mlb_models, model_queries, npb, payroll, players, profiling,
    quality_gate, shared_players, staging_queries,
)
from dugout.session import build_session

QUERIES = {
    fn.__name__: fn for fn in [
        staging_queries.deaths_in_state, staging_queries.team_salaries, staging_queries.low_era_pitchers,
        staging_queries.full_season_starters, staging_queries.league_home_runs, staging_queries.position_errors,
        staging_queries.winning_teams, staging_queries.appearances_position_mix,
        mlb_models.teams_model, mlb_models.players_model, mlb_models.pitchers_model, mlb_models.batters_model,
        mlb_models.fielders_model, mlb_models.salaries_model, mlb_models.player_stats_table,
        npb.npb_batting_model, npb.standardize_npb_teams, npb.npb_key_audit,
        college.student_model, college.teacher_model, college.takes_model, college.teaches_model,
        college.college_model_build,
        model_queries.teams_per_year, model_queries.two_position_players, model_queries.traded_pitchers,
        model_queries.top_earners, model_queries.player_positions, model_queries.missing_opponent_avg,
        model_queries.missing_rbi, model_queries.taller_than_average, model_queries.rows_in_season,
        model_queries.stat_line_lookup, model_queries.team_era, model_queries.min_errors_by_starts,
        model_queries.peak_salary, model_queries.career_strikeouts, model_queries.salary_by_year,
        model_queries.runs_by_player, model_queries.team_season_payroll,
        cross_league.cross_same_games, cross_league.cross_top_teams, cross_league.cross_same_steals,
        cross_league.report_games_batting, cross_league.report_league_runs, cross_league.report_switcher_pairs,
        cross_league.report_switchers, cross_league.cross_league_reports, cross_league.cross_league_near_names,
        careers.latest_known_salary, careers.active_players_by_day, careers.longest_team_runs,
        payroll.payroll_subtotals, shared_players.shared_team_players, quality_gate.staging_quality_gate,
        players.clean_birth_countries, players.compose_birth_dates,
        jobs.mlb_model_build, jobs.player_stats_build,
        profiling.profile_row_counts, profiling.profile_cardinality, profiling.approx_distinct_profile,
        profiling.audit_primary_keys,
        analysis.frequent_fielding_players, analysis.approx_salary_quantiles,
        analysis.player_identity_components, analysis.salary_skill_fit,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dugout", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing DATA_DIR; see --list")
    spark = build_session(args.master, app_name=f"dugout-{args.query}")
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
