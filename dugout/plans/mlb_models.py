"""Modeled US-league tables built from staging, and the player_stats_all fact table.

Each model is a projection with safe casts followed by a distinct, so exact
repeats collapse (NULLs compare equal) after the casts, and each adds its row
key.  Rows are distributed by their natural key before repeats are dropped, so
later joins on the key need no further exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions import composite_key
from dugout.functions.casts import quote_name, safe_double_sql, safe_int_sql
from dugout.sources.tables import Staging


STAT_KEY = ["playerID", "yearID", "stint"]
SALARY_KEY = ["playerID", "yearID", "teamID"]


def distinct_by_key(df: DataFrame, key: list[str], partitions: int | None = None) -> DataFrame:
    """Distinct rows, hash-distributed by ``key`` (a subset of the columns).

    Identical rows share their key, so one exchange on the key serves both the
    distinct and every later join or grouping on that key; the fact table's
    joins then need no further exchange of these inputs.  Small partitions are
    merged, as the session's settings say, unless ``partitions`` fixes how many
    there are.
    """
    return (df.repartition(partitions, *key) if partitions else df.repartition(*key)).distinct()


def model_teams(teams: DataFrame) -> DataFrame:
    """Distinct team-season rows with ``tyID`` = teamID + yearID."""
    return (teams.select("teamID", "lgID", "yearID", "name", "Rank").distinct()
            .withColumn("tyID", composite_key("teamID", "yearID")))


PLAYER_COLUMNS = [
    ("playerID", "playerID"), ("nameFirst", "nameFirst"), ("nameLast", "nameLast"),
    ("nameGiven", "nameGiven"), ("debut", "debut"), ("weight", "weight"), ("height", "height"),
    ("birthCountry", "birthCountry"), ("birthCity", "birthCity"), ("birthYear", "birthyear"),
    ("birthMonth", "birthmonth"), ("birthDay", "birthday"), ("bats", "bats"), ("throws", "throws"),
]


def model_players(people: DataFrame) -> DataFrame:
    """Distinct rows of the fourteen player columns the warehouse keeps; values copied unchanged."""
    return people.select(*[F.col(src).alias(dst) for src, dst in PLAYER_COLUMNS]).distinct()


def model_pitchers(pitching: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed, distinct pitcher-season-stint rows with ``pysID`` = playerID + yearID + stint."""
    ints = {"IBB", "HBP", "SH", "SF", "GIDP"}
    order = ["playerID", "yearID", "stint", "teamID", "lgID", "W", "L", "G", "GS", "CG", "SHO", "SV",
             "IPouts", "H", "ER", "HR", "BB", "SO", "BAOpp", "ERA", "IBB", "WP", "HBP", "BK", "BFP",
             "R", "GF", "SH", "SF", "GIDP"]
    cols = [f"{safe_double_sql(c)} AS {c}" if c == "BAOpp" else f"{safe_int_sql(c)} AS {c}" if c in ints else c
            for c in order]
    return (distinct_by_key(pitching.selectExpr(*cols), STAT_KEY, partitions)
            .withColumn("pysID", composite_key("playerID", "yearID", "stint")))


def model_batters(batting: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed, distinct batter-season-stint rows; ``_2B``/``_3B`` become ``B2``/``B3``."""
    ints = {"IBB", "HBP", "SH", "SF"}
    order = ["playerID", "yearID", "stint", "teamID", "lgID", "G", "AB", "R", "H", "_2B", "_3B", "HR",
             "RBI", "SB", "CS", "BB", "SO", "IBB", "HBP", "SH", "SF", "GIDP"]
    rename = {"_2B": "B2", "_3B": "B3"}
    cols = [f"{safe_int_sql(c)} AS {c}" if c in ints else f"{c} AS {rename.get(c, c)}" for c in order]
    return (distinct_by_key(batting.selectExpr(*cols), STAT_KEY, partitions)
            .withColumn("pysID", composite_key("playerID", "yearID", "stint")))


def model_fielders(fielding: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed, distinct fielder rows per season, stint and position; drops ``PB``.

    ``pysID`` omits the position, so it repeats across a stint's positions.
    """
    ints = {"WP", "ZR"}
    order = ["playerID", "yearID", "stint", "teamID", "lgID", "POS", "G", "GS", "InnOuts", "PO", "A",
             "E", "DP", "WP", "SB", "CS", "ZR"]
    cols = [f"{safe_int_sql(c)} AS {c}" if c in ints else c for c in order]
    return (distinct_by_key(fielding.selectExpr(*cols), STAT_KEY, partitions)
            .withColumn("pysID", composite_key("playerID", "yearID", "stint")))


def model_salaries(salaries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct player-season-team salary rows with ``pysID`` = playerID + yearID."""
    return (distinct_by_key(salaries.select("playerID", "yearID", "teamID", "lgID", "salary"), SALARY_KEY, partitions)
            .withColumn("pysID", composite_key("playerID", "yearID")))


def _prefixed(df: DataFrame, prefix: str, side: str) -> DataFrame:
    """Key columns keep their names, teamID/lgID become ``<side>_teamID``, the rest get ``prefix``."""
    keep = [c for c in df.columns if c != "pysID"]
    cols = [c if c in STAT_KEY else
            f"{quote_name(c)} AS {quote_name(side + '_' + c if c in ('teamID', 'lgID') else prefix + c)}"
            for c in keep]
    return df.selectExpr(*cols)


def join_lines(batters: DataFrame, pitchers: DataFrame, fielders: DataFrame, salaries: DataFrame) -> DataFrame:
    """Batting, pitching, fielding and salary lines joined as the fact table joins them.

    Batting, pitching and fielding lines are full-outer-joined on
    (playerID, yearID, stint); each key part and teamID/lgID come from the
    first side that has them.  Other columns carry the prefix ``b_``, ``p_`` or
    ``f_``.  Salaries are left-joined on (playerID, yearID, teamID).  Batting,
    pitching and salary values repeat on each of a stint's fielding positions.

    The three-way full outer join is computed as the set of keys present on
    any side, left-joined to each side on the same key columns.  A full outer
    join loses its partitioning (its key is a coalesce), so chaining two of
    them would shuffle the first result again; left joins keep the key
    partitioning, and every side is already distributed by the key.  Rows with
    a NULL key part never match anything and are passed through on their own.

    Lines of one key multiply, so the joined rows can be far more than the
    lines and are never shuffled.  The keys bring their player's salaries of
    the season along, and each joined row picks those of its team.
    """
    sides = [("B", _prefixed(batters, "b_", "B")), ("P", _prefixed(pitchers, "p_", "P")),
             ("F", _prefixed(fielders, "f_", "F"))]
    null_key = " OR ".join(f"{k} IS NULL" for k in STAT_KEY)
    values = [(c, t) for _, df in sides for c, t in df.dtypes if c[:2] in ("b_", "p_", "f_")]

    paid = [c for c in salaries.columns if c not in (*SALARY_KEY, "lgID", "pysID")]
    pay = salaries.groupBy("playerID", "yearID").agg(
        F.collect_list(F.struct(F.col("teamID").alias("paid_by"), *paid)).alias("pay"))

    keys = None
    for _, df in sides:
        # Under names of their own, the keys are read from the same shuffled lines as the joins below.
        part = df.filter(f"NOT ({null_key})").selectExpr(*[f"{k} AS key_{k}" for k in STAT_KEY])
        keys = part if keys is None else keys.unionAll(part)
    joined = keys.distinct().toDF(*STAT_KEY).join(pay, ["playerID", "yearID"], "left")
    for _, df in sides:
        joined = joined.join(df.filter(f"NOT ({null_key})"), STAT_KEY, "left")
    matched = joined.selectExpr(
        *STAT_KEY, "coalesce(B_teamID, P_teamID, F_teamID) AS teamID", "coalesce(B_lgID, P_lgID, F_lgID) AS lgID",
        *[c for c, _ in values], "pay")
    # Rows with a NULL key part appear once, alone, as a full outer join leaves them.
    alone = None
    for side, df in sides:
        own = set(df.columns)
        part = df.filter(null_key).selectExpr(
            *STAT_KEY, f"{side}_teamID AS teamID", f"{side}_lgID AS lgID",
            *[c if c in own else f"CAST(NULL AS {t}) AS {c}" for c, t in values])
        alone = part if alone is None else alone.unionAll(part)
    stats = matched.unionByName(alone.join(pay, ["playerID", "yearID"], "left"))
    return stats.selectExpr("*", "inline_outer(filter(pay, p -> p.paid_by = teamID))").drop("pay", "paid_by")


def player_stats(batters: DataFrame, pitchers: DataFrame, fielders: DataFrame, salaries: DataFrame) -> DataFrame:
    """The player_stats_all fact table: the joined lines with their row keys.

    ``pysID`` = playerID + yearID + stint, ``pyspID`` = pysID + position (or
    pysID without a fielding row), ``tyID`` = teamID + yearID.
    """
    stats = join_lines(batters, pitchers, fielders, salaries)
    values = [c for c in stats.columns if c[:2] in ("b_", "p_", "f_")]
    pys = "concat(playerID, CAST(yearID AS STRING), CAST(stint AS STRING))"
    return stats.selectExpr(
        *STAT_KEY, "teamID", "lgID", *values, "salary",
        f"{pys} AS pysID",
        f"CASE WHEN f_POS IS NULL THEN {pys} ELSE concat({pys}, f_POS) END AS pyspID",
        "concat(teamID, CAST(yearID AS STRING)) AS tyID")


def player_stat_sums(batters: DataFrame, pitchers: DataFrame, fielders: DataFrame, salaries: DataFrame) -> DataFrame:
    """What sums, means and counts over player_stats_all need, without building its rows.

    The fact table repeats each line for every combination with the other
    lines of its key.  Here each side is first reduced to one row per key and
    team, so no key multiplies; ``rows`` is how many fact rows a group stands
    for, and the ``*_total``/``*_known`` columns are what a value's sum and
    count of known values come to over those rows.
    """
    def reduced(lines: DataFrame, keys: list[str], value: str | None) -> DataFrame:
        sums = [] if value is None else [F.sum(value).alias("total"), F.count(value).alias("known")]
        return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)

    side = [*STAT_KEY, "teamID", "lgID"]
    pay = salaries.groupBy(*SALARY_KEY).agg(F.count(F.lit(1)).alias("s_n"), F.sum("salary").alias("s_total"),
                                            F.count("salary").alias("s_known"), F.max("salary").alias("max_salary"))
    era = pitchers.groupBy(*side).agg(
        F.count(F.lit(1)).alias("n"), F.sum("SO").alias("total"), F.sum("ERA").alias("era"), F.count("ERA").alias("era_known"))
    lines = join_lines(reduced(batters, side, "R"), era, reduced(fielders, side, None), pay)
    counts = {c: f"coalesce({c}_n, 1)" for c in "bpfs"}

    def times(column: str) -> str:
        return " * ".join([column, *[n for c, n in counts.items() if c != column[0]]])

    return lines.selectExpr(
        *STAT_KEY, "teamID", "concat(teamID, CAST(yearID AS STRING)) AS tyID", " * ".join(counts.values()) + " AS rows",
        f"{times('b_total')} AS runs_total", f"{times('b_known')} AS runs_known", f"{times('p_total')} AS strikeouts_total",
        f"{times('p_era')} AS era_total", f"{times('p_era_known')} AS era_known",
        f"{times('s_total')} AS salary_total", f"{times('s_known')} AS salary_known", "max_salary")


def mean_of(value: str) -> F.Column:
    """Mean of a value of ``player_stat_sums`` over the fact rows where it is known."""
    known = F.sum(f"{value}_known")
    return F.sum(f"{value}_total").cast("double") / F.when(known > 0, known)


# Columns of player_stats_all that the queries and reports use, in table order.
PLAYER_STATS_COLUMNS = [
    "playerID", "yearID", "stint", "teamID", "lgID", "b_G", "b_AB", "b_R", "b_HR", "b_RBI", "b_SB", "b_SO",
    "p_W", "p_SO", "p_R", "p_ERA", "f_POS", "f_GS", "f_E", "salary", "pysID", "pyspID", "tyID",
]


class MlbModels:
    """The modeled US-league tables over one folder of staging tables.

    ``partitions`` fixes the number of partitions of the keyed models.
    """

    def __init__(self, spark: SparkSession, data_dir: str, partitions: int | None = None):
        self.staging = Staging(spark, data_dir)
        self.partitions = partitions

    @cached_property
    def teams(self) -> DataFrame:
        return model_teams(self.staging.teams)

    @cached_property
    def players(self) -> DataFrame:
        return model_players(self.staging.people)

    @cached_property
    def pitchers(self) -> DataFrame:
        return model_pitchers(self.staging.pitching, self.partitions)

    @cached_property
    def batters(self) -> DataFrame:
        return model_batters(self.staging.batting, self.partitions)

    @cached_property
    def fielders(self) -> DataFrame:
        return model_fielders(self.staging.fielding, self.partitions)

    @cached_property
    def salaries(self) -> DataFrame:
        return model_salaries(self.staging.salaries, self.partitions)

    @cached_property
    def stat_sums(self) -> DataFrame:
        return player_stat_sums(self.batters, self.pitchers, self.fielders, self.salaries)

    @cached_property
    def player_stats(self) -> DataFrame:
        return player_stats(self.batters, self.pitchers, self.fielders, self.salaries)


class StoredModels(MlbModels):
    """The modeled tables as stored by ``mlb_model_build`` in ``database``, instead of recomputed from staging.

    The keyed models are stored bucketed by their keys, so ``player_stats``
    over them joins its sides without an exchange.
    """

    def __init__(self, spark: SparkSession, database: str = "mlb_modeled"):
        self.spark = spark
        self.database = database

    def _stored(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    @cached_property
    def teams(self) -> DataFrame:
        return self._stored("teams")

    @cached_property
    def players(self) -> DataFrame:
        return self._stored("players")

    @cached_property
    def pitchers(self) -> DataFrame:
        return self._stored("pitchers")

    @cached_property
    def batters(self) -> DataFrame:
        return self._stored("batters")

    @cached_property
    def fielders(self) -> DataFrame:
        return self._stored("fielders")

    @cached_property
    def salaries(self) -> DataFrame:
        return self._stored("salaries")


def teams_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MlbModels(spark, data_dir).teams


def players_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MlbModels(spark, data_dir).players


def pitchers_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MlbModels(spark, data_dir).pitchers


def batters_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MlbModels(spark, data_dir).batters


def fielders_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MlbModels(spark, data_dir).fielders


def salaries_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MlbModels(spark, data_dir).salaries


def player_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_stats_all, restricted to the columns the queries use."""
    return MlbModels(spark, data_dir).player_stats.select(*PLAYER_STATS_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the staging tables as views) for the models.

def _duck_int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS BIGINT) END AS {c}")


def _duck_double(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}")


MODEL_TEAMS_SQL = """
SELECT teamID, lgID, yearID, name, Rank, teamID || CAST(yearID AS VARCHAR) AS tyID
FROM (SELECT DISTINCT teamID, lgID, yearID, name, Rank FROM teams)
"""

MODEL_PLAYERS_SQL = """
SELECT DISTINCT playerID, nameFirst, nameLast, nameGiven, debut, weight, height, birthCountry, birthCity,
       birthYear AS birthyear, birthMonth AS birthmonth, birthDay AS birthday, bats, throws
FROM people
"""

MODEL_PITCHERS_SQL = f"""
SELECT *, playerID || CAST(yearID AS VARCHAR) || CAST(stint AS VARCHAR) AS pysID FROM (
  SELECT DISTINCT playerID, yearID, stint, teamID, lgID, W, L, G, GS, CG, SHO, SV, IPouts, H, ER, HR, BB, SO,
         {_duck_double('BAOpp')}, ERA, {_duck_int('IBB')}, WP, {_duck_int('HBP')}, BK, BFP, R, GF,
         {_duck_int('SH')}, {_duck_int('SF')}, {_duck_int('GIDP')}
  FROM pitching)
"""

MODEL_BATTERS_SQL = f"""
SELECT *, playerID || CAST(yearID AS VARCHAR) || CAST(stint AS VARCHAR) AS pysID FROM (
  SELECT DISTINCT playerID, yearID, stint, teamID, lgID, G, AB, R, H, _2B AS B2, _3B AS B3, HR, RBI, SB, CS,
         BB, SO, {_duck_int('IBB')}, {_duck_int('HBP')}, {_duck_int('SH')}, {_duck_int('SF')}, GIDP
  FROM batting)
"""

MODEL_FIELDERS_SQL = f"""
SELECT *, playerID || CAST(yearID AS VARCHAR) || CAST(stint AS VARCHAR) AS pysID FROM (
  SELECT DISTINCT playerID, yearID, stint, teamID, lgID, POS, G, GS, InnOuts, PO, A, E, DP,
         {_duck_int('WP')}, SB, CS, {_duck_int('ZR')}
  FROM fielding)
"""

MODEL_SALARIES_SQL = """
SELECT *, playerID || CAST(yearID AS VARCHAR) AS pysID
FROM (SELECT DISTINCT playerID, yearID, teamID, lgID, salary FROM salaries)
"""

# player_stats_all from the staging tables, as common table expressions that
# other reference queries prepend.
PLAYER_STATS_CTE = f"""
b AS ({MODEL_BATTERS_SQL}),
p AS ({MODEL_PITCHERS_SQL}),
f AS ({MODEL_FIELDERS_SQL}),
s AS ({MODEL_SALARIES_SQL}),
bp AS (
  SELECT coalesce(b.playerID, p.playerID) AS playerID, coalesce(b.yearID, p.yearID) AS yearID,
         coalesce(b.stint, p.stint) AS stint, coalesce(b.teamID, p.teamID) AS teamID,
         coalesce(b.lgID, p.lgID) AS lgID,
         b.G AS b_G, b.AB AS b_AB, b.R AS b_R, b.HR AS b_HR, b.RBI AS b_RBI, b.SB AS b_SB, b.SO AS b_SO,
         p.W AS p_W, p.SO AS p_SO, p.R AS p_R, p.ERA AS p_ERA
  FROM b FULL OUTER JOIN p ON b.playerID = p.playerID AND b.yearID = p.yearID AND b.stint = p.stint),
bpf AS (
  SELECT coalesce(bp.playerID, f.playerID) AS playerID, coalesce(bp.yearID, f.yearID) AS yearID,
         coalesce(bp.stint, f.stint) AS stint, coalesce(bp.teamID, f.teamID) AS teamID,
         coalesce(bp.lgID, f.lgID) AS lgID,
         b_G, b_AB, b_R, b_HR, b_RBI, b_SB, b_SO, p_W, p_SO, p_R, p_ERA,
         f.POS AS f_POS, f.GS AS f_GS, f.E AS f_E
  FROM bp FULL OUTER JOIN f ON bp.playerID = f.playerID AND bp.yearID = f.yearID AND bp.stint = f.stint),
stats AS (
  SELECT bpf.*, s.salary,
         bpf.playerID || CAST(bpf.yearID AS VARCHAR) || CAST(bpf.stint AS VARCHAR) AS pysID,
         CASE WHEN f_POS IS NULL THEN bpf.playerID || CAST(bpf.yearID AS VARCHAR) || CAST(bpf.stint AS VARCHAR)
              ELSE bpf.playerID || CAST(bpf.yearID AS VARCHAR) || CAST(bpf.stint AS VARCHAR) || f_POS END AS pyspID,
         bpf.teamID || CAST(bpf.yearID AS VARCHAR) AS tyID
  FROM bpf LEFT JOIN s ON bpf.playerID = s.playerID AND bpf.yearID = s.yearID AND bpf.teamID = s.teamID)
"""

PLAYER_STATS_SQL = f"""
WITH {PLAYER_STATS_CTE}
SELECT playerID, yearID, stint, teamID, lgID, b_G, b_AB, b_R, b_HR, b_RBI, b_SB, b_SO, p_W, p_SO, p_R, p_ERA,
       f_POS, f_GS, f_E, salary, pysID, pyspID, tyID
FROM stats
"""
