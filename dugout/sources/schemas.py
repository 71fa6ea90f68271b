"""Declared schemas of the staging tables, as Spark DDL strings.

Staging keeps the source's header names (``2B`` and ``3B`` are stored as
``_2B`` and ``_3B``).  Counts are ``bigint``; columns the source types loosely
(integer text such as ``''``, ``'-'`` or ``' 6 '``, rate text such as
``'.256'``) stay ``string`` until the modeled layer casts them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STAGING_DDL: dict[str, str] = {
    "people": (
        "playerID string, birthYear bigint, birthMonth bigint, birthDay bigint, birthCountry string, "
        "birthState string, birthCity string, deathYear bigint, deathMonth bigint, deathDay bigint, "
        "deathCountry string, deathState string, deathCity string, nameFirst string, nameLast string, "
        "nameGiven string, weight bigint, height bigint, bats string, throws string, debut date, "
        "finalGame date, retroID string, bbrefID string"
    ),
    "teams": (
        "teamID string, lgID string, yearID bigint, name string, Rank bigint, W bigint, L bigint, "
        "HR bigint, attendance bigint"
    ),
    "batting": (
        "playerID string, yearID bigint, stint bigint, teamID string, lgID string, G bigint, AB bigint, "
        "R bigint, H bigint, _2B bigint, _3B bigint, HR bigint, RBI bigint, SB bigint, CS bigint, "
        "BB bigint, SO bigint, IBB string, HBP string, SH string, SF string, GIDP bigint"
    ),
    "pitching": (
        "playerID string, yearID bigint, stint bigint, teamID string, lgID string, W bigint, L bigint, "
        "G bigint, GS bigint, CG bigint, SHO bigint, SV bigint, IPouts bigint, H bigint, ER bigint, "
        "HR bigint, BB bigint, SO bigint, BAOpp string, ERA double, IBB string, WP bigint, HBP string, "
        "BK bigint, BFP bigint, GF bigint, R bigint, SH string, SF string, GIDP string"
    ),
    "fielding": (
        "playerID string, yearID bigint, stint bigint, teamID string, lgID string, POS string, G bigint, "
        "GS bigint, InnOuts bigint, PO bigint, A bigint, E bigint, DP bigint, PB bigint, WP string, "
        "SB bigint, CS bigint, ZR string"
    ),
    "appearances": (
        "yearID bigint, teamID string, lgID string, playerID string, G_all bigint, GS bigint, "
        "G_batting bigint, G_defense bigint, G_p bigint, G_c bigint, G_1b bigint, G_2b bigint, "
        "G_3b bigint, G_ss bigint, G_lf bigint, G_cf bigint, G_rf bigint, G_of bigint, G_dh bigint, "
        "G_ph bigint, G_pr bigint"
    ),
    "salaries": "yearID bigint, teamID string, lgID string, playerID string, salary bigint",
    "npb_batters": (
        "Year bigint, City string, Team string, TeamID string, LName string, FName string, Avg string, "
        "SLG string, OBP string, RiSP string, G bigint, AB bigint, R bigint, H bigint, _2B bigint, "
        "_3B bigint, HR bigint, RBI bigint, BB bigint, HBP bigint, SO bigint, SB bigint, GIDP bigint, "
        "PA string, Sac bigint, E bigint, PlayerID string, Uniform bigint, ARISP string, SF string, "
        "SH string, DP string, Bats string, LG string, Throws string, RC_27 string, A string, "
        "Pos1 string, Pos string, D_G string, PO string, CS string"
    ),
    "current_students": "sid string, fname string, lname string, dob string, cno string, grade string",
    "new_students": "sid string, fname string, lname string, dob date",
    "classes": "tid string, instructor string, dept string, cno string",
}

MLB_STAGING = ("people", "teams", "batting", "pitching", "fielding", "appearances", "salaries")
NPB_STAGING = ("npb_batters",)
COLLEGE_STAGING = ("current_students", "new_students", "classes")
ALL_STAGING = MLB_STAGING + NPB_STAGING + COLLEGE_STAGING


def staging_schema(table: str) -> StructType:
    """The declared StructType of one staging table."""
    return StructType.fromDDL(STAGING_DDL[table])


def staging_columns(table: str) -> list[str]:
    """Column names of one staging table, in order (no Spark session needed)."""
    return [part.strip().split()[0] for part in STAGING_DDL[table].split(",")]
