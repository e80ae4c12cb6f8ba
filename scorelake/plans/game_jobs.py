"""Named game-room jobs.  Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators import games
from scorelake.plans import incremental
from scorelake.session import new_run_folder
from scorelake.sources.tables import read_table, table_scan

DEFAULT_SEED = 2026


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.roster_snapshot(read_table(spark, data_dir, "room_members"))


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_actions")


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.validate_actions(actions(spark, data_dir), roster(spark, data_dir))


def role_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded role dealing for every room that has not started."""
    return games.role_assignment(read_table(spark, data_dir, "room_members"), DEFAULT_SEED)


def action_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game action accepted or rejected, with the reason."""
    return games.action_validation(actions(spark, data_dir), roster(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per phase, actor role and rejection reason."""
    return games.rejection_summary(_validated(spark, data_dir))


def night_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and round: first accepted kill, whether healed, the victim."""
    return games.night_resolution(_validated(spark, data_dir))


def vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per target in each day round, marking the leaders."""
    return games.vote_tally(_validated(spark, data_dir))


def day_vote_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and round: votes cast, top count, leaders, eliminated member."""
    return games.day_vote_resolution(_validated(spark, data_dir))


def roster_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply night victims and day eliminations; store the roster as a new version."""
    validated = _validated(spark, data_dir)
    updated = games.roster_update(roster(spark, data_dir), games.night_resolution(validated),
                                  games.day_vote_resolution(validated))
    table = new_run_folder(spark, "roster")
    incremental.publish(spark, table, roster(spark, data_dir), "before the results")
    incremental.publish(spark, table, updated, "results applied")
    return table_scan(spark, incremental.current_version(spark, table))


def room_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active werewolves, other active roles and the winner of every started room."""
    return games.room_outcome(roster(spark, data_dir))


def room_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state record per started room: active roles, dead members, outcome."""
    return games.room_snapshot(roster(spark, data_dir))


def game_round_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of every started room round by round until a side wins."""
    return games.game_round_replay(actions(spark, data_dir), roster(spark, data_dir))


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day round with counted votes: share of votes that went to the top target."""
    return games.vote_agreement(games.day_vote_resolution(_validated(spark, data_dir)))


def game_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins of each side and length of games by number of players."""
    return games.game_balance_report(game_round_replay(spark, data_dir), roster(spark, data_dir))
