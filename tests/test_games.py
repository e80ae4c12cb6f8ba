"""Game-room jobs: SQL expectations, rule edge cases and a brute-force replay."""

import datetime as dt

import pandas as pd
import pytest
from scorelake.plans import game_jobs as J
from scorelake.plans import game_sql as S
from scorelake.sources.tables import GAME_ACTION_SCHEMA, ROOM_MEMBER_SCHEMA
from tests.helpers import assert_same_rows, duck

CASES = [
    ("action_validation", S.ACTION_VALIDATION),
    ("rejection_summary", S.REJECTION_SUMMARY),
    ("night_resolution", S.NIGHT_RESOLUTION),
    ("vote_tally", S.VOTE_TALLY),
    ("day_vote_resolution", S.DAY_VOTE_RESOLUTION),
    ("roster_update", S.ROSTER_UPDATE),
    ("room_outcome", S.ROOM_OUTCOME),
    ("vote_agreement", S.VOTE_AGREEMENT),
    ("room_snapshot", S.ROOM_SNAPSHOT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(J, name)(spark, data_dir), duck(data_dir), sql)


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _roster(spark, rows):
    return spark.createDataFrame([(r, m, f"p{m}", role, act, T0) for r, m, role, act in rows],
                                 ROOM_MEMBER_SCHEMA)


def _actions(spark, rows):
    return spark.createDataFrame([(s, r, rn, ph, m, a, t, T0) for s, r, rn, ph, m, a, t in rows],
                                 GAME_ACTION_SCHEMA)


def _brute_replay(members: pd.DataFrame, actions: pd.DataFrame) -> dict:
    members = members.drop_duplicates(["room_id", "member_id"])
    started = members.groupby("room_id").role.apply(lambda s: s.notna().any())
    out = {}
    for room in started[started].index:
        m = members[members.room_id == room]
        role = dict(zip(m.member_id, m.role))
        active = {k: True for k in role}
        acts = actions[actions.room_id == room].sort_values("seq")
        last = int(acts.round_no.max()) if len(acts) else 0
        removed, end, winner = [], 0, None

        def accepted(a):
            actor = a.member_id
            if pd.isna(actor) or role.get(int(actor)) is None:
                return False
            actor = int(actor)
            if not active[actor]:
                return False
            rule = {("NIGHT", "Werewolf"): "kill", ("NIGHT", "Seer"): "see",
                    ("NIGHT", "Protector"): "heal"}.get((a.phase, role[actor]))
            if a.phase == "DAY":
                rule = "vote"
            return rule is None or a.action_type == rule

        def decide():
            ww = sum(1 for k in role if active[k] and role[k] == "Werewolf")
            ot = sum(1 for k in role if active[k] and role[k] is not None and role[k] != "Werewolf")
            return "Villagers" if ww == 0 else ("Werewolves" if ww >= ot else None)

        for r in range(1, last + 1):
            end = r
            night = [a for a in acts[(acts.round_no == r) & (acts.phase == "NIGHT")].itertuples() if accepted(a)]
            kills = [a for a in night if a.action_type == "kill"]
            if kills and not pd.isna(kills[0].target_id):
                t = int(kills[0].target_id)
                if not any(a.action_type == "heal" and a.target_id == t for a in night) and active.get(t):
                    active[t] = False
                    removed.append(t)
            winner = decide()
            if winner:
                break
            day = [a for a in acts[(acts.round_no == r) & (acts.phase == "DAY")].itertuples() if accepted(a)]
            tally = pd.Series([int(a.target_id) for a in day
                               if a.action_type == "vote" and not pd.isna(a.target_id)], dtype="int64").value_counts()
            if len(tally) and (tally == tally.max()).sum() == 1:
                t = int(tally.idxmax())
                if active.get(t):
                    active[t] = False
                    removed.append(t)
            winner = decide()
            if winner:
                break
        out[room] = (end, winner, sum(active.values()), removed)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.room_id: (r.end_round, r.winner, r.survivors, list(r.removed))
           for r in J.game_round_replay(spark, data_dir).collect()}
    members = J.read_table(spark, data_dir, "room_members").toPandas()
    acts = J.read_table(spark, data_dir, "game_actions").toPandas()
    assert got == _brute_replay(members, acts)


def test_balance_sums_up_the_replay(spark, sf01):
    replay = J.game_round_replay(spark, sf01).toPandas()
    roster = J.roster(spark, sf01).where("role is not null").toPandas()
    replay["players"] = replay.room_id.map(roster.groupby("room_id").member_id.nunique())
    report = J.game_balance_report(spark, sf01).toPandas().set_index("players")
    assert sorted(report.index) == sorted(replay.players.unique())
    for players, rooms in replay.groupby("players"):
        row, won = report.loc[players], rooms.winner.value_counts()
        decided = rooms[rooms.winner.notna()]
        assert row.games == len(rooms) and row.undecided == len(rooms) - len(decided)
        assert (row.villager_wins, row.werewolf_wins) == (won.get("Villagers", 0), won.get("Werewolves", 0))
        if len(decided):
            assert row.werewolf_win_pct == round(row.werewolf_wins / len(decided) * 100, 1)
            assert abs(row.avg_end_round - decided.end_round.mean()) <= 0.005 + 1e-9
        else:
            assert row.isna()[["werewolf_win_pct", "avg_end_round"]].all()
