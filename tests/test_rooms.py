"""Presence, fan-out and chat jobs against independent SQL and hand-made cases."""

import datetime as dt
import json

import pytest

from scorelake.operators import chat, presence
from scorelake.plans import room_jobs as J
from scorelake.plans import room_sql as S
from scorelake.sources.tables import FEED_LINE_SCHEMA, ROOM_EVENT_SCHEMA
from tests.helpers import assert_same_rows, duck, rows_of_spark

CASES = [
    ("presence_sessions", S.PRESENCE_SESSIONS),
    ("presence_anomalies", S.PRESENCE_ANOMALIES),
    ("room_occupancy_timeline", S.ROOM_OCCUPANCY_TIMELINE),
    ("peak_occupancy", S.PEAK_OCCUPANCY),
    ("message_fanout", S.MESSAGE_FANOUT),
    ("fanout_volume", S.FANOUT_VOLUME),
    ("message_clean", S.MESSAGE_CLEAN),
    ("chat_activity", S.CHAT_ACTIVITY),
    ("top_talkers", S.TOP_TALKERS),
    ("feed_classify", S.FEED_CLASSIFY),
    ("room_feed_delivery", S.ROOM_FEED_DELIVERY),
    ("room_session_durations", S.ROOM_SESSION_DURATIONS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(J, name)(spark, data_dir), duck(data_dir), sql)


def _parsed(rows):
    return sorted((r[0], r[1], json.dumps(json.loads(r[2]), sort_keys=True, ensure_ascii=False))
                  for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelopes_parse_equal(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = [tuple(r) for r in J.envelope_encode(spark, data_dir).collect()]
    want = duck(data_dir).execute(S.ENVELOPE_ENCODE).fetchall()
    assert _parsed(got) == _parsed(want)
    notices = [tuple(r) for r in J.role_notices(spark, data_dir).collect()]
    want_n = duck(data_dir).execute(S.ROLE_NOTICES).fetchall()
    assert sorted((a, b, c, json.loads(d)["role"]) for a, b, c, d in notices) == \
        sorted((a, b, c, json.loads(d)["role"]) for a, b, c, d in want_n)
    assert all(json.loads(d)["message"] == "Bạn là " + json.loads(d)["role"] for *_, d in notices)


def test_feed_delivery_is_fanout_of_all_notices(spark, sf01):
    delivered = J.room_feed_delivery(spark, sf01)
    msgs = rows_of_spark(J.message_fanout(spark, sf01).select("seq", "receiver_conn_id"))
    chat_rows = rows_of_spark(delivered.filter("payload like '{\"system\":false%'")
                              .select("seq", "receiver_conn_id"))
    assert chat_rows == msgs


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=s), r, c, n, k, b) for s, r, c, n, k, b in rows], ROOM_EVENT_SCHEMA)


def test_interval_edges(spark):
    ev = _events(spark, [
        (1, 1, 10, "a", "join", None), (2, 1, 10, "a", "message", "hi"),
        (3, 1, 10, "a", "leave", None), (4, 1, 10, "a", "message", "late"),
        (5, 1, 11, "b", "leave", None), (6, 1, 11, "b", "join", None), (7, 1, 11, "b", "join", None),
        (8, 1, None, None, "start", None), (9, 1, 11, "b", "message", "x")])
    fan = sorted((r.seq, r.receiver_conn_id) for r in presence.message_fanout(ev, block_events=2).collect())
    assert fan == [(2, 10), (9, 11)]
    sessions = sorted((r.conn_id, r.join_seq, r.leave_seq) for r in presence.presence_sessions(ev).collect())
    assert sessions == [(10, 1, 3), (11, 6, None)]
    occ = [(r.seq, r.occupancy) for r in presence.room_occupancy_timeline(ev, block_width=2).orderBy("seq").collect()]
    assert occ == [(1, 1), (3, 0), (6, 1)]
    anomalies = presence.presence_anomalies(ev).collect()[0]
    assert (anomalies.sessions, anomalies.ignored_joins, anomalies.unmatched_leaves,
            anomalies.open_sessions) == (2, 1, 1, 1)
    vol = presence.fanout_volume(ev, block_width=2).collect()[0]
    assert (vol.messages, vol.deliveries, vol.max_receivers, vol.silent_messages) == (3, 2, 1, 1)


def test_message_clean_whitespace(spark):
    # Made-up chat rows for the test, with tabs, newlines and Unicode spaces.
    ev = _events(spark, [
        (1, 1, 1, " a\t", "message", "\t\n "), (2, 1, 1, "a", "message", "　 hi  there \n"),
        (3, 1, 1, " ", "message", "x"), (4, 1, 1, "b", "message", None),
        (5, 1, 1, "c", "join", None)])
    rows = [(r.seq, r.player_name, r.body) for r in chat.message_clean(ev).collect()]
    assert rows == [(2, "a", "hi  there")]
    again = chat.message_clean(chat.message_clean(ev).withColumn("kind", chat.F.lit("message")))
    assert [(r.seq, r.player_name, r.body) for r in again.collect()] == rows


def test_feed_truthiness(spark):
    # Made-up feed lines for the test, including broken JSON.
    lines = ['{"system": "false", "message": "m"}', '{"system": 0, "player": "me"}',
             '{"system": 0.5}', '{"system": []}', '{"system": ""}', '  {"player": "me "}  ',
             '[1, 2]', '{"system": true', None, '{"player": 5, "message": 7, "type": "x"}']
    feed = spark.createDataFrame([(i, 1, "me", T0, p) for i, p in enumerate(lines)], FEED_LINE_SCHEMA)
    got = {r.line_id: (r.label, r.player, r.message, r.msg_type) for r in chat.feed_classify(feed).collect()}
    assert got == {0: ("system", None, "m", None), 1: ("me", "me", None, None),
                   2: ("system", None, None, None), 3: ("system", None, None, None),
                   4: ("other", None, None, None), 5: ("other", "me ", None, None),
                   6: ("invalid", None, None, None), 7: ("invalid", None, None, None),
                   8: ("invalid", None, None, None), 9: ("other", None, None, "x")}


def test_distinct_chatters_within_5pct(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(f"WITH {S.MESSAGE_CLEAN_CTE} SELECT room_id, count(DISTINCT player_name) FROM clean GROUP BY room_id").fetchall())
    got = {r.room_id: r.approx_chatters for r in J.distinct_chatters_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    for room, n in exact.items():
        assert abs(got[room] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("block_events", [1, 3, 1000])
def test_fanout_blocks_do_not_change_result(spark, data_root, block_events):
    data_dir = f"{data_root}/odd"
    ev = J.events(spark, data_dir)
    got = rows_of_spark(presence.message_fanout(ev, block_events=block_events))
    assert got == rows_of_spark(J.message_fanout(spark, data_dir))


def test_feed_payload_unicode_padding(spark):
    # made-up feed line for the test, padded with a no-break space and a newline
    feed = spark.createDataFrame([(1, 1, "me", T0, ' {"system": false, "player": "me"}\n')],
                                 FEED_LINE_SCHEMA)
    assert [r.label for r in chat.feed_classify(feed).collect()] == ["me"]
