"""Independent SQL statements of what the presence and chat jobs return.

Views: room_events, room_members, feed_lines.  Used as test expectations.
Fan-out is spelled as a plain range join over each room, the brute-force
form of the blocked join the Spark job uses.
"""

TRANSITIONS = """t AS (
  SELECT *, CASE WHEN kind = 'join' THEN coalesce(prev <> 'join', true)
                 ELSE coalesce(prev = 'join', false) END AS effective
  FROM (SELECT *, lag(kind) OVER (PARTITION BY room_id, conn_id ORDER BY seq) AS prev
        FROM room_events WHERE kind IN ('join', 'leave') AND conn_id IS NOT NULL) x)"""

SESSIONS_CTE = TRANSITIONS + """,
s AS (
  SELECT room_id, conn_id, player_name, seq AS join_seq, ts AS join_ts, leave_seq, leave_ts FROM (
    SELECT *, lead(seq) OVER w AS leave_seq, lead(ts) OVER w AS leave_ts FROM t WHERE effective
    WINDOW w AS (PARTITION BY room_id, conn_id ORDER BY seq)) y WHERE kind = 'join')"""

PRESENCE_SESSIONS = f"WITH {SESSIONS_CTE} SELECT * FROM s"

PRESENCE_ANOMALIES = f"""WITH {SESSIONS_CTE}
SELECT room_id,
       count(*) FILTER (WHERE kind = 'join' AND effective) AS sessions,
       count(*) FILTER (WHERE kind = 'join' AND NOT effective) AS ignored_joins,
       count(*) FILTER (WHERE kind = 'leave' AND NOT effective) AS unmatched_leaves,
       (SELECT count(*) FROM s WHERE s.room_id = t.room_id AND s.leave_seq IS NULL) AS open_sessions
FROM t GROUP BY room_id"""

TIMELINE_CTE = TRANSITIONS + """,
tl AS (
  SELECT seq, room_id, ts, kind,
         sum(CASE WHEN kind = 'join' THEN 1 ELSE -1 END) OVER (PARTITION BY room_id ORDER BY seq)::BIGINT AS occupancy
  FROM t WHERE effective)"""

ROOM_OCCUPANCY_TIMELINE = f"WITH {TIMELINE_CTE} SELECT * FROM tl"

PEAK_OCCUPANCY = f"""WITH {TIMELINE_CTE},
p AS (SELECT room_id, max(occupancy) AS peak, count(*) FILTER (WHERE kind = 'join') AS sessions,
             arg_max(occupancy, seq) AS open_at_end FROM tl GROUP BY room_id)
SELECT p.room_id, p.peak,
       (SELECT min(seq) FROM tl WHERE tl.room_id = p.room_id AND tl.occupancy = p.peak) AS first_peak_seq,
       (SELECT arg_min(ts, seq) FROM tl WHERE tl.room_id = p.room_id AND tl.occupancy = p.peak) AS first_peak_ts,
       p.sessions, p.open_at_end
FROM p"""

MESSAGE_FANOUT = f"""WITH {SESSIONS_CTE}
SELECT m.seq, m.room_id, m.conn_id AS sender_conn_id, s.conn_id AS receiver_conn_id
FROM room_events m JOIN s ON s.room_id = m.room_id AND s.join_seq <= m.seq
 AND (s.leave_seq IS NULL OR m.seq < s.leave_seq)
WHERE m.kind = 'message'"""

FANOUT_VOLUME = f"""WITH {SESSIONS_CTE},
per AS (
  SELECT m.room_id, m.seq, count(s.conn_id) AS n FROM room_events m
  LEFT JOIN s ON s.room_id = m.room_id AND s.join_seq <= m.seq AND (s.leave_seq IS NULL OR m.seq < s.leave_seq)
  WHERE m.kind = 'message' GROUP BY m.room_id, m.seq)
SELECT room_id, count(*) AS messages, sum(n)::BIGINT AS deliveries, max(n) AS max_receivers,
       count(*) FILTER (WHERE n = 0) AS silent_messages
FROM per GROUP BY room_id"""

_WS = r"[\s\x{85}\p{Z}]"
_TRIM = f"'^{_WS}+|{_WS}+$'"

MESSAGE_CLEAN_CTE = f"""mc AS (
  SELECT seq, ts, room_id, conn_id,
         regexp_replace(player_name, {_TRIM}, '', 'g') AS player_name,
         regexp_replace(body, {_TRIM}, '', 'g') AS body
  FROM room_events WHERE kind = 'message'),
clean AS (SELECT * FROM mc WHERE length(player_name) > 0 AND length(body) > 0)"""

MESSAGE_CLEAN = f"WITH {MESSAGE_CLEAN_CTE} SELECT * FROM clean"

CHAT_ACTIVITY_CTE = MESSAGE_CLEAN_CTE + """,
act AS (SELECT room_id, player_name, count(*) AS messages, sum(length(body))::BIGINT AS characters,
               min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY room_id, player_name)"""

CHAT_ACTIVITY = f"WITH {CHAT_ACTIVITY_CTE} SELECT * FROM act"

TOP_TALKERS = f"""WITH {CHAT_ACTIVITY_CTE}
SELECT room_id, rank, player_name, messages FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY room_id ORDER BY messages DESC,
                 player_name COLLATE "binary") AS INTEGER) AS rank FROM act) x WHERE rank <= 3"""

ROLE_NOTICES = """
SELECT DISTINCT room_id, member_id, player_name AS recipient,
       json_object('system', true, 'type', 'role_assign', 'role', role, 'message', 'Bạn là ' || role)::VARCHAR AS payload
FROM room_members WHERE role IS NOT NULL"""

ENVELOPE_ENCODE = """
SELECT seq, room_id, CASE kind
  WHEN 'join' THEN json_object('system', true, 'message', '🔥 ' || player_name || ' đã tham gia phòng ' || room_id::VARCHAR || '!')
  WHEN 'leave' THEN json_object('system', true, 'message', '💨 ' || player_name || ' đã rời khỏi phòng.')
  WHEN 'message' THEN json_object('system', false, 'player', player_name, 'message', body)
  WHEN 'start' THEN json_object('system', true, 'message', '🔔 Game started! Roles have been assigned.')
  END::VARCHAR AS payload
FROM room_events"""

FEED_CLASSIFY = r"""
WITH p AS (
  SELECT *, regexp_replace(payload, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS raw FROM feed_lines),
pv AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM p),
q AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM pv),
r AS (
  SELECT *, CASE WHEN ok THEN json_type(j, '$.system') END AS st FROM q)
SELECT line_id, room_id, recipient,
  CASE WHEN NOT ok THEN 'invalid'
       WHEN (st = 'BOOLEAN' AND json_extract(j, '$.system')::BOOLEAN)
         OR (st = 'VARCHAR' AND length(json_extract_string(j, '$.system')) > 0)
         OR (st IN ('OBJECT', 'ARRAY'))
         OR (st IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_extract(j, '$.system')::DOUBLE <> 0) THEN 'system'
       WHEN json_type(j, '$.player') = 'VARCHAR' AND json_extract_string(j, '$.player') = recipient THEN 'me'
       ELSE 'other' END AS label,
  CASE WHEN ok AND json_type(j, '$.player') = 'VARCHAR' THEN json_extract_string(j, '$.player') END AS player,
  CASE WHEN ok AND json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
  CASE WHEN ok AND json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS msg_type,
  CASE WHEN ok AND json_type(j, '$.role') = 'VARCHAR' THEN json_extract_string(j, '$.role') END AS role
FROM r"""

ROOM_OCCUPANCY_FINAL = f"""WITH {TIMELINE_CTE}
SELECT room_id, occupancy FROM (
  SELECT room_id, arg_max(occupancy, seq) AS occupancy FROM tl GROUP BY room_id) x
WHERE occupancy > 0"""

ROOM_ACTIVITY_WINDOWS = f"""WITH {MESSAGE_CLEAN_CTE}
SELECT room_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS message_count, count(DISTINCT conn_id) AS distinct_senders
FROM clean GROUP BY ALL"""

ROOM_FEED_DELIVERY = f"""WITH {SESSIONS_CTE},
pts AS (
  SELECT seq, room_id, kind, player_name, body FROM t WHERE effective
  UNION ALL
  SELECT seq, room_id, kind, player_name, body FROM room_events WHERE kind IN ('message', 'start')),
env AS (
  SELECT seq, room_id, CASE kind
    WHEN 'join' THEN json_object('system', true, 'message', '🔥 ' || player_name || ' đã tham gia phòng ' || room_id::VARCHAR || '!')
    WHEN 'leave' THEN json_object('system', true, 'message', '💨 ' || player_name || ' đã rời khỏi phòng.')
    WHEN 'message' THEN json_object('system', false, 'player', player_name, 'message', body)
    WHEN 'start' THEN json_object('system', true, 'message', '🔔 Game started! Roles have been assigned.')
    END::VARCHAR AS payload
  FROM pts)
SELECT e.seq, e.room_id, s.conn_id AS receiver_conn_id, e.payload
FROM env e JOIN s ON s.room_id = e.room_id AND s.join_seq <= e.seq
 AND (s.leave_seq IS NULL OR e.seq < s.leave_seq)"""

ROOM_SESSION_DURATIONS = f"""WITH {SESSIONS_CTE}
SELECT room_id, count(*) FILTER (WHERE leave_seq IS NOT NULL) AS closed_sessions,
       count(*) FILTER (WHERE leave_seq IS NULL) AS open_sessions,
       sum((epoch_us(leave_ts) - epoch_us(join_ts)) / 1000000.0) AS total_seconds,
       min((epoch_us(leave_ts) - epoch_us(join_ts)) / 1000000.0) AS min_seconds,
       max((epoch_us(leave_ts) - epoch_us(join_ts)) / 1000000.0) AS max_seconds
FROM s GROUP BY room_id"""
