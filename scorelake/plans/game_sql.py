"""Independent SQL statements of what the game-room jobs return.

Views: room_members, game_actions.  Used as test expectations.
"""

ROSTER = "roster AS (SELECT DISTINCT * FROM room_members)"

VALIDATED = f"""{ROSTER},
v AS (
  SELECT a.*, r.role AS actor_role, r.active AS actor_active FROM game_actions a
  LEFT JOIN roster r ON r.room_id = a.room_id AND r.member_id = a.member_id),
validated AS (
  SELECT *, CASE
    WHEN member_id IS NULL OR actor_role IS NULL THEN 'unknown_actor'
    WHEN NOT actor_active THEN 'inactive_actor'
    WHEN phase = 'NIGHT' AND actor_role = 'Werewolf' AND action_type IS DISTINCT FROM 'kill' THEN 'phase_rule'
    WHEN phase = 'NIGHT' AND actor_role = 'Seer' AND action_type IS DISTINCT FROM 'see' THEN 'phase_rule'
    WHEN phase = 'NIGHT' AND actor_role = 'Protector' AND action_type IS DISTINCT FROM 'heal' THEN 'phase_rule'
    WHEN phase = 'DAY' AND action_type IS DISTINCT FROM 'vote' THEN 'phase_rule'
  END AS reason FROM v)"""

ACTION_VALIDATION = f"""WITH {VALIDATED}
SELECT seq, room_id, round_no, phase, member_id, action_type, target_id, sent_at,
       reason IS NULL AS accepted, reason FROM validated"""

REJECTION_SUMMARY = f"""WITH {VALIDATED}
SELECT phase, CASE WHEN member_id IS NOT NULL THEN actor_role END AS role, reason,
       count(*) AS action_count
FROM validated GROUP BY ALL"""

NIGHT_RESOLUTION = f"""WITH {VALIDATED},
night AS (SELECT * FROM validated WHERE reason IS NULL AND phase = 'NIGHT'),
firsts AS (
  SELECT room_id, round_no,
         (SELECT target_id FROM night k WHERE k.room_id = g.room_id AND k.round_no = g.round_no
            AND k.action_type = 'kill' ORDER BY seq LIMIT 1) AS kill_target_id
  FROM (SELECT DISTINCT room_id, round_no FROM night) g)
SELECT room_id, round_no, kill_target_id,
       coalesce(EXISTS (SELECT 1 FROM night h WHERE h.room_id = f.room_id AND h.round_no = f.round_no
                 AND h.action_type = 'heal' AND h.target_id = f.kill_target_id), false) AS healed,
       CASE WHEN NOT coalesce(EXISTS (SELECT 1 FROM night h WHERE h.room_id = f.room_id
                 AND h.round_no = f.round_no AND h.action_type = 'heal'
                 AND h.target_id = f.kill_target_id), false) THEN kill_target_id END AS victim_id
FROM firsts f"""

_TALLY = f"""{VALIDATED},
tally AS (
  SELECT room_id, round_no, target_id, count(*) AS votes FROM validated
  WHERE reason IS NULL AND phase = 'DAY' AND action_type = 'vote' AND target_id IS NOT NULL
  GROUP BY room_id, round_no, target_id)"""

VOTE_TALLY = f"""WITH {_TALLY}
SELECT *, votes = max(votes) OVER (PARTITION BY room_id, round_no) AS is_leader FROM tally"""

DAY_VOTE_RESOLUTION = f"""WITH {_TALLY},
rounds AS (SELECT DISTINCT room_id, round_no FROM validated WHERE reason IS NULL AND phase = 'DAY'),
top AS (SELECT room_id, round_no, sum(votes) AS votes_cast, max(votes) AS top_votes FROM tally GROUP BY ALL),
lead AS (SELECT t.room_id, t.round_no, count(*) AS leaders, max(t.target_id) AS leader
         FROM tally t JOIN top USING (room_id, round_no) WHERE t.votes = top.top_votes GROUP BY ALL)
SELECT r.room_id, r.round_no, coalesce(top.votes_cast, 0)::BIGINT AS votes_cast, top.top_votes,
       coalesce(lead.leaders, 0) AS leaders, CASE WHEN lead.leaders = 1 THEN lead.leader END AS eliminated_id
FROM rounds r LEFT JOIN top USING (room_id, round_no) LEFT JOIN lead USING (room_id, round_no)"""


ROOM_OUTCOME = f"""WITH {ROSTER},
c AS (
  SELECT room_id, count(role) AS roles,
         count(*) FILTER (WHERE active AND role = 'Werewolf') AS werewolves_active,
         count(*) FILTER (WHERE active AND role IS NOT NULL AND role <> 'Werewolf') AS others_active
  FROM roster GROUP BY room_id)
SELECT room_id, werewolves_active, others_active,
       CASE WHEN werewolves_active = 0 THEN 'Villagers'
            WHEN werewolves_active >= others_active THEN 'Werewolves' END AS winner
FROM c WHERE roles > 0"""

_RESOLVED = f"""{_TALLY},
night AS (SELECT * FROM validated WHERE reason IS NULL AND phase = 'NIGHT'),
kill1 AS (
  SELECT room_id, round_no,
         (arg_min(struct_pack(t := target_id), seq) FILTER (WHERE action_type = 'kill')).t AS kill_target_id
  FROM night GROUP BY room_id, round_no),
victims AS (
  SELECT room_id, kill_target_id AS member_id FROM kill1 k
  WHERE kill_target_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM night h WHERE h.room_id = k.room_id AND h.round_no = k.round_no
      AND h.action_type = 'heal' AND h.target_id = k.kill_target_id)),
top AS (SELECT room_id, round_no, max(votes) AS top_votes FROM tally GROUP BY ALL),
elim AS (
  SELECT t.room_id, max(t.target_id) AS member_id FROM tally t JOIN top USING (room_id, round_no)
  WHERE t.votes = top.top_votes GROUP BY t.room_id, t.round_no HAVING count(*) = 1),
removed AS (SELECT room_id, member_id FROM victims UNION SELECT room_id, member_id FROM elim)"""

ROSTER_UPDATE = f"""WITH {_RESOLVED}
SELECT r.room_id, r.member_id, r.player_name, r.role,
       CASE WHEN x.member_id IS NOT NULL THEN false ELSE r.active END AS active
FROM roster r LEFT JOIN removed x ON x.room_id = r.room_id AND x.member_id = r.member_id"""

VOTE_AGREEMENT = f"""WITH resolved AS ({DAY_VOTE_RESOLUTION.replace('WITH ', 'WITH ', 1)})
SELECT room_id, round_no, votes_cast, top_votes, leaders, eliminated_id,
       CAST(round(CAST(CAST(top_votes / votes_cast AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS agreement
FROM resolved WHERE votes_cast > 0"""

ROOM_SNAPSHOT = f"""WITH {ROSTER},
started AS (SELECT room_id FROM roster GROUP BY room_id HAVING count(role) > 0),
o AS ({ROOM_OUTCOME.replace('WITH ' + ROSTER + ',', 'WITH', 1)})
SELECT s.room_id,
       coalesce((SELECT map_from_entries(list(struct_pack(k := r.member_id, v := r.role) ORDER BY r.member_id))
                 FROM roster r WHERE r.room_id = s.room_id AND r.active AND r.role IS NOT NULL),
                MAP {{}}::MAP(BIGINT, VARCHAR)) AS players,
       coalesce((SELECT list(DISTINCT r.member_id ORDER BY r.member_id) FROM roster r
                 WHERE r.room_id = s.room_id AND NOT r.active), []::BIGINT[]) AS dead,
       o.winner IS NOT NULL AS game_over, o.winner
FROM started s JOIN o USING (room_id)"""
