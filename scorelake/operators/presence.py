"""Presence sessions, occupancy and message fan-out from a room event log.

Per connection, presence is a two-state machine: after a ``join`` the
connection is present, after a ``leave`` it is not, whatever the state
before.  So a join takes effect exactly when the connection's previous
join/leave event was not a join, and a leave exactly when it was one - a
single ``lag`` per (room, connection), with no sequential scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.operators.ordered import DEFAULT_BLOCK_WIDTH, running_sum

DEFAULT_FANOUT_BLOCK = 512


def presence_transitions(events: DataFrame) -> DataFrame:
    """Join/leave rows with a connection, marked ``effective`` or ignored.

    The window is keyed by (room, connection): a crowded room spreads over
    its connections, and one connection's join/leave history is small.
    """
    jl = events.filter(F.col("kind").isin("join", "leave") & F.col("conn_id").isNotNull())
    w = Window.partitionBy("room_id", "conn_id").orderBy("seq")
    prev = F.col("_prev_kind")
    effective = (F.when(F.col("kind") == "join", F.coalesce(prev != "join", F.lit(True)))
                 .otherwise(F.coalesce(prev == "join", F.lit(False))))
    return (jl.withColumn("_prev_kind", F.lag("kind").over(w))
            .withColumn("effective", effective).drop("_prev_kind"))


def presence_sessions(events: DataFrame) -> DataFrame:
    """One row per session: opening join and closing leave (NULL while open).

    Effective events of a connection alternate join, leave, join, ...; a
    session is an effective join plus the next effective event.
    """
    eff = presence_transitions(events).filter("effective")
    w = Window.partitionBy("room_id", "conn_id").orderBy("seq")
    return (eff.withColumn("leave_seq", F.lead("seq").over(w))
            .withColumn("leave_ts", F.lead("ts").over(w))
            .filter(F.col("kind") == "join")
            .select("room_id", "conn_id", "player_name", F.col("seq").alias("join_seq"),
                    F.col("ts").alias("join_ts"), "leave_seq", "leave_ts"))


def _cnt(pred):
    return F.count(F.when(pred, F.lit(1)))


def presence_anomalies(events: DataFrame) -> DataFrame:
    """Per room: sessions, ignored joins, unmatched leaves, sessions never closed.

    A connection ends with an open session exactly when its last join/leave
    is a join; that last event is a ``max`` over (seq, kind), combined
    map-side.
    """
    t = presence_transitions(events)
    per_conn = (t.groupBy("room_id", "conn_id")
                .agg(_cnt((F.col("kind") == "join") & F.col("effective")).alias("sessions"),
                     _cnt((F.col("kind") == "join") & ~F.col("effective")).alias("ignored_joins"),
                     _cnt((F.col("kind") == "leave") & ~F.col("effective")).alias("unmatched_leaves"),
                     F.max(F.struct("seq", "kind")).alias("_last")))
    return (per_conn.groupBy("room_id")
            .agg(F.sum("sessions").cast("long").alias("sessions"),
                 F.sum("ignored_joins").cast("long").alias("ignored_joins"),
                 F.sum("unmatched_leaves").cast("long").alias("unmatched_leaves"),
                 _cnt(F.col("_last.kind") == "join").alias("open_sessions")))


def room_occupancy_timeline(events: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Open sessions in the room just after every effective join or leave."""
    eff = (presence_transitions(events).filter("effective")
           .withColumn("_delta", F.when(F.col("kind") == "join", F.lit(1)).otherwise(F.lit(-1))))
    out = running_sum(eff, ["room_id"], "seq", "_delta", "occupancy", block_width)
    return out.select("seq", "room_id", "ts", "kind", "occupancy")


def peak_occupancy(timeline: DataFrame) -> DataFrame:
    """Peak occupancy per room, first reached at; sessions; occupancy at the end.

    All parts are ``max`` / ``count`` aggregates over structs, which combine
    on the map side.
    """
    agg = (timeline.groupBy("room_id")
           .agg(F.max(F.struct(F.col("occupancy"), (-F.col("seq")).alias("neg_seq"),
                               F.col("ts"))).alias("_peak"),
                F.count(F.when(F.col("kind") == "join", F.lit(1))).alias("sessions"),
                F.max(F.struct("seq", "occupancy")).alias("_last")))
    return agg.select("room_id", F.col("_peak.occupancy").alias("peak"),
                      (-F.col("_peak.neg_seq")).alias("first_peak_seq"),
                      F.col("_peak.ts").alias("first_peak_ts"), "sessions",
                      F.col("_last.occupancy").alias("open_at_end"))


def interval_fanout(points: DataFrame, sessions: DataFrame, block_events: int = DEFAULT_FANOUT_BLOCK,
                    block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Pair each point (room, seq) with every session open at it.

    A session covers ``join_seq <= seq < leave_seq`` (no upper end while
    open).  The room's points are numbered in ``seq`` order (a blocked running
    count, so no room sits in one task) and cut into blocks of
    ``block_events`` points.  A session is copied into each block that holds a
    point between its join and its leave (the room's last point while open),
    and points meet only the sessions of their own room and block.  So a
    session has at most its deliveries / block_events + 2 copies, and only
    sessions that start or end inside a block are tested in vain there.
    """
    extra = [c for c in points.columns if c not in ("room_id", "seq")]
    none_long = F.lit(None).cast("long")
    # order within one seq: session start, point, session end
    pts = points.select("room_id", "seq", F.lit(1).alias("_tag"), none_long.alias("_conn"),
                        none_long.alias("_join"), none_long.alias("_leave"),
                        F.struct(*extra).alias("_p"))
    no_payload = F.lit(None).cast(pts.schema["_p"].dataType)
    starts = sessions.select("room_id", F.col("join_seq").alias("seq"), F.lit(0).alias("_tag"),
                             F.col("conn_id").alias("_conn"), F.col("join_seq").alias("_join"),
                             F.col("leave_seq").alias("_leave"), no_payload.alias("_p"))
    ends = sessions.where("leave_seq is not null").select(
        "room_id", F.col("leave_seq").alias("seq"), F.lit(2).alias("_tag"), F.col("conn_id").alias("_conn"),
        F.col("join_seq").alias("_join"), F.col("leave_seq").alias("_leave"), no_payload.alias("_p"))
    marks = (pts.unionByName(starts).unionByName(ends)
             .withColumn("_key", F.col("seq") * 3 + F.col("_tag"))
             .withColumn("_point", (F.col("_tag") == 1).cast("int")))
    numbered = running_sum(marks, ["room_id"], "_key", "_point", "_ord", block_width * 3)
    # a session's first point is the next one after its start, its last the one before its end
    nth = F.when(F.col("_tag") == 0, F.col("_ord")).otherwise(F.col("_ord") - 1)
    blocked = numbered.withColumn("_blk", F.floor(nth / F.lit(block_events)))
    totals = points.groupBy("room_id").agg(F.floor((F.count("*") - 1) / F.lit(block_events)).alias("_last"))
    spans = (blocked.filter(F.col("_tag") != 1)
             .groupBy("room_id", "_conn", "_join")
             .agg(F.max("_leave").alias("_leave"), F.max(F.when(F.col("_tag") == 0, F.col("_blk"))).alias("_jb"),
                  F.max(F.when(F.col("_tag") == 2, F.col("_blk"))).alias("_lb"))
             .join(totals, "room_id")
             .withColumn("_lb", F.coalesce("_lb", "_last")).filter(F.col("_jb") <= F.col("_lb"))
             .withColumn("_blk", F.explode(F.sequence(F.col("_jb"), F.col("_lb"))))
             .select("room_id", "_blk", F.col("_conn").alias("receiver_conn_id"),
                     F.col("_join").alias("join_seq"), F.col("_leave").alias("leave_seq")))
    keyed = blocked.filter(F.col("_tag") == 1).select("room_id", "seq", "_blk", "_p")
    cond = [keyed.room_id == spans.room_id, keyed._blk == spans._blk,
            spans.join_seq <= keyed.seq,
            spans.leave_seq.isNull() | (keyed.seq < spans.leave_seq)]
    return keyed.join(spans, cond).select(keyed.room_id, keyed.seq, *[keyed["_p"][c].alias(c) for c in extra],
                                          spans.receiver_conn_id)


def message_fanout(events: DataFrame, block_events: int = DEFAULT_FANOUT_BLOCK) -> DataFrame:
    """Every 'message' row delivered to each connection present when it was sent."""
    msgs = events.filter(F.col("kind") == "message").select(
        "seq", "room_id", F.col("conn_id").alias("sender_conn_id"))
    return interval_fanout(msgs, presence_sessions(events), block_events).select(
        "seq", "room_id", "sender_conn_id", "receiver_conn_id")


def fanout_volume(events: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Per room: messages, deliveries, largest audience, messages nobody received.

    A message's audience is the room's occupancy at its ``seq``, so the
    volumes come from one running sum over effective joins (+1), leaves (-1)
    and messages (0) without materialising the deliveries.
    """
    eff = (presence_transitions(events).filter("effective")
           .select("room_id", "seq", F.when(F.col("kind") == "join", F.lit(1)).otherwise(F.lit(-1)).alias("_d"),
                   F.lit(False).alias("_msg")))
    msgs = events.filter(F.col("kind") == "message").select(
        "room_id", "seq", F.lit(0).alias("_d"), F.lit(True).alias("_msg"))
    occ = running_sum(eff.unionByName(msgs), ["room_id"], "seq", "_d", "_aud", block_width)
    m = occ.filter("_msg")
    return (m.groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("_aud").cast("long").alias("deliveries"),
                 F.max("_aud").cast("long").alias("max_receivers"),
                 F.count(F.when(F.col("_aud") == 0, F.lit(1))).alias("silent_messages")))


def session_durations(sessions: DataFrame) -> DataFrame:
    """Per room: closed and open sessions and the length of closed ones in seconds.

    Lengths use the event times of the opening join and closing leave, which
    may run out of step with ``seq``; a negative length is kept as measured.
    """
    secs = (F.unix_micros("leave_ts") - F.unix_micros("join_ts")) / F.lit(1_000_000.0)
    closed = F.col("leave_seq").isNotNull()
    return (sessions.groupBy("room_id")
            .agg(F.count(F.when(closed, F.lit(1))).alias("closed_sessions"),
                 F.count(F.when(~closed, F.lit(1))).alias("open_sessions"),
                 F.sum(F.when(closed, secs)).alias("total_seconds"),
                 F.min(F.when(closed, secs)).alias("min_seconds"),
                 F.max(F.when(closed, secs)).alias("max_seconds")))
