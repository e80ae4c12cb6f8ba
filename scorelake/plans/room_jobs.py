"""Named presence and chat jobs.  Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import chat, presence
from scorelake.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_events")


def presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join/leave pairs of every connection as presence sessions."""
    return presence.presence_sessions(events(spark, data_dir))


def presence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: sessions, ignored joins, unmatched leaves, open sessions."""
    return presence.presence_anomalies(events(spark, data_dir))


def room_occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room occupancy after every join or leave that takes effect."""
    return presence.room_occupancy_timeline(events(spark, data_dir))


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak occupancy per room, when first reached, sessions and final occupancy."""
    return presence.peak_occupancy(presence.room_occupancy_timeline(events(spark, data_dir)))


def message_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat message delivered to every connection present when it was sent."""
    return presence.message_fanout(events(spark, data_dir))


def fanout_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: messages, deliveries, largest audience, undelivered messages."""
    return presence.fanout_volume(events(spark, data_dir))


def room_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered notice or chat envelope, per receiving connection."""
    ev = events(spark, data_dir)
    effective = (presence.presence_transitions(ev).filter("effective")
                 .select("seq", "room_id", "kind", "player_name", "body"))
    others = ev.filter(F.col("kind").isin("message", "start")).select(
        "seq", "room_id", "kind", "player_name", "body")
    points = effective.unionByName(others).select(
        "seq", "room_id", chat.envelope_payload().alias("payload"))
    return presence.interval_fanout(points, presence.presence_sessions(ev)).select(
        "seq", "room_id", "receiver_conn_id", "payload")


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON envelopes of join, chat, leave and start events."""
    return chat.envelope_encode(events(spark, data_dir))


def role_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private role envelope for every member holding a role."""
    return chat.role_notices(read_table(spark, data_dir, "room_members"))


def feed_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received envelopes labelled system, me, other or invalid."""
    return chat.feed_classify(read_table(spark, data_dir, "feed_lines"))


def message_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages with trimmed names and bodies; blank ones dropped."""
    return chat.message_clean(events(spark, data_dir))


def chat_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and name: messages, characters, first and last message time."""
    return chat.chat_activity(chat.message_clean(events(spark, data_dir)))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most active names per room."""
    return chat.top_talkers(chat.chat_activity(chat.message_clean(events(spark, data_dir))))


def distinct_chatters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and approximate distinct chatting names per room."""
    return chat.distinct_chatters_approx(chat.message_clean(events(spark, data_dir)))


def room_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: closed and open presence sessions and closed-session lengths in seconds."""
    return presence.session_durations(presence.presence_sessions(events(spark, data_dir)))
