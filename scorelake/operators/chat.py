"""Chat messages and JSON envelopes: encode, classify, clean, summarise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.text import trim_unicode
from scorelake.operators.reports import top_per_group

# Notice texts of the room feed (Vietnamese), exactly as clients show them:
# "{name} joined room {room}!", "{name} left the room.", "You are {role}".
JOIN_NOTICE = "🔥 {name} đã tham gia phòng {room}!"
LEAVE_NOTICE = "💨 {name} đã rời khỏi phòng."
START_NOTICE = "🔔 Game started! Roles have been assigned."
ROLE_NOTICE = "Bạn là {role}"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _notice(message: Column) -> Column:
    return F.to_json(F.struct(F.lit(True).alias("system"), message.alias("message")), _KEEP_NULLS)


def fill(template: str, **cols: Column) -> Column:
    """Fill ``{placeholder}`` slots of a text template with column values."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        key, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(cols[key].cast("string"))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def envelope_payload() -> Column:
    """The JSON envelope of a room event (join, leave, message or start)."""
    name = F.col("player_name")
    join_msg = fill(JOIN_NOTICE, name=name, room=F.col("room_id"))
    leave_msg = fill(LEAVE_NOTICE, name=name)
    chat = F.to_json(F.struct(F.lit(False).alias("system"), name.alias("player"),
                              F.col("body").alias("message")), _KEEP_NULLS)
    kind = F.col("kind")
    return (F.when(kind == "join", _notice(join_msg))
            .when(kind == "leave", _notice(leave_msg))
            .when(kind == "message", chat)
            .when(kind == "start", _notice(F.lit(START_NOTICE))))


def envelope_encode(events: DataFrame) -> DataFrame:
    """One JSON envelope per room event."""
    return events.select("seq", "room_id", envelope_payload().alias("payload"))


def role_notices(roster: DataFrame) -> DataFrame:
    """A private role envelope for every member holding a role."""
    role = F.col("role")
    payload = F.to_json(F.struct(F.lit(True).alias("system"), F.lit("role_assign").alias("type"),
                                 role.alias("role"), fill(ROLE_NOTICE, role=role).alias("message")))
    return (roster.distinct().filter(role.isNotNull())
            .select("room_id", "member_id", F.col("player_name").alias("recipient"),
                    payload.alias("payload")))


def feed_classify(feed: DataFrame) -> DataFrame:
    """Label each received envelope 'system', 'me', 'other' or 'invalid'.

    The payload is parsed once into a VARIANT; field types are read from it,
    so "system" is truthy exactly as in the client: true, a non-empty
    string, a non-zero number, an object or an array.  Objects that repeat a key
    parse only where ``spark.sql.variant.allowDuplicateKeys`` is true, as in
    sessions made by ``build_session``.
    """
    payload = trim_unicode(F.col("payload"))
    v = F.try_parse_json(payload)
    # the parser stops after the first value; text behind it breaks at least one of these
    whole = (F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}"))).isNotNull())
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & whole, F.lit(False))

    def typ(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))

    def text(field: str) -> Column:
        return F.when(typ(field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))

    st = typ("system")
    truthy = (F.when(st == "BOOLEAN", F.try_variant_get(v, "$.system", "boolean"))
              .when(st == "STRING", F.length(F.try_variant_get(v, "$.system", "string")) > 0)
              .when(st.startswith("OBJECT") | st.startswith("ARRAY"), F.lit(True))
              .when(st.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                    | st.startswith("DECIMAL"),
                    F.try_variant_get(v, "$.system", "double") != 0)
              .otherwise(F.lit(False)))
    player = text("player")
    label = (F.when(~is_object, F.lit("invalid"))
             .when(truthy, F.lit("system"))
             .when(F.coalesce(player == F.col("recipient"), F.lit(False)), F.lit("me"))
             .otherwise(F.lit("other")))
    parsed = F.when(is_object, F.lit(True))
    return feed.select("line_id", "room_id", "recipient", label.alias("label"),
                       F.when(parsed, player).alias("player"),
                       F.when(parsed, text("message")).alias("message"),
                       F.when(parsed, text("type")).alias("msg_type"),
                       F.when(parsed, text("role")).alias("role"))


def message_clean(events: DataFrame) -> DataFrame:
    """Chat rows with trimmed names and bodies; blank ones dropped."""
    name, body = trim_unicode(F.col("player_name")), trim_unicode(F.col("body"))
    return (events.filter(F.col("kind") == "message")
            .select("seq", "ts", "room_id", "conn_id", name.alias("player_name"), body.alias("body"))
            .filter((F.length("player_name") > 0) & (F.length("body") > 0)))


def chat_activity(clean: DataFrame) -> DataFrame:
    """Per room and name: messages, characters (code points), first and last time."""
    return (clean.groupBy("room_id", "player_name")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.char_length("body")).cast("long").alias("characters"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def top_talkers(activity: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` names with most messages per room; ties by name (code points)."""
    top = top_per_group(activity, ["room_id"],
                        [F.col("messages").desc(), F.col("player_name").asc()], k)
    return top.select("room_id", "rank", "player_name", "messages")


def distinct_chatters_approx(clean: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Messages and approximate distinct names per room (sketches stay small in small rooms)."""
    return (clean.groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("player_name", log_buckets)).alias("approx_chatters")))
