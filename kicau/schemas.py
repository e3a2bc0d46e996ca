"""Fixed schemas of the message feed and of the graph tables.

Messages are decoded against these schemas, never against an inferred one, so
a field that arrives with the wrong JSON type makes the whole message (or the
whole embedded status) undecodable instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the extra field that receives the raw text of a message that failed
# to parse. Its presence is how decoding tells "bad" from "all fields null".
CORRUPT_FIELD = "_corrupt"

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USER = _struct(
    ("Id", S), ("Name", S), ("ScreenName", S), ("FollowersCount", I),
    ("FriendsCount", I), ("FavouritesCount", I), ("StatusesCount", I),
    ("Verified", B), ("Protected", B),
)

MENTION = _struct(("Id", S), ("Name", S), ("Text", S), ("ScreenName", S))

LINK = _struct(
    ("URL", S), ("Text", S), ("ExpandedURL", S), ("Start", I), ("End", I),
    ("DisplayURL", S),
)

SIZE = _struct(("Resize", I), ("Width", I), ("Height", I))

VIDEO = _struct(("Url", S), ("Bitrate", I), ("ContentType", S))

# Sizes are keyed by text ("0".."3"); VideoVariants is one object, so an
# array there is a type error that voids the embedded status.
MEDIA = _struct(
    ("Id", S), ("Type", S), ("MediaURL", S), ("Sizes", T.MapType(S, SIZE)),
    ("MediaURLHttps", S), ("ExtAltText", S), ("VideoAspectRatioWidth", I),
    ("VideoAspectRatioHeight", I), ("VideoDurationMillis", I),
    ("VideoVariants", VIDEO), ("URL", S), ("Text", S), ("ExpandedURL", S),
    ("Start", I), ("End", I), ("DisplayURL", S),
)

# A quoted or retweeted status carried inside a post. CreatedAt is text here.
EMBEDDED = _struct(
    ("CreatedAt", S), ("Id", S), ("Text", S), ("InReplyToStatusId", S),
    ("InReplyToUserId", S), ("InReplyToScreenName", S), ("Favorited", B),
    ("Retweeted", B), ("FavoriteCount", I), ("RetweetCount", I), ("User", USER),
    ("Retweet", B), ("UserMentionEntities", T.ArrayType(MENTION)), ("Lang", S),
    ("URLEntities", T.ArrayType(LINK)), ("MediaEntities", T.ArrayType(MEDIA)),
)

# A top-level post. The embedded statuses stay text until decoded on their own.
STATUS = _struct(
    ("CreatedAt", L), ("Id", S), ("Text", S), ("InReplyToStatusId", S),
    ("InReplyToUserId", S), ("InReplyToScreenName", S), ("Favorited", B),
    ("Retweeted", B), ("FavoriteCount", I), ("RetweetCount", I), ("User", USER),
    ("QuoteStatus", S), ("RetweetedStatus", S), ("Retweet", B),
    ("UserMentionEntities", T.ArrayType(MENTION)), ("CurrentUserRetweetId", S),
    ("Contributors", T.ArrayType(S)), ("Lang", S),
)

ENVELOPE = _struct(("payload", STATUS))

# Raw broker records, as a Kafka source delivers them.
RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", I),
    T.StructField("offset", L),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", I),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("file_path", S),
    T.StructField("line_no", I),
    T.StructField("line", S),
    T.StructField("landed_at", T.TimestampType()),
])

PARTITION_COLUMNS = ["Year", "Month", "Day"]

EDGES = _struct(
    ("Source", S), ("Target", S), ("Interaction", S), ("Year", S), ("Month", S),
    ("Day", S),
)

NODES = _struct(
    ("CreatedAt", T.TimestampType()), ("TweetId", S), ("Text", S),
    ("ScreenName", S), ("FollowersCount", I), ("FriendsCount", I),
    ("FavouritesCount", I), ("StatusesCount", I), ("Verified", B), ("Lang", S),
    ("RetweetObject", S), ("QuoteObject", S), ("Year", S), ("Month", S),
    ("Day", S),
)

FLAT_POSTS = _struct(
    ("CreatedAt", T.TimestampType()), ("TweetId", S), ("Text", S),
    ("InReplyToScreenName", S), ("RetweetCount", I), ("FavoriteCount", I),
    ("ScreenName", S), ("FollowersCount", I), ("FriendsCount", I),
    ("FavouritesCount", I), ("StatusesCount", I), ("Verified", B),
    ("Protected", B), ("Retweet", B), ("IsRetweet", B), ("Quote", B),
    ("Lang", S),
)

EDGES_WITH_VERDICTS = _struct(
    ("Source", S), ("source_user_id", S), ("Target", S), ("Interaction", S), ("Year", S),
    ("Month", S), ("Day", S), ("source_verdict", S),
)

GRAPH_TABLES = {"edges": EDGES, "nodes": NODES}
