"""The per-post rules of the graph, as built-in column expressions.

Each rule is an expression over flat-post columns, so it runs inside
whole-stage code generation in batch and streaming alike, and the same rule
is exposed to SQL under its historical name (see ``kicau.functions.sql``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kicau.functions.time import format_utc_seconds, millis_text_to_timestamp

INTERACTIONS = ("reply", "retweet", "quote")


def interaction(reply_name: Column, retweet: Column, quote: Column) -> Column:
    """reply > retweet > quote > tweet; null when the sender's retweet flag is null.

    A null flag gives no label even for a reply, so such a post never becomes
    an edge. An empty reply name still counts as a reply.
    """
    return (
        F.when(retweet.isNull(), F.lit(None).cast("string"))
        .when(reply_name.isNotNull(), F.lit("reply"))
        .when(retweet, F.lit("retweet"))
        .when(quote, F.lit("quote"))
        .otherwise(F.lit("tweet"))
    )


def mention(text: Column) -> Column:
    """The user a retweet's text names: what follows the first '@' before the first ':'.

    Trailing '@' characters are stripped before splitting, so that an '@' with
    nothing after it does not count as a name. Null when no name is found.
    """
    head = F.substring_index(text, ":", 1)
    head = F.regexp_replace(head, r"@+\z", "")
    return F.get(F.split(head, "@"), 1)


def target(
    kind: Column, reply_name: Column, is_retweet: Column, retweeted_author: Column,
    mentioned: Column, quoted_author: Column,
) -> Column:
    """The user an interaction points at.

    A parsed retweeted status names the target even when it has no author
    (then the target is null); only a retweet without one falls back to the
    text.
    """
    return (
        F.when(kind == "reply", reply_name)
        .when((kind == "retweet") & is_retweet, retweeted_author)
        .when(kind == "retweet", mentioned)
        .when(kind == "quote", quoted_author)
    )


# Positions in a packed status whose absence voids the whole array: counts,
# the retweet flag and the author's profile numbers and verified flag.
REQUIRED_PACKED = (4, 5, 6, 9, 10, 11, 12, 13)


def pack_fields(
    created: Column, id_: Column, text: Column, reply_name: Column,
    retweet_count: Column, favorite_count: Column, retweet: Column, lang: Column,
    screen_name: Column, followers: Column, friends: Column, favourites: Column,
    statuses: Column, verified: Column,
) -> Column:
    """Fourteen strings describing a status; null when a required field is null."""
    fields = [
        created, id_, text, reply_name, retweet_count, favorite_count, retweet,
        lang, screen_name, followers, friends, favourites, statuses, verified,
    ]
    as_text = [f.cast("string") for f in fields]
    complete = F.lit(True)
    for i in REQUIRED_PACKED:
        complete = complete & fields[i].isNotNull()
    return F.when(complete, F.array(*as_text))


def pack_status(status: Column) -> Column:
    """Pack a parsed embedded status (EMBEDDED struct); null when absent or incomplete."""
    u = status["User"]
    created = format_utc_seconds(millis_text_to_timestamp(status["CreatedAt"]))
    packed = pack_fields(
        created, status["Id"], status["Text"], status["InReplyToScreenName"],
        status["RetweetCount"], status["FavoriteCount"], status["Retweet"],
        status["Lang"], u["ScreenName"], u["FollowersCount"], u["FriendsCount"],
        u["FavouritesCount"], u["StatusesCount"], u["Verified"],
    )
    return F.when(status.isNotNull(), packed)


def render_packed(packed: Column) -> Column:
    """Bracketed text of a packed status: ``[a, b,, d]`` with nulls written as nothing.

    The first element is written as is (empty when null); each later element
    is written as ', value', or as a lone ',' when null. Text is not escaped.
    """
    pieces = F.transform(
        packed,
        lambda x, i: F.when(i == 0, F.coalesce(x, F.lit("")))
        .when(x.isNull(), F.lit(","))
        .otherwise(F.concat(F.lit(", "), x)),
    )
    return F.when(
        packed.isNotNull(),
        F.concat(F.lit("["), F.array_join(pieces, ""), F.lit("]")),
    )
