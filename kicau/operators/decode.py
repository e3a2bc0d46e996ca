"""Decode raw messages into typed posts, and embedded statuses into typed structs.

A message decodes only when it is valid UTF-8 JSON whose root object holds a
non-null ``payload`` object and every declared field has its declared JSON
type. One wrong type anywhere voids the whole message; likewise one wrong
type inside a quoted or retweeted status voids that status (but not the post
carrying it). Spark's ``from_json`` fills what it can and reports the failure
in a corrupt-record field, which is what the checks below read.

JSON parsing dominates the cost of every job here, so each document is parsed
exactly once: parsed values are produced by a one-row generator
(``inline(array(struct(...)))``), which keeps the optimizer from copying the
``from_json`` call into every pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kicau import schemas

_DIGEST = "_digest_of_text"

# Strict JSON: single-quoted strings and NaN are not JSON, so they do not decode.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse(text: Column, schema: T.StructType) -> Column:
    """The whole text as the first of two elements of ``documents``; the second holds the text's digest.

    ``from_json`` stops after the first complete value, so the text is put into an array, where anything
    after one value is an error or a further element. A text that closes the array itself can't end it with its own digest.
    """
    framed = T.StructType([
        T.StructField("documents", T.ArrayType(T.StructType([*schema.fields, T.StructField(_DIGEST, T.StringType())]))),
        T.StructField(schemas.CORRUPT_FIELD, T.StringType()),
    ])
    digest = F.sha2(text, 256)
    last = F.concat(F.lit(f',{{"{_DIGEST}":"'), digest, F.lit('"}]}'))
    parsed = F.from_json(F.concat(F.lit('{"documents":['), text, last), framed, _PARSE_OPTIONS)
    return F.struct(parsed.alias("parsed"), digest.alias("digest"))


def _document(framed: Column, place: int = 0) -> Column:
    return F.get(framed["parsed"]["documents"], F.lit(place))


def _is_whole(framed: Column) -> Column:
    return (
        framed["parsed"][schemas.CORRUPT_FIELD].isNull()
        & (F.size(framed["parsed"]["documents"]) == 2)
        & (_document(framed, 1)[_DIGEST] == framed["digest"])
    )


def with_parsed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    A single-element ``inline`` is a generator, so later filters on these
    columns are not rewritten into copies of their (expensive) expressions.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))


def decode_messages(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``decoded`` (never null), ``post`` (the typed payload, null unless
    decoded) and ``failure`` (why a message does not decode, else null).

    ``value`` may be binary (broker records) or text (export lines).
    """
    raw = F.col(value)
    text = raw.cast("string")
    df = with_parsed_once(records, _envelope=_parse(text, schemas.ENVELOPE))
    env = F.col("_envelope")
    payload = _document(env)["payload"]
    decoded = (
        raw.isNotNull()
        & F.is_valid_utf8(raw)
        & _is_whole(env)
        & payload.isNotNull()
    )
    failure = (
        F.when(raw.isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(raw), F.lit("not UTF-8"))
        .when(F.trim(text) == "", F.lit("empty or not JSON"))
        .when(~F.coalesce(_is_whole(env), F.lit(False)), F.lit("malformed JSON, non-object root or wrong field type"))
        .when(payload.isNull(), F.lit("missing or null payload"))
    )
    return (
        df.withColumn("decoded", F.coalesce(decoded, F.lit(False)))
        .withColumn("post", F.when(F.col("decoded"), payload))
        .withColumn("failure", failure)
        .drop("_envelope")
    )


def decode_embedded(decoded: DataFrame) -> DataFrame:
    """Parse the quoted and retweeted statuses of decoded posts.

    Adds ``quoted_raw``/``retweeted_raw`` (the text that was parsed, null when
    there is nothing to parse), ``quoted_parsed``/``retweeted_parsed`` (never
    null) and ``quoted``/``retweeted`` (typed, null unless parsed). The
    retweeted status is only looked at when the post's own ``Retweet`` flag
    is true; a quote is looked up under the key ``QuoteStatus`` only.
    """
    post = F.col("post")
    quoted_raw = post["QuoteStatus"]
    retweeted_raw = F.when(post["Retweet"], post["RetweetedStatus"])
    df = with_parsed_once(
        decoded,
        quoted_raw=quoted_raw,
        retweeted_raw=retweeted_raw,
        _q=_parse(quoted_raw, schemas.EMBEDDED),
        _r=_parse(retweeted_raw, schemas.EMBEDDED),
    )
    out = df
    for name, tmp in (("quoted", "_q"), ("retweeted", "_r")):
        status = _document(F.col(tmp)).dropFields(_DIGEST)
        ok = _is_whole(F.col(tmp)) & status.isNotNull()
        out = out.withColumn(f"{name}_parsed", F.coalesce(ok, F.lit(False))).withColumn(
            name, F.when(F.col(f"{name}_parsed"), status)
        )
    return out.drop("_q", "_r")


def decode_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Messages and their embedded statuses, decoded in one pass."""
    return decode_embedded(decode_messages(records, value))
