"""Where incoming messages depart from the fixed message schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kicau import schemas

# The objects of a message that are looked into: prefix of the path, and declared fields.
_OBJECTS = {"": schemas.STATUS, "User.": schemas.USER, "UserMentionEntities.": schemas.MENTION}


def _accepted(declared: T.DataType) -> str | None:
    """The JSON type that a declared type takes besides null; None if it takes all."""
    if isinstance(declared, T.StringType):
        return None
    return {T.BooleanType: "boolean", T.StructType: "object", T.ArrayType: "array"}.get(type(declared), "number")


def _json_type(value: Column) -> Column:
    found = F.substring_index(F.schema_of_variant(value), "<", 1)
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    name = F.lit("number")
    for variant_type, json_type in names.items():
        name = F.when(found == variant_type, json_type).otherwise(name)
    return name


def _keys(prefix: str, fields: Column) -> Column:
    """Path and JSON type of every key of an object; none where there is no object."""
    pairs = F.transform(F.map_entries(fields), lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("path"), _json_type(e["value"]).alias("json_type")))
    return F.coalesce(pairs, F.array().cast("array<struct<path:string,json_type:string>>"))


def schema_findings(records: DataFrame) -> DataFrame:
    """Keys of messages, their authors and their mentions by JSON type, and whether the message schema has a place for them.

    ``finding`` is 'unknown' for a key that the schema lacks, 'mismatch' for a type that voids the message, else 'ok'. Each
    record counts once for a pair. Records whose value is no UTF-8 JSON object with an object ``payload`` are left out. Keys
    compare exactly, in case too.
    """
    text = F.col("value").cast("string")
    # Parsing stops after the first value, so the text stands in an array before its own digest: anything after it moves or hides that.
    digest = F.sha2(text, 256)
    framed = F.when(F.is_valid_utf8("value"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))))
    whole = (F.try_variant_get("framed", "$[1]", "string") == F.col("digest")) & F.try_variant_get("framed", "$[2]", "variant").isNull()
    parsed = records.select("timestamp", F.inline(F.array(F.struct(framed.alias("framed"), digest.alias("digest"))))).where(whole)
    fields = lambda path: F.try_variant_get("framed", f"$[0].payload{path}", "map<string,variant>")
    mentions = F.try_variant_get("framed", "$[0].payload.UserMentionEntities", "array<variant>")
    of_mentions = F.flatten(F.transform(mentions, lambda m: _keys("UserMentionEntities.", F.try_variant_get(m, "$", "map<string,variant>"))))
    pairs = F.concat(_keys("", fields("")), _keys("User.", fields(".User")), F.coalesce(of_mentions, F.array().cast("array<struct<path:string,json_type:string>>")))
    counts = parsed.select("timestamp", F.inline(F.array_distinct(pairs))).groupBy("path", "json_type").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    known = [(prefix + f.name, _accepted(f.dataType)) for prefix, struct in _OBJECTS.items() for f in struct.fields]
    declared = records.sparkSession.createDataFrame(known, "path string, accepted string")
    finding = (
        F.when(F.col("declared").isNull(), "unknown")
        .when(F.col("accepted").isNull() | F.col("json_type").isin("null") | (F.col("accepted") == F.col("json_type")), "ok")
        .otherwise("mismatch")
    )
    return counts.join(F.broadcast(declared.withColumn("declared", F.lit(True))), "path", "left").select(
        "path", "json_type", finding.alias("finding"), "records", "first_seen", "last_seen"
    )
