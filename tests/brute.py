"""A slow, obvious re-statement of the decoding rules, used to cross-check Spark.

It walks each JSON document with Python's own parser and checks every declared
field's JSON type against the fixed schemas.
"""

import json

from pyspark.sql import types as T

from kicau import schemas

INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)


def conforms(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        lo, hi = INT_RANGE if isinstance(dtype, T.IntegerType) else LONG_RANGE
        return isinstance(value, int) and not isinstance(value, bool) and lo <= value <= hi
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(conforms(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.MapType):
        return isinstance(value, dict) and all(conforms(v, dtype.valueType) for v in value.values())
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(conforms(value.get(f.name), f.dataType) for f in dtype.fields)
    raise TypeError(dtype)


def _strict_loads(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def decode(raw):
    """The payload dict when the message decodes, else None."""
    if raw is None:
        return None
    if isinstance(raw, (bytes, bytearray)):
        try:
            raw = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return None
    try:
        doc = _strict_loads(raw)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("payload"), dict):
        return None
    return doc["payload"] if conforms(doc["payload"], schemas.STATUS) else None


def as_text(value):
    """How a string field holds a JSON value: strings as is, anything else as JSON text."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_embedded(text):
    """(parsed, status dict or None) for an embedded status given as text."""
    if text is None:
        return False, None
    try:
        doc = _strict_loads(text)
    except ValueError:
        return False, None
    if not isinstance(doc, dict) or not conforms(doc, schemas.EMBEDDED):
        return False, None
    return True, doc
