import math
import random

from pyspark.sql import functions as F

from kicau.llm import negatives
from kicau.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, step, positives=5, wanted=10, least=30, most=90):
    usable = {}
    for id, vector, label in rows:
        if id is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[id] = min(usable.get(id, row), row)
    found = []
    for anchor, (label, query) in usable.items():
        if anchor % step:
            continue
        scores = {i: sum(a * b for a, b in zip(query, v)) for i, (_, v) in usable.items()}
        ranked = sorted((-scores[i], i) for i in usable if i != anchor)
        for minus, positive in [(s, i) for s, i in ranked if usable[i][0] == label][:positives]:
            near = [(s, i) for s, i in ranked if usable[i][0] != label and least * -minus <= 100 * -s <= most * -minus][:wanted]
            found += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


def made_up(seed, n, width=6):
    """Made-up vectors around a few centres, with ties, repeated rows and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for k in range(n):
        centre = rng.choice(centres)
        rows.append((k, [rng.choice([0.25, 0.5]) * c + rng.gauss(0, 0.2) * (k % 3) for c in centre], rng.choice([0, 0, 0, 1, 2])))
    rows += rows[5:9] + [(rows[3][0], rows[9][1], 1)]
    return rows + [(n, None, 1), (n + 1, [], 1), (n + 2, [1.0, None], 1), (n + 3, [math.nan] * width, 1), (n + 4, [math.inf] * width, 0),
                   (n + 5, [0.0] * width, 0), (n + 6, [0.5], 0), (n + 7, [0.5] * width, None), (n + 8, [-1.0] * (width + 1), 2)]


def floats(rows):
    import struct

    as_float = lambda x: x if x is None else struct.unpack("f", struct.pack("f", x))[0]
    return [(i, v and [as_float(x) for x in v], k) for i, v, k in rows]


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 40)
    rows = made_up(2, 700)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).withColumn("anchor", F.lit(1)), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(floats(rows), 10)


def test_no_rows_no_anchors_and_too_few_partners(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, 0.25], 0), (3, [0.25, 0.0], 1)], SCHEMA)
    assert hard_negatives(few, F.lit(False)).count() == 0
    assert sorted(map(tuple, hard_negatives(few, F.lit(True)).collect())) == expected(few.collect(), 1)
