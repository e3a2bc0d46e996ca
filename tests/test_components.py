import random

from kicau.operators import components
from kicau.operators.components import star_components


def test_long_chain_and_stars_end_in_few_rounds(spark):
    rng = random.Random(1)
    names = list(range(3000))
    rng.shuffle(names)
    links = list(zip(names, names[1:], strict=False)) + [(10_000, 10_000 + k) for k in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in star_components(spark.createDataFrame(links, "left long, right long")).collect()}
    assert found == dict.fromkeys(names, 0) | {10_000 + k: 10_000 for k in range(50)}


def test_no_links(spark):
    assert star_components(spark.createDataFrame([("a", "a")], "left string, right string")).count() == 0


def test_rounds_join_without_broadcasts(spark, capsys):
    """Broadcasts would pass the nodes through the driver in every round."""
    links = spark.createDataFrame([("b", "a"), ("c", "b")], "a string, b string")
    components._small_star(components._large_star(links)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
