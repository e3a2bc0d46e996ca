import glob
from datetime import date

import pytest
from pyspark.sql import functions as F

from kicau import schemas
from kicau.operators.graph_tables import build_nodes
from kicau.operators.posts import kept_posts
from kicau.plans import ingest, upkeep
from kicau.sources.broker import landed_records, landed_records_stream
from kicau.streaming import maintenance
from kicau.streaming.ingest import Layout, await_all, landed_summary, read_graph, start_ingest
from kicau.streaming.stored import file_sizes, live_files
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture()
def landing(spark, scratch):
    """Records in six files, and a function that ingests what has landed so far, three files at a time."""
    recs = landed_records(spark, f"{data_dir()}/tweet_records.parquet").withColumn("part", F.pmod(F.xxhash64("offset"), F.lit(6)))
    def land(*parts):
        recs.where(F.col("part").isin(*parts)).drop("part").repartition(len(parts)).write.mode("append").parquet(f"{scratch}/landing")

    def run(layout, fmt="parquet"):
        await_all(spark, start_ingest(landed_records_stream(spark, f"{scratch}/landing", max_files_per_trigger=1), layout, fmt))
        return landed_records(spark, f"{scratch}/landing")

    return land, run


def test_rebuilding_all_days_changes_nothing(spark, scratch):
    ingested = _rows(ingest.run_graph_ingest(spark, data_dir(), base=scratch))
    before = {name: _rows(t) for name, t in read_graph(spark, Layout(scratch, ingest.DEFAULT_KEYWORD)).items()}
    for _ in range(2):
        assert _rows(upkeep.rebuild_days(spark, data_dir(), base=scratch)) == ingested
    assert {name: _rows(t) for name, t in read_graph(spark, Layout(scratch, ingest.DEFAULT_KEYWORD)).items()} == before


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_chosen_days_change_and_the_ingest_goes_on(spark, scratch, landing, fmt):
    land, run = landing
    layout = Layout(f"{scratch}/out put", "key word")
    land(0, 1, 2, 3)
    recs = run(layout, fmt)
    days = [date(2026, 3, 29), None]
    chosen = (F.col("Day") == "29") | F.col("Day").isNull()
    maintenance.rebuild_days(spark, recs, layout, days, "en", fmt)

    def expected(recs, lang):
        return build_nodes(kept_posts(recs, lang))

    nodes = expected(recs, "en").where(chosen).union(expected(recs, "in").where(~chosen))
    assert _rows(read_graph(spark, layout, fmt)["nodes"]) == _rows(nodes)
    land(4, 5)
    later = run(layout, fmt).join(recs, ["topic", "partition", "offset"], "left_anti").select(*recs.columns)
    assert _rows(read_graph(spark, layout, fmt)["nodes"]) == _rows(nodes.union(expected(later, "in")))
    # A day without posts in the language ends up without rows.
    maintenance.rebuild_days(spark, recs, layout, [date(2026, 3, 30)], "none such", fmt)
    assert "30" not in {r.Day for r in landed_summary(spark, layout, fmt).collect()}


def test_a_failed_rebuild_is_put_right_by_another(spark, scratch, monkeypatch):
    whole = _rows(ingest.run_graph_ingest(spark, data_dir(), base=scratch))
    replace = maintenance.replace_files

    def fails_at_nodes(spark, path, old, rows, *more):
        if path.endswith("nodes"):
            rows = rows.withColumn("Text", F.when(F.col("Day") == "30", F.raise_error(F.lit("made up"))).otherwise(F.col("Text")))
        return replace(spark, path, old, rows, *more)

    monkeypatch.setattr(maintenance, "replace_files", fails_at_nodes)
    with pytest.raises(Exception, match="made up"):
        upkeep.rebuild_days(spark, data_dir(), base=scratch)
    monkeypatch.undo()
    assert _rows(landed_summary(spark, Layout(scratch, ingest.DEFAULT_KEYWORD))) == whole
    assert _rows(upkeep.rebuild_days(spark, data_dir(), base=scratch)) == whole


@pytest.mark.parametrize("fmt,target", [("parquet", 128 << 20), ("csv", 20_000)])
def test_merged_files_hold_the_same_rows(spark, scratch, landing, fmt, target):
    land, run = landing
    layout = Layout(scratch, "kw")
    land(0, 1, 2, 3)
    run(layout, fmt)
    before = {name: _rows(t) for name, t in read_graph(spark, layout, fmt).items()}
    own_files = sorted(glob.glob(f"{scratch}/kw/*/Year=*/**/part-*", recursive=True))
    found = upkeep.merge_small_files(spark, layout, fmt, target).collect()
    assert any(r.files_after < r.files_before for r in found) and all(r.files_after <= r.files_before for r in found)
    assert {name: _rows(t) for name, t in read_graph(spark, layout, fmt).items()} == before
    assert sorted(map(str, ((r.table_name, r.Day, r.row_count) for r in found))) == sorted(
        map(str, ((r.table_name, r.Day, r.row_count) for r in landed_summary(spark, layout, fmt).collect())))
    for name, schema in schemas.GRAPH_TABLES.items():
        small = [f.day for f, size in file_sizes(spark, layout.table(name), live_files(spark, layout.table(name), schema, fmt)).items() if 2 * size < target]
        assert len(small) == len(set(small))
    # The sink's own files are all there, and a second run has nothing to merge.
    assert sorted(glob.glob(f"{scratch}/kw/*/Year=*/**/part-*", recursive=True)) == own_files
    again = upkeep.merge_small_files(spark, layout, fmt, target).collect()
    assert all(r.files_after == r.files_before for r in again)
    land(4, 5)
    run(layout, fmt)
    whole = _rows(ingest.run_graph_ingest(spark, data_dir(), fmt, base=f"{scratch}/whole"))
    assert _rows(landed_summary(spark, layout, fmt)) == whole
