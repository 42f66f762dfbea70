"""The keyed table under stops and repeats, and event scoring across restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from strata.operators.trees import assemble
from strata.plans import trees
from strata.sources.tables import COLLISION_FEATURES, read_table
from strata.streaming import event_scoring, keyed_table
from tests.conftest import sf_dir

SCHEMA = "k long, v long"


def merge(spark, root, rows):
    keyed_table.merge_rows(spark.createDataFrame(rows, SCHEMA), root, ["k"], SCHEMA,
                           lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), buckets=4)


def test_one_stored_row_per_key_and_bounded_reads(spark, tmp_path):
    root = str(tmp_path)
    assert keyed_table.read_rows(spark, root, SCHEMA).count() == 0
    for batch in range(6):
        merge(spark, root, [(k, batch * k) for k in range(20)] + [(100 + batch, 1)])
    merge(spark, root, [(3, 1)])
    merge(spark, root, [])
    found = keyed_table.read_rows(spark, root, SCHEMA)
    assert dict(found.collect()) == {k: 5 * k for k in range(20)} | {100 + b: 1 for b in range(6)}
    number, folders = keyed_table.latest_version(spark, root)
    assert (number, len(folders)) == (8, 4)
    assert spark.read.parquet(*[f"{root}/data/{folder}" for folder in folders.values()]).count() == 26


def test_a_merge_that_stops_before_it_is_published_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    merge(spark, root, [(1, 1), (2, 1)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(keyed_table, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge(spark, root, [(1, 5), (3, 5)])
    assert dict(keyed_table.read_rows(spark, root, SCHEMA).collect()) == {1: 1, 2: 1}
    merge(spark, root, [(1, 5), (3, 5)])
    assert dict(keyed_table.read_rows(spark, root, SCHEMA).collect()) == {1: 5, 2: 1, 3: 5}


def test_two_writers_do_not_overwrite_each_other(spark, tmp_path):
    keyed_table._publish(spark, str(tmp_path), 1, {0: "a"})
    with pytest.raises(RuntimeError, match="another writer"):
        keyed_table._publish(spark, str(tmp_path), 1, {0: "b"})


def test_event_scoring_survives_restarts(spark, tmp_path):
    """Events arrive in three files, two before a restart; a few made-up ones have features that are no numbers."""
    events = read_table(spark, sf_dir("odd"), "collisions")
    sound = events.dropna()
    odd = sound.limit(3).withColumn("_c5", F.lit(float("nan"))).unionAll(
        sound.limit(2).withColumn("_c9", F.lit(float("-inf")))).unionAll(sound.limit(2).withColumn("_c0", F.lit(7.0)))
    events = events.unionAll(odd).persist()
    model = trees.train_boosted(events)
    model.save(f"{tmp_path}/model")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = events.randomSplit([1.0, 1.0, 1.0], 3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/part{i}")

    def arrive_and_score(numbers):
        for i in numbers:
            file = next((tmp_path / f"part{i}").glob("*.parquet"))
            shutil.copy(file, inbox / f"{i}.parquet")
        event_scoring.start_event_scoring(spark, str(inbox), f"{tmp_path}/model", f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                          max_files_per_trigger=1).awaitTermination()

    arrive_and_score([0, 1])
    arrive_and_score([])
    arrive_and_score([2])
    scored = event_scoring.scored_events(spark, f"{tmp_path}/out")
    finite = F.forall(F.array(*COLLISION_FEATURES), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = events.filter(finite)
    direct = model.transform(assemble(usable, COLLISION_FEATURES))
    probability = vector_to_array("probability")[1]
    expected = direct.select("_c0", *COLLISION_FEATURES, probability, F.when(probability > 0.5, 1.0).otherwise(0.0))
    assert scored.exceptAll(expected).count() == expected.exceptAll(scored).count() == 0
    assert scored.filter("label = 7").count() >= 1
    assert event_scoring.quarantined_events(spark, f"{tmp_path}/out").count() == events.count() - usable.count() >= 5
