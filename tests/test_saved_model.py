"""A saved baseline model, applied to snapshots that arrive as files; and the codes that models are given."""

from __future__ import annotations

from stresslab import layout
from stresslab.plans.baseline import fit_baseline, load_baseline, save_baseline
from stresslab.plans.common import snapshots
from stresslab.plans.scoring import encoded_frames
from stresslab.streaming.snapshot_scores import snapshot_scores, start_scoring


def test_stream_scores_survive_restarts_and_repeated_files(spark, sf001, tmp_path):
    train, test = snapshots(spark, sf001)
    model = fit_baseline(train)
    path = save_baseline(spark, model, str(tmp_path / "model"))
    assert load_baseline(spark, path) == model
    want = {r["ID"]: r["probability"] for r in model.score(test, [layout.ID]).collect()}
    parts = test.randomSplit([1.0, 1.0, 1.0], 5)
    feed, out = tmp_path / "feed", str(tmp_path / "scores")

    def deliver(part, name):
        part.coalesce(1).write.parquet(str(feed / name))

    def run():
        start_scoring(spark, path, f"{feed}/*", test.schema, out, str(tmp_path / "checkpoint"), files_per_batch=1).awaitTermination()
        return [(r["ID"], r["probability"]) for r in snapshot_scores(spark, out).collect()]

    deliver(parts[0], "a")
    first = run()
    assert dict(first) == {k: want[k] for k, _ in first} and len(first) == parts[0].count()
    deliver(parts[0], "a-again")
    deliver(parts[1].unionByName(parts[2]).unionByName(parts[1]), "b")
    both = run()
    assert sorted(both) == sorted(want.items()) and sorted(run()) == sorted(both)


def test_codes_are_those_of_all_labelled_rows(spark):
    rows = [("a", 0, "West"), ("b", 1, "East"), ("c", 0, "North")]  # North is only in the validation part
    labelled = spark.createDataFrame(rows, f"{layout.ID} string, {layout.LABEL} int, region string")
    part, valid = labelled.where("region <> 'North'"), labelled.where("region = 'North'")
    frames, _ = encoded_frames(part, {"valid": valid}, ["region"], "ordinal", labelled=labelled)
    codes = {r[layout.ID]: r["region__code"] for f in frames.values() for r in f.collect()}
    assert codes == {"b": 0, "c": 1, "a": 2}
