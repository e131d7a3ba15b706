"""Batch and run metadata, the aligned matrix and leaderboards found in blobs, on made-up rows."""

import json

from runlens.operators.batch_documents import batch_metadata, documents, run_metadata
from runlens.operators.compare import aligned_score_matrix

LEDGER = (
    "source_file string, row_seq long, suite string, batch_id string, dataset_id string, run_id string, "
    "started_at timestamp, finished_at timestamp, experiment_fingerprint string, metrics_blob string"
)


def test_batch_and_run_documents(spark):
    blob = json.dumps({"task_details": [{"display_name": " train "}, {"display_name": " "}, {"name": "x"}]})
    ledger = spark.createDataFrame(
        [("f", 2, "t", "b", "d2", "r2", None, None, " ", None), ("f", 1, "t", "b", "d1", "r1", None, None, "fp", blob), ("e", 9, "t", "b", None, None, None, None, None, "{")],
        LEDGER,
    )
    batch = batch_metadata(ledger).collect()
    assert [tuple(r) for r in batch] == [("t", "b", "1.0", None, None, ["d1", "d2"], 3)]
    manifest = spark.createDataFrame([(5, "d1", "late"), (4, "d1", "early")], "line_no long, dataset_id string, name string")
    found = [json.loads(r.document) for r in documents(run_metadata(ledger, manifest)).collect()]
    runs = {x["row_seq"]: (x.get("experiment_fingerprint"), x.get("manifest_entry"), x["pipeline_components"]) for x in found}
    assert runs == {1: ("fp", {"dataset_id": "d1", "name": "early"}, ["train"]), 2: (None, None, []), 9: (None, None, [])}


def test_aligned_matrix_covers_the_baseline_grid(spark):
    schema = "batch_id string, dataset_name string, model string, source_file string, row_seq long, rank int, run_id string, task_type string, finished_at timestamp, metrics map<string,double>"
    line = lambda batch, dataset, model, score: (batch, dataset, model, "f", 1, 1, "r", "binary", None, {"accuracy": score})
    lines = spark.createDataFrame([line("b", "d1", "m1", 0.1), line("b", "d2", "m2", 0.2), line("c", "d1", "m2", 0.3), line("c", "d3", "m1", 0.4)], schema)
    scores = lambda b, c: {tuple(r)[:4] for r in aligned_score_matrix(lines, b, c).collect()}
    assert scores("b", "c") == {("d1", "m1", 0.1, None), ("d1", "m2", None, 0.3), ("d2", "m1", None, None), ("d2", "m2", 0.2, None)}
    assert scores("none", "c") == {("d1", "m2", None, 0.3), ("d3", "m1", None, 0.4)}
    assert scores("b", "b") == {("d1", "m1", 0.1, 0.1), ("d1", "m2", None, None), ("d2", "m1", None, None), ("d2", "m2", 0.2, 0.2)}
