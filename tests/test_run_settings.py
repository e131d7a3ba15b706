"""Fingerprints and settings of planned runs, with expected texts written by hand."""

import hashlib
import json

from runlens.operators.pipeline_arguments import effective_settings, run_fingerprints

# Names of secrets, buckets and hosts are made up for the test.
SCHEMA = """document_no long, entry string, config struct<train_data_secret_name:string, train_data_bucket_name:string, top_n:int,
    presets:array<string>, environment_identity:string, orchestrator_options:string, tabular_pipeline:string, timeseries_pipeline:string>"""
PLACE, OPTIONS = '{ "host" : "h" }', '{"nested":{"b":[1,2],"a":1.0},"top_n":30.0}'
CONFIG = ("store", "bucket", 3, ["speed"], PLACE, OPTIONS, '{"id":"t"}', '{"id":"s"}')
ENTRY = '{"train_data_file_key":"f.csv","task_type":"binary","label_column":"größe","_note":1%s}'
SAME_ENTRY = ' {"label_column":"gr\\u00f6\\u00dfe", "train_data_file_key":"x", "train_data_file_key":"f.csv", "task_type":"binary"%s}'


def changed(place, value):
    return (*CONFIG[:place], value, *CONFIG[place + 1 :])


def entries(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def expected_fingerprint(**more):
    entry = {"train_data_file_key": "f.csv", "task_type": "binary", "label_column": "größe"}
    arguments = entry | {"train_data_secret_name": "store", "train_data_bucket_name": "bucket", "top_n": 3, "preset": "speed"}
    payload = {
        "pipeline": {"id": "t"}, "pipeline_arguments": arguments, "dataset_manifest_entry": entry,
        "environment_identity": {"host": "h"}, "orchestrator_options": {"nested": {"a": 1.0, "b": [1, 2]}, "top_n": 30.0},
    } | more
    return hashlib.sha256(json.dumps(payload, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


def test_fingerprints_depend_on_values_only(spark):
    rows = [
        (1, ENTRY % "", CONFIG),
        (2, SAME_ENTRY % "", changed(5, '{"top_n":3e1,"nested":{"a":1.00,"b":[1,2]}}')),
        (3, ENTRY % "", changed(6, '{"id":"u"}')),
        (4, ENTRY % "", changed(7, "[]")),  # the settings of the other kind of run don't matter
        (5, ENTRY % "", changed(4, "[1]")),
        (6, ENTRY % "", changed(6, None)),
        (7, ENTRY % ',"x":1e999', CONFIG),
        (8, "[]", CONFIG),
        (9, ENTRY % "", None),
    ]
    found, rejects = run_fingerprints(entries(spark, rows))
    same = expected_fingerprint()
    assert {r.document_no: (r.preset, r.experiment_fingerprint) for r in found.collect()} == {
        1: ("speed", same), 2: ("speed", same), 3: ("speed", expected_fingerprint(pipeline={"id": "u"})), 4: ("speed", same),
    }
    assert {r.document_no: r.reason for r in rejects.collect()} == {
        5: "environment_identity is no JSON object", 6: "tabular_pipeline is no JSON object",
        7: "1e999 exceeds 64-bit floats", 8: "entry is no JSON object", 9: "no configuration",
    }


def test_overrides_replace_inherited_settings(spark):
    rows = [
        (1, '{"pipeline_arguments":{"nested":{"b":[3],"c":null},"preset":"x"}}', CONFIG),
        (2, '{"pipeline_arguments":{},"pipeline_params":{"nested":7}}', CONFIG),
        (3, "{}", CONFIG),
        (4, "{}", changed(5, "text")),
        (5, "nothing", CONFIG),
    ]
    found, rejects = effective_settings(entries(spark, rows))
    text = '{"environment_identity":{"host":"h"},"orchestrator_options":%s}'
    assert dict(map(tuple, found.collect())) == {
        1: text % '{"nested":{"a":1.0,"b":[3],"c":null},"preset":"x","top_n":30.0}',
        2: text % '{"nested":7,"top_n":30.0}',
        3: text % '{"nested":{"a":1.0,"b":[1,2]},"top_n":30.0}',
    }
    assert {r.document_no: r.reason for r in rejects.collect()} == {4: "orchestrator_options is no JSON object", 5: "entry is no JSON object"}
