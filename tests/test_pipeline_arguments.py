"""Pipeline arguments of manifest entries, with expected JSON written by hand."""

from runlens.operators.pipeline_arguments import pipeline_arguments

# Names of secrets and buckets are made up for the test.
CONFIG = ("store", None, 3, ["speed", " balanced "])
SCHEMA = "document_no long, entry string, config struct<train_data_secret_name:string,train_data_bucket_name:string,top_n:int,presets:array<string>>"
TABULAR = '"train_data_file_key":"f.csv","task_type":"binary","label_column":"größe"'


def test_arguments_and_rejects(spark):
    series = '"train_data_file_key":"f.csv","task_type":" TimeSeries","id_column":"i","timestamp_column":"t","label_column":"y"'
    entries = [
        (1, "{%s}" % TABULAR, CONFIG),
        (2, '{%s,"pipeline_arguments":{},"pipeline_params":{"preset":"speed","top_n":1e-05,"deep":{"b":[1.50,true],"a":null}}}' % TABULAR, CONFIG),
        (3, '{%s,"prediction_length":"24","known_covariates_names":["p"],"pipeline_arguments":{"presets":"balanced,,balanced"}}' % series, CONFIG),
        (4, '{%s,"target":"v","prediction_length":" ","known_covariates_names":[],"pipeline_arguments":{"presets":["speed"]}}' % series, CONFIG),
        (5, '{"task_type":"rag"}', CONFIG),
        (6, "[1]", CONFIG),
        (7, "{%s}" % TABULAR, None),
        (8, '{%s,"pipeline_arguments":{"preset":"best"}}' % TABULAR, CONFIG),
        (9, '{"task_type":"binary","train_data_file_key":"f.csv"}', CONFIG),
        (10, '{"task_type"', CONFIG),
    ]
    arguments, rejects = pipeline_arguments(spark.createDataFrame(entries, SCHEMA))
    label = '"label_column":"gr\\u00f6\\u00dfe"'
    store = '"train_data_bucket_name":null,"train_data_file_key":"f.csv","train_data_secret_name":"store"'
    assert {(r.document_no, r.preset): (r.kind, r.arguments) for r in arguments.collect()} == {
        (1, "speed"): ("tabular", '{%s,"preset":"speed","task_type":"binary","top_n":3,%s}' % (label, store)),
        (1, "balanced"): ("tabular", '{%s,"preset":"balanced","task_type":"binary","top_n":3,%s}' % (label, store)),
        (2, "speed"): ("tabular", '{"deep":{"a":null,"b":[1.50,true]},%s,"preset":"speed","task_type":"binary","top_n":1e-05,%s}' % (label, store)),
        (3, "balanced"): (
            "timeseries",
            '{"id_column":"i","known_covariates_names":["p"],"prediction_length":24,"preset":"balanced","target":"y","timestamp_column":"t","top_n":3,%s}' % store,
        ),
        (4, "speed"): ("timeseries", '{"id_column":"i","preset":"speed","target":"v","timestamp_column":"t","top_n":3,%s}' % store),
    }
    assert {r.document_no: r.reason for r in rejects.collect()} == {
        6: "entry is no JSON object", 7: "no configuration", 8: "invalid preset(s): best",
        9: "missing label_column or task_type", 10: "entry is no JSON object",
    }
