"""Result CSV files with different columns, read together by name."""

from runlens.operators.result_files import distinct_names, result_records, with_named_columns

# CSV made up for the test: a byte-order mark, quoted commas, quotes and line breaks,
# blank lines, short, long and repeated records.
FIRST = '\ufeffmodel,run,run\r\n\r\n"a, ""b""",1,2\r\nc\r\nd,1,2,3\r\n"x\ny",,7'
SECOND = "run,Model\n5,e\n\n5,e\n"
SCHEMA = "object_key string, body string"


def records(spark, files):
    rows = result_records(spark.createDataFrame(files, SCHEMA)).collect()
    return {(r.object_key, r.record_no): r.cells for r in rows}


def test_cells_belong_to_their_own_header(spark):
    files = [("1.csv", FIRST), ("2.csv", SECOND), ("3.csv", None), ("4.csv", ""), ("5.csv", "a,b\n"), ("6.json", "a\n1")]
    found = records(spark, files)
    assert found == {
        ("1.csv", 1): {"model": 'a, "b"', "run": "1", "run.1": "2"},
        ("1.csv", 2): {"model": "c"},
        ("1.csv", 3): None,
        ("1.csv", 4): {"model": "x\ny", "run.1": "7"},
        ("2.csv", 1): {"run": "5", "Model": "e"},
        ("2.csv", 2): {"run": "5", "Model": "e"},
    }
    assert records(spark, files[:1]) == {k: v for k, v in found.items() if k[0] == "1.csv"}


def test_one_table_with_every_column(spark, tmp_path):
    rows = result_records(spark.createDataFrame([("1.csv", FIRST), ("2.csv", SECOND)], SCHEMA)).filter("cells is not null")
    with_named_columns(rows).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert table.columns == ["object_key", "record_no", "Model", "model.1", "run", "run.1"]
    assert [tuple(r) for r in table.orderBy("object_key", "record_no").collect()] == [
        ("1.csv", 1, None, 'a, "b"', "1", "2"), ("1.csv", 2, None, "c", None, None), ("1.csv", 4, None, "x\ny", None, "7"),
        ("2.csv", 1, "e", None, "5", None), ("2.csv", 2, "e", None, "5", None),
    ]


def test_repeated_names_skip_names_in_use():
    assert distinct_names(["a", "a", "a.1", "a", ""]) == ["a", "a.2", "a.1", "a.3", ""]
