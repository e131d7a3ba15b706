"""Score columns of made-up result files, with the outcome written by hand."""

from runlens.operators.score_columns import score_columns

# file: (its text, its score columns in order, the default)
FILES = {
    "usual.csv": ("model,zeta,accuracy,score_val,auc,top_n,_x\nm,1,0.5,x,nan,3,1\nm,, -1.5e-3 ,0.7,inf,3,1\n", ["accuracy", "score_val", "zeta"], "score_val"),
    "text default.csv": ("score_val,r2,my_Loss\nfailed,1,2\n", ["r2", "my_Loss"], None),
    "others.csv": ("model,b,a,b\nx,text,.5,1.\n", ["a", "b.1"], "a"),
    "quoted.csv": ('r2,"log\nloss"\r\n"1,5","+2"\r\n', ["log\nloss"], None),
    "none.csv": ("model,state,Model\n1,2,x\n", [], None),
    "too long.csv": ("f1\n1,2\n", [], None),
    "header.csv": ("f1,r2\n", [], None),
    "empty.csv": ("", [], None),
    "missing.csv": (None, [], None),
    "other.json": ("r2\n1\n", [], None),
}


def test_score_columns(spark):
    objects = spark.createDataFrame([(name, text) for name, (text, *_) in FILES.items()], "object_key string, body string")
    found = score_columns(objects).collect()
    for name, (_, columns, default) in FILES.items():
        own = sorted((r.position, r.column_name) for r in found if r.object_key == name)
        assert own == list(enumerate(columns, 1)), name
        assert [r.column_name for r in found if r.object_key == name and r.is_default] == [default] * (default is not None), name
    assert {r.column_name for r in found if r.lower_is_better} == {"my_Loss", "log\nloss"}
