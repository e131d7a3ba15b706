"""Seeded sampling and splitting of tabular training data.

Which rows fill a quota is decided by a seeded hash order (md5 of seed and
row id): repeatable, independent of partitioning, and reproducible in SQL.

Ranks inside a group are exact but never sort a whole group in one task:
rows are bucketed by a monotone prefix of the order key, bucket sizes are
aggregated (small), their prefix sums give each bucket's offset, and only
the rows of one bucket are sorted together. A class or series holding a
third of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import md5_order, strip

FEATURES = ["x1", "x2", "x3", "x4", "x5", "x6", "rooms", "furnished"]

# Hex digits of the hash used as the bucket (16^4 = 65536 buckets per group).
HASH_BUCKET_DIGITS = 4


def exact_rank(df: DataFrame, groups: Sequence[str], order: Sequence[Column], bucket: Column) -> DataFrame:
    """Add ``_rank`` (1..n within ``groups`` by ``order``) and ``_n``.

    ``bucket`` must be monotone in ``order`` (rows of a lower bucket always
    come first). Cost: one aggregate to a (group, bucket) table, a window over
    that small table, and a window per (group, bucket).
    """
    g = list(groups)
    with_b = df.withColumn("_b", bucket)
    sizes = with_b.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *g, "_b",
        F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*g)).alias("_n"),
    )
    inner = Window.partitionBy(*g, "_b").orderBy(*order)
    ranked = with_b.withColumn("_r", F.row_number().over(inner))
    cond = [ranked[c].eqNullSafe(offsets[c]) for c in g] + [ranked["_b"] == offsets["_b"]]
    j = ranked.join(offsets, cond).drop(*[offsets[c] for c in g], offsets["_b"])
    return j.withColumn("_rank", F.col("_off") + F.col("_r")).drop("_b", "_r", "_off")


def hash_rank(df: DataFrame, groups: Sequence[str], seed: int, key: str = "row_id") -> DataFrame:
    h = md5_order(seed, key)
    return exact_rank(df, groups, [h, F.col(key)], F.substring(h, 1, HASH_BUCKET_DIGITS))


def largest_remainder(classes: DataFrame, group: str, cls: str, size: str, total: Column, n: Column, out: str) -> DataFrame:
    """Quota per class: floor(size * total / n) plus one for the classes with
    the largest remainders (ties by class name) until the total is reached.
    Remainders are whole numbers, so equal ones tie exactly."""
    n = F.greatest(n, F.lit(1))
    share = F.col(size).cast("long") * total.cast("long")
    base = F.floor(share / n)
    w_sum = Window.partitionBy(group)
    w_rank = Window.partitionBy(group).orderBy((share % n).desc(), F.col(cls))
    c = classes.withColumn("_base", base.cast("long")).withColumn("_total", total.cast("long"))
    c = c.withColumn("_left", F.col("_total") - F.sum("_base").over(w_sum)).withColumn("_pos", F.row_number().over(w_rank))
    return c.withColumn(out, F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)).drop(
        "_base", "_total", "_left", "_pos"
    )


def with_class(rows: DataFrame) -> DataFrame:
    """kind per dataset (classification when any label is set) and the
    stripped class; classification rows without a label are dropped."""
    kinds = rows.groupBy("dataset_id").agg(
        F.when(F.count("label") > 0, F.lit("classification")).otherwise(F.lit("regression")).alias("kind")
    )
    j = rows.join(kinds, "dataset_id")
    j = j.filter((F.col("kind") == "regression") | F.col("label").isNotNull())
    return j.withColumn("cls", F.when(F.col("kind") == "classification", strip("label")).otherwise(F.lit("")))


def train_test_selection_split(
    rows: DataFrame, test: float = 0.2, selection: float = 0.3, seed: int = 42, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(split rows, failed datasets): test = ceil(test * n) rows, then
    selection = ceil(selection * m) of the m remaining; per class by largest
    remainder for classification; the rest is extra training data.

    ``keep`` names further columns of ``rows`` (or ``kind`` / ``cls``) to
    carry through the ranking, so callers need no second join on row ids."""
    r = with_class(rows)
    classes = r.groupBy("dataset_id", "kind", "cls").agg(F.count(F.lit(1)).alias("size"))
    n = F.sum("size").over(Window.partitionBy("dataset_id"))
    classes = classes.withColumn("_n", n)
    t = F.ceil(F.lit(float(test)) * F.col("_n"))
    classes = largest_remainder(classes, "dataset_id", "cls", "size", t, F.col("_n"), "q_test")
    classes = classes.withColumn("_rest", F.col("size") - F.col("q_test")).withColumn(
        "_m", F.sum("_rest").over(Window.partitionBy("dataset_id"))
    )
    s = F.ceil(F.lit(float(selection)) * F.col("_m"))
    classes = largest_remainder(classes, "dataset_id", "cls", "_rest", s, F.col("_m"), "q_sel")
    per_ds = classes.groupBy("dataset_id").agg(
        F.sum(F.col("size") - F.col("q_test")).alias("n_train"), F.sum("q_sel").alias("n_sel")
    )
    failed = per_ds.filter((F.col("n_train") <= 0) | (F.col("n_sel") <= 0)).select(
        "dataset_id", F.when(F.col("n_train") <= 0, F.lit("empty training part")).otherwise(F.lit("empty selection part")).alias("reason")
    )
    carried = [c for c in keep if c not in ("row_id", "dataset_id", "cls")]
    ranked = hash_rank(r.select("row_id", "dataset_id", "cls", *carried), ["dataset_id", "cls"], seed)
    q = classes.select("dataset_id", "cls", "q_test", "q_sel").join(failed.select("dataset_id"), "dataset_id", "left_anti")
    j = ranked.join(q, ["dataset_id", "cls"])
    split = (
        F.when(F.col("_rank") <= F.col("q_test"), F.lit("test"))
        .when(F.col("_rank") <= F.col("q_test") + F.col("q_sel"), F.lit("selection"))
        .otherwise(F.lit("extra"))
    )
    return j.select("row_id", "dataset_id", split.alias("split"), *keep), failed


def row_bytes(cols: Sequence[tuple[str, str]]) -> Column:
    """Stored size of a row: 8 per number, UTF-8 length per text, 0 for NULL."""
    total = F.lit(0)
    for name, typ in cols:
        if typ == "string":
            size = F.coalesce(F.octet_length(F.col(name)), F.lit(0))
        else:
            size = F.when(F.col(name).isNotNull(), F.lit(8)).otherwise(F.lit(0))
        total = total + size
    return total


def budgeted_sample(rows: DataFrame, budget_bytes: int = 100 * 1024 * 1024, seed: int = 42, method: str = "auto") -> DataFrame:
    """Rows kept so each dataset's stored size stays near ``budget_bytes``.

    A dataset within the budget keeps every row. Beyond it, classification rows
    without a label go, unless the choice is random.

    method: 'auto' (stratified for classification, uniform otherwise),
    'stratified' (an error for a dataset without labels) or 'random'.
    """
    types = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
    sized = rows.withColumn("_bytes", row_bytes(types))
    sized = sized.join(sized.groupBy("dataset_id").agg(F.sum("_bytes").alias("_S")), "dataset_id")
    within = sized.filter(F.col("_S") <= budget_bytes).select("row_id", "dataset_id")
    beyond = sized.filter(F.col("_S") > budget_bytes)
    if method == "stratified":
        regression = with_class(rows).filter(F.col("kind") == "regression").select("dataset_id").limit(1).collect()
        if regression:
            raise ValueError(f"stratified sampling requested for regression dataset {regression[0].dataset_id}")
    r = beyond.withColumn("cls", F.lit("")) if method == "random" else with_class(beyond)
    classes = r.groupBy("dataset_id", "cls").agg(F.count(F.lit(1)).alias("size"), F.first("_S").alias("_S"))
    classes = classes.withColumn("_keep", F.round(F.col("size") * (F.lit(float(budget_bytes)) / F.col("_S"))))
    ranked = hash_rank(r.select("row_id", "dataset_id", "cls"), ["dataset_id", "cls"], seed)
    return ranked.join(classes.select("dataset_id", "cls", "_keep"), ["dataset_id", "cls"]).filter(
        F.col("_rank") <= F.col("_keep")
    ).select("row_id", "dataset_id").unionByName(within)


def leading_rows(rows: DataFrame, budget_bytes: int = 100 * 1024 * 1024, chunk: int = 10_000) -> DataFrame:
    """Each dataset's first rows by row_id, up to ``budget_bytes``, with their position from 1.

    Rows are taken in chunks as long as these fit together. The first chunk that
    doesn't fit gives as many of its rows as its mean row size allows, and nothing
    after it is taken.
    """
    types = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
    sized = rows.select("dataset_id", "row_id", row_bytes(types).alias("size"))
    ranked = exact_rank(sized, ["dataset_id"], [F.col("row_id"), F.col("size")], F.floor(F.col("row_id") / chunk))
    ranked = ranked.select("dataset_id", "row_id", "size", F.col("_rank").alias("position"))
    chunks = ranked.groupBy("dataset_id", F.floor((F.col("position") - 1) / chunk).alias("chunk")).agg(
        F.count("*").alias("n"), F.sum("size").cast("long").alias("size")
    )
    # A row per chunk, so far fewer than rows.
    before = F.sum("size").over(Window.partitionBy("dataset_id").orderBy("chunk")) - F.col("size")
    cut = chunks.withColumn("free", F.lit(budget_bytes) - before).filter("free < size")
    cut = cut.groupBy("dataset_id").agg(F.min_by(F.struct("chunk", "n", "size", "free"), "chunk").alias("c"))
    last = cut.select(F.col("dataset_id").alias("cut_dataset"), F.expr(f"c.chunk * {chunk} + c.free * c.n div c.size").alias("last"))
    kept = ranked.join(last, F.col("dataset_id").eqNullSafe(F.col("cut_dataset")), "left")
    return kept.filter(F.col("last").isNull() | (F.col("position") <= F.col("last"))).select("row_id", "dataset_id", "position")


def fixed_size_sample(rows: DataFrame, n: int = 500, stratify: bool | None = None, seed: int = 42) -> DataFrame:
    """min(n, rows) rows per dataset; stratified quotas by largest remainder
    (the default for classification). n below the class count is an error."""
    r = rows.withColumn("cls", F.lit("")) if stratify is False else with_class(rows)
    if stratify is None:
        r = r.withColumn("cls", F.when(F.col("kind") == "classification", F.col("cls")).otherwise(F.lit("")))
    classes = r.groupBy("dataset_id", "cls").agg(F.count(F.lit(1)).alias("size"))
    classes = classes.withColumn("_total", F.sum("size").over(Window.partitionBy("dataset_id"))).withColumn(
        "_k", F.count(F.lit(1)).over(Window.partitionBy("dataset_id"))
    )
    too_many = classes.filter(F.col("_k") > n).select("dataset_id").limit(1).collect()
    if too_many:
        raise ValueError(f"n={n} is smaller than the number of classes of dataset {too_many[0].dataset_id}")
    take = F.least(F.lit(n), F.col("_total"))
    classes = largest_remainder(classes, "dataset_id", "cls", "size", take, F.col("_total"), "_keep")
    ranked = hash_rank(r.select("row_id", "dataset_id", "cls"), ["dataset_id", "cls"], seed)
    return ranked.join(classes.select("dataset_id", "cls", "_keep"), ["dataset_id", "cls"]).filter(
        F.col("_rank") <= F.col("_keep")
    ).select("row_id", "dataset_id")


def infer_task_type(rows: DataFrame) -> DataFrame:
    """binary for exactly two distinct labels, multiclass otherwise;
    regression when no label but a target is set."""
    agg = rows.groupBy("dataset_id").agg(
        F.count_distinct("label").alias("n_labels"), F.count("target").alias("n_target")
    )
    tt = (
        F.when(F.col("n_labels") == 0, F.when(F.col("n_target") > 0, F.lit("regression")))
        .when(F.col("n_labels") == 2, F.lit("binary"))
        .otherwise(F.lit("multiclass"))
    )
    return agg.select("dataset_id", tt.alias("task_type"), F.least(F.col("n_labels"), F.lit(3)).cast("int").alias("n_labels_capped"))


def drop_blank_key_rows(rows: DataFrame, keys: Sequence[str] = ("dataset_id", "furnished")) -> DataFrame:
    out = rows
    for k in keys:
        out = out.filter(F.col(k).isNotNull() & (strip(k) != ""))
    return out


def serving_payloads(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per sample row a prediction request: one typed input vector per
    feature column (FP64 / INT64 / BYTES by column type; NULL as 0 or ''), and
    the row as a JSON object of one-element columns with their own types."""
    types = {f.name: f.dataType.simpleString() for f in samples.schema.fields}

    def one(c: str) -> Column:
        t = types[c]
        if t in ("double", "float"):
            dt, v = "FP64", F.coalesce(F.col(c), F.lit(0.0)).cast("double")
        elif t in ("int", "bigint", "smallint", "tinyint"):
            dt, v = "INT64", F.coalesce(F.col(c), F.lit(0)).cast("bigint")
        else:
            dt, v = "BYTES", F.coalesce(F.col(c).cast("string"), F.lit(""))
        return F.struct(F.lit(c).alias("name"), F.lit(dt).alias("datatype"), F.array(F.lit(1)).alias("shape"), F.parse_json(F.to_json(F.array(v))).alias("data"))

    inputs = F.array(*[one(c) for c in features])
    instance = F.to_json(F.struct(*[F.array(c).alias(c) for c in features]))
    return samples.select(
        "dataset_id", "row_id", instance.alias("instance"), F.to_json(F.struct(inputs.alias("inputs"))).alias("request_json")
    )

