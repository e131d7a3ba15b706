"""Object-store listings of run outputs: classify keys, find leaderboard
documents (metric files, HTML pages, scores.json) and size stored models.

Keys are parsed once with regular expressions into (run_id, folder, exec,
model) columns, so every "which objects belong to this model" question is an
equi-join rather than a substring cross product. JSON bodies are parsed as
VARIANT and HTML tables with regex + higher-order functions, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.exprs import RUN_ID_SEGMENT, NUMBER_TEXT, order_rank, strip

PIPELINE_ROOT = "tabular-training-pipeline/"

# <run_id>/<folder>/<exec>/models_artifact/<model>/metrics/metrics.json
METRICS_KEY = r"^(?:tabular-training-pipeline/)?([^/]+)/([^/]+)/([^/]+)/models_artifact/([^/]+)/metrics/metrics\.json$"
# <run_id>/<folder>/<exec>/models_artifact/<model>/predictor/...
PREDICTOR_KEY = r"^(?:tabular-training-pipeline/)?([^/]+)/([^/]+)/([^/]+)/models_artifact/([^/]+)/predictor/"
# <run_id>/<folder>/<exec>/html_artifact
HTML_KEY = r"^(?:tabular-training-pipeline/)?([^/]+)/([^/]+)/([^/]+)/html_artifact$"
# <run_id>/<folder>/<exec>/scores.json
SCORES_KEY = r"^(?:tabular-training-pipeline/)?([^/]+)/([^/]+)/([^/]+)/scores\.json$"
# <run_id>/<folder>/<exec>/notebooks/<model>.ipynb
NOTEBOOK_KEY = r"^(?:tabular-training-pipeline/)?([^/]+)/([^/]+)/([^/]+)/notebooks/([^/]+)\.ipynb$"

# Task folder preference for per-model metric files and for HTML pages.
METRICS_FOLDER_ORDER = ["models-training", "models-training-2", "leaderboard-evaluation"]
HTML_FOLDER_ORDER = ["leaderboard-evaluation", "models-training", "models-training-2"]

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _part(key: str, pattern: str, i: int) -> Column:
    return F.regexp_extract(F.col(key), pattern, i)


def numeric_entries(obj: Column, exclude: tuple[str, ...] = ()) -> Column:
    """Entries of a JSON object (VARIANT) whose values are numbers, not
    booleans, as MAP<STRING, DOUBLE>."""
    m = obj.try_cast("map<string,variant>")

    def keep(k: Column, v: Column) -> Column:
        numeric = F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_VARIANT), F.lit(False))
        return numeric & ~k.isin(*exclude) if exclude else numeric

    kept = F.map_filter(m, keep)
    return F.transform_values(kept, lambda k, v: v.try_cast("double"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def classify_keys(objects: DataFrame) -> DataFrame:
    key = F.col("object_key")
    segments = F.filter(F.split(key, "/"), lambda s: s.rlike(RUN_ID_SEGMENT))
    return objects.select(
        "object_key",
        F.try_element_at(segments, F.lit(1)).alias("run_id"),
        key.endswith("/pattern.json").alias("is_pattern"),
        key.endswith(".ipynb").alias("is_notebook"),
        key.endswith("/html_artifact").alias("is_html_leaderboard"),
        key.endswith("/scores.json").alias("is_scores"),
        key.endswith("/metrics/metrics.json").alias("is_model_metrics"),
        key.contains("/predictor/").alias("is_predictor"),
    )


def models_artifact_scores(objects: DataFrame) -> DataFrame:
    """Per run, the per-model metric files of the first task folder (in
    preference order) holding at least one readable file; least exec there."""
    files = objects.filter(F.col("object_key").rlike(METRICS_KEY)).select(
        _part("object_key", METRICS_KEY, 1).alias("run_id"),
        _part("object_key", METRICS_KEY, 2).alias("folder"),
        _part("object_key", METRICS_KEY, 3).alias("exec"),
        _part("object_key", METRICS_KEY, 4).alias("model"),
        F.try_parse_json("body").alias("doc"),
    ).filter(is_json_object(F.col("doc")))
    pref = F.struct(order_rank("folder", METRICS_FOLDER_ORDER).alias("r"), F.col("folder").alias("f"), F.col("exec").alias("e"))
    best = files.groupBy("run_id").agg(F.min(pref).alias("best"))
    chosen = files.join(best, "run_id").filter(
        (F.col("folder") == F.col("best.f")) & (F.col("exec") == F.col("best.e"))
    )
    return chosen.select("run_id", "folder", "model", numeric_entries(F.col("doc")).alias("metrics"))


def discover_html_leaderboards(objects: DataFrame) -> DataFrame:
    cands = objects.filter(F.col("object_key").rlike(HTML_KEY)).select(
        "object_key",
        _part("object_key", HTML_KEY, 1).alias("run_id"),
        _part("object_key", HTML_KEY, 2).alias("folder"),
    )
    pref = F.struct(order_rank("folder", HTML_FOLDER_ORDER).alias("r"), F.col("object_key").alias("k"), F.col("folder").alias("f"))
    best = cands.groupBy("run_id").agg(F.min(pref).alias("b"))
    return best.select(
        "run_id",
        F.col("b.k").alias("object_key"),
        F.col("b.f").alias("folder"),
        F.col("b.k").startswith(PIPELINE_ROOT).alias("with_root"),
    )


def _cell_text(c: Column) -> Column:
    """Inner HTML of a cell -> text: tags removed, basic entities decoded, stripped."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return strip(text)


def html_tables(body: Column) -> Column:
    """Tables of an HTML text as ARRAY<STRUCT<header, rows, size>>: header =
    th cell texts of the first header row, rows = td cell texts of each data
    row, size = rows x columns."""
    tables = F.regexp_extract_all(body, F.lit(r"(?is)<table\b.*?</table>"), 0)

    def one(t: Column) -> Column:
        trs = F.regexp_extract_all(t, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)
        head_rows = F.filter(trs, lambda r: r.rlike(r"(?i)<th\b"))
        head = F.transform(
            F.regexp_extract_all(F.coalesce(F.try_element_at(head_rows, F.lit(1)), F.lit("")), F.lit(r"(?is)<th\b[^>]*>(.*?)</th>"), 1),
            _cell_text,
        )
        data = F.transform(
            F.filter(trs, lambda r: r.rlike(r"(?i)<td\b")),
            lambda r: F.transform(F.regexp_extract_all(r, F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1), _cell_text),
        )
        return F.struct(head.alias("header"), data.alias("rows"), (F.size(data) * F.size(head)).alias("size"))

    return F.transform(tables, one)


# Columns of a generated leaderboard page that are not metrics.
NON_METRIC_COLUMNS = ("rank", "model", "Notebook", "Predictor")


def parse_html_leaderboards(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, problems): one row per data row of each page's largest table
    (first wins ties); problems lists pages without a table ('no_table')."""
    pages = objects.filter(F.col("object_key").endswith("/html_artifact")).select(
        "object_key",
        _part("object_key", HTML_KEY, 1).alias("run_id"),
        html_tables(F.coalesce(F.col("body"), F.lit(""))).alias("tables"),
    )
    sizes = F.transform("tables", lambda t: t["size"])
    largest = F.try_element_at(F.filter("tables", lambda t: t["size"] == F.array_max(sizes)), F.lit(1))
    picked = pages.select(
        "object_key", F.when(F.col("run_id") != "", F.col("run_id")).alias("run_id"),
        F.size("tables").alias("n_tables"), largest.alias("t"),
    )
    problems = picked.filter(F.col("n_tables") == 0).select("object_key", F.lit("no_table").alias("note"))
    rows = picked.filter(F.col("n_tables") > 0).select(
        "object_key", "run_id", F.col("t.header").alias("header"), F.posexplode(F.col("t.rows")).alias("pos", "cells")
    )
    pairs = F.filter(
        F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("value")),
        lambda p: p["name"].isNotNull(),
    )
    model_cell = F.try_element_at(F.filter(pairs, lambda p: p["name"] == "model"), F.lit(1))["value"]
    metric_pairs = F.filter(
        pairs,
        lambda p: ~p["name"].isin(*NON_METRIC_COLUMNS) & F.coalesce(p["value"].rlike(NUMBER_TEXT), F.lit(False)),
    )
    metrics = F.map_from_entries(
        F.transform(metric_pairs, lambda p: F.struct(p["name"].alias("key"), p["value"].try_cast("double").alias("value")))
    )
    out = rows.select(
        "object_key", "run_id", (F.col("pos") + 1).cast("int").alias("position"),
        strip(model_cell).alias("model"), metrics.alias("metrics"),
    )
    return out, problems


def parse_scores_documents(objects: DataFrame) -> DataFrame:
    """scores.json documents -> model rows; unreadable or empty documents give
    one row with a note."""
    docs = objects.filter(F.col("object_key").endswith("/scores.json")).select(
        "object_key",
        F.when(_part("object_key", SCORES_KEY, 1) != "", _part("object_key", SCORES_KEY, 1)).alias("key_run_id"),
        F.try_parse_json("body").alias("doc"),
    )
    items = F.try_variant_get(F.col("doc"), "$.leaderboard", "array<variant>")
    readable = is_json_object(F.col("doc")) & items.isNotNull()
    docs = docs.select(
        "object_key", "key_run_id",
        F.try_variant_get(F.col("doc"), "$.run_id", "string").alias("doc_run_id"),
        F.when(readable, items).alias("items"),
        F.when(~readable, F.lit("unreadable")).when(F.size(items) == 0, F.lit("empty")).alias("note"),
    )
    noted = docs.filter(F.col("note").isNotNull()).select(
        "object_key", "key_run_id", "doc_run_id", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("model"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("map<string,double>").alias("metrics"), "note",
    )
    exploded = docs.filter(F.col("note").isNull()).select(
        "object_key", "key_run_id", "doc_run_id", F.posexplode("items").alias("pos", "item")
    )
    model_v = F.try_variant_get(F.col("item"), "$.model", "variant")
    model_is_text = F.coalesce(F.schema_of_variant(model_v) == "STRING", F.lit(False))
    model = strip(F.try_variant_get(F.col("item"), "$.model", "string"))
    rank_v = F.try_variant_get(F.col("item"), "$.rank", "variant")
    rank_int = F.when(
        F.coalesce(F.schema_of_variant(rank_v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.lit(False)),
        F.try_variant_get(F.col("item"), "$.rank", "int"),
    )
    lines = exploded.filter(is_json_object(F.col("item")) & model_is_text & (model != "")).select(
        "object_key", "key_run_id", "doc_run_id", (F.col("pos") + 1).cast("int").alias("position"),
        model.alias("model"), rank_int.alias("rank"),
        numeric_entries(F.col("item"), ("model", "rank")).alias("metrics"),
        F.lit(None).cast("string").alias("note"),
    )
    return lines.unionByName(noted)


def _predictor_objects(objects: DataFrame) -> DataFrame:
    return objects.filter(F.col("object_key").rlike(PREDICTOR_KEY)).select(
        _part("object_key", PREDICTOR_KEY, 1).alias("run_id"),
        _part("object_key", PREDICTOR_KEY, 4).alias("model"),
        "size_bytes",
    )


def predictor_sizes(objects: DataFrame) -> DataFrame:
    per_model = _predictor_objects(objects).groupBy("run_id", "model").agg(F.sum("size_bytes").alias("size_bytes"))
    per_run = per_model.groupBy("run_id").agg(F.sum("size_bytes").alias("run_total_bytes"))
    return per_model.join(per_run, "run_id").select(
        "run_id", "model", "size_bytes",
        F.bround(F.col("size_bytes") / F.lit(1048576.0), 2).alias("size_mb"),
        "run_total_bytes",
    )


def model_artifact_links(lines: DataFrame, objects: DataFrame) -> DataFrame:
    models = lines.select("run_id", strip("model").alias("model")).distinct()
    sizes = _predictor_objects(objects).groupBy("run_id", "model").agg(F.sum("size_bytes").alias("predictor_bytes"))
    notebooks = (
        objects.filter(F.col("object_key").rlike(NOTEBOOK_KEY))
        .select(
            _part("object_key", NOTEBOOK_KEY, 1).alias("run_id"),
            _part("object_key", NOTEBOOK_KEY, 4).alias("model"),
            "object_key",
        )
        .groupBy("run_id", "model")
        .agg(F.min("object_key").alias("notebook_key"))
    )
    return models.join(sizes, ["run_id", "model"], "left").join(notebooks, ["run_id", "model"], "left").select(
        "run_id", "model", "predictor_bytes", "notebook_key"
    )
