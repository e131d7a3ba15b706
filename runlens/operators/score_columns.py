"""Which columns of result files hold scores, though no file declares its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import order_rank
from runlens.operators.result_files import result_headers, result_records

DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
LOWER_IS_BETTER = "(?i)rmse|mse|mae|error|loss|nll"

# Columns that describe a run or a model rather than score it.
DESCRIPTIONS = (
    "dataset_id dataset_name task_type label_column train_data_file_key run_name top_n preset run_id state started_at "
    "finished_at duration_seconds error leaderboard_html_s3_uri leaderboard_html_path leaderboard_scores_path "
    "leaderboard_parse_ok leaderboard_parse_note metrics_blob model model_name name lb_model lb_model_name lb_name "
    "batch_id compare_batch_id"
).split()

# Usual scores, the one to compare by last.
USUAL_SCORES = "lb_auc auc lb_f1 f1 lb_r2 r2 lb_accuracy accuracy lb_score_test lb_score_val score_test score_val".split()


def score_columns(objects: DataFrame) -> DataFrame:
    """The score columns of each result CSV file, and the one to compare by.

    A score column has a decimal number in some record and neither describes a run
    nor begins with '_'. Usual scores come first, then the others as in the
    header. The default is the most usual one that the header names, numeric or
    not; without any it is the first score column.
    """
    cells = result_records(objects).select("object_key", F.explode("cells").alias("name", "cell"))
    numeric = cells.groupBy("object_key", "name").agg(F.max(F.col("cell").rlike(DECIMAL)).alias("numeric"))
    header = result_headers(objects).select("object_key", F.posexplode("names").alias("place", "name"))
    usual = F.when(F.col("name").isin(*USUAL_SCORES), order_rank("name", USUAL_SCORES))
    file = Window.partitionBy("object_key")  # the columns of one header
    header = header.withColumns({"usual": usual}).withColumn("most_usual", F.max("usual").over(file))

    scores = header.join(numeric.filter("numeric"), ["object_key", "name"])
    scores = scores.filter(~F.col("name").isin(*DESCRIPTIONS) & ~F.col("name").startswith("_"))
    first = F.col("place") == F.min("place").over(file)
    return scores.select(
        "object_key", F.col("name").alias("column_name"),
        F.row_number().over(file.orderBy(F.col("usual").asc_nulls_last(), "place")).alias("position"),
        F.when(F.col("most_usual").isNull(), first).otherwise(F.coalesce(F.col("usual") == F.col("most_usual"), F.lit(False))).alias("is_default"),
        F.col("name").rlike(LOWER_IS_BETTER).alias("lower_is_better"),
    )
