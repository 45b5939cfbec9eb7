"""How well the demand models do on days that they have never seen."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_SPEC, LABEL, ForecastSpec
from gridcast.plans.models import ensure_models, load_models, model_home, score
from gridcast.plans.training import build_training_set
from gridcast.runtime import cut_lineage, join_dim
from gridcast.sources.tables import Tables


def usual_demand(rows: DataFrame) -> DataFrame:
    """Add ``baseline``: the region's mean demand at the same weekday and hour, over rows that are no test rows.

    Without any at that hour of the week it is the mean of all of the region's rows.
    """
    known = rows.where(~F.col("is_test"))
    same_hour = known.groupBy("region", "weekday", "hour").agg(F.avg(LABEL).alias("same_hour"))
    overall = known.groupBy("region").agg(F.avg(LABEL).alias("overall"))
    joined = join_dim(join_dim(rows, same_hour, ["region", "weekday", "hour"], "left"), overall, "region", "left")
    return joined.withColumn("baseline", F.coalesce("same_hour", "overall")).drop("same_hour", "overall")


def accuracy_on_test_rows(evaluated: DataFrame) -> DataFrame:
    """RMSE and R2 of model and baseline over each region's test rows."""
    def rmse(c: str) -> F.Column:
        return F.sqrt(F.avg((F.col("actual") - F.col(c)) ** 2))

    scores = evaluated.where("is_test and predicted is not null").groupBy("region").agg(
        F.count("*").alias("rows"), rmse("predicted").alias("model_rmse"), rmse("baseline").alias("baseline_rmse"),
        F.var_pop("actual").alias("variance"))
    r2 = lambda c: F.when(F.col("variance") > 0, 1 - F.col(c) ** 2 / F.col("variance"))
    return scores.select("region", "rows", "model_rmse", r2("model_rmse").alias("model_r2"),
                         "baseline_rmse", r2("baseline_rmse").alias("baseline_r2"))


def time_split_evaluation(spark: SparkSession, root: str, test_days: int = 90,
                          spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Actual, predicted and usual demand of every training row, with models that end before the test days.

    Settings, numbers of trees, fill values and fits come from rows before the cut
    only, stopping rows included.  The accuracy per region is stored as
    ``test_accuracy`` beside the models.
    """
    cut = spec.as_of - dt.timedelta(days=test_days)
    spec = replace(spec, train_before=cut)
    models = load_models(ensure_models(spark, root, spec))
    rows = build_training_set(Tables(spark, root), spec).withColumn(
        "is_test", F.col("ts") >= F.lit(cut).cast("timestamp_ntz"))
    rows = usual_demand(cut_lineage(rows))
    evaluated = cut_lineage(score(rows, models).select(
        "region", "ts", "is_test", F.col(LABEL).cast("double").alias("actual"), "baseline",
        F.col("prediction").alias("predicted")))
    accuracy_on_test_rows(evaluated).coalesce(1).write.mode("overwrite").json(f"{model_home(spark, root, spec)}/test_accuracy")
    return evaluated
