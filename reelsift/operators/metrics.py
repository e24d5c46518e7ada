"""Quality of binary (label, prediction) pairs: confusion counts, weighted metrics, ROC AUC.

All metrics come from one global aggregate of six counters, which Spark combines map-side,
so the predictions are read once however many metrics are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(preds: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, prediction, reviews) for every pair that occurs."""
    return (preds.groupBy(F.col(label).cast("int").alias("label"),
                          F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def _counters(preds: DataFrame, label: str, prediction: str) -> DataFrame:
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, 1)).cast("double")

    return preds.agg(
        count_if((y == 1) & (p == 1)).alias("tp1"),
        count_if((y == 0) & (p == 0)).alias("tp0"),
        count_if(y == 1).alias("a1"),
        count_if(y == 0).alias("a0"),
        count_if(p == 1).alias("q1"),
        count_if(p == 0).alias("q0"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_metrics(preds: DataFrame, label: str = "label",
                           prediction: str = "prediction", digits: int = 2) -> DataFrame:
    """Accuracy and label-weighted F1, precision and recall, rounded half up."""
    c = _counters(preds, label, prediction)
    n = F.col("a0") + F.col("a1")
    prec = {k: _safe_div(F.col(f"tp{k}"), F.col(f"q{k}")) for k in (0, 1)}
    rec = {k: _safe_div(F.col(f"tp{k}"), F.col(f"a{k}")) for k in (0, 1)}
    f1 = {k: _safe_div(2 * prec[k] * rec[k], prec[k] + rec[k]) for k in (0, 1)}

    def weighted(m: dict[int, Column]) -> Column:
        return _safe_div(F.col("a0") * m[0] + F.col("a1") * m[1], n)

    return c.select(
        F.round(_safe_div(F.col("tp0") + F.col("tp1"), n), digits).alias("accuracy"),
        F.round(weighted(f1), digits).alias("f1"),
        F.round(weighted(prec), digits).alias("precision"),
        F.round(weighted(rec), digits).alias("recall"))


def area_under_roc(preds: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """ROC AUC of hard 0/1 predictions: the mean of the true positive and true negative rates."""
    c = _counters(preds, label, prediction)
    auc = F.when((F.col("a0") > 0) & (F.col("a1") > 0),
                 (F.col("tp1") / F.col("a1") + F.col("tp0") / F.col("a0")) / 2)
    return c.select(auc.alias("auc"))
