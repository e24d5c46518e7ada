"""Classification metrics on made-up (label, prediction) pairs."""

from __future__ import annotations

from reelsift.operators import metrics


def preds(spark, pairs):
    return spark.createDataFrame(pairs, "label int, prediction int")


EXAMPLE = [(1, 1)] * 4 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 3


def test_documented_example(spark):
    m = metrics.classification_metrics(preds(spark, EXAMPLE), digits=4).first()
    assert (m.accuracy, m.recall) == (0.7, 0.7)
    assert abs(m.f1 - 0.7030) < 1e-4 and abs(m.precision - 0.72) < 1e-4
    auc = metrics.area_under_roc(preds(spark, EXAMPLE)).first().auc
    assert abs(auc - 0.708333) < 1e-5


def test_confusion_counts_sum(spark):
    cm = {(r.label, r.prediction): r.reviews
          for r in metrics.confusion_counts(preds(spark, EXAMPLE)).collect()}
    assert cm == {(1, 1): 4, (1, 0): 2, (0, 1): 1, (0, 0): 3}


def test_one_class_only(spark):
    m = metrics.classification_metrics(preds(spark, [(1, 1), (1, 0)])).first()
    assert (m.accuracy, m.recall, m.precision) == (0.5, 0.5, 1.0)
    assert metrics.area_under_roc(preds(spark, [(1, 1), (1, 0)])).first().auc is None


def test_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    df = preds(spark, EXAMPLE).select(F.col("label").cast("double"),
                                      F.col("prediction").cast("double"))
    ours = metrics.classification_metrics(df, digits=6).first()
    for name, ev in [("f1", "f1"), ("precision", "weightedPrecision"),
                     ("recall", "weightedRecall"), ("accuracy", "accuracy")]:
        ref = MulticlassClassificationEvaluator(metricName=ev).evaluate(df)
        assert abs(getattr(ours, name) - ref) < 1e-6


def test_auc_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    df = preds(spark, EXAMPLE).select(F.col("label").cast("double"),
                                      F.col("prediction").cast("double").alias("raw"))
    ref = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                        metricName="areaUnderROC").evaluate(df)
    ours = metrics.area_under_roc(preds(spark, EXAMPLE)).first().auc
    assert abs(ours - ref) < 1e-9
