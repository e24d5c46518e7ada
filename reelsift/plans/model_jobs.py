"""Classifier jobs: label encoding, term-count features, the split, three classifiers, their
storage round trip, batch prediction and the comparison table.

The labelled token table is written once and read back, so the vocabulary fit, the three
model fits and the predictions all start from stored rows instead of recomputing the
deduplication and cleaning for each pass.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators import classify, metrics, topics, words
from reelsift.plans import inputs
from reelsift.plans.sql_parts import TOKENS_CTE, with_ctes
from reelsift.plans.text_jobs import store
from reelsift.session import dataset_path
from reelsift.sources.tables import write_table

CLASSIFIERS = ["Logistic Regression", "Naive Bayes", "Random Forest"]


def encode_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned reviews with the label as an integer class (1, 0 or null)."""
    return classify.encode_label(inputs.cleaned(spark, base_dir)).select(
        "review_id", "review_clean", "label")


ENCODE_LABEL_SQL = with_ctes(TOKENS_CTE, """
SELECT review_id, review_clean,
  CAST(CASE WHEN label = 'positive' THEN 1 WHEN label = 'negative' THEN 0 END AS INTEGER) AS label
FROM clean""")


def _labelled_tokens(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """(review_id, label int, tokens, side) for every labelled review, stored once.

    ``clean`` has the cleaned reviews if they are stored already; else they are cleaned here.
    """
    tok = words.tokenize(inputs.cleaned(spark, base_dir) if clean is None else clean)
    tok = classify.encode_label(tok).filter(F.col("label").isNotNull())
    # A review without text has no tokens; it still gets a (empty) feature vector.
    tok = tok.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    return store(spark, base_dir, "labelled_tokens", classify.split_sides(tok))


def count_vectorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts of each labelled review over the vocabulary of all labelled reviews."""
    tok = _labelled_tokens(spark, base_dir)
    vocab = classify.fit_vocabulary(tok)
    return classify.term_counts(tok, vocab).select("review_id", "term_index", "term", "count")


COUNT_VECTORIZE_SQL = with_ctes(TOKENS_CTE, f"""
, lt AS (SELECT review_id, unnest(tokens) AS term FROM tokens WHERE label IS NOT NULL),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS term_index, term
  FROM (SELECT term, count(*) AS count FROM lt GROUP BY term)
  ORDER BY count DESC, term LIMIT {classify.VOCABULARY_CAP})
SELECT review_id, term_index, term, count(*) AS count
FROM lt JOIN vocab USING (term) GROUP BY review_id, term_index, term""")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable train/test side of every labelled review (about 70/30)."""
    enc = classify.encode_label(inputs.cleaned(spark, base_dir)).filter(F.col("label").isNotNull())
    return classify.split_sides(enc.select("review_id", "label"))


class _Prepared:
    """Training and test rows, the training vocabulary and its long-form counts."""

    def __init__(self, spark: SparkSession, base_dir: str, clean: DataFrame | None = None):
        self.base_dir = base_dir
        rows = _labelled_tokens(spark, base_dir, clean)
        self.train = rows.filter(F.col("side") == "train")
        self.test = rows.filter(F.col("side") == "test")
        self.vocab = classify.fit_vocabulary(self.train)
        self.terms = classify.vocabulary_terms(self.vocab)


def _fit_lr(spark: SparkSession, p: _Prepared):
    base_dir = p.base_dir
    model = classify.fit_logistic_regression(p.train, p.terms)
    classify.save_pipeline(model, dataset_path(spark, base_dir, "models",
                                               "logistic_regression"))
    return model


def _fit_rf(spark: SparkSession, p: _Prepared):
    base_dir = p.base_dir
    model = classify.fit_random_forest(p.train, p.terms)
    classify.save_pipeline(model, dataset_path(spark, base_dir, "models", "random_forest"))
    return model


def _fit_nb(spark: SparkSession, p: _Prepared):
    base_dir = p.base_dir
    model, priors = classify.fit_naive_bayes(p.train, p.vocab)
    path = dataset_path(spark, base_dir, "models", "naive_bayes")
    classify.save_naive_bayes(model, priors, path)
    return classify.load_naive_bayes(spark, path)


def _predict_nb(p: _Prepared, nb) -> DataFrame:
    model, priors = nb
    return classify.predict_naive_bayes(model, priors, classify.term_counts(p.test, p.vocab),
                                        p.test)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train logistic regression on the training reviews; predict the test reviews."""
    p = _Prepared(spark, base_dir)
    return classify.predict_pipeline(_fit_lr(spark, p), p.test)


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a 100-tree random forest on the training reviews; predict the test reviews."""
    p = _Prepared(spark, base_dir)
    return classify.predict_pipeline(_fit_rf(spark, p), p.test)


def naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train multinomial naive Bayes on the training reviews; predict the test reviews."""
    p = _Prepared(spark, base_dir)
    return _predict_nb(p, _fit_nb(spark, p))


def compare_classifiers(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Test metrics of the three classifiers trained on one split, stored as a table.

    ``clean`` has the cleaned reviews if they are stored already.

    The three fits are independent, so they are submitted from three driver threads and
    Spark schedules their jobs side by side; each thread materialises its own metrics row.
    """
    p = _Prepared(spark, base_dir, clean)

    def evaluate(name: str) -> tuple:
        if name == "Logistic Regression":
            preds = classify.predict_pipeline(_fit_lr(spark, p), p.test)
        elif name == "Naive Bayes":
            preds = _predict_nb(p, _fit_nb(spark, p))
        else:
            preds = classify.predict_pipeline(_fit_rf(spark, p), p.test)
        m = metrics.classification_metrics(preds).first()
        return (name, m.accuracy, m.f1, m.precision, m.recall)

    with ThreadPoolExecutor(max_workers=len(CLASSIFIERS)) as pool:
        rows = list(pool.map(evaluate, CLASSIFIERS))
    table = spark.createDataFrame(
        rows, "classifier string, accuracy double, f1 double, precision double, recall double")
    return store(spark, base_dir, "classifier_comparison", table)


def tune_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose the penalty by cross-validation on the training reviews; store the model that uses it.

    The chosen model learns from all training reviews and is saved with their vocabulary. Test
    reviews play no part.
    """
    train = _labelled_tokens(spark, base_dir).filter(F.col("side") == "train")
    table = store(spark, base_dir, "penalty_comparison", classify.cross_validate(train))
    terms = classify.vocabulary_terms(classify.fit_vocabulary(train))
    model = classify.fit_logistic_regression(train, terms, table.filter("chosen").first().penalty)
    classify.save_pipeline(model, dataset_path(spark, base_dir, "models", "tuned_logistic_regression"))
    return table


def review_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten themes of the reviews as weighted words.

    The share that each review has of each theme is stored as the table ``review_topic_shares``, and
    the fitted model below ``models``.
    """
    tokens = store(spark, base_dir, "review_words", words.word_lists(inputs.cleaned(spark, base_dir)))
    vocab = store(spark, base_dir, "topic_vocabulary", classify.fit_vocabulary(tokens))
    bags = store(spark, base_dir, "review_terms", topics.term_bags(tokens, vocab))
    model = store(spark, base_dir, os.path.join("models", "topics"), topics.fit_topics(bags, vocab))
    write_table(topics.topic_shares(model, bags), dataset_path(spark, base_dir, "review_topic_shares"))
    return store(spark, base_dir, "review_topics", topics.topic_terms(model))


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save each fitted model with its vocabulary, reload it in a new session, compare."""
    p = _Prepared(spark, base_dir)
    nb_path = dataset_path(spark, base_dir, "models", "naive_bayes")

    def fit_nb():
        model, priors = classify.fit_naive_bayes(p.train, p.vocab)
        classify.save_naive_bayes(model, priors, nb_path)
        return model, priors

    # The three fits are independent; Spark runs their jobs side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        lr_f, rf_f, nb_f = (pool.submit(_fit_lr, spark, p), pool.submit(_fit_rf, spark, p),
                            pool.submit(fit_nb))
        lr, rf, (nb_model, nb_priors) = lr_f.result(), rf_f.result(), nb_f.result()

    other = spark.newSession()
    test = other.read.parquet(dataset_path(spark, base_dir, "labelled_tokens")).filter(
        F.col("side") == "test")
    test_counts = classify.term_counts(test, other.read.parquet(
        f"{nb_path}/terms").select("term_index", "term"))
    loaded_nb = classify.load_naive_bayes(other, nb_path)
    pipelines = {
        "Logistic Regression": (lr, classify.load_pipeline(
            dataset_path(spark, base_dir, "models", "logistic_regression"))),
        "Random Forest": (rf, classify.load_pipeline(
            dataset_path(spark, base_dir, "models", "random_forest"))),
    }
    # Each row gets the predictions of all four pipelines, so the test reviews are read once for them.
    rows = test.select("review_id", "label", "tokens")
    for name, models in pipelines.items():
        for when, model in zip(("before", "after"), models):
            rows = model.transform(rows).select(*rows.columns, F.col("prediction").alias(f"{name} {when}"))
    before, after = (classify.predict_naive_bayes(*model, test_counts, test)
                     for model in ((nb_model, nb_priors), loaded_nb))
    bayes = (before.select("review_id", F.col("prediction").alias("Naive Bayes before"))
             .join(after.select("review_id", F.col("prediction").alias("Naive Bayes after")), "review_id",
                   "full_outer"))

    def agreement(predicted: DataFrame, names: list[str]) -> DataFrame:
        same = [F.count(F.when(F.col(f"{n} before") == F.col(f"{n} after"), 1)).alias(n) for n in names]
        pairs = F.array(*(F.struct(F.lit(n).alias("classifier"), "test_rows", F.col(n).alias("same_predictions"))
                          for n in names))
        return predicted.agg(F.count(F.lit(1)).alias("test_rows"), *same).select(F.inline(pairs))

    return agreement(rows, list(pipelines)).unionByName(agreement(bayes, ["Naive Bayes"]))


def predict_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stored logistic regression model to every cleaned review, labelled or not.

    A model is trained and stored only if there is none yet.
    """
    path = dataset_path(spark, base_dir, "models", "logistic_regression")
    # Stored first: cleaning is by far the dearest step, and training and the filter below need it too.
    clean = store(spark, base_dir, "reviews_to_predict", inputs.cleaned(spark, base_dir))
    try:
        spark.read.text(f"{path}/metadata").first()
    except AnalysisException:
        _fit_lr(spark, _Prepared(spark, base_dir, clean))
    model = classify.load_pipeline(path)
    rows = classify.encode_label(words.tokenize(clean.filter(F.col("review_clean").isNotNull())))
    predicted = classify.predict_pipeline(model, rows)
    return store(spark, base_dir, "predicted_sentiment", predicted)
