"""The TF-IDF + logistic regression sentiment classifier.

The fitted model is an ordinary :class:`pyspark.ml.PipelineModel` of five
stages (tokenizer, stop words, term counts over a fixed vocabulary, IDF,
logistic regression), so it saves, loads and scores batches and streams
like any MLlib model. Only the vocabulary is chosen differently from
``CountVectorizer``: it is ranked with ties broken by term, so refitting on
the same rows always gives the same vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizerModel, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsepost.functions.text import clean_text, sentiment_name
from pulsepost.operators.features import remove_stop_words, tokens, vocabulary


def fit_features(df: DataFrame, vocab_size: int = 10_000) -> tuple[list, DataFrame]:
    """Fit the four feature stages on ``df`` (text_clean, label) and return them with its rows as features.

    The rows are persisted; unpersist them after use. The vocabulary terms (at most
    ``vocab_size`` strings) are the one thing brought to the driver, as the term-count
    stage needs them.
    """
    words = remove_stop_words(tokens(df))
    vocab = [r.term for r in vocabulary(words, vocab_size=vocab_size).orderBy("term_index").collect()]
    tokenizer = Tokenizer(inputCol="text_clean", outputCol="words")
    remover = StopWordsRemover(inputCol="words", outputCol="filtered_words", caseSensitive=False)
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol="filtered_words", outputCol="raw_features")
    counted = counts.transform(words).select("raw_features", "label").persist()
    idf = IDF(inputCol="raw_features", outputCol="features").fit(counted)
    rows = idf.transform(counted).select("features", "label").persist()
    rows.count()
    counted.unpersist()
    return [tokenizer, remover, counts, idf], rows


def logistic_regression(reg: float = 0.01, max_iter: int = 20, elastic_net: float = 0.0, tol: float = 1e-6, threshold: float = 0.5) -> LogisticRegression:
    """The unfitted classifier of the sentiment model."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        tol=tol,
        threshold=threshold,
        standardization=True,
        fitIntercept=True,
    )


def train(df: DataFrame, text_col: str = "text_clean", label_col: str = "label", vocab_size: int = 10_000, classifier: Estimator | None = None) -> PipelineModel:
    """Fit the five-stage pipeline on ``df`` (the training rows only).

    ``classifier`` takes the place of :func:`logistic_regression` with its defaults.
    """
    data = df.select(F.col(text_col).alias("text_clean"), F.col(label_col).cast("double").alias("label"))
    stages, rows = fit_features(data, vocab_size)
    try:
        return PipelineModel(stages=[*stages, (classifier or logistic_regression()).fit(rows)])
    finally:
        rows.unpersist()


STAGE_COLUMNS = ("text_clean", "words", "filtered_words", "raw_features", "features", "rawPrediction", "prediction", "probability")


def score(model: PipelineModel, df: DataFrame, text_col: str = "text_clean", clean: bool = True) -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0) and ``probability`` of class 1.

    With ``clean=True`` the text goes through the training job's cleaning
    rule first. NULL text is not scored: the tokenizer sees an empty string
    and the prediction and probability are set back to NULL, so the input is
    read once and every row comes back. Input columns named like the model's
    stage columns are replaced.
    """
    text = clean_text(text_col) if clean else F.col(text_col)
    # The tokenizer finds one empty token in empty text, but none in a space.
    text = F.when(text == "", " ").otherwise(text)
    keep = [c for c in df.columns if c not in STAGE_COLUMNS]
    base = df.select(*keep, F.coalesce(text, F.lit("")).alias("text_clean"), text.isNull().alias("_no_text"))
    scored = model.transform(base)
    return scored.select(
        *keep,
        F.when(~F.col("_no_text"), F.col("prediction")).alias("prediction"),
        F.when(~F.col("_no_text"), vector_to_array("probability")[1]).alias("probability"),
    )


def evaluate(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """n, accuracy and class-size-weighted F1 of binary predictions, in one aggregate.

    F1 per class is 2PR / (P + R), 0 when P + R = 0; the classes are weighted
    by their share of labels (not positive-class F1).
    """
    y = F.col(label_col).cast("double")
    p = F.col(prediction_col).cast("double")
    one = F.lit(1)
    c = scored.agg(
        F.count(one).alias("n"),
        F.sum(F.when((y == 1) & (p == 1), one).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), one).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 0) & (p == 0), one).otherwise(0)).alias("tn"),
        F.sum(F.when((y == 1) & (p == 0), one).otherwise(0)).alias("fn"),
    )

    def f1(tp, fp, fn):
        prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
        rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
        return F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)

    tp, fp, tn, fn, n = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn", "n"))
    return c.select(
        F.col("n").cast("bigint").alias("n"),
        ((tp + tn) / n).alias("accuracy"),
        (((tp + fn) / n) * f1(tp, fp, fn) + ((tn + fp) / n) * f1(tn, fn, fp)).alias("f1"),
    )


def prediction_table(scored: DataFrame, text_col: str = "text", label_col: str = "prediction", upper: bool = False) -> DataFrame:
    """The stored predictions table: tweet_text, sentiment_label, sentiment (no probability)."""
    return scored.select(
        F.col(text_col).alias("tweet_text"),
        F.col(label_col).cast("double").alias("sentiment_label"),
        sentiment_name(label_col, upper).alias("sentiment"),
    )


def coefficients(model: PipelineModel) -> DataFrame:
    """One row per vocabulary term with its coefficient, plus term NULL for the intercept."""
    counts = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    lr = model.stages[-1]
    spark = SparkSession.getActiveSession()
    rows = [(t, float(w)) for t, w in zip(counts.vocabulary, lr.coefficients.toArray())]
    rows.append((None, float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
