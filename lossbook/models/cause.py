"""Naive Bayes classifier that predicts the cause of loss from the claim handler's note.

Words are hashed to a fixed number of features, so model size is independent of the vocabulary. Training is
a single aggregation, and prediction needs no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import normalize_text

NUM_FEATURES = 1 << 14
SMOOTHING = 0.1


def _with_terms(claims: DataFrame) -> DataFrame:
    """Tokenize the full note, prefixing tokens by line of business since "stolen" implies a different cause in each."""
    line_prefix = F.hex(F.hash(normalize_text("line_of_business")))
    # Uppercasing, unlike lowercasing, also makes "ß" match "SS".
    note = F.concat(F.lit(" "), F.upper("loss_note"))
    prefixed_note = F.regexp_replace(
        note, F.lit(r"\P{L}+"), F.concat(F.lit(" "), line_prefix)
    )
    # The first term is the bare line prefix, which is the only term for a claim without a note.
    return claims.withColumn(
        "terms", F.split(F.concat_ws("", line_prefix, prefixed_note), " ")
    )


def fit_cause(train_df: DataFrame) -> PipelineModel | None:
    """Train the classifier on claims with a known cause, or return ``None`` if there are none."""
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="cause_of_loss", outputCol="label"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(_with_terms(train_df))


def predict_cause(claims: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the most likely cause as ``predicted_cause`` and its probability as ``confidence``."""
    if model is None:
        return claims.withColumns(
            {"predicted_cause": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
        )
    label_indexer, hashing_tf, classifier = model.stages
    predictions = classifier.transform(hashing_tf.transform(_with_terms(claims)))
    return predictions.select(
        *claims.columns,
        F.lit(list(label_indexer.labels))[F.col("prediction").cast("int")].alias(
            "predicted_cause"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def cause_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of claims with a known cause."""
    is_correct = (F.col("predicted_cause") == F.col("cause_of_loss")).cast("double")
    return predictions.agg(
        F.count("cause_of_loss").alias("claims"), F.avg(is_correct).alias("accuracy")
    )
