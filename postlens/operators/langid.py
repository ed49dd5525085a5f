"""Language identification for posts from their title and body.

A Spark ML pipeline: the words and the single characters of the lowercased
text are hashed into one term-frequency vector (characters carry the script:
kana, hangul, hanzi, accented letters) and a multinomial naive Bayes model is
fitted on posts whose ``lang`` is known. Feature extraction and training run on
the executors; the fitted pipeline is saved and reloaded for new posts.
Nothing keyed on ids or URLs is used as a feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import null_if_empty

HASH_FEATURES = 1 << 16

# Posts whose md5 of '<blog_id>:<post_id>' starts with one of these hex digits
# are held out from training and used to measure accuracy.
HELD_OUT_PREFIXES = ("0", "1")

# Only posts with at least this many white-space separated tokens of content
# count towards the accuracy figure.
MIN_TOKENS_FOR_ACCURACY = 20

_FEATURE_SQL = (
    "SELECT *, split(lower(concat_ws(' ', coalesce(title, ''), coalesce(content, ''))), '\\\\s+') AS __words, "
    "split(lower(concat_ws(' ', coalesce(title, ''), coalesce(content, ''))), '') AS __chars FROM __THIS__"
)
_TERMS_SQL = "SELECT *, concat(__words, __chars) AS __terms FROM __THIS__"


def labelled(df: DataFrame) -> DataFrame:
    """Posts with a known language (``lang`` neither NULL nor empty)."""
    return df.where(null_if_empty("lang").isNotNull())


def held_out(df: DataFrame) -> F.Column:
    """True for posts held out of training by the hash rule."""
    h = F.md5(F.concat_ws(":", F.col("blog_id").cast("string"), F.col("post_id").cast("string")))
    return F.substring(h, 1, 1).isin(list(HELD_OUT_PREFIXES))


def build_pipeline(smoothing: float = 0.1) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_FEATURE_SQL),
            SQLTransformer(statement=_TERMS_SQL),
            HashingTF(inputCol="__terms", outputCol="__tf", numFeatures=HASH_FEATURES),
            StringIndexer(inputCol="lang", outputCol="__label", handleInvalid="keep"),
            NaiveBayes(featuresCol="__tf", labelCol="__label", predictionCol="__pred", modelType="multinomial", smoothing=smoothing),
        ]
    )


def train(df: DataFrame, hold_out: bool = True) -> PipelineModel:
    """Fit the language model on labelled posts (minus the held-out ones)."""
    data = labelled(df)
    if hold_out:
        data = data.where(~held_out(data))
    model = build_pipeline().fit(data.select("title", "content", "lang"))
    return model


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``blog_id``, ``post_id`` and ``lang_pred`` for every post, labelled or not."""
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    decode = IndexToString(inputCol="__pred", outputCol="lang_pred", labels=indexer.labels)
    scored = model.transform(df.select("blog_id", "post_id", "title", "content", F.lit(None).cast("string").alias("lang")))
    return decode.transform(scored).select("blog_id", "post_id", "lang_pred")


def held_out_accuracy(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: ``posts`` held out and scored, ``correct`` and ``accuracy``,
    over labelled held-out posts whose content has enough tokens."""
    tokens = F.size(F.split(F.trim(F.coalesce("content", F.lit(""))), "\\s+"))
    scored = (
        labelled(df)
        .where(held_out(df) & (tokens >= MIN_TOKENS_FOR_ACCURACY))
        .select("blog_id", "post_id", "lang")
        .join(predictions, on=["blog_id", "post_id"])
    )
    return scored.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("lang") == F.col("lang_pred"), True)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("posts")).cast("double"))


def fill_language(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Posts with ``lang`` filled from the model where it is missing."""
    pred = predict(model, df)
    return df.join(pred, on=["blog_id", "post_id"], how="left").withColumn(
        "lang", F.coalesce(null_if_empty("lang"), F.col("lang_pred"))
    ).drop("lang_pred")
