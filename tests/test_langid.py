"""The language model: held-out accuracy and reuse after saving."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from postlens.operators import langid
from postlens.plans import reports
from postlens.plans.workspace import fresh_path


def test_held_out_accuracy_and_saved_model(spark, medium):
    posts = reports.raw_posts(spark, medium)
    model = langid.train(posts)
    path = fresh_path(spark, "langid")
    model.save(path)
    reloaded = PipelineModel.load(path)
    pred = langid.predict(reloaded, posts).cache()
    assert pred.count() == posts.count()
    assert pred.where("lang_pred IS NULL").count() == 0
    labels = {r[0] for r in langid.labelled(posts).select("lang").distinct().collect()}
    assert {r[0] for r in pred.select("lang_pred").distinct().collect()} <= labels
    score = langid.held_out_accuracy(posts, pred).collect()[0]
    assert score.posts > 100 and score.accuracy >= 0.95
    same = langid.predict(model, posts).join(pred.withColumnRenamed("lang_pred", "again"), ["blog_id", "post_id"])
    assert same.where("lang_pred <> again").count() == 0


def test_fill_language_only_fills_missing(spark, small):
    posts = reports.raw_posts(spark, small)
    filled = langid.fill_language(posts, langid.train(posts))
    assert filled.where("lang IS NULL").count() == 0
    kept = filled.alias("f").join(posts.alias("p"), ["blog_id", "post_id"]).where("p.lang <> '' AND p.lang <> f.lang")
    assert kept.count() == 0


def test_posts_are_scored_once_for_accuracy_and_result(spark, small):
    found = reports.language_detection_model(spark, small)
    assert found.inputFiles() and all("/languages-" in f for f in found.inputFiles())
