"""Held-out quality of the automation classifier."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from kicau.operators import accounts, classifier
from kicau.plans import core
from kicau.plans.tables import account_reviews
from tests.conftest import data_dir


def test_held_out_accounts_are_ranked_well(spark):
    folder = data_dir("sf0.1")
    features = classifier.account_features(core.posts(spark, folder)).checkpoint(eager=True)
    verdicts = accounts.current_verdicts(account_reviews(spark, folder))
    labels = classifier.labels_from_verdicts(verdicts).join(features.select("user_id"), "user_id")
    held = labels.sample(False, 0.2, 11).checkpoint(eager=True)
    train = labels.join(held, "user_id", "left_anti")
    scores = classifier.score_accounts(features, train)
    assert scores.count() == features.count()
    assert scores.where("p_automated < 0 or p_automated > 1 or p_automated is null").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_automated", labelCol="label").evaluate(
        held.join(scores, "user_id"))
    assert auc >= 0.85
    again = classifier.score_accounts(features, train)
    assert sorted(again.collect()) == sorted(scores.collect())
