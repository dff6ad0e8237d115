"""Tests for model accuracy on held-out names and for scoring with saved models."""

import math
from decimal import Decimal

import pytest

from dropsift.plans.learning import MODELS, apply_model, train_model
from dropsift.queries.common import LATEST_DETAILS_SQL, LATEST_VERDICTS_SQL
from dropsift.schemas import LANGUAGES
from tests.builders import collect_rows, save
from tests.comparison import connect

LABEL_SQL_BY_MODEL = {
    "page_rank": "SELECT name, page_rank::DOUBLE AS label FROM dev_domains SEMI JOIN domain_details USING (name)",
    "name_language": f"""
        SELECT name, if(domain_language IN {LANGUAGES}, domain_language, NULL) AS label FROM {LATEST_DETAILS_SQL}""",
    "taken_risk": f"SELECT name, (NOT verdict)::DOUBLE AS label FROM dev_domains LEFT JOIN {LATEST_VERDICTS_SQL} USING (name)",
    "censor_score": "SELECT name, censored::DOUBLE AS label FROM dev_domains",
}
SPLIT_SQL = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN md5(name)[1] IN '0123' THEN 'test' ELSE 'train' END"


@pytest.fixture
def learn(spark, data_root, tmp_path):
    """Return a function that trains on sample data, checks names and splits, and returns labelled train/test rows."""

    def train_and_validate(kind):
        data_dir = data_root / "sf0.01"
        predictions = train_model(
            spark, kind, str(data_dir), str(tmp_path / "model")
        ).toDF("name", "split", "output")
        labels = (
            connect(data_dir)
            .execute(
                f"SELECT *, {SPLIT_SQL} AS split FROM ({LABEL_SQL_BY_MODEL[kind]})"
            )
            .df()
        )
        joined = predictions.toPandas().merge(
            labels, on=["name", "split"], validate="one_to_one"
        )
        assert (
            len(joined) == predictions.count() == len(labels)
            and joined.output.notna().all()
        )
        return joined[joined.split == "train"], joined[joined.split == "test"]

    return train_and_validate


def area_under_curve(df) -> float:
    positive_count = df.label.sum()
    return (df.output.rank()[df.label == 1].mean() - (positive_count + 1) / 2) / (
        len(df) - positive_count
    )


def test_page_rank_model_outperforms_mean_baseline(learn):
    train, test = learn("page_rank")
    assert math.dist(test.label, test.output) < 0.6 * math.dist(
        test.label, [train.label.mean()] * len(test)
    )


def test_language_model_accuracy(learn):
    _, test = learn("name_language")
    assert (test.label == test.output).mean() > 0.8


def test_taken_risk_auc_and_calibration(learn):
    _, test = learn("taken_risk")
    assert (
        area_under_curve(test) > 0.65
        and abs(test.output.mean() - test.label.mean()) < 0.05
    )


def test_censor_score_auc_and_range(learn):
    _, test = learn("censor_score")
    assert area_under_curve(test) > 0.9 and test.output.between(0, 1).all()


@pytest.mark.parametrize("labelled", [True, False], ids=["one_label", "no_labels"])
@pytest.mark.parametrize("kind", MODELS)
def test_saved_model_reproduces_predictions_on_edge_cases(
    spark, tmp_path, kind, labelled
):
    names = ["", "ÉCOLE.com", "école.com", "x" * 5000, "🌿\n", "b.com", "c.com"]
    feature_values = [None, -1, 0, 2**31 - 1, -(2**31), 5, 5]
    labels = {
        "page_rank": Decimal("999999999999999"),
        "censored": True,
        "domain_language": "es",
        "available": False,
    }
    row_labels = labels if labelled else {}
    for table in ("dev_domains", "availability_checks", "domain_details"):
        feature_columns = (
            "backlink_count",
            "traffic_rank",
            "whois_birth",
            "archive_years",
        )
        save(
            tmp_path,
            table,
            [
                {"name": name, **row_labels, **dict.fromkeys(feature_columns, n)}
                for name, n in zip(names, feature_values)
            ],
        )

    model_path = str(tmp_path / "model")
    predictions = dict(
        train_model(spark, kind, str(tmp_path), model_path).drop("split").collect()
    )
    assert collect_rows(apply_model(spark, kind, str(tmp_path), model_path)) == sorted(
        predictions.items()
    )
    assert (
        all(
            value in LANGUAGES or math.isfinite(value) for value in predictions.values()
        )
        and len(predictions) == 7
    )
    if kind in ("name_language", "censor_score"):
        assert predictions["ÉCOLE.com"] == predictions["école.com"]
    if kind == "name_language" and labelled:
        assert set(predictions.values()) == {"es"}
