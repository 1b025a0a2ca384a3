"""Feed jobs against each other: saved objects, scores, confusion counts and model round trips."""

import json
import os

import pytest

from gramweave.operators import classifier as nb
from gramweave.plans import family


@pytest.fixture(scope="module")
def expected_and_predicted(spark, sf001):
    d = family.family_data(family.feed(spark, sf001))
    pred = family.predict_family(spark, sf001)
    rows = d.expected.join(pred, "doc_id").collect()
    return rows


def test_saved_objects_and_scores_agree_with_predictions(spark, sf001, scratch, expected_and_predicted):
    scores = {r.list_name: r for r in family.train_and_evaluate(spark, sf001, scratch).collect()}
    per_list = {}
    for r in expected_and_predicted:
        per_list.setdefault(r.list_name, {})[r.doc_id] = r.prediction
    assert per_list, "the scale has test lists with predictions"
    base = os.path.join(scratch, "predictions")
    for name, preds in per_list.items():
        folder = os.path.join(base, f"list_name={name}")
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(folder, files[0])) as fh:
            assert json.load(fh) == preds
        hits = sum(1 for r in expected_and_predicted if r.list_name == name and r.prediction == r.label)
        assert (scores[name].matches, scores[name].total) == (hits, len(preds))


def test_confusion_diagonal_is_the_matches(spark, sf001, expected_and_predicted):
    cells = family.family_confusion(spark, sf001)
    got = {(r.list_name, r.expected, r.predicted): r.n for r in cells.collect()}
    want = {}
    for r in expected_and_predicted:
        k = (r.list_name, r.label, r.prediction)
        want[k] = want.get(k, 0) + 1
    assert got == want


def test_model_read_back_predicts_the_same(spark, sf001, scratch):
    got = family.predict_with_model(spark, sf001, None).select("doc_id", "prediction")
    want = family.predict_family(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    saved = family.predict_with_model(spark, sf001, None)
    assert saved.count() == want.count() > 0


def test_top_grams_equal_a_full_sort(spark, sf001):
    top = family.top_grams_per_class(spark, sf001, k=3)
    model = family.fit_family(family.family_data(family.feed(spark, sf001)))
    grams = model.grams.select("label", "gram", "weight").collect()
    want = {}
    for label in {r.label for r in grams}:
        ranked = sorted((r for r in grams if r.label == label), key=lambda r: (-r.weight, r.gram))[:3]
        for i, r in enumerate(ranked, 1):
            want[(label, i)] = r.gram
    assert {(r.label, r["rank"]): r.gram for r in top.collect()} == want


def test_model_written_by_one_job_is_read_by_another(spark, sf001, scratch):
    model_dir = os.path.join(scratch, "model")
    grams = family.fit_model(spark, sf001, n=2, alpha=0.5, output_dir=model_dir)
    back = family.read_model(spark, model_dir)
    assert (back.n, back.alpha, back.vsize) == (2, 0.5, 65536.0)
    assert grams.count() == back.grams.count() > 0
    got = family.predict_with_model(spark, sf001, model_dir).select("doc_id", "prediction")
    d = family.family_data(family.feed(spark, sf001))
    want = nb.predict(family.fit_family(d, n=2, alpha=0.5), d.test)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    saved = os.path.join(model_dir, "predictions")
    part = [f for f in os.listdir(saved) if f.startswith("part-")][0]
    with open(os.path.join(saved, part)) as fh:
        assert json.load(fh) == {r.doc_id: r.prediction for r in want.collect()}
