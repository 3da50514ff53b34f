import random

import numpy as np
import pytest

from tillcast.llm.quality import fit_grades, grade_documents, grades_from_labels

GOOD = "river stone walks over quiet hills while morning light reaches another green valley".split()


def made_up(rng, grade):
    """An invented text: grade 0 has an insult, grade 1 is noise, grade 2 is plain."""
    text = rng.choices(GOOD, k=rng.randint(10, 80))
    if grade == 0:
        text[rng.randrange(len(text))] = rng.choice(["dummkopf", "nitwit"])
    if grade == 1:
        text = [w + rng.choice(["###", "%%%"]) for w in text]
    return " ".join(text)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 3), i % 3) for i in range(900)]
    return rows, [(i, g) for i, _, g in rows[:600]]


def graded(spark, rows, grades):
    docs = spark.createDataFrame([(d, t, "x", 1.0) for d, t in rows], "doc_id long, text string, grade string, chance double")
    return grade_documents(docs.repartition(3), spark.createDataFrame(grades, "doc_id long, grade int")).collect()


def test_held_out_documents_get_their_grade(spark, tables):
    rows, grades = tables
    out = {r["doc_id"]: r for r in graded(spark, [r[:2] for r in rows], grades)}
    held_out = rows[600:]
    assert np.mean([out[d]["kept"] == (g == 2) for d, _, g in held_out]) > 0.97
    assert np.mean([round(out[d]["expected_grade"]) == g for d, _, g in held_out]) > 0.95


def test_odd_rows(spark, tables):
    rows, grades = tables
    odd = [(5000, None), (5001, ""), (None, "river stone"), (5002, "river " * 300_000), (5002, "x"), (5003, "§§")]
    out = graded(spark, [r[:2] for r in rows] + odd, grades + [(5001, None), (None, 1), (0, 2), (0, 0), (77777, 1)])
    assert len(out) == len(rows) + len(odd)
    assert all(0 <= r["expected_grade"] <= 2 and r["kept"] is not None for r in out)


def test_without_grades_all_are_kept(spark):
    assert [r["kept"] for r in graded(spark, [(1, "a b"), (2, None)], [])] == [True, True]
    assert graded(spark, [], []) == []


def test_thresholds_stay_ordered():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 400)
    model = fit_grades(np.arange(400), grades + 10, grades, top=3)
    assert (np.diff(model.thresholds) > 0).all()
    chance = model.at_least(model.scores(np.arange(400), grades + 10, 400))
    assert (np.diff(chance, axis=1) <= 0).all()
    assert np.corrcoef(chance.sum(axis=1), grades)[0, 1] > 0.95


def test_labels_become_grades(spark):
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 0, 0), (4, 1, 0), (5, 1, None), (6, None, 0)],
                                   "doc_id long, quality int, toxic int")
    assert [r["grade"] for r in grades_from_labels(labels).orderBy("doc_id").collect()] == [0, 0, 1, 2, 2, None]
