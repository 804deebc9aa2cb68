"""Quality scores on documents held out from learning (texts made up for the tests)."""

import random
import zlib

import numpy as np

from larder.llm import quality_scores


def made_up_documents(n):
    r = random.Random(7)
    for i in range(n):
        words = ["".join(r.choices("etaoinshrdlu", k=r.randint(1, 9))) for _ in range(r.randint(5, 300))]
        good = i % 4 != 0
        if not good:
            spoil = r.choice([str.upper, lambda w: w + "$$$", lambda w: words[0], lambda w: w + " |"])
            words = list(map(spoil, words))
        yield i, " ".join(words) + ".", int(good)


def test_held_out_documents(spark, tmp_path):
    docs = list(made_up_documents(1500))
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "x" * 200_000), (2003, "x" * 200_000)]
    spark.createDataFrame([row[:2] for row in docs] + odd, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, label) for i, _, label in docs] + [(2000, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    scored = quality_scores.scored_documents(spark, str(tmp_path)).collect()
    assert len(scored) == len(docs) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    truth = dict(labels)
    held_out = [r.predicted == truth[r.doc_id] for r in scored if r.held_out and truth.get(r.doc_id) is not None]
    assert len(held_out) > 400 and sum(held_out) >= 0.97 * len(held_out)

    # Labels of held-out documents have no effect.
    moved = [(i, 1 - q if q is not None and zlib.crc32(str(i).encode()) % 3 == 1 else q) for i, q in labels]
    spark.createDataFrame(moved, "doc_id long, quality int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
    again = {r.doc_id: r.score for r in quality_scores.scored_documents(spark, str(tmp_path)).collect()}
    assert all(abs(again[r.doc_id] - r.score) < 1e-9 for r in scored)


def test_scores_equal_the_ratio_of_densities():
    r = np.random.default_rng(1)
    mean, root = r.normal(size=3), r.normal(size=(3, 3))
    kind = quality_scores.NormalClass.of(0.25, mean, root @ root.T)
    shrunk = 0.9 * root @ root.T + 0.1 * np.diag(np.diag(root @ root.T)) + 1e-3 * np.eye(3)
    row = r.normal(size=3)
    expected = np.log(0.25) - 0.5 * np.log(np.linalg.det(shrunk)) - 0.5 * (row - mean) @ np.linalg.inv(shrunk) @ (row - mean)
    assert np.isclose(kind.log_density(row[None, :])[0], expected)


def test_missing_examples(spark):
    empty = spark.createDataFrame([], "statistics array<double>, quality int")
    rows = np.stack([quality_scores.statistics(t) for t in (None, "some text")])
    assert quality_scores.learn(empty).score(rows).tolist() == [0.5, 0.5]
    good = spark.createDataFrame([(rows[1].tolist(), 1), (rows[0].tolist(), None)], "statistics array<double>, quality int")
    assert quality_scores.learn(good).score(rows).tolist() == [1.0, 1.0]
