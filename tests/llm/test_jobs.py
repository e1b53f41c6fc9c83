"""What the jobs learn from and return, on small made-up tables."""

import random
import zlib

import pytest

from unicontact.llm import jobs


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("job, label, folds, held, threshold", [(jobs.toxicity_scores, "toxic", 3, 1, 0.7), (jobs.quality_scores, "quality", 5, 0, 0.3)])
def test_classifiers_never_see_held_out_labels(spark, scratch, job, label, folds, held, threshold):
    rng = random.Random(11)
    # Made up for the test: marked texts hold one of three rare words.
    texts = {k: " ".join([*(f"w{rng.randint(0, 200)}" for _ in range(20)), *[rng.choice(["blarg", "zork", "fnord"])] * (3 * (k % 2))]) for k in range(600)}

    def scores(folder, label_of):
        spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(f"{folder}/documents.parquet")
        rows = [(k, label_of(k), label_of(k)) for k in texts]
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
        return {r["doc_id"]: r for r in job(spark, folder).collect()}

    found = scores(f"{scratch}/a", lambda k: k % 2)
    assert set(found) == set(texts)
    for k, row in found.items():
        assert row["held_out"] == (fold(k, folds) == held) and 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
    held_out = [r for r in found.values() if r["held_out"]]
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held_out) > 0.9 * len(held_out)
    turned = scores(f"{scratch}/b", lambda k: 1 - k % 2 if fold(k, folds) == held else k % 2)
    assert all(turned[k]["score"] == pytest.approx(row["score"], abs=1e-9) for k, row in found.items())
