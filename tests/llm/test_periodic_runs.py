"""Runs of repeated words against a search of every period and place."""

import random

from unicontact.llm.periodic_runs import COVER, MODULUS, collapse_runs, find_runs

DOCUMENT = "doc_id long, text string, runs string, collapsed int"


def all_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = [words[k] == words[k + p] for k in range(len(words) - p)] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                if k - start + p >= max(2 * p, least):
                    found.setdefault((start, k - start + p), p)
                start = None
    return sorted((start, length, p) for (start, length), p in found.items())


def made_up_texts():
    """Made-up words in which some stretch repeats, often inside another, and odd texts."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "again " * 700, "a b " * 6, "a b " * 5 + "a", "x\x0by\x0cz " * 5, "É é " * 9]
    for _ in range(150):
        kinds, n = rng.choice([1, 2, 3, 60]), rng.choice([5, 30, 90, 300])
        words = [f"w{rng.randint(1, kinds)}" for _ in range(n)]
        start = rng.randrange(n)
        period = 1 + rng.randrange((n - start) // 2 + 1)
        texts.append(" ".join(words[k] if k < start else words[start + (k - start) % period] for k in range(n)))
    return texts + texts[-3:]


def test_every_difference_is_covered():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_runs_equal_a_search_of_all_periods(spark):
    texts = dict(enumerate(made_up_texts()))
    documents = spark.createDataFrame([(k, text, "x", 1) for k, text in texts.items()], DOCUMENT).repartition(3)
    collapsed = {r["doc_id"]: r for r in collapse_runs(documents).collect()}
    for row in find_runs(documents).collect():
        text = texts[row["doc_id"]]
        words = (text or "").encode().split()
        runs = all_runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone).decode()
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs and row["collapsed"] == kept
        assert tuple(collapsed.pop(row["doc_id"]))[1:] == (kept if runs else text, "x", 1)
    assert not collapsed


def test_shorter_runs_on_request_and_an_empty_table(spark):
    documents = spark.createDataFrame([(None, "so so it goes"), (None, "so so it goes")], "doc_id long, text string")
    assert [[tuple(x) for x in r["runs"]] for r in find_runs(documents, min_length=2).collect()] == [[(0, 2, 1)]] * 2
    assert find_runs(documents.where("false")).count() == 0 and collapse_runs(documents.where("false")).count() == 0
