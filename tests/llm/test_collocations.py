"""Phrase scores against counting every phrase."""

import collections
import random
import re

import pytest

from unicontact.llm.collocations import mine_collocations

DOCUMENT = "doc_id long, text string, lang string, key int, many string"


def made_up_documents():
    rng = random.Random(9)
    words = [f"w{k}" for k in range(40)] + ["Über", "ÜBER", "New", "new", "a\x0bb"]
    rows = []
    for k in range(300):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", ".\n", "\t", "!"]) for _ in range(rng.randint(0, 60)))
        rows.append((k, text + " New York City" * (k % 5 == 0) + " ice  Cream" * (k % 7 == 0), rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "New York City", "en")] * 12 + [(400, None, "en"), (401, "", None), (402, "far away " * 9000, "de")] + rows[:3]


def scored(rows, top, least, percent):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    inside = collections.Counter()
    for phrase, many in counts.items():
        if len(phrase) == 4 and many >= least:
            for pair in (phrase[:3], (phrase[0], *phrase[2:])):
                inside[pair] = max(inside[pair], many)
    found = collections.defaultdict(list)
    for phrase, a in counts.items():
        if len(phrase) > 2 and a >= least and not (inside[phrase] and 100 * inside[phrase] >= percent * a):
            sides = [(counts[phrase[:k]], counts[(phrase[0], *phrase[k:])]) for k in range(2, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found[phrase[0]].append((-score, -a, " ".join(phrase[1:]).encode(), l, r))
    return sorted(
        (lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top])
    )


@pytest.mark.parametrize("sample", [0.0, 1 / 8, 1.0])
def test_the_sample_never_decides_the_result(spark, sample):
    rows = made_up_documents()
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], DOCUMENT).repartition(4)
    found = sorted(tuple(r) for r in mine_collocations(documents, top=50, sample=sample).collect())
    assert found == scored(rows, 50, 10, 50) and any(r[2] == "new york city" for r in found)


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], DOCUMENT), top=5).count() == 0
