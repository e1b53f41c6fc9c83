"""The training-data operators against plain versions, on small made-up rows with odd ones among them."""

import collections
import hashlib
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from unicontact.llm.bpe_automaton import TokenAutomaton, encode_words
from unicontact.llm.interpolation import packed_counts, score_texts, unpacked_counts
from unicontact.llm.jaccard_join import group_similar, one_of_each_group
from unicontact.llm.packing import pack, pack_documents
from unicontact.llm.quality_classifier import fit_quality, score_quality, without_poor
from unicontact.llm.quality_rules import apply_quality_rules
from unicontact.llm.repeated_passages import digest_without_repeats, remove_repeats
from unicontact.llm.sharding import first_map, newest_version, rebalanced, shard_documents
from unicontact.llm.tiles import tiled
from unicontact.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from unicontact.llm.vector_groups import group_vectors

DOCUMENT = "doc_id long, text string, score double, batch string"


def made_up_texts(seed=1, many=60):
    """Texts with copies, near copies, a shared passage, and null, empty, blank, one-word and very long ones."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["É", "the", "The,", "<|endoftext|>", "don't"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(45)
    texts = [text(rng.randint(3, 90)) for _ in range(many)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " end", f"{text(5)}\n{passage}\t{text(9)}", f"{passage} {text(3)}", passage + "\n" + passage]
    near = text(120).split()
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1 :]) for k in range(0, 120, 9)]
    return texts + [None, "", " \n\t ", "one", "one", "two words", "a  b c\x1c", "again " * 40, text(6000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, "x") for k, t in texts.items()], DOCUMENT).repartition(3, "doc_id").checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def words(text, lower=False):
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def least_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_similar_groups_equal_all_pairs(documents, texts, empty):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for k, text in texts.items():
            w = words(text, lower=True)
            sets[k] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        expected = least_reachable(sets, links)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(documents, size, percent).collect()}
        assert found == {k: (len(s), expected[k]) for k, s in sets.items()}
    assert sorted(r["doc_id"] for r in one_of_each_group(documents).collect()) == sorted(set(expected.values()))
    assert one_of_each_group(empty).columns == empty.columns and group_similar(empty).count() == 0


def test_one_row_stays_of_repeated_rows_and_shared_ids(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, "a few words of text"), (1, "a few words of text"), (2, text("a")), (2, text("a")), (3, text("a") + " end"), (3, text("b")), (4, ""), (4, ""), (None, text("b")), (None, text("c")), (None, text("c"))]
    documents = spark.createDataFrame([(*row, None, "x") for row in rows], DOCUMENT).repartition(4)
    left = collections.Counter((r["doc_id"], r["text"]) for r in one_of_each_group(documents).collect())
    assert left == collections.Counter([(1, "a few words of text"), (2, text("a")), (3, text("b")), (4, ""), (None, text("c"))])


def test_removed_passages_equal_a_scan_in_order(documents, texts, empty):
    seen, expected = set(), {}
    for k, text in texts.items():
        w, gone = words(text), set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected[k] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in digest_without_repeats(documents).collect()} == expected
    left = remove_repeats(documents)
    assert left.schema == documents.schema
    for row in left.collect():
        assert hashlib.sha256(b" ".join(words(row["text"]))).hexdigest() == expected[row["doc_id"]][2]
        assert row["text"] == texts[row["doc_id"]] or expected[row["doc_id"]][1]
    assert remove_repeats(empty).count() == 0


def test_passages_of_documents_wider_than_an_arrow_batch(spark, documents, texts):
    wide = documents.withColumn("batch", F.expr("repeat('x', cast(doc_id * 37 % 900 as int))")).coalesce(1)
    usual = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8000")
    try:
        found = {r["doc_id"]: len(words(r["text"])) for r in remove_repeats(wide).collect()}
        assert found == {r["doc_id"]: r["n_words"] - r["n_removed"] for r in digest_without_repeats(documents).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", usual)


def test_documents_without_an_id_stay(spark):
    rng = random.Random(8)
    own = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(40)) for _ in range(12)]
    passage = " ".join(f"p{k}" for k in range(50))
    rows = [(None, f"{text} {passage}") for text in own[:8]] + [(k, text) for k, text in enumerate(own[8:])] + [(None, None)]
    frame = lambda some: spark.createDataFrame([(*row, None, "x") for row in some], DOCUMENT).repartition(5)
    left = remove_repeats(frame(rows)).collect()
    assert sum(r["doc_id"] is None for r in left) == 9
    texts = [(r["text"] or "").strip() for r in left]
    assert sorted(t.removesuffix(passage).strip() for t in texts) == sorted([*own, ""]) and sum(t.endswith(passage) for t in texts) == 1
    left = remove_repeats(frame([*rows, (99, passage)])).collect()
    assert [r["doc_id"] for r in left if passage in (r["text"] or "")] == [99]
    assert collections.Counter(r["component_id"] for r in group_similar(frame([*rows, (None, own[8])])).collect()) == {None: 9, 0: 2, 1: 1, 2: 1, 3: 1}
    assert score_texts(frame(rows).withColumn("learned", F.lit(True)), "learned").where("doc_id is null").count() == 9


def test_language_scores(documents, texts, empty):
    scores = {r["doc_id"]: r for r in score_texts(documents.withColumn("learned", F.col("doc_id") % 10 != 0), "learned").collect()}
    tokens = {k: [*words(t, lower=True), None] for k, t in texts.items()}
    counts = collections.Counter(w for k, t in tokens.items() if k % 10 for w in t)
    total = sum(counts.values())
    for k, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        row = scores[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and -400 * len(own) < row["score"] < 0
    held_out = [k for k in tokens if k % 10 == 0]
    assert sum(scores[k]["score"] for k in held_out) > sum(scores[k]["base_score"] for k in held_out)
    assert score_texts(empty.withColumn("learned", F.lit(True)), "learned").count() == 0


def test_vector_groups_find_nearly_all_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 24))
    vectors = [centres[k % 300] + rng.normal(size=24) * 0.05 for k in range(1500)] + [centres[0]] * 40
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 3, [2.0] * 3]
    rows += [(5000 + k, v, 1) for k, v in enumerate(odd)] + [(6000, rows[0][1], None)]
    found = {r["vec_id"]: r for r in group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), sample=400).collect()}
    matrix = np.array([v for v in vectors], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.arange(len(matrix)) % 2
    links = (matrix @ matrix.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    true, got = links.sum(1), np.array([found[k]["n_links"] for k in range(len(matrix))])
    assert (got <= true).all() and got.sum() >= 0.95 * true.sum()
    assert found[5006]["component_id"] == found[5007]["component_id"] == 5006
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k in (*range(5000, 5006), 6000))


def test_shards_are_even_and_maps_change_little(documents, texts, empty, scratch):
    rows = shard_documents(documents, f"{scratch}/maps", 3).collect()
    for shard in range(3):
        own = [r["place"] for r in rows if r["shard"] == shard]
        assert sorted(own) == list(range(len(own)))
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len((t or "").encode()) + 8 for k, t in texts.items()}
    assert shard_documents(empty, f"{scratch}/none", 3).count() == 0
    sizes = np.random.default_rng(1).pareto(2, 4096) + 1
    start = first_map(24)
    edited = rebalanced(start, sizes, 24)
    totals = np.bincount(edited, sizes)
    assert totals.max() - totals.min() < 0.01 * totals.mean() and (edited != start).mean() < 0.25


def test_rule_measures(documents, texts, empty):
    for row in apply_quality_rules(documents).collect():
        text, w = texts[row["doc_id"]] or "", words(texts[row["doc_id"]])
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = collections.Counter(windows)
        again = {k for i, x in enumerate(windows) if often[x] > 1 for k in range(i, i + 3)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert not (row["kept"] and len(w) < 50)
    assert apply_quality_rules(empty).count() == 0


def test_a_clean_book_is_kept(spark):
    book = " ".join("the" if k % 10 == 0 else f"word{k}" for k in range(100_500))
    assert apply_quality_rules(spark.createDataFrame([(1, book)], "doc_id long, text string")).first()["kept"]


def test_filtering_by_the_verdict_costs_no_more(spark):
    text = " ".join("the" if k % 10 == 0 else f"word{k}" for k in range(20_000))
    measured = apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string"))

    def seconds(rows):
        start = time.monotonic()
        assert len(rows.collect()) == 1
        return time.monotonic() - start

    seconds(measured)
    assert seconds(measured.where("kept")) < 5 * seconds(measured) + 3


def test_clean_texts_of_other_languages_are_kept(spark):
    # Made up for the test: everyday sentences.
    texts = [
        "W sobotę rano poszliśmy na targ, bo nie było już chleba, a mama powiedziała, że kupi też ser i jabłka z sadu sąsiada. "
        "Potem usiedliśmy w kuchni i rozmawialiśmy o tym, co się zmieni na wsi, kiedy nowa droga do miasta będzie gotowa. "
        "Dziadek uważa, że to dobry pomysł, ale babcia woli ciszę i nie jest pewna, czy ktoś o nią zadba.",
        "В субботу утром мы пошли на рынок, потому что дома не было хлеба, и мама сказала, что купит ещё сыр и яблоки из соседнего сада. "
        "Потом мы сидели на кухне и говорили о том, как изменится жизнь в деревне, когда построят новую дорогу в город. "
        "Дедушка считает, что это хорошая мысль, но бабушка любит тишину и не уверена, что о ней кто-то подумает всерьёз.",
    ]
    rows = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["kept"] for r in rows), rows


def test_counts_beyond_32_bits_survive():
    for counts in ([0, 5_000_000_000, 3], [7], []):
        assert unpacked_counts(packed_counts(np.array(counts, np.int64))).tolist() == counts


def test_tiles_of_one_large_group_go_to_many_tasks(spark):
    members = spark.range(900).select(F.lit(7).alias("group"), "id")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = tiled(members, "group", "id", block=100).select("row_block", "column_block", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(rows) == 45 and len({r["task"] for r in rows}) > 4


def test_automaton_follows_merges_in_order():
    merges = [("a", "a"), ("b", "a"), ("a", "b"), ("aa", "b"), ("ba", "ba")]
    labels = ["a", "b", *(a + b for a, b in merges)]
    automaton = TokenAutomaton({label: k for k, label in enumerate(labels)}, merges)
    rng = random.Random(4)
    for _ in range(500):
        word = "".join(rng.choice("ab") for _ in range(rng.randint(1, 12)))
        parts = list(word)
        for a, b in merges:
            k = 0
            while k < len(parts) - 1:
                if parts[k] == a and parts[k + 1] == b:
                    parts[k : k + 2] = [a + b]
                k += 1
        assert automaton.walk(word) == parts


def test_tokens_equal_the_tokenizers_library(documents, texts, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path = f"{folder}/word_bpe_49k.json"
    library = tokenizers.Tokenizer.from_file(path)
    for row in encode_words(documents, path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)
    path = f"{folder}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    rows = pack_documents(documents, path, end=2, capacity=256).orderBy("sequence_id", "offset").collect()
    filled = collections.Counter()
    for row in rows:
        ids = np.array([*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert zlib.crc32(ids[row["start"] : row["start"] + row["length"]].tobytes()) == row["ids_crc32"]
        assert filled[row["sequence_id"]] == row["offset"] and (len(ids) > 256 or row["length"] == len(ids))
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 256 and {r["doc_id"] for r in rows} == set(texts)
    assert pack_documents(empty, path, end=2).count() == 0


def test_packing_comes_close_to_the_bound():
    rng = random.Random(3)
    lengths = [rng.randint(1, 1024) for _ in range(1500)]
    bins = pack(lengths, 1024)
    assert sorted(i for items in bins for i in items) == list(range(1500))
    assert max(sum(lengths[i] for i in items) for items in bins) <= 1024
    assert len(bins) <= 1.01 * max(sum(lengths) / 1024, sum(x > 512 for x in lengths)) + 1
    assert pack([], 1024) == []


@pytest.mark.parametrize("fit, score, filtered, marks", [(fit_toxicity, score_toxicity, without_toxic, True), (fit_quality, score_quality, without_poor, False)])
def test_classifiers_on_held_out_texts(spark, documents, empty, fit, score, filtered, marks):
    rng = random.Random(6)
    # Made up for the test: the marked texts hold one of three rare words.
    rows = [(k, " ".join([*(f"w{rng.randint(0, 300)}" for _ in range(25)), *((rng.choice(["blarg!", "Zork", "fnord"]),) * (3 if k % 2 else 0))])) for k in range(900)]
    labelled = spark.createDataFrame([(k, t, k % 2) for k, t in rows], "doc_id long, text string, label int")
    model = fit(labelled.where("doc_id < 600"))
    held_out = score(labelled.where("doc_id >= 600"), model).collect()
    assert sum((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in held_out) > 0.9 * len(held_out)
    scores = score(documents, model).collect()
    assert len(scores) == documents.count() and all(0 <= r["score"] <= 1 for r in scores)
    kept = filtered(documents, model, 0.5)
    assert kept.schema == documents.schema and kept.count() == sum((r["score"] < 0.5) == marks or r["score"] == 0.5 and not marks for r in scores)
    assert score(empty, fit(labelled.where("doc_id < 0"))).count() == 0
    assert all(r["score"] > 0.5 for r in score(documents, fit(labelled.where("label = 1"))).collect())


def test_terms_that_tell_only_together(spark):
    rng = random.Random(8)
    # Made up for the test: a text is marked if it holds exactly one of two words.
    rows = []
    for k in range(1200):
        held = [w for w in ("zork", "blarg") if rng.random() < 0.5]
        text = [f"w{rng.randint(0, 300)}" for _ in range(25)] + held
        rows.append((k, " ".join(rng.sample(text, len(text))), int(len(held) == 1)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    held_out = score_toxicity(labelled.where("doc_id >= 800"), fit_toxicity(labelled.where("doc_id < 800"))).collect()
    assert sum((r["score"] > 0.5) == rows[r["doc_id"]][2] for r in held_out) > 0.95 * len(held_out)


def test_stored_shard_map_is_edited_by_later_runs(spark, scratch):
    folder = f"{scratch}/maps"
    documents = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', cast(id % 97 as int)) as text")

    def held(shards):
        return {r["doc_id"]: r["shard"] for r in shard_documents(documents, folder, shards).select("doc_id", "shard").collect()}

    def moved(a, b):
        return sum(a[k] != b[k] for k in a) / len(a)

    first = held(9)
    version = newest_version(spark, folder)
    assert held(9) == first and newest_version(spark, folder) == version
    grown = held(10)
    assert newest_version(spark, folder) == version + 1 and moved(first, grown) < 0.15
    sizes = collections.Counter()
    for k, shard in grown.items():
        sizes[shard] += k % 97 + 8
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) < 0.002 * sum(sizes.values()) / 10
    shrunk = held(9)
    assert set(shrunk.values()) == set(range(9)) and moved(grown, shrunk) < 0.15


def test_packing_of_texts_with_many_short_pieces():
    # Every sequence holds dozens of pieces; the last gaps are filled by exchanging short ones.
    rng = random.Random(4)
    lengths = [rng.randint(2, 60) for _ in range(6000)]
    assert len(pack(lengths, 1024)) == -(-sum(lengths) // 1024)
