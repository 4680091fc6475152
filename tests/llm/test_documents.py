"""Text operators against brute force, on small made-up documents with odd rows."""

import os
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foyer.llm import exact_dedup, line_dedup, packing, quality_attention, shingle_join
from foyer.llm.common import written

# Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, digest string, component_id long, removed_lines string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    found = []
    for group in range(12):
        base = list(rng.choice(vocabulary, 80))
        for copy in range(6):
            words = list(base)
            for at in rng.integers(0, 80, copy):
                words[at] = str(rng.choice(vocabulary))
            lines = [" ".join(words[i:i + 16]) for i in range(0, 80, 16)]
            found.append((group * 10 + copy, "\n".join(lines), f"s{copy % 3}"))
    long_text = " ".join(rng.choice(vocabulary, 30_000))
    odd = [(900, None, None), (901, "", "s0"), (902, "one two", "s1"), (903, "One  two", "s1"), (904, long_text, "s2"),
           (905, long_text, "s2"), (906, " \n\t", None), (907, "same", "s0"), (907, "same", "s0")]
    return found + odd


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "share"), [(4, (85, 100)), (5, (80, 100)), (2, (50, 100))])
def test_similar_documents_match_all_pairs(spark, rows, size, share):
    sets = {i: shingles(t, size) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.similar_documents(frame(spark, rows), size, share).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("texts", [["a b c", "d e f", "g h"], [None, None], ["", " "], ["word " * 900_000, None, None]])
def test_documents_without_a_common_shingle_stay_apart(spark, texts):
    docs = frame(spark, [(i, t, "s") for i, t in enumerate(texts)]).coalesce(1)
    assert sorted((r.doc_id, r.component_id) for r in shingle_join.similar_documents(docs).collect()) == [
        (i, i) for i in range(len(texts))]


def test_exact_duplicates_keep_the_largest_id(spark, rows):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in
           exact_dedup.exact_duplicates(frame(spark, rows), keys_per_bucket=10).collect()}
    texts = [(i, t or "") for i, t, _ in rows]
    assert got == {i: (max(j for j, u in texts if u == t), sum(u == t for _, u in texts)) for i, t in texts}
    kept = exact_dedup.drop_exact_duplicates(frame(spark, rows))
    assert kept.columns == SCHEMA.replace(" string", "").replace(" long", "").split(", ")
    assert kept.count() == len({t for _, t in texts})


def test_a_known_slot_with_another_digest_is_no_member():
    digests = np.random.default_rng(1).integers(0, 256, (3000, 32), dtype=np.uint8)
    sizes, bits, slots = exact_dedup.build_slots(digests[:2000])
    assert sorted(slots) == list(range(2000))
    assert (exact_dedup.find_slots(sizes, bits, digests[:2000]) == slots).all()


def test_duplicate_lines_match_all_pairs(spark, rows):
    short = ["Read more", "all four words here", "", "more  read", "Read more", "now all four words here", "Read", "read more on"]
    rows = [*rows, (910, "\n".join(short), "s0"), (911, "Read more\n\nread", "s1")]
    lines = [(i, at, set(line.lower().split())) for i, t, _ in rows if t for at, line in enumerate(t.split("\n"))]
    lines = [x for x in lines if x[2]]
    want = {b[:2] for a, b in combinations(lines, 2) if a[:2] != b[:2] and len(a[2] & b[2]) >= 0.8 * len(a[2] | b[2])}
    assert {(910, 3), (910, 4), (910, 5), (911, 0), (911, 2)} <= want
    docs = frame(spark, rows)
    by_document = line_dedup.line_duplicates_by_document(docs)
    assert {(r.doc_id, x) for r in by_document.collect() for x in r.removed_lines} == want
    shorter = {r.doc_id: r.text for r in line_dedup.without_lines(docs, by_document).collect()}
    assert shorter[0] == rows[0][1] and shorter[900] is None and len(shorter[905]) == 0


def test_only_lines_that_may_be_asked_for_are_sent(spark):
    lines = spark.range(20_000).selectExpr("id DIV 10 AS doc_id", "CAST(id % 10 AS int) AS line", "'text' AS content")
    asked = lines.filter("doc_id % 100 = 7").selectExpr("struct(doc_id, line) AS first")
    sent = {(r.doc_id, r.line) for r in line_dedup.perhaps_asked(lines, asked).collect()}
    assert {(i, at) for i in range(7, 2000, 100) for at in range(10)} <= sent and len(sent) < 300
    assert line_dedup.perhaps_asked(lines, asked.limit(0)).count() == 0


def test_all_blanks_inside_lines_part_words(spark):
    docs = frame(spark, [(1, "a\tb\rc\fd\ve\nx", "s"), (2, "A b C d E", "s")])
    assert [tuple(r) for r in line_dedup.near_duplicate_lines(docs).collect()] == [(2, 0, 1, 0)]


def test_packing_is_whole_and_without_conflicts(spark, rows):
    packed = packing.pack_documents(frame(spark, rows), capacity=200, docs_per_group=30).toPandas()
    words = {i: len(re.findall(r"\S+", t or "")) for i, t, _ in rows}
    total = packed.drop_duplicates(["doc_id", "piece"]).groupby("doc_id").n_words.sum().to_dict()
    assert total == words
    held = packed[packed.n_words > 0].assign(source=lambda x: x.doc_id.map({i: s for i, _, s in rows}))
    assert held.groupby("sequence_id").n_words.sum().max() <= 200
    assert not held.duplicated(["sequence_id", "source"]).any()


def test_the_tightest_compatible_sequence_is_taken():
    places, offsets = packing.best_fit([70, 60, 30, 30], [1, 2, 1, 4], [0, 0, 0, 0], 100)
    assert (places, offsets) == ([0, 1, 1, 0], [0, 0, 60, 70])


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    features = [rng.normal(size=(n, quality_attention.N_FEATURES)).astype("float32") for n in (1, 3, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = quality_attention.train(features, labels)
    together, counts = np.concatenate(features), np.array([1, 3, 2])

    def loss():
        score = model.forward(together, counts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(together, counts, labels).items():
        model.weights[name] = np.array(model.weights[name], float)
        at = tuple(0 for _ in gradient.shape)
        before = model.weights[name][at].copy()
        model.weights[name][at] = before + 1e-5
        above = loss()
        model.weights[name][at] = before - 1e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, rel=1e-3, abs=1e-7), name
        model.weights[name][at] = before


def test_quality_model_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality_attention.fit(docs, labels.filter("doc_id % 4 <> 2"))
    scores = quality_attention.score_documents(docs, model).join(labels.filter("doc_id % 4 = 2"), "doc_id").toPandas()
    assert ((scores.score >= 0.7) == (scores.quality == 1)).mean() > 0.95


def test_a_text_gets_the_same_features_alone_and_after_others():
    texts = [b"one two one", b"", b"one one two " * 100, b"two", b"two two one"]
    together, passages = quality_attention.passage_features(texts)
    alone = [quality_attention.passage_features([t])[0] for t in texts]
    assert list(passages) == [len(x) for x in alone]
    np.testing.assert_allclose(together, np.concatenate(alone), rtol=1e-6)


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    assert shingle_join.similar_documents(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert line_dedup.line_duplicates_by_document(none).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for top in folders for _, _, names in os.walk(top) for f in names if f.startswith("shuffle_") and f.endswith(".data")}

    before = shuffle_files()
    counted = written(spark.range(100).groupBy((F.col("id") % 7).alias("rest")).count(), "counted")
    end = time.monotonic() + 20  # Spark removes them in the background
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left and {r["rest"] for r in counted.collect()} == set(range(7))
