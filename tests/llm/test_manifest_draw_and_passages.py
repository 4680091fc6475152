"""Manifest, weighted draw and passage removal against plain Python, on small made-up documents with odd rows."""

import datetime as dt
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from foyer.llm import importance_resampling, merkle, repeated_passages
from foyer.operators.ordering import numbered

# Extra columns bear names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, position long, chunk string, "
          "digest string, weight date")


def frame(spark, rows):
    extra = (5, "x", "y", dt.date(2024, 1, 1))
    return spark.createDataFrame([(i, t, lang, "s", len(t) if t else None, *extra) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = [f"Wörd{i}" for i in range(60)] + ["a", "b,c", "x" * 90]
    passages = [" ".join(rng.choice(vocabulary, n)) for n in (25, 40, 70)]
    found = []
    for i in range(90):
        parts = [" ".join(rng.choice(vocabulary, int(rng.integers(0, 60)))) for _ in range(2)]
        parts.insert(1, str(rng.choice(passages)) if i % 2 else "")
        found.append((i, "\n ".join(parts), [None, "en", "fr", "é", ""][i % 5 if i < 80 else 1]))
    long_text = " ".join(rng.choice(vocabulary, 20_000))
    return found + [(200, None, "en"), (201, "", None), (202, "Same same " * 60, "fr"), (203, long_text, "xx"),
                    (204, long_text, "en"), (205, " \t\n", "en"), (206, "one two", "fr")]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append(level[i ^ 1] if i ^ 1 < len(level) else "")
        at = [i // 2 for i in at]
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


@pytest.mark.parametrize(("levels", "broadcast"), [(10, 20_000), (2, 0)])
def test_manifest_matches_a_tree_built_in_memory(spark, rows, monkeypatch, levels, broadcast):
    monkeypatch.setattr(merkle, "LEVELS_AT_ONCE", levels)
    monkeypatch.setattr(merkle, "MOST_BROADCAST", broadcast)
    groups = {}
    for i, text, lang in rows:
        values = (i, "s", lang, len(text) if text else None, text)
        packed = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
        groups.setdefault(lang, []).append((i, sha(*packed)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(groups[lang])]) for lang in order]
    root, above = tree([top for top, _ in trees])
    want = {i: (leaf, top, root, sha(*path, *upper)) for lang, (top, paths), upper in zip(order, trees, above)
            for (i, leaf), path in zip(sorted(groups[lang]), paths)}
    got = merkle.build_manifest(frame(spark, rows)).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.concat("siblings", "group_siblings")))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_changed_missing_and_unknown_documents_are_told_apart(spark, rows):
    manifest = merkle.build_manifest(frame(spark, [*rows[:40], (None, "no id", "en"), (7, rows[7][1], rows[7][2])]))
    now = [*rows[1:39], (40, "new", "en"), (39, "changed", rows[39][2]), (None, "no id", "en"), (7, *rows[7][1:])]
    got = merkle.check_documents(manifest, frame(spark, now)).collect()
    assert len(got) == 43
    assert {(r.doc_id, r.leaf is None, r.found_leaf is None) for r in got if not r.verified} == {
        (0, False, True), (40, True, False), (39, False, False)}


def test_the_draw_matches_plain_python(spark, rows):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [zlib.crc32(f.encode()) % 50 for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    target = rows[:9]
    found = {i: features(t) for i, t, _ in rows}
    source_n, target_n = np.zeros(50), np.zeros(50)
    for _, buckets in found.values():
        np.add.at(source_n, buckets, 1)
    for _, text, _ in target:
        np.add.at(target_n, features(text)[1], 1)
    gains = [math.floor(1000 * math.log((t + 1) * (source_n.sum() + 50) / ((s + 1) * (target_n.sum() + 50))))
             for s, t in zip(source_n, target_n)]
    want, long_enough = {}, []
    for i, (words, buckets) in found.items():
        weight = math.floor(sum(gains[b] for b in buckets) / len(buckets)) if buckets else 0
        noise = (int(sha(f"7:{i}")[:8], 16) + 0.5) / 2 ** 32
        want[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
        long_enough += [(-want[i][2], i)] if words >= 20 else []
    for rank, (_, i) in enumerate(sorted(long_enough)[:40 * len(long_enough) // 100]):
        want[i][3] = rank + 1
    got = importance_resampling.resample(frame(spark, rows), frame(spark, target), percent=40, buckets=50)
    assert {r[0]: list(r)[1:] for r in got.collect()} == want


def test_checksums_equal_zlib():
    data = np.frombuffer(b"the quick brown fox " * 10, np.uint8)
    first, end = np.array([0, 0, 4, 10, 3, 7]), np.array([3, 150, 9, 10, 100, 8])
    assert importance_resampling.checksums(data, first, end).tolist() == [
        zlib.crc32(data[a:b]) for a, b in zip(first, end)]


@pytest.mark.parametrize("window", [1, 7, 20, 33])
@pytest.mark.parametrize("size", [1 << 23, 3000])
def test_repeated_passages_match_a_search_of_all_windows(spark, rows, monkeypatch, window, size):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", size)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", size * 8)
    seen, want = set(), {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = np.zeros(len(words), bool)
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            covered[at:at + window] |= run in seen
            seen.add(run)
        want[i] = (len(words), covered.sum(), " ".join(w for w, c in zip(words, covered) if not c))
    got = repeated_passages.remove_repeated_passages(frame(spark, rows), window=window).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_rows_without_an_id_or_with_a_repeated_one(spark, rows):
    text = " ".join(map(str, range(30)))
    docs = frame(spark, [(None, text, None), (3, text, "en"), (3, text, "en"), (4, text, None)])
    kept = repeated_passages.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed) for r in kept] == [(None, 0), (3, 30), (3, 30), (4, 30)]
    drawn = importance_resampling.resample(docs, docs, percent=50).collect()
    assert sorted(r["rank"] or 0 for r in drawn) == [0, 0, 1, 2]
    assert merkle.build_manifest(docs).count() == 4


def test_empty_tables(spark):
    none = frame(spark, [])
    assert merkle.build_manifest(none).count() == 0
    assert merkle.check_documents(merkle.build_manifest(none), none).count() == 0
    assert importance_resampling.resample(none, none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_rows_are_numbered_within_their_groups(spark):
    table = spark.range(1000).selectExpr("cast(id % 3 as string) AS g", "id % 100 AS v")
    got = numbered(table, [F.desc("v")], "g").toPandas().sort_values(["g", "position"])
    for _, group in got.groupby("g"):
        assert list(group.position) == list(range(len(group))) and set(group.total) == {len(group)}
        assert group.v.is_monotonic_decreasing
