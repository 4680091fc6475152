"""All stages of the corpus pipeline on small made-up tables."""

import os

import numpy as np

import corpus_pipeline


def test_good_documents_are_packed_once_and_the_rest_goes(spark, tmp_path):
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), int(rng.integers(2, 9)))) for _ in range(500)]

    def prose(words):
        return " ".join(" ".join(rng.choice(vocabulary, 9)).capitalize() + "." for _ in range(words // 9))

    good = {i: prose(120) for i in range(60)}
    junk = {100 + i: "$$ ## 99 !! " * int(rng.integers(5, 60)) for i in range(60)}
    near = good[3].replace(good[3].split()[50], "other", 1)
    odd = {200: good[1], 201: near, 202: None, 203: "", 204: good[1]}
    texts = good | junk | odd
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.fspath(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*good, *junk]], "doc_id long, quality int, toxic int") \
        .write.parquet(os.fspath(tmp_path / "labels.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, os.fspath(tmp_path)).collect()}
    # Of equal texts the largest id stays, of similar ones the smallest.
    assert packed - {202, 203} == set(good) - {1} | {204}
