"""Importance resampling: documents drawn so that they resemble a target text collection.

Every run of one or two words is a feature and falls into one of a fixed number of
buckets by its CRC-32. A bucket that the target uses more than the documents do has a
high gain. A document's weight is the mean gain of its features, and noise added to the
weight turns the highest scores into a weighted draw without replacement.

Checksums are computed for many features at once: different features of equal length
form a matrix with one row for each byte position, and each row brings all checksums
forward by one byte. The checksums then go back to where their features occur.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.llm.common import written
from foyer.operators.ordering import numbered
from foyer.llm.words import batches, run_hashes

BUCKETS = 10_000
MIN_WORDS = 20  # shorter documents are never drawn
PERCENT_DRAWN = 25
SEED = 7
GAIN_UNIT = 1000  # gains and scores are whole thousandths
LONGEST_COLUMN = 64  # bytes; the few longer features are checksummed one by one
# Bytes that end a word: ASCII other than digits and letters (texts are in lower case).
_IN_WORD = np.array([b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A for b in range(256)])


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def checksums(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of bytes from ``first`` up to ``end``."""
    size, out = end - first, np.zeros(len(first), np.uint32)
    order = np.argsort(size, kind="stable")
    lengths, starts = np.unique(size[order], return_index=True)
    for length, group in zip(lengths.tolist(), np.split(order, starts[1:])):
        if length > LONGEST_COLUMN:
            out[group] = [zlib.crc32(data[a:a + length]) for a in first[group].tolist()]
            continue
        matrix = data[first[group] + np.arange(length)[:, None]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[group] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of the texts, text by text, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    in_word = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    first, end = edges[0::2], edges[1::2]
    words = np.diff(np.searchsorted(first, np.cumsum([0] + [len(t) + 1 for t in texts])))
    # One space after each word instead of whatever stands there makes pairs of words contiguous.
    keep = in_word.copy()
    keep[end] = True
    data = np.where(in_word, data, np.uint8(32))[keep]
    end = np.cumsum(end - first + 1) - 1
    first = np.concatenate([[0], end[:-1] + 1]).astype(np.int64) if len(end) else end
    text = np.repeat(np.arange(len(texts)), words)
    pair = np.flatnonzero(text[1:] == text[:-1])
    first, end = np.concatenate([first, first[pair]]), np.concatenate([end, end[pair + 1]])
    _, chosen, back = np.unique(run_hashes(data, first, end), return_index=True, return_inverse=True)
    found = (checksums(data, first[chosen], end[chosen]) % np.uint32(buckets)).astype(np.int64)[back]
    return found[np.argsort(np.concatenate([text, text[pair]]), kind="stable")], words


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for _, part in batches(frame["text"].tolist()):
                total += np.bincount(feature_buckets(part, buckets)[0], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target than in the source, in whole thousandths."""
    every, wanted, size = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(GAIN_UNIT * math.log((t + 1.0) * (every + size) / ((s + 1.0) * (wanted + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down) of every document."""
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, part in batches(frame["text"].tolist()):
                found, words = feature_buckets(part, len(gains))
                features = np.maximum(2 * words - 1, 0)
                sums = np.concatenate([[0], np.cumsum(gains[found])])
                ends = np.cumsum(features)
                weight = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[start:start + len(part)].to_numpy(),
                                    "n_words": words, "n_features": features, "weight": weight})

    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, "doc_id string, n_words long, n_features long, weight long").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             percent: int = PERCENT_DRAWN, min_words: int = MIN_WORDS, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, the likelier the more they resemble ``target``.

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score, null if not drawn; ties to the smaller id).
    The draw depends on the seed and the ids alone, so it repeats.

    A null or empty text has no features and weight 0. Rows that repeat an id
    get the same noise and a rank each. An empty target makes rare features count.
    Other columns are not read. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(
        ""))), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-GAIN_UNIT * F.log(-F.log((noise + 0.5) / F.lit(2.0 ** 32))))
    scored = written(weigh(docs, gains, id_col, text_col).withColumn("score", score), "scored")
    eligible = F.col("n_words") >= min_words
    drawn = numbered(scored.filter(eligible), [F.desc("score"), F.col("doc_id")])
    rank = F.when(F.col("position") < F.floor(F.col("total") * percent / 100), F.col("position") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return drawn.select(*columns, rank.alias("rank")).unionByName(
        scored.filter(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))
