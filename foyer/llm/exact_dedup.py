"""Exact duplicate removal against a minimal perfect hash of the digests seen before.

An incremental corpus keeps an index of the distinct text digests it already
holds. The index is split by digest into buckets of bounded size. Each bucket
is a minimal perfect hash: a cascade of bit arrays gives every known digest its
own slot, and the slot holds the full digest, the id of the document that stays
and the number of copies. A lookup compares the whole digest with the slot, so
an unknown text that falls on a used slot is never taken for a copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.llm.common import written

KEYS_PER_BUCKET = 50_000  # digests in one bucket of the index, on average
INDEX_SCHEMA = "bucket int, sizes array<int>, bits binary, slots binary, keep_ids binary, copies binary"
DIGEST_BYTES = 32


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and the SHA-256 ``digest`` of its whole text (null counts as empty)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"))


def distinct_digests(digests: DataFrame) -> DataFrame:
    """Each digest once, with the largest id and the number of its rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _bucket(buckets: int):
    """Bucket of a digest: its first seven hex digits modulo the bucket count."""
    return (F.conv(F.substring(F.hex("digest"), 1, 7), 16, 10).cast("int") % buckets).alias("bucket")


def _words(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers from the end of each digest."""
    both = np.ascontiguousarray(digests[:, 16:]).view("<u8")
    return both[:, 0], both[:, 1] | np.uint64(1)


def _place(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = first + np.uint64(level) * second
    mixed ^= mixed >> np.uint64(33)
    return ((mixed * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(20)) % np.uint64(size)


def build_slots(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct digests (an n x 32 byte array).

    Returns the sizes of the levels, their joined bit array, and for every
    digest its slot from 0 to n - 1. A digest that meets another one on a level
    goes on to the next level.
    """
    first, second = _words(digests)
    left, sizes, levels, where = np.arange(len(digests)), [], [], np.zeros(len(digests), np.int64)
    start = 0
    while len(left):
        size = 2 * len(left) + 1
        at = _place(first[left], second[left], len(sizes), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        fits = alone[at]
        where[left[fits]] = start + at[fits]
        sizes.append(size)
        levels.append(alone)
        left, start = left[~fits], start + size
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[where] if len(where) else where


def find_slots(sizes: list[int], bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Slot that each digest would have, or -1; an unknown digest may get a used slot."""
    first, second = _words(digests)
    rank, found, start = np.cumsum(bits) - 1, np.full(len(digests), -1, np.int64), 0
    left = np.arange(len(digests))
    for level, size in enumerate(sizes):
        at = start + _place(first[left], second[left], level, size).astype(np.int64)
        hit = bits[at]
        found[left[hit]] = rank[at[hit]]
        left, start = left[~hit], start + size
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, DIGEST_BYTES)


def _build_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(rows["digest"])
    sizes, bits, slot = build_slots(digests)
    order = np.argsort(slot)
    missing = np.iinfo(np.int64).min
    keep = rows["keep_id"].fillna(missing).to_numpy(np.int64)[order]
    return pd.DataFrame({
        "bucket": [int(rows["bucket"].iloc[0])], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()],
        "slots": [digests[order].tobytes()], "keep_ids": [keep.tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()]})


def build_index(known: DataFrame, buckets: int) -> DataFrame:
    """Index of distinct digests (``digest``, ``keep_id``, ``copies``): one row per bucket."""
    return known.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(_build_bucket, INDEX_SCHEMA)


def _merge_bucket(index: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
    """Known digests with their winners brought up to date, then the digests that are new."""
    missing = np.iinfo(np.int64).min
    ids = batch["keep_id"].fillna(missing).to_numpy(np.int64) if len(batch) else np.zeros(0, np.int64)
    copies = batch["copies"].to_numpy(np.int64) if len(batch) else np.zeros(0, np.int64)
    digests = _matrix(batch["digest"]) if len(batch) else np.zeros((0, DIGEST_BYTES), np.uint8)
    if len(index):
        row = index.iloc[0]
        sizes = [int(x) for x in row["sizes"]]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
        slots = np.frombuffer(row["slots"], np.uint8).reshape(-1, DIGEST_BYTES)
        keep, total = np.frombuffer(row["keep_ids"], np.int64).copy(), np.frombuffer(row["copies"], np.int64).copy()
        slot = find_slots(sizes, bits, digests)
        member = slot >= 0
        member[member] = (slots[slot[member]] == digests[member]).all(axis=1)
        keep[slot[member]] = np.maximum(keep[slot[member]], ids[member])
        total[slot[member]] += copies[member]
        digests = np.concatenate([slots, digests[~member]])
        ids, copies = np.concatenate([keep, ids[~member]]), np.concatenate([total, copies[~member]])
        known = np.arange(len(ids)) < len(keep)
    else:
        known = np.zeros(len(ids), bool)
    keep_id = pd.Series(ids, dtype="Int64").mask(ids == missing)
    return pd.DataFrame({"digest": [x.tobytes() for x in digests], "keep_id": keep_id, "group_size": copies,
                         "known_before": known})


def winners(index: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
    """Look up a batch's distinct digests in the index.

    Returns every digest of either side once: ``digest``, ``keep_id`` (the
    largest id of both), ``group_size`` and ``known_before``.
    """
    new = batch.withColumn("bucket", _bucket(buckets))
    return index.groupBy("bucket").cogroup(new.groupBy("bucket")).applyInPandas(
        _merge_bucket, "digest binary, keep_id long, group_size long, known_before boolean")


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None, id_col: str = "doc_id",
                     text_col: str = "text", keys_per_bucket: int = KEYS_PER_BUCKET) -> DataFrame:
    """Group the documents with identical texts; the largest id of a group stays.

    ``history`` holds the documents that came before ``docs``. Without it, the
    older half of ``docs`` (ids up to the middle of their range) is the history
    of the newer half. One row per document of both: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``, ``known_before`` (its text is in
    the history).

    A null text counts as empty. A document without an id stays only where no
    copy has one (``keep_id`` is then null). Rows that repeat both id and text
    all count in ``group_size`` and get the same answer. Other columns of the
    input are not read. An empty table gives an empty result.
    """
    if history is None:
        digests = written(text_digests(docs, id_col, text_col), "digests")
        span = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        middle = (span[0] + span[1]) // 2 if span[0] is not None else 0
        old = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
        past, batch = digests.filter(old), digests.filter(~old)
    else:
        past = written(text_digests(history, id_col, text_col), "digests")
        batch = written(text_digests(docs, id_col, text_col), "digests")
        digests = past.unionByName(batch)
    buckets = 1 + digests.count() // keys_per_bucket
    index = written(build_index(distinct_digests(past), buckets), "digest-index")
    groups = winners(index, distinct_digests(batch), buckets)
    kept = F.when(F.col("keep_id").isNull(), True).otherwise(
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "known_before")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; of rows that repeat id and text, one stays."""
    plan = exact_duplicates(docs, id_col=id_col, text_col=text_col).filter("kept")
    stay = written(plan.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows")), "kept-documents")
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, docs[id_col].cast("long").eqNullSafe(chosen["doc_id"])
                         & (digest == chosen["text_sha256"]), "left_semi")

    repeated = stay.filter("rows > 1")
    if repeated.isEmpty():
        return rows_of(stay)
    return rows_of(stay.filter("rows = 1")).unionByName(rows_of(repeated).dropDuplicates([id_col, text_col]))
