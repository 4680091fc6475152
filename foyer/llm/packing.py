"""Best-fit packing of documents into training sequences of a fixed length.

Documents that share a source or a duplicate cluster never meet in one
sequence. Open sequences stand in the order of their free room, and each
carries one bitmap of its sources and one of its duplicate clusters. A document
goes to the first sequence with enough room; if their bitmaps conflict, the
search moves on to the next larger room until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.llm.common import written

CAPACITY = 2048  # words in one training sequence
DOCS_PER_GROUP = 8192  # documents packed together, on average
SCHEMA = ("doc_id long, piece int, start_word long, n_words long, sequence_id string, sequence_offset long, "
          "sequence_words long")


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place items, given longest first, and return each item's sequence and offset.

    ``sources`` and ``clusters`` are bitmaps; 0 conflicts with nothing.
    """
    rooms: list[tuple[int, int]] = []  # (free room, sequence), ascending
    held: list[list[int]] = []  # bitmaps of each sequence
    places, offsets = [], []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & source or held[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, sequence = rooms.pop(at)
            held[sequence][0] |= source
            held[sequence][1] |= cluster
        else:
            room, sequence = capacity, len(held)
            held.append([source, cluster])
        places.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            insort(rooms, (room - length, sequence))
    return places, offsets


def _bitmaps(column: pd.Series) -> list[int]:
    """A bit for each value that several rows share; null and single values conflict with nothing."""
    codes, _ = pd.factorize(column.where(column.duplicated(keep=False)))
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def _packer(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["pack_group"].iloc[0])
        rows = rows.sort_values(["n_words", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        full = rows["n_words"] == capacity
        own = rows[full].assign(sequence_offset=0, place=range(int(full.sum())))
        rest = rows[~full]
        places, offsets = best_fit(rest["n_words"].tolist(), _bitmaps(rest["source"]), _bitmaps(rest["cluster"]),
                                   capacity)
        rest = rest.assign(sequence_offset=offsets, place=[x + len(own) for x in places])
        out = pd.concat([own, rest]) if len(own) else rest
        out["sequence_id"] = [f"{group}-{x}" for x in out["place"]]
        out["sequence_words"] = out.groupby("place")["n_words"].transform("sum")
        return out[["doc_id", "piece", "start_word", "n_words", "sequence_id", "sequence_offset", "sequence_words"]]

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, docs_per_group: int = DOCS_PER_GROUP,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   cluster: Column | None = None) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` words.

    ``cluster`` names the duplicate cluster of a row. By default, texts that are
    equal without regard to case and white space form a cluster. Rows are dealt
    by a hash to groups of bounded size, which are packed side by side.

    Returns one row per document and piece: ``doc_id``, ``piece`` (from 0),
    ``start_word`` and ``n_words`` (the words of the text that it covers),
    ``sequence_id``, ``sequence_offset`` (words before it in the sequence) and
    ``sequence_words`` (words in the whole sequence). A text longer than
    ``capacity`` is cut into full pieces, each a sequence of its own, and a rest
    that is packed. A text without words, or null, keeps one row with 0 words and
    a null ``sequence_id``. A null source or cluster conflicts with nothing.
    Repeated rows are packed like others: they share a cluster.
    """
    text = docs[text_col]
    if cluster is None:
        cluster = F.xxhash64(F.lower(F.regexp_replace(text, r"\s+", " ")))
    items = written(docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[source_col].cast("string").alias("source"),
        cluster.alias("cluster"), word_count(text).alias("words")), "packing")
    groups = 1 + items.count() // docs_per_group
    filled = items.filter("words > 0").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - 1) / capacity).cast("int"))))
    pieces = filled.select(
        "doc_id", "source", "cluster", "piece", (F.col("piece").cast("long") * capacity).alias("start_word"),
        F.least(F.lit(capacity), F.col("words") - F.col("piece").cast("long") * capacity).alias("n_words"),
        F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(groups)).alias("pack_group"))
    packed = pieces.groupBy("pack_group").applyInPandas(_packer(capacity), SCHEMA)
    empty = items.filter("words = 0").selectExpr(
        "doc_id", "0 AS piece", "0L AS start_word", "0L AS n_words", "CAST(NULL AS string) AS sequence_id",
        "CAST(NULL AS long) AS sequence_offset", "CAST(NULL AS long) AS sequence_words")
    return packed.unionByName(empty)
