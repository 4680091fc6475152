"""Exact Jaccard join of documents on their word shingles, with set relations used to skip work.

Only shingles that at least two different sets hold can link anything. They are found
first, bucket by bucket, and put in the order of rarity. A set enters the index with
its rarest shingles alone, and most sets don't enter at all: too many of their
shingles are their own.

Each index list has a leading set and falls into small blocks. Every set is first
compared with one leader and with the members of its blocks. Similar sets share their
answers from then on: they form a group, and members of one group are never compared
again. Of the pairs that remain between groups, most are skipped by the sets' sizes, by
the positions in the lists, by small bitmaps, and by the distances to a common leader (Jaccard distance
is a metric).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.llm.common import written
from foyer.llm.components import connected_components
from foyer.llm.words import batches, mix, shingle_hashes, word_hashes

SHINGLES_PER_BUCKET = 2_000_000
FLIPS = 256  # bits of a set's bitmap, of which every shared shingle flips one
BLOCK_MEMBERS = 4  # of an index list, compared with each other at first
LOW = np.uint64((1 << 48) - 1)
PACKED = "bucket int, sets binary, sizes binary, counts binary, low binary, high binary"


def _sets(texts: list[str], words: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For each batch of texts: its start, each text's distinct shingles in order, and the sets' ids."""
    for start, part in batches(texts):
        hashes, _, counts = word_hashes(part)
        found = [np.unique(shingle_hashes(own, words)) for own in np.split(hashes, np.cumsum(counts)[:-1])]
        with np.errstate(over="ignore"):
            ids = [int(mix(mix(own).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0] >> np.uint64(1))
                   for own in found]
        yield start, found, np.array(ids, np.int64)


def shingle_sets(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (equal for equal sets) of every row."""
    def describe(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            for start, found, ids in _sets(part["text"].tolist(), words):
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[start:start + len(found)],
                                    "n_shingles": [len(x) for x in found], "set_id": ids})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        describe, "doc_id long, n_shingles long, set_id long")


def _pack(bucket: np.ndarray, owner: np.ndarray, values: np.ndarray, extra: np.ndarray, sets: np.ndarray,
          sizes: np.ndarray) -> pd.DataFrame:
    """One row per bucket: its values in the order of their owners, and each owner's count of them."""
    columns = ["bucket", "sets", "sizes", "counts", "low", "high"]
    if not len(bucket):  # no text has words, or no two sets share a shingle
        return pd.DataFrame(columns=columns)
    order = np.lexsort((owner, bucket))
    bucket, owner, values, extra = bucket[order], owner[order], values[order], extra[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = []
    for first, end in zip(cuts, [*cuts[1:], len(bucket)], strict=True):
        starts = np.flatnonzero(np.diff(owner[first:end], prepend=-1))
        own = owner[first:end][starts]
        rows.append((int(bucket[first]), sets[own].tobytes(), sizes[own].astype(np.uint32).tobytes(),
                     np.diff(starts, append=end - first).astype(np.uint32).tobytes(), values[first:end].tobytes(),
                     extra[first:end].tobytes()))
    return pd.DataFrame(rows, columns=columns)


def _unpack(rows: pd.DataFrame, low: type, high: type) -> tuple[np.ndarray, ...]:
    kinds = {"sets": np.int64, "sizes": np.uint32, "counts": np.uint32, "low": low, "high": high}
    return tuple(np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items())


def _spread(docs: DataFrame, words: int, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """All shingles, dealt to buckets by their hash; a batch sends each set once."""
    def spread(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            for _, found, ids in _sets(part["text"].tolist(), words):
                once = np.sort(np.unique(ids, return_index=True)[1])
                sizes = np.array([len(found[i]) for i in once])
                every = np.concatenate([found[i] for i in once])
                low = every & LOW
                yield _pack(((every >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64),
                            np.repeat(np.arange(len(once)), sizes), low.astype(np.uint32),
                            (low >> np.uint64(32)).astype(np.uint16), ids[once], sizes)

    return docs.select(F.col(text_col).alias("text")).mapInPandas(spread, PACKED)


def _shared(buckets: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        """The bucket's shingles that several sets hold, with the number of those sets, dealt by set."""
        bucket = int(rows["bucket"].iloc[0])
        sets, sizes, counts, low, high = _unpack(rows, np.uint32, np.uint16)
        once = np.zeros(len(sets), bool)
        once[np.unique(sets, return_index=True)[1]] = True  # copies from other batches
        keep = np.repeat(once, counts)
        owner = np.repeat(np.arange(len(sets)), counts)[keep]
        codes = (low[keep].astype(np.uint64) | (high[keep].astype(np.uint64) << np.uint64(32)))
        order = np.argsort(codes)
        owner, codes = owner[order], codes[order]
        starts = np.flatnonzero(np.diff(codes, prepend=~codes[:1])) if len(codes) else np.zeros(0, np.int64)
        lengths = np.diff(starts, append=len(codes))
        held = np.repeat(lengths, lengths)
        several = held > 1
        codes = codes[several] | (np.uint64(bucket & 0x7FFF) << np.uint64(48))
        return _pack((sets[owner[several]] % buckets).astype(np.int64), owner[several], codes,
                     held[several].astype(np.uint32), sets, sizes)

    return shared


def _index(share: tuple[int, int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def index(rows: pd.DataFrame) -> pd.DataFrame:
        """The sets that can have a link: shared shingles from rare to common, and how many of them to index."""
        sets, sizes, counts, codes, held = _unpack(rows, np.int64, np.uint32)
        ids, which = np.unique(sets, return_inverse=True)
        size = np.zeros(len(ids), np.int64)
        size[which] = sizes
        owner = np.repeat(which, counts)
        found = np.bincount(owner, minlength=len(ids))
        needed = -(-size * share[0] // share[1])
        can = found >= needed
        keep = can[owner]
        owner, codes, held = owner[keep], codes[keep], held[keep]
        place = np.cumsum(can)[owner] - 1
        flips = np.bincount(place * FLIPS + (mix(codes.view(np.uint64)) % np.uint64(FLIPS)).astype(np.int64),
                            minlength=can.sum() * FLIPS).reshape(-1, FLIPS) % 2
        bits = np.packbits(flips.astype(np.uint8), axis=1).view(np.int64)
        order = np.lexsort((codes, held, owner))
        cut = np.split(codes[order], np.cumsum(found[can])[:-1]) if can.any() else []
        return pd.DataFrame({"set_id": ids[can], "n": size[can], "shingles": cut, "bits": list(bits),
                             "indexed": (found - needed + 1)[can].astype(np.int32)})

    return index


def _linked(common: Column, union: Column, share: tuple[int, int]) -> Column:
    return common * share[1] >= union * share[0]


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the sizes of intersection and union to pairs ``a``, ``b``."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb")).cast("long")
    return pairs.join(left, "a").join(right, "b").withColumn("common", common).select(
        *pairs.columns, "common", (F.col("na") + F.col("nb") - F.col("common")).alias("union"))


def _may_link(share: tuple[int, int]) -> Column:
    """Whether two entries ``a`` and ``b`` of one list can be similar, by their sets' sizes, positions and bitmaps."""
    needed = (F.col("a.n") + F.col("b.n")) * share[0] / (share[0] + share[1]) - 1e-6
    before = F.least("a.at", "b.at")
    after = F.least(F.col("a.shared") - F.col("a.at"), F.col("b.shared") - F.col("b.at"))
    # Two bitmaps differ in no more bits than the sets have different shingles.
    different = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(FLIPS // 64))
    return (before + after >= needed) & (
        F.least("a.n", "b.n") * share[1] >= F.greatest("a.n", "b.n") * share[0]) & (
        different <= F.col("a.shared") + F.col("b.shared") - 2 * needed)


def linked_sets(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Connected components of indexed sets (``set_id``, ``n``, ``shingles``, ``indexed``): ``node``, ``component``."""
    lists = written(sets.select("set_id", "n", "bits", F.size("shingles").alias("shared"), F.posexplode(
        F.slice("shingles", F.lit(1), F.col("indexed"))).alias("at", "shingle")), "shingle-lists")
    heads = lists.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.count("*").alias("members")).filter(
        "members > 1")
    led = lists.join(heads, "shingle")
    # One leader for each set: the smallest that leads one of its lists.
    leaders = led.groupBy("set_id").agg(F.min("leader").alias("b")).filter("set_id <> b").select(
        F.col("set_id").alias("a"), "b", F.lit(True).alias("is_leader"))
    # Every list falls into small blocks; the members of a block are compared with each other.
    block = F.pmod(F.xxhash64("set_id", "shingle"), F.ceil(F.col("members") / BLOCK_MEMBERS))
    blocks = led.select("shingle", block.alias("block"), "set_id", "n", "bits", "shared", "at")
    a, b = blocks.alias("a"), blocks.alias("b")
    near = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.block") == F.col("b.block"))
                  & (F.col("a.set_id") > F.col("b.set_id")) & _may_link(share)).select(
        F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"), F.lit(False).alias("is_leader"))
    first = leaders.unionByName(near).groupBy("a", "b").agg(F.max("is_leader").alias("is_leader"))
    compared = written(_compare(first, sets), "first-pairs")
    groups = connected_components(compared.filter(_linked(F.col("common"), F.col("union"), share)).select("a", "b"))
    # Members of one list that are in different groups by now, unless their distances to one leader rule a link out.
    away = compared.filter("is_leader").select(F.col("a").alias("set_id"), F.col("b").alias("leader"),
                                               (1 - F.col("common") / F.col("union")).alias("away"))
    known = lists.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(away, "set_id", "left").select(
        "shingle", "set_id", "n", "bits", "shared", "at", F.coalesce("component", "set_id").alias("component"),
        F.coalesce("leader", "set_id").alias("leader"), F.coalesce("away", F.lit(0.0)).alias("away"))
    known = written(known, "grouped-lists")
    # The largest group of a list is ``main``; everything outside it is compared with the other groups.
    mixed = known.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("groups")).filter(
        "groups > 1").select("shingle", F.col("most.component").alias("main"))
    rest = known.join(mixed, "shingle")
    a, b = rest.filter("component <> main").alias("a"), rest.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                   & _may_link(share)
                   & ((F.col("a.leader") != F.col("b.leader"))
                      | (F.abs(F.col("a.away") - F.col("b.away")) <= 1 - share[0] / share[1] + 1e-6))).select(
        F.greatest("a.set_id", "b.set_id").alias("a"), F.least("a.set_id", "b.set_id").alias("b")).distinct()
    more = _compare(written(pairs, "set-pairs"), sets).filter(_linked(F.col("common"), F.col("union"), share))
    # The new links join whole groups, so only the groups' names need to be connected.
    name = groups.select("node", "component")
    ends = more.select("a", "b").join(name.toDF("a", "ca"), "a", "left").join(name.toDF("b", "cb"), "b", "left")
    bridges = connected_components(ends.select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")))
    joined = groups.join(bridges.toDF("component", "whole"), "component", "left").select(
        "node", F.coalesce("whole", "component").alias("component"))
    return joined.unionByName(bridges.join(groups.select("node"), "node", "left_anti"))


def similar_documents(docs: DataFrame, words: int = 5, share: tuple[int, int] = (80, 100), id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group the documents that are linked by similar shingle sets.

    A document's set holds its distinct runs of ``words`` words (between ASCII white
    space, A-Z as a-z), or its whole word sequence if that is shorter. Two documents
    link when ``share[1]`` * intersection >= ``share[0]`` * union. Shingles are
    compared by 64-bit hashes.

    Returns per row ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``
    (the smallest id reachable by links, itself included). Documents without words,
    or with a null text, have an empty set and link with nothing. Rows that repeat an
    id and text are copies of each other; a row without an id gets a null
    ``component_id`` unless it has similar documents with one. An empty table gives an
    empty result.
    """
    described = written(shingle_sets(docs, words, id_col, text_col), "shingle-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // SHINGLES_PER_BUCKET
    shared = _spread(docs, words, buckets, id_col, text_col).groupBy("bucket").applyInPandas(_shared(buckets), PACKED)
    sets = written(shared.groupBy("bucket").applyInPandas(
        _index(share), "set_id long, n long, shingles array<long>, bits array<long>, indexed int"), "indexed-sets")
    groups = linked_sets(sets, share)
    first = described.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    placed = first.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = placed.join(names, "component").select("set_id", "component_id")
    return described.join(by_set, "set_id", "left").select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group of similar documents, and their own columns."""
    groups = similar_documents(docs, id_col=id_col, text_col=text_col, **options)
    stay = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(stay, docs[id_col].cast("long").eqNullSafe(stay["doc_id"]), "left_semi")
