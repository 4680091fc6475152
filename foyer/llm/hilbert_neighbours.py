"""Approximate nearest neighbours from several shifted space-filling curves.

Each curve projects the vectors to a few dimensions, shifts them and puts them
in the order of a Hilbert curve, where near vectors tend to be close. Every
order is cut into runs of equal size. A query is compared with the vectors of
its own run and of the neighbouring ones; the answers of all curves are merged
and ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.llm.common import written

CURVES = 24
DIMENSIONS = 8  # of each projection
BITS = 6  # of each coordinate on the curve
RUNS = 64  # a query sees its run and the ones next to it, so at least 2 / RUNS of each order
RUN_PER_ANSWER = 4  # a run holds at least so many vectors for each answer asked for
VECTORS_PER_BLOCK = 20_000  # most vectors compared in one task at a time, on average
SEED = 7


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below 2 ** bits (one point a row)."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flips) >> level) & 1)
    return index


def curve_keys(vectors: np.ndarray, ids: np.ndarray, curve: int, centre: np.ndarray, spread: float) -> np.ndarray:
    """Key of each vector on one curve; the last bits come from the id, so equal vectors spread over runs."""
    random = np.random.default_rng([SEED, curve])
    size = vectors.shape[1]
    axes = np.linalg.qr(random.normal(size=(size, min(DIMENSIONS, size))))[0]
    placed = ((vectors - centre) @ axes) / (6 * spread) + 0.5  # three deviations to each side
    shifted = (np.clip(placed, 0, 1) + random.random(axes.shape[1])) / 2
    cells = np.minimum(shifted * 2 ** BITS, 2 ** BITS - 1).astype(np.int64)
    last = ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
    return (hilbert_index(cells, BITS) << 12) | last


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors without null or non-finite components that aren't all zero, as arrays of double."""
    values = F.col(vector_col).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound
        & F.exists("vector", lambda x: x != 0))


def _compare(nearest: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(known) and len(asked):
            vectors, ids = np.stack(known["vector"].to_numpy()), known["vec_id"].to_numpy(np.int64)
            lengths = (vectors ** 2).sum(axis=1)
            for start in range(0, len(asked), 256):
                part = asked.iloc[start:start + 256]
                queries = np.stack(part["vector"].to_numpy())
                about = lengths - 2 * queries @ vectors.T + (queries ** 2).sum(axis=1)[:, None]
                for query_id, query, row in zip(part["vec_id"], queries, about, strict=True):
                    row[ids == query_id] = np.inf
                    k = min(nearest, len(row)) - 1
                    limit = np.partition(row, k)[k]  # ties and rounding stay in until the exact ranking
                    near = np.flatnonzero(row <= limit + 1e-9 * (1 + abs(limit))) if np.isfinite(limit) \
                        else np.flatnonzero(np.isfinite(row))
                    score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:nearest]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                              "score": pd.Series(dtype="float64")})
        return pd.concat(found) if found else empty

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", curves: int = CURVES) -> DataFrame:
    """The ``nearest`` vectors found for each query, by Euclidean distance in double precision.

    ``queries`` has the same columns as ``vectors``; a query's own id is no
    answer. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), ties to the smaller id. With fewer other vectors than asked for,
    all of them come back.

    Rows whose id or vector is null, and vectors that are zero or hold null or
    non-finite components, take no part. All vectors must have one length. Of
    equal vectors only the smallest ids can be answers, and only they are
    indexed. A row that repeats id and vector counts once. Empty tables give an
    empty result.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    sound = usable(vectors, id_col, vector_col).withColumn("copy", F.dense_rank().over(same)).filter(
        F.col("copy") <= nearest + 1).drop("copy").distinct()
    indexed = written(sound, "vectors")
    asked = written(usable(queries, id_col, vector_col).dropDuplicates(["vec_id"]), "vector-queries")
    stats = indexed.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.avg("x").alias("mean"), F.var_pop("x").alias("variance"), F.count("*").alias("n")).orderBy("at").collect()
    centre = np.array([r["mean"] for r in stats])
    spread = float(np.sqrt(np.mean([r["variance"] for r in stats]))) if stats else 1.0
    total = stats[0]["n"] if stats else 0
    finer = max(1, -(-total // (RUNS * VECTORS_PER_BLOCK)))  # blocks in one run
    blocks = max(2, min(RUNS, total // (RUN_PER_ANSWER * nearest))) * finer

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix, ids = np.stack(batch["vector"].to_numpy()), batch["vec_id"].to_numpy(np.int64)
                for curve in range(curves):
                    yield pd.DataFrame({"curve": curve, "key": curve_keys(matrix, ids, curve, centre, spread or 1.0),
                                        "vec_id": ids, "vector": batch["vector"]})

    schema = "curve int, key long, vec_id long, vector array<double>"
    on_curves = indexed.mapInPandas(keyed, schema)
    cuts = {r["curve"]: np.array(r["cuts"]) for r in on_curves.groupBy("curve").agg(F.percentile_approx(
        "key", [i / blocks for i in range(1, blocks)], 20 * blocks).alias("cuts")).collect()}

    def in_blocks(reach: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Give each vector its block, and each query also the blocks within ``reach``."""
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in keyed(batches):
                curve = int(batch["curve"].iloc[0])
                own = np.searchsorted(cuts[curve], batch["key"].to_numpy())
                for step in range(-reach, reach + 1):
                    block = own + step
                    there = (block >= 0) & (block < blocks)
                    yield batch[there].assign(block=block[there])[["curve", "block", "vec_id", "vector"]]
        return place

    placed = "curve int, block int, vec_id long, vector array<double>"
    near = indexed.mapInPandas(in_blocks(0), placed).groupBy("curve", "block").cogroup(
        asked.mapInPandas(in_blocks(finer), placed).groupBy("curve", "block")).applyInPandas(
        _compare(nearest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
