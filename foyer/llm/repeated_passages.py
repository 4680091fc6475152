"""Removal of passages that stand earlier in the corpus, word by word and exact.

A window of words can only be repeated if each shorter run inside it is. The search
starts with short runs and doubles their length; only windows whose runs are repeated
at one length are looked at again at the next one. On the levels below the full
window, one run stands for a whole window: the one with the smallest hash, which
equal windows share.

Documents are dealt into chunks of a few megabytes. A chunk sends each different hash
once, however often it holds it, so a passage that a third of all documents share
makes one entry a chunk. All levels read the same shuffled texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.llm.words import batches, mix, run_hashes, word_edges

WINDOW = 20  # words
SHORTEST = 8  # no level has shorter runs, unless the window itself is shorter
CHUNK_BYTES, CHUNK_DOCUMENTS = 8 << 20, 100_000
BUCKET_BYTES = 64 << 20  # text whose hashes make up one bucket, on average
MISSING = -(1 << 63)  # stands for a null id
ENTRIES = "bucket int, chunk int, hashes binary, ids binary, places binary"
ANSWERS = "chunk int, found binary"


def _levels(window: int) -> list[int]:
    """Run lengths from the shortest to the window; each at most doubles the one before."""
    out = [window]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _in_order(chunk: pd.DataFrame) -> pd.DataFrame:
    return chunk.assign(text=chunk["text"].fillna("")).sort_values(["doc_id", "text"], ignore_index=True)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words of each text."""
    parts = []
    for _, part in batches(texts):
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        first, end, counts = word_edges(part, data)
        parts.append((run_hashes(data, first, end), counts))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _joined(runs: np.ndarray, step: int) -> np.ndarray:
    """Hash of each run together with the one ``step`` words later (nothing follows the last ones)."""
    out = mix(runs)
    if 0 < step < len(runs):
        out[:-step] = mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + runs[step:])
    return out


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word."""
    done, out = 1, hashes
    while done < length:
        step = min(done, length - done)
        out, done = _joined(out, step), done + step
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values that start at each place."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        if step < len(out):
            out[:-step] = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _starts(counts: np.ndarray, length: int) -> np.ndarray:
    """Places where a run of ``length`` words fits into its text."""
    return np.flatnonzero(np.arange(counts.sum()) + length <= np.repeat(np.cumsum(counts), counts))


def _candidates(hashes: np.ndarray, counts: np.ndarray, window: int, length: int,
                elsewhere: np.ndarray) -> np.ndarray:
    """Starts of the windows whose standing run of ``length`` words is repeated, here or elsewhere."""
    starts = _starts(counts, window)
    runs = _runs(hashes, length)
    own, times = np.unique(runs[_starts(counts, length)], return_counts=True)
    repeated = np.union1d(own[times > 1], elsewhere)
    return starts[np.isin(_least(runs, window - length + 1)[starts], repeated)]


def _numbers(column: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype)


def _entries(window: int, length: int, before: int | None, buckets: int) -> Callable:
    """Function that gives a chunk's entries at one level, from the answers of the level ``before``."""
    def entries(chunk: pd.DataFrame, answers: pd.DataFrame | None = None) -> pd.DataFrame:
        chunk = _in_order(chunk)
        hashes, counts = _words(chunk["text"].tolist())
        starts = (_starts(counts, window) if before is None else
                  _candidates(hashes, counts, window, before, _numbers(answers["found"], np.uint64)))
        found = _least(_runs(hashes, length), window - length + 1)[starts]
        found, first = np.unique(found, return_index=True)
        bucket = (found >> np.uint64(33)).astype(np.int64) % buckets
        # In the order of the texts, ids repeat and compress well.
        order = np.lexsort((first, bucket))
        places = starts[first[order]]
        ids = np.repeat(chunk["doc_id"].to_numpy(np.int64), counts)[places]
        used, edges = np.unique(bucket[order], return_index=True)
        last = length == window

        def packed(values: np.ndarray) -> list[bytes]:
            return [part.tobytes() for part in np.split(values, edges[1:])][:len(used)]

        nothing = [b""] * len(used)
        return pd.DataFrame({
            "bucket": used, "chunk": [int(chunk["chunk"].iloc[0])] * len(used) if len(used) else [],
            "hashes": packed(found[order]), "ids": packed(ids) if last else nothing,
            "places": packed(places.astype(np.uint32)) if last else nothing})

    if before is None:
        return lambda chunk: entries(chunk)
    return lambda chunk, answers: entries(chunk, answers) if len(chunk) else pd.DataFrame(
        columns=["bucket", "chunk", "hashes", "ids", "places"])


def _answer(rows: pd.DataFrame, values: np.ndarray, hit: np.ndarray) -> pd.DataFrame:
    """The chosen values, sent back to the chunks that they came from."""
    ends = np.cumsum([len(h) // 8 for h in rows["hashes"]])
    found = [v[h].tobytes() for v, h in zip(np.split(values, ends[:-1]), np.split(hit, ends[:-1]))]
    return pd.DataFrame({"chunk": rows["chunk"], "found": found})


def _in_several_chunks(rows: pd.DataFrame) -> pd.DataFrame:
    hashes = _numbers(rows["hashes"], np.uint64)
    _, back, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return _answer(rows, hashes, times[back] > 1)


def _in_earlier_documents(rows: pd.DataFrame) -> pd.DataFrame:
    hashes, ids = _numbers(rows["hashes"], np.uint64), _numbers(rows["ids"], np.int64)
    order = np.lexsort((ids, hashes))
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    later = np.zeros(len(hashes), bool)
    later[order] = ~new
    return _answer(rows, _numbers(rows["places"], np.uint32), later)


def _kept_texts(texts: list[str], counts: np.ndarray, covered: np.ndarray) -> list[str]:
    """Words that aren't covered, joined by one space."""
    out, word = [], 0
    for _, part in batches(texts):
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        first, end, words = word_edges(part, data)
        stays = ~covered[word:word + len(first)]
        word += len(first)
        # Each word that stays takes one byte after it along, which becomes a space.
        change = np.zeros(len(data) + 1, np.int8)
        change[first[stays]] += 1
        change[end[stays] + 1] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        spaced = data.copy()
        spaced[end] = 32
        joined = spaced[inside].tobytes()
        sizes = np.concatenate([[0], np.cumsum(np.where(stays, end - first + 1, 0))])
        ends = np.concatenate([[0], np.cumsum(words)])
        edges = sizes[ends].tolist()
        out += [joined[a:max(a, b - 1)].decode("utf-8", "surrogatepass") for a, b in zip(edges, edges[1:])]
    return out


def _without_repeats(window: int) -> Callable:
    def remove(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(chunk):
            return pd.DataFrame(columns=["doc_id", "n_words", "n_removed", "kept_text"])
        chunk = _in_order(chunk)
        texts = chunk["text"].tolist()
        hashes, counts = _words(texts)
        starts = _starts(counts, window)
        _, first, back = np.unique(_runs(hashes, window)[starts], return_index=True, return_inverse=True)
        here = starts[first[back] != np.arange(len(starts))] if len(starts) else starts
        change = np.zeros(len(hashes) + 1, np.int64)
        for repeated in (here, _numbers(answers["found"], np.uint32).astype(np.int64)):
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + window, -1)
        covered = np.cumsum(change[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(covered)])
        ends = np.cumsum(counts)
        return pd.DataFrame({"doc_id": chunk["doc_id"], "n_words": counts, "n_removed": sums[ends] - sums[ends - counts],
                             "kept_text": _kept_texts(texts, counts, covered)})

    return remove


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    document. Runs are judged on the texts as given, so the first occurrence of
    each passage stays whole. Words are separated by ASCII white space and
    compared as they are written, by 64-bit hashes of the runs.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``
    (the words that stay, joined by one space).

    A null text counts as empty, a null id as smaller than all others. Of rows
    that repeat an id, the smaller text comes first. Other columns are not read.
    An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text_col)), F.count("*")).first()
    chunks = 1 + max((size[0] or 0) // CHUNK_BYTES, size[1] // CHUNK_DOCUMENTS)
    buckets = 1 + (size[0] or 0) // BUCKET_BYTES
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(MISSING))
    texts = docs.select(doc_id.alias("doc_id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(doc_id), F.lit(chunks)).cast("int").alias("chunk")).groupBy("chunk")
    answers, before = None, None
    for length in _levels(window):
        entries = _entries(window, length, before, buckets)
        found = (texts.applyInPandas(entries, ENTRIES) if answers is None
                 else texts.cogroup(answers.groupBy("chunk")).applyInPandas(entries, ENTRIES))
        answers = found.groupBy("bucket").applyInPandas(
            _in_earlier_documents if length == window else _in_several_chunks, ANSWERS)
        before = length
    kept = texts.cogroup(answers.groupBy("chunk")).applyInPandas(
        _without_repeats(window), "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(MISSING)))
