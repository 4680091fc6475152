"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A normalised text falls into chunks that no vocabulary piece can bridge: a run
of blanks and what follows it. Each chunk is encoded with an agenda of its
adjacent symbol pairs in the order of their scores, and the result is kept for
the next time the chunk occurs. Every chunk that is new to a batch is checked
against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "\u2581"  # stands for a space inside pieces
KNOWN_CHUNKS = 1_000_000  # chunks kept by one worker; the table starts anew beyond it
TEXTS_AT_ONCE = 256  # texts encoded and decoded together
_CODECS: dict = {}  # codecs of this worker by the digest of their model


class Codec:
    """Encoder and decoder for one model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        ids = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_byte(i)
                                              or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.pieces = {self.library.id_to_piece(i): i for i in ids}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = {i: self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)}
        bridged = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.pieces)
        self.chunks = re.compile(r"(?s).+" if bridged else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.known: dict[str, list[int]] = {}

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk: join the best-scored adjacent pair, leftmost on ties, until none is a piece."""
        symbols: list[str] = list(chunk)
        right = list(range(1, len(symbols) + 1))
        left = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(a: int, b: int) -> None:
            if a >= 0 and b < len(symbols):
                joined = symbols[a] + symbols[b]
                score = self.scores.get(joined)
                if score is not None:
                    heapq.heappush(agenda, (-score, a, b, joined))

        for a in range(len(symbols) - 1):
            propose(a, a + 1)
        while agenda:
            _, a, b, joined = heapq.heappop(agenda)
            if not symbols[a] or not symbols[b] or right[a] != b or symbols[a] + symbols[b] != joined:
                continue  # one side has since been joined to another symbol
            symbols[a], symbols[b] = joined, ""
            right[a] = right[b]
            if right[a] < len(symbols):
                left[right[a]] = a
            propose(left[a], a)
            propose(a, right[a])
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self.pieces.get(symbol)
            ids += [known] if known is not None else [self.bytes[x] for x in symbol.encode("utf-8")]
        return ids

    def learn(self, chunks: set[str]) -> None:
        """Encode new chunks and hold them against the library's answers."""
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > KNOWN_CHUNKS:
            self.known.clear()
            new = list(chunks)
        # The library puts one blank before a text, so a chunk goes in without its first blank.
        led = [c for c in new if c[0] == BLANK and len(c) > 1]
        for chunk, ids in zip(led, self.library.encode([c[1:] for c in led], num_threads=1), strict=True):
            own = self.merge(chunk)
            if own != ids:
                raise ValueError(f"encoding differs from the library for {chunk!r}: {own} and {ids}")
            self.known[chunk] = own
        for chunk in new:
            if chunk not in self.known:
                self.known[chunk] = self.merge(chunk)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts with the begin and end ids around them."""
        split = [self.chunks.findall(text) for text in self.library.normalize(texts)]
        self.learn(set(chain.from_iterable(split)))
        first, last, known = [self.library.bos_id()], [self.library.eos_id()], self.known.__getitem__
        return [[*first, *chain.from_iterable(map(known, chunks)), *last] for chunks in split]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


def _codec(model: bytes) -> Codec:
    """This worker's codec for a model."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = Codec(model)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every whole text with begin and end ids, then decode the ids again.

    Returns per row: ``doc_id``, ``ids`` (array of int; left out with
    ``with_ids=False``), ``n_tokens`` (all ids), ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded`` (left out likewise) and
    ``decoded_sha256`` (of the decoded text in UTF-8). Null and empty texts give
    the begin and end ids alone and decode to an empty text. Repeated rows each
    get a row; an empty table gives none; other columns are not read.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                ids = codec.encode(part["text"].tolist())
                decoded = codec.decode(ids)
                out = {"doc_id": part["doc_id"], "n_tokens": [len(x) for x in ids],
                       "ids_sha256": [hashlib.sha256(np.array(x, "<u4")).hexdigest() for x in ids],
                       "decoded_sha256": [hashlib.sha256(x.encode("utf-8")).hexdigest() for x in decoded]}
                yield pd.DataFrame(out | ({"ids": ids, "decoded": decoded} if with_ids else {}))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(encode, schema + (", ids array<int>, decoded string" if with_ids else ""))
