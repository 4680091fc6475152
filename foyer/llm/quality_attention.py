"""Text quality from attention over a document's passages.

Every passage of a text is described by shares of character classes and of
repeated words, and encoded by a small network. A gated attention layer weighs the
passages; the weighted sum is scored. Only labels of whole documents are needed:
the attention learns which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.llm.words import batches, word_hashes

PASSAGE_WORDS = 64
HIDDEN, GATE = 24, 12
LABELLED_DOCS = 8_000  # documents that a model is trained on, at most
EPOCHS, BATCH, RATE, DECAY = 40, 128, 0.01, 1e-4
GOOD = 0.7  # least score of a good document

# Character classes: each byte of a UTF-8 text belongs to one.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r", ".", ",", "!", "?",
            ";:", "'\"`", "-_", "|", "#", "$", "%", "&", "*", "()[]{}", "<>", "/\\", "=+~^@"]
_CLASS = np.full(256, len(_CLASSES), np.uint8)  # the rest of ASCII
for _number, _members in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _number
_CLASS[128:192] = len(_CLASSES) + 1  # later bytes of a letter outside ASCII
_CLASS[192:] = len(_CLASSES) + 2
N_CLASSES = len(_CLASSES) + 3
BACK = (1, 2, 3, 5, 8)  # words back at which a repeat counts
N_FEATURES = N_CLASSES + len(BACK) + 3


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the texts, and the number of passages of each text (at least one)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    hashes, first, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    starts_of_text = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    text = np.repeat(np.arange(len(texts)), passages)
    number = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    word = (ends - counts)[text] + number * PASSAGE_WORDS
    words = np.minimum(counts[text] - number * PASSAGE_WORDS, PASSAGE_WORDS)
    byte = np.where(number == 0, starts_of_text[text], np.append(first, 0)[np.minimum(word, len(first))])
    length = np.diff(np.append(byte, len(data)))
    out = np.zeros((len(text), N_FEATURES), np.float32)
    kinds = _CLASS[data].astype(np.int64)
    kinds += np.repeat(np.arange(len(text)), length) * N_CLASSES
    out[:, :N_CLASSES] = np.bincount(kinds, minlength=len(text) * N_CLASSES).reshape(-1, N_CLASSES)
    out[:, :N_CLASSES] /= np.maximum(length, 1)[:, None]
    before = np.arange(len(hashes)) - np.repeat(ends - counts, counts)  # words of the text before each word
    for at, back in enumerate(BACK):
        same = np.zeros(len(hashes) + 1)
        same[back:-1] = (hashes[back:] == hashes[:-back]) & (before[back:] >= back)
        out[:, N_CLASSES + at] = (np.append(np.cumsum(same), 0)[word + words - 1] - np.append(np.cumsum(same), 0)[
            np.maximum(word - 1, -1)]) / np.maximum(words, 1)
    out[:, -3] = np.log1p(words)
    out[:, -2] = length / (words + 1) / 10
    out[:, -1] = np.log1p(counts)[text] / 10
    return out, passages


def _softmax(scores: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Softmax within each document's run of passages."""
    raised = np.exp(scores - np.maximum.reduceat(scores, starts)[owner])
    return raised / np.add.reduceat(raised, starts)[owner]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        owner = np.repeat(np.arange(len(passages)), passages)
        starts = np.cumsum(passages) - passages
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        a = _softmax((t * g) @ w["weigh"], starts, owner)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"owner": owner, "starts": starts, "x": x, "h": h, "t": t, "g": g, "a": a, "z": z,
                "score": _sigmoid(z @ w["score"] + w["score_bias"])}

    def gradients(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(features, passages)
        error = (f["score"] - labels) / len(labels)
        dz = np.outer(error, w["score"])[f["owner"]]
        da = (dz * f["h"]).sum(axis=1)
        ds = f["a"] * (da - np.add.reduceat(f["a"] * da, f["starts"])[f["owner"]])
        dt = np.outer(ds, w["weigh"]) * f["g"] * (1 - f["t"] ** 2)
        dg = np.outer(ds, w["weigh"]) * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "encode_bias": dh.sum(axis=0), "attend": f["h"].T @ dt,
                "gate": f["h"].T @ dg, "weigh": (f["t"] * f["g"]).T @ ds, "score": f["z"].T @ error,
                "score_bias": np.array(error.sum())}


def train(features: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> AttentionModel:
    """Fit a model to documents (their passages' features) and their 0/1 labels with Adam."""
    random = np.random.default_rng(seed)
    every = np.concatenate(features) if features else np.zeros((1, N_FEATURES), np.float32)

    def start(*shape: int) -> np.ndarray:
        return random.normal(size=shape) / np.sqrt(shape[0])

    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 1e-3, {
        "encode": start(N_FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "attend": start(HIDDEN, GATE),
        "gate": start(HIDDEN, GATE), "weigh": start(GATE), "score": start(HIDDEN), "score_bias": np.array(0.0)})
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(features))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin:begin + BATCH]
            found = model.gradients(np.concatenate([features[i] for i in chosen]),
                                    np.array([len(features[i]) for i in chosen]), labels[chosen])
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for k, gradient in found.items():
                gradient = gradient + DECAY * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
                model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", most: int = LABELLED_DOCS) -> AttentionModel:
    """Train on at most ``most`` labelled documents, taken in the order of a hash of their ids.

    Rows of ``labels`` with a null id or label are left out. Without any labelled
    text, the model scores every text alike.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            for start, texts in batches(part["text"].tolist()):
                features, passages = passage_features(texts)
                cut = np.split(features, np.cumsum(passages)[:-1])
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[start:start + len(texts)],
                                    "label": part["label"].iloc[start:start + len(texts)],
                                    "features": [x.tobytes() for x in cut]})

    # The chosen labels are bounded by ``most``, so they can go to every task.
    rows = known.join(F.broadcast(chosen), "doc_id").mapInPandas(
        describe, "doc_id long, label double, features binary").toPandas().sort_values(["doc_id", "features"])
    features = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in rows["features"]]
    return train(features, rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of every row, from its whole text alone.

    A null or empty text is one passage without words and gets a score too.
    Repeated rows each get a row; an empty table gives none.
    """
    def score(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            for start, texts in batches(part["text"].tolist()):
                features, passages = passage_features(texts)
                yield pd.DataFrame({"doc_id": part["doc_id"].iloc[start:start + len(texts)],
                                    "score": model.forward(features, passages)["score"]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: AttentionModel, least: float = GOOD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with their own columns."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = []
        for _, part in batches(texts.tolist()):
            features, passages = passage_features(part)
            found.append(model.forward(features, passages)["score"])
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return docs.filter(score(F.col(text_col)) >= least)
