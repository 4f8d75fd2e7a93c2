"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every
position a probability for each language; a document's probabilities are the
means over all its positions.  Texts are read whole, as windows of a fixed
length that are processed side by side.

It is trained in numpy by backpropagation through time, on windows drawn from a
bounded number of labelled documents per language.  Its few thousand weights
travel to the tasks with the function that applies them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 64
#: Windows processed side by side.
BLOCK = 2048
PADDING = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights by direction (forward, backward); gates stand in the order update, reset, candidate."""

    languages: list[str]
    inputs: np.ndarray  # 2 x 256 x 3 hidden
    states: np.ndarray  # 2 x hidden x 3 hidden
    output: np.ndarray  # 2 x hidden x languages
    bias: np.ndarray  # languages

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> Network:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        return cls(
            languages, normal(2, 256, 3 * hidden, scale=0.3), normal(2, hidden, 3 * hidden, scale=hidden**-0.5),
            normal(2, hidden, len(languages), scale=hidden**-0.5), np.zeros(len(languages), np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.output, self.bias]

    def read(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Probabilities (position, window, language) for ``windows`` (window, position).

        ``keep`` gathers what backpropagation needs of each step.
        """
        n, length = windows.shape
        hidden = self.states.shape[1]
        scores = np.broadcast_to(self.bias, (length, n, len(self.languages))).copy()
        columns = np.ascontiguousarray(windows.T)
        for way, steps in ((0, range(length)), (1, range(length - 1, -1, -1))):
            state = np.zeros((n, hidden), np.float32)
            for t in steps:
                given = self.inputs[way].take(columns[t], axis=0)
                own = state @ self.states[way]
                gates = _sigmoid(given[:, : 2 * hidden] + own[:, : 2 * hidden])
                update, reset = gates[:, :hidden], gates[:, hidden:]
                candidate = np.tanh(given[:, 2 * hidden :] + reset * own[:, 2 * hidden :])
                after = state + update * (candidate - state)
                if keep is not None:
                    keep.append((way, t, state, update, reset, candidate, own[:, 2 * hidden :], after))
                state = after
                scores[t] += state @ self.output[way]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the positions that aren't padding, and its gradient by weight."""
        hidden, steps = self.states.shape[1], []
        found = self.read(windows, steps)
        real = (windows.T != PADDING).astype(np.float32)
        real /= max(1.0, real.sum())
        rows = np.arange(len(labels))
        loss = -float((np.log(found[:, rows, labels] + 1e-9) * real).sum())
        error = found.copy()
        error[:, rows, labels] -= 1
        error *= real[:, :, None]
        by_inputs, by_states, by_output = (np.zeros_like(w) for w in (self.inputs, self.states, self.output))
        back = None
        changes: list[tuple[np.ndarray, np.ndarray]] = []
        for way, t, before, update, reset, candidate, own, after in reversed(steps):
            if back is None or t == (windows.shape[1] - 1 if way == 0 else 0):
                back = np.zeros_like(before)  # the last step of this direction
            by_output[way] += after.T @ error[t]
            back = back + error[t] @ self.output[way].T
            to_candidate = back * update * (1 - candidate**2)
            to_update = back * (candidate - before) * update * (1 - update)
            to_reset = to_candidate * own * reset * (1 - reset)
            to_states = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
            by_states[way] += before.T @ to_states
            np.add.at(by_inputs[way], windows[:, t], np.concatenate([to_update, to_reset, to_candidate], axis=1))
            back = back * (1 - update) + to_states @ self.states[way].T
        return loss, [by_inputs, by_states, by_output, error.sum(axis=(0, 1))]


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into padded windows, and each text's number of windows."""
    padded = [t + bytes(-len(t) % WINDOW) for t in texts]
    joined = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
    return joined, np.array([len(t) // WINDOW for t in padded])


def train(texts: list[str], labels: list[str], hidden: int = 8, rounds: int = 250, batch: int = 256, seed: int = 1) -> Network:
    """A network fitted to labelled texts; every language is drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = Network.fresh(languages, hidden, rng)
    own = [as_windows([t.encode("utf-8", "replace") for t, x in zip(texts, labels) if x == name])[0] for name in languages]
    own = [w if len(w) else np.zeros((1, WINDOW), np.uint8) for w in own]
    speed, size = [np.zeros_like(w) for w in network.weights()], [np.zeros_like(w) for w in network.weights()]
    for step in range(1, rounds + 1):
        target = rng.integers(len(languages), size=batch)
        windows = np.stack([own[k][rng.integers(len(own[k]))] for k in target])
        _, gradient = network.gradients(windows, target)
        rate = 0.02 * (1 - step / (rounds + 1))
        for w, g, m, v in zip(network.weights(), gradient, speed, size):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def train_on(docs: DataFrame, per_language: int = 150, **options: int) -> Network | None:
    """A network for the ``lang`` values of ``docs``, or None if no row has one with a text.

    Learns from at most ``per_language`` documents of each language, those with
    the smallest hash of their ``doc_id``; only these reach Spark's driver.
    """
    labelled = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    ids = ids.select("doc_id").distinct()
    rows = labelled.join(F.broadcast(ids), "doc_id", "left_semi").select("lang", "text").orderBy("lang", "text").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows], **options) if rows else None


def classify(network: Network | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its mean probability; ``und`` and 0 without any letter."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    chosen = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if network else []
    if not chosen:
        return names, scores
    windows, counts = as_windows([texts[i].encode("utf-8", "replace") for i in chosen])
    sums = []
    for start in range(0, len(windows), BLOCK):
        part = windows[start : start + BLOCK]
        sums.append(np.einsum("twl,wt->wl", network.read(part), (part != PADDING).astype(np.float32)))
    by_text = np.add.reduceat(np.concatenate(sums).astype(np.float64), np.cumsum(counts) - counts, axis=0)
    by_text /= by_text.sum(axis=1, keepdims=True)
    for i, best, score in zip(chosen, by_text.argmax(axis=1), by_text.max(axis=1)):
        names[i], scores[i] = network.languages[best], min(1.0, score)
    return names, scores


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if there was nothing to learn from.  Columns of these names that
    ``docs`` already has are replaced; repeated rows get the same answer.
    """

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        names, scores = classify(network, list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.drop("lang_pred", "score").withColumn("_found", of("text"))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose text is in some language.

    Without any label there are no languages to tell apart, and every text with a letter stays.
    """
    network = train_on(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify(docs, network)
    return named.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)
