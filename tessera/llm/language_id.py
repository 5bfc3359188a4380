"""Language identification with a small convolutional network over bytes.

The network is trained with numpy where the job starts, on a bounded sample
of labelled texts, and then applied inside tasks to fixed-length windows that
cover every text.  It embeds bytes, runs filters of several widths over them,
keeps each filter's largest response in the window and ends in a softmax.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import small_batches
from tessera.llm.text_hashes import LOWER, text_bytes
from tessera.operators.joins import broadcast_if_small
from tessera.sources.steps import write_step

WINDOW = 128


def cut_windows(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes, the last of each filled up with spaces, and each window's text."""
    count = -(-np.diff(starts) // WINDOW)
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (starts[text] + number * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < starts[text + 1][:, None]
    return np.where(inside, LOWER[raw[np.minimum(at, len(raw) - 1)]] if len(raw) else 32, 32).astype(np.uint8), text


class ByteConvNet:
    """Byte embedding, filters of several widths, maximum over the window, softmax."""

    def __init__(self, labels: list[str], depth: int = 8, widths: tuple[int, ...] = (2, 3, 4), filters: int = 12,
                 seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        self.labels, self.depth, self.span = labels, depth, max(widths)
        self.embed = draw.normal(0, 0.5, (256, depth)).astype(np.float32)
        # Narrow filters are wide ones whose last rows stay zero, so one product serves all widths.
        self.mask = np.concatenate([np.repeat(np.arange(self.span) < w, depth)[:, None].repeat(filters, 1) for w in widths], 1)
        self.conv = (draw.normal(0, 0.3, self.mask.shape) * self.mask).astype(np.float32)
        self.bias = np.zeros(self.conv.shape[1], np.float32)
        self.out = draw.normal(0, 0.1, (self.conv.shape[1], len(labels))).astype(np.float32)
        self.out_bias = np.zeros(len(labels), np.float32)

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        seen = self.embed[windows].reshape(len(windows), -1)
        places = windows.shape[1] - self.span + 1
        return np.lib.stride_tricks.as_strided(
            seen, (len(windows), places, self.span * self.depth), (seen.strides[0], 4 * self.depth, 4), writeable=False)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        patches = np.ascontiguousarray(self._patches(windows)).reshape(-1, len(self.conv))
        return (patches @ self.conv).reshape(len(windows), -1, self.conv.shape[1])

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the labels for each window."""
        parts = [self._softmax(np.maximum(self._responses(windows[i:i + 256]).max(axis=1) + self.bias, 0))
                 for i in range(0, len(windows), 256)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.labels)), np.float32)

    def train(self, windows: np.ndarray, target: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01,
              seed: int = 1) -> None:
        """Gradient descent with Adam on the cross-entropy of the windows' labels."""
        names = ["embed", "conv", "bias", "out", "out_bias"]
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        draw, step = np.random.default_rng(seed), 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for i in range(0, len(order), batch):
                some, step = order[i:i + batch], step + 1
                x, y = windows[some], target[some]
                responses = self._responses(x)
                best = responses.argmax(axis=1)
                raw = np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.bias
                pooled = np.maximum(raw, 0)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (raw > 0)
                # Only the place of each filter's largest response passes an error back.
                patch = self._patches(x)[np.arange(len(x))[:, None], best]
                grads = {"out": pooled.T @ error, "out_bias": error.sum(0), "bias": back.sum(0),
                         "conv": np.einsum("nf,nfk->kf", back, patch) * self.mask, "embed": np.zeros_like(self.embed)}
                seen = x[np.arange(len(x))[:, None, None], best[:, :, None] + np.arange(self.span)]
                share = (back[:, :, None] * self.conv.T).reshape(*seen.shape, self.depth)
                np.add.at(grads["embed"], seen, share)
                for n in names:
                    first, second = moments[n]
                    first += 0.1 * (grads[n] - first)
                    second += 0.001 * (grads[n] ** 2 - second)
                    getattr(self, n)[...] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)


def train_language_model(labelled: DataFrame, per_language: int = 1000, text_col: str = "text",
                         lang_col: str = "lang") -> ByteConvNet | None:
    """Fit the network to about ``per_language`` texts of each language, 1,024 characters of each; None without any.

    The sample is drawn by a hash of the text, so it is the same on every run.
    Equal texts of a language count once, so copies do not crowd out others.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null and text <> ''")
    h = F.xxhash64("text")
    share = known.select("lang", h.alias("h")).distinct().groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    start = F.pmod(F.shiftright(h, 20), F.greatest(F.length("text") - 1024, F.lit(1))) + 1
    # Texts are cut before the join, and there are few languages, so no whole text is shuffled.
    sample = (known.select("lang", F.substring("text", start.cast("int"), F.lit(1024)).alias("part"), h.alias("h"))
              .join(broadcast_if_small(write_step(share, "shares")), "lang").where(F.pmod("h", F.lit(1_000_000)) < F.col("share") * 1_000_000)
              .groupBy("lang", "h").agg(F.min("part").alias("part"))
              .toArrow().sort_by([("h", "ascending"), ("lang", "ascending")]))
    if not sample.num_rows:
        return None
    names = sample.column("lang").to_pylist()
    model = ByteConvNet(sorted(set(names)))
    windows, text = cut_windows(*text_bytes(sample.column("part").combine_chunks()))
    model.train(windows, np.array([model.labels.index(n) for n in names])[text])
    return model


def predict_languages(docs: DataFrame, model: ByteConvNet | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``, the label with the highest mean probability over all windows.

    Texts that are NULL or have no letter get ``und`` and score 0, and so do
    all texts when there is no model.  Repeated rows are judged each for
    itself; an empty table gives an empty result; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            lettered = np.array([bool(model) and bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()])
            label, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            if lettered.any():
                raw, starts = text_bytes(texts)
                total, count = np.zeros((len(texts), len(model.labels))), np.zeros(len(texts))
                # A long text is read in parts of whole windows.
                pieces = [(raw, starts, slice(None))] if len(texts) > 1 else [
                    (raw[i:i + 2**21], np.array([0, len(raw[i:i + 2**21])]), slice(0, 1)) for i in range(0, len(raw), 2**21)]
                for part, edges, _ in pieces:
                    windows, text = cut_windows(part, edges)
                    np.add.at(total, text, model.predict(windows))
                    count += np.bincount(text, minlength=len(texts))
                mean = total[lettered] / count[lettered, None]
                label[lettered] = np.array(model.labels, object)[mean.argmax(axis=1)]
                score[lettered] = np.minimum(mean.max(axis=1), 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(label.tolist(), pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")
