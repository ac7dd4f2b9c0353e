"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.text_arrays import with_columns


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(dictionary)
    words.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_dict_id=False)


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    middle: float = 0.0

    #: Text is compressed in blocks of so many bytes, so that the dictionary matters throughout.
    BLOCK = 1024

    def differences(self, texts: pa.Array) -> np.ndarray:
        """How much larger each text is with the bad dictionary, as a share of its larger
        size; 0 for null and empty texts."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        found = np.zeros(len(texts))
        for row, text in enumerate(texts):
            data = (text.as_py() or "").encode()
            sizes = [0, 0]
            for at in range(0, len(data), self.BLOCK):
                block = data[at : at + self.BLOCK]
                sizes[0] += len(good.compress(block))
                sizes[1] += len(bad.compress(block))
            found[row] = (sizes[1] - sizes[0]) / max(*sizes, 1)
        return found

    def scores(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (differences - self.middle), -30, 30)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    sample_docs: int = 3_000,
    passage_chars: int = 4_096,
    dictionary_bytes: int = 32_768,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """A model from labelled documents (label 1 good, 0 bad) for which ``learn`` holds.

    It is fitted on a bounded, hash-drawn sample: at most ``sample_docs`` documents of each
    label, of each a passage of at most ``passage_chars`` characters that begins at a
    hash-drawn place. Two thirds train the dictionaries, one third the score. Repeated texts
    count once. ``learn`` is a condition on ``id_col``. Little text serves as its own dictionary.
    Unless there are texts of both labels, the model gives every text the score 0.5.
    """
    marked = labels.where(learn & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    drawn = [
        marked.where(F.col("_label") == value).dropDuplicates(["_id"]).orderBy(F.xxhash64("_id")).limit(sample_docs)
        for value in (0, 1)
    ]
    room = F.greatest(F.char_length(text_col) - passage_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("_id"), room) + 1).cast("int")
    rows = (
        docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), F.col(id_col) == F.col("_id"))
        .where(F.char_length(text_col) > 0)
        .select("_label", F.substring(text_col, start, F.lit(passage_chars)).alias("text"), F.xxhash64("_id").alias("key"))
        .toPandas()
        .drop_duplicates("text")
        .sort_values("key")
    )
    texts = {value: rows.loc[rows["_label"] == value, "text"].tolist() for value in (0, 1)}
    if not all(texts.values()):
        return QualityModel(b" " * 8, b" " * 8)
    trained = {value: all_[: max(1, len(all_) * 2 // 3)] for value, all_ in texts.items()}
    model = QualityModel(_dictionary(trained[1], dictionary_bytes), _dictionary(trained[0], dictionary_bytes))
    held = {value: all_[len(trained[value]) :] or all_ for value, all_ in texts.items()}
    x = model.differences(pa.array(held[0] + held[1]))
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    model.slope, model.middle = _logistic(x, y)
    return model


def _dictionary(texts: list[str], size: int) -> bytes:
    blocks = [t[at : at + 512] for t in (text.encode() for text in texts) for at in range(0, len(t), 512)]
    if sum(map(len, blocks)) < 20 * size or len(blocks) < 100:
        return b"".join(blocks)[-size:].ljust(8)  # too little to choose from: the text itself
    return zstandard.train_dictionary(size, blocks).as_bytes()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits labels ``y`` best.

    Newton's method with halved steps. The labels are drawn in a little, as if each kind had been
    seen once more at odds with them, so separable labels have a finite best curve too.
    """
    scale = float(np.abs(x).max()) or 1.0
    inputs, w = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    y = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))

    def loss(w: np.ndarray) -> float:
        z = inputs @ w
        return float((np.logaddexp(0, z) - y * z).sum() + 1e-6 * w @ w)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        slope = inputs.T @ (p - y) + 2e-6 * w
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 2e-6 * np.eye(2), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    steep = max(float(w[0]), 1e-3)
    return steep / scale, -float(w[1]) * scale / steep


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, how likely the whole text is good (0 to 1).

    Null and empty texts get the score of a text that neither dictionary favours. A column of
    ``docs`` that is named ``score`` is replaced; ``keep`` names the columns to return.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {"score": shared.value.scores(shared.value.differences(batch.column(text_col)))}

    return with_columns(docs, {"score": "double"}, scored, keep)
