"""Language identification from averaged subword embeddings.

A text is the average of one small vector for each of its short byte runs, looked
up by hash, and a softmax layer turns the average into language probabilities.
Vectors and layer are trained together by stochastic gradient descent on a sample
of labelled documents.  A temperature fitted on held-back rows makes the top
probability mean what it says, so a text can be rejected below a given confidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from buildscope.llm.corpus import read_corpus, small_or_shuffled, stored
from buildscope.llm.text import byte_values, mix64, text_blocks

BUCKETS = 4096
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)
#: Expected number of labelled documents in the training sample, over all languages.
SAMPLE_ROWS = 3000
#: Texts whose calibrated top probability is lower are rejected.
MIN_CONFIDENCE = 0.5


@dataclass
class LanguageModel:
    """``weights`` has a row for each hash bucket and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def subword_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the share of each hash bucket among its subwords; A-Z read as a-z."""
    texts = len(offsets) - 1
    values = byte_values(17, lower=True)[data]
    owner = np.repeat(np.arange(texts) * BUCKETS, np.diff(offsets))
    counts = np.zeros(texts * BUCKETS, dtype=np.int64)
    for size in SUBWORD_BYTES:
        if len(data) < size:
            continue
        last = len(data) - size + 1
        runs = np.full(last, size, dtype=np.uint64)
        for j in range(size):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + values[j:j + last]
        inside = owner[:last] == owner[size - 1:]
        slots = owner[:last] + (mix64(runs) % np.uint64(BUCKETS)).astype(np.int64)
        counts += np.bincount(slots[inside], minlength=len(counts))
    counts = counts.reshape(texts, BUCKETS)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    top = np.exp(scores - scores.max(axis=1, keepdims=True))
    return top / top.sum(axis=1, keepdims=True)


def fit_language_model(shares: np.ndarray, labels: np.ndarray, languages: list[str],
                       epochs: int = 30, rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Train on rows of subword shares with integer labels; a fifth fits the temperature."""
    rng = np.random.default_rng(seed)
    scale = np.float32(np.sqrt(BUCKETS))
    order = rng.permutation(len(labels))
    held = order[:len(order) // 5] if len(order) >= 50 else order
    train = order[len(order) // 5:] if len(order) >= 50 else order
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        shuffled = rng.permutation(train)
        for at in range(0, len(shuffled), 32):
            rows = shuffled[at:at + 32]
            inputs = shares[rows] * scale
            hidden = inputs @ vectors
            error = (_softmax(hidden @ layer + bias) - truth[rows]) / np.float32(len(rows))
            back = error @ layer.T
            layer -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            vectors -= step * (inputs.T @ back)
    weights = (vectors * scale) @ layer
    scores = (shares[held] @ weights + bias).astype(np.float64)
    right = (scores.argmax(axis=1) == labels[held]).sum()
    # the mean confidence is brought to the share of right answers, counted with one
    # more right and one more wrong row, as a finite sample never proves certainty
    low, high = 0.01, 1000.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        sure = _softmax(scores / middle).max(axis=1).mean() > (right + 1) / (len(held) + 2)
        low, high = (middle, high) if sure else (low, middle)
    return LanguageModel(languages, weights, bias, high)


def _packed_shares(text: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in text_blocks(text, rows=256):
        out += [row.tobytes() for row in subword_shares(data, offsets)]
    return pa.array(out, pa.binary())


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on ``labelled(doc_id, text, lang)``.

    Only a sample of about ``sample_rows`` rows reaches the driver, drawn by a hash
    of doc_id so that each language gives about as many rows.  Null labels and
    null texts are left out; without any labelled row there is no model (None).
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    languages = sizes.count()
    if not languages:
        return None
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = (rows.join(small_or_shuffled(sizes), "lang")
             .where(chance * F.col("n") < sample_rows / languages)
             .select("lang", F.arrow_udf(_packed_shares, "binary")("text").alias("shares"))).toArrow()
    names = sorted(set(drawn["lang"].to_pylist()))
    if not names:
        return None
    shares = np.frombuffer(b"".join(drawn["shares"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    number = {name: i for i, name in enumerate(names)}
    labels = np.array([number[x] for x in drawn["lang"].to_pylist()])
    # rows arrive in any order; a fixed one makes the training repeatable
    order = np.lexsort((shares @ np.linspace(1, 2, BUCKETS, dtype=np.float32), labels))
    return fit_language_model(shares[order], labels[order], names)


def predict_language(model: LanguageModel | None, text: Column) -> Column:
    """Struct (language, score) for each text, from the whole text and nothing else.

    ``und`` with score 0 stands for a null text, one without a letter, and for
    every text if there is no model.
    """
    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("language string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, _, data, offsets in text_blocks(texts, rows=256):
            logits = subword_shares(data, offsets) @ model.weights + model.bias
            chances = _softmax(logits.astype(np.float64) / model.temperature)
            names += [model.languages[i] for i in chances.argmax(axis=1)]
            scores += chances.max(axis=1).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    guess = classify(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), guess).otherwise(unknown)


def _held_out() -> Column:
    """A fixed quarter of the documents, never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a quarter held out of the training.

    accepted is false where the calibrated confidence is too low to tell.
    """
    docs = read_corpus(spark, root, "documents")
    model = train_language_model(docs.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"),
                        predict_language(model, F.col("text")).alias("guess"))
            .select("doc_id", "held_out", F.col("guess.language").alias("lang_pred"),
                    F.col("guess.score").alias("score"),
                    (F.col("guess.score") >= MIN_CONFIDENCE).alias("accepted")))


def keep_known_languages(docs: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Drop the rows whose language can't be told; all columns stay as they are.

    The model learns from the table's own labels.  Null texts and texts without
    letters go; if no row has a label, every row stays.
    """
    model = train_language_model(docs.where(~_held_out()))
    if model is None:
        return docs
    return docs.where(predict_language(model, docs["text"])["score"] >= min_confidence)
