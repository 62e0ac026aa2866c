"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length that together cover them wholly.
Filters of several widths slide over a window's bytes, each keeps its highest
response, and a softmax over these gives the languages' probabilities; a
text's probabilities are the mean over its windows, weighted by their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight.llm.words import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


def _byte_classes() -> np.ndarray:
    """Bytes in 64 classes: padding, letters without case, digits, white space, other ASCII, UTF-8 parts."""
    classes = np.full(256, 29, np.uint8)
    classes[97:123] = classes[65:91] = np.arange(1, 27)
    classes[48:58] = 27
    classes[[9, 10, 11, 12, 13, 32]] = 28
    classes[128:192] = 30 + (np.arange(128, 192) & 31)
    classes[192:] = 63
    classes[[194, 195]] = 62
    return classes


CLASSES = _byte_classes()


@dataclass
class ByteNetwork:
    """Filters by width (width, 64 classes, filters), and the softmax layer on their responses."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """The filters as sums over byte pairs, so that a response takes few lookups."""
        pair = lambda f, i: (f[i][:, None] + f[i + 1][None]).reshape(4096, -1)
        return [[pair(f, i) if i + 1 < len(f) else f[i] for i in range(0, len(f), 2)] for f in self.filters]

    def responses(self, codes: np.ndarray, tables: list[list[np.ndarray]]) -> list[np.ndarray]:
        """Per filter width the responses at each position: windows x positions x filters."""
        pairs = codes[:, :-1].astype(np.int32) * 64 + codes[:, 1:]
        found = []
        for width, parts in zip(WIDTHS, tables, strict=True):
            n = codes.shape[1] - width + 1
            total = parts[0].take(pairs[:, :n], axis=0, mode="clip")
            for i, part in enumerate(parts[1:], 1):
                total += part.take((pairs if len(part) == 4096 else codes)[:, 2 * i:2 * i + n], axis=0, mode="clip")
            found.append(total)
        return found

    def probabilities(self, codes: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        pooled = np.concatenate([_highest(r) for r in self.responses(codes, tables)], 1)
        return _softmax(np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias)


def _highest(x: np.ndarray) -> np.ndarray:
    """The maximum over the second axis, by halves: much faster than max() on short rows."""
    while x.shape[1] > 1:
        half = (x.shape[1] + 1) // 2
        x = np.maximum(x[:, :half], x[:, -half:])
    return x[:, 0]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def training_windows(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                     sample_docs: int = 4000, windows: int = 3) -> list[tuple[str, str]]:
    """(language, text window) pairs from about sample_docs rows, as many of each language where it has them.

    Rows are chosen by a hash of their key, so a rerun gets the same ones; a
    row gives some windows spread over its text. Only these reach the driver.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(lang) == name, sample_docs / len(counts) / n).otherwise(share)
    step = F.greatest(F.floor(F.length(text) / windows), F.lit(1))
    cuts = F.transform(F.sequence(F.lit(0), F.lit(windows - 1)),
                       lambda i: F.substring(F.col(text), (i * step + 1).cast("int"), F.lit(WINDOW)))
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.select(key, lang, cuts.alias("cuts")).collect()
    return [(r[1], cut) for r in sorted(rows, key=lambda r: (r[0], r[1])) for cut in r[2] if cut]


def train(samples: list[tuple[str, str]], epochs: int = 4, batch: int = 64, rate: float = 0.01,
          seed: int = 1) -> ByteNetwork | None:
    """Fit the network with Adam; None without samples."""
    if not samples:
        return None
    random = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in samples})
    target = np.array([languages.index(lang) for lang, _ in samples])
    codes = np.zeros((len(samples), WINDOW), np.uint8)
    for i, (_, cut) in enumerate(samples):
        raw = np.frombuffer(cut.encode("utf-8"), np.uint8)[:WINDOW]
        if i % 4 == 0:  # short texts are to be known too
            raw = raw[:random.integers(8, WINDOW)]
        codes[i, :len(raw)] = CLASSES[raw]
    net = ByteNetwork(languages, [random.normal(0, 0.1, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(FILTERS * len(WIDTHS), np.float32),
                      random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps, lanes = 0, np.arange(FILTERS)
    for _ in range(epochs):
        order = random.permutation(len(samples))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = codes[rows]
            responses = net.responses(x, net.tables())
            peaks = [r.argmax(1) for r in responses]
            pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0]
                                     for r, p in zip(responses, peaks, strict=True)], 1) + net.bias
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ net.dense + net.dense_bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (pooled > 0)
            slopes = []
            for k, (f, peak) in enumerate(zip(net.filters, peaks, strict=True)):
                slope = np.zeros_like(f)
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(f)):
                    np.add.at(slope[i], (np.take_along_axis(x, peak + i, 1), lanes[None]), part)
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            steps += 1
            for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return net


def classify(texts: pa.Array, net: ByteNetwork) -> tuple[np.ndarray, np.ndarray]:
    """Each text's most probable language (its place in the network's list) and that probability."""
    tables, best, score = net.tables(), [], []
    for _, data, offsets in text_blocks(texts):
        sizes = np.diff(offsets)
        counts = np.maximum(-(-sizes // WINDOW), 1)
        row = np.repeat(np.arange(len(sizes)), counts)
        begin = offsets[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
        held = np.minimum(offsets[1:][row] - begin, WINDOW)
        codes = np.append(CLASSES[data], np.zeros(WINDOW, np.uint8))
        total = np.zeros((len(sizes), len(net.languages)))
        for i in range(0, len(row), 16):
            part = slice(i, i + 16)
            window = codes[begin[part, None] + np.arange(WINDOW)]
            window[np.arange(WINDOW) >= held[part, None]] = 0
            np.add.at(total, row[part], net.probabilities(window, tables) * np.maximum(held[part, None], 1))
        total /= total.sum(1, keepdims=True)
        best.append(total.argmax(1))
        score.append(total.max(1))
    return (np.concatenate(best), np.concatenate(score)) if best else (np.zeros(0, int), np.zeros(0))


def predicted_language(text: str, net: ByteNetwork | None) -> Column:
    """A struct of the predicted language and its probability for a text column.

    A null text or one without a letter gets ``und`` and 0, as does every text if nothing was learned.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    names = pa.array(net.languages)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = classify(texts, net)
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score, pa.float64())],
                                          names=["lang", "score"])

    once = predict.asNondeterministic()  # else a filter on the result has the network run twice
    return F.when(F.col(text).rlike(r"\p{L}"), once(F.col(text))).otherwise(unknown)


def identify_documents(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    The network learns from documents with a language whose id isn't held
    out; a quarter of the ids, by checksum, is held out to measure accuracy.
    Returns doc_id, held_out, lang_pred and score.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    net = train(training_windows(docs.where(~F.col("held_out"))))
    found = docs.select("doc_id", "held_out", predicted_language("text", net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
