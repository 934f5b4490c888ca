"""Toxicity scores from a small convolutional network over word hashes, trained with numpy.

A word is known by a 32-bit hash that leads to its embedding.  Filters of one, two and three
words slide over the text, the largest response of each filter is kept, and a logistic unit
turns these into a score.  The score is shifted by a threshold for the language of the text,
which is told from its function words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelake.llm.common import map_texts, packed, plain_words, read_table, unpacked

#: Frequent words that tell the languages apart.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "is", "that", "with"],
    "de": ["der", "die", "und", "das", "ist", "nicht", "von"],
    "fr": ["le", "les", "des", "et", "une", "du", "est"],
    "es": ["el", "los", "las", "y", "del", "un", "por"],
}
#: A score from which a text counts as toxic, whatever its language.
TOXIC_FROM = 0.7
WIDTHS = (1, 2, 3)
#: Words that are looked at together while a text is scored.
WORDS_AT_ONCE = 1 << 17


def word_hashes(text: bytes) -> np.ndarray:
    words = plain_words(text)
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


@dataclass
class ToxicityModel:
    """Trained weights.  Row 0 of the embeddings is for unknown words and stays zero."""

    hashes: np.ndarray  # sorted; word i has row i + 1
    embeddings: np.ndarray
    kernels: list[np.ndarray]  # for each width: (offset, dimension, filter)
    biases: list[np.ndarray]
    output: np.ndarray
    languages: np.ndarray  # for each row: language + 1, or 0
    thresholds: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of the words, with room for the widest filter at the end."""
        if not len(self.hashes):
            return np.zeros(len(hashes) + WIDTHS[-1], np.int64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.append(np.where(self.hashes[place] == hashes, place + 1, 0), np.zeros(WIDTHS[-1], np.int64))

    def responses(self) -> list[list[np.ndarray]]:
        """What each word adds to each filter, for each width and offset."""
        return [[(self.embeddings @ part).astype(np.float32) for part in kernel] for kernel in self.kernels]

    def logit(self, rows: np.ndarray, responses: list[list[np.ndarray]]) -> float:
        """The output for one text, before its threshold; every word takes part."""
        total = max(len(rows) - WIDTHS[-1], 1)
        best = [np.full(len(bias), -np.inf, np.float32) for bias in self.biases]
        for start in range(0, total, WORDS_AT_ONCE):
            size = min(WORDS_AT_ONCE, total - start)
            for i, parts in enumerate(responses):
                sums = parts[0][rows[start : start + size]]
                for offset, part in enumerate(parts[1:], 1):
                    sums = sums + part[rows[start + offset : start + offset + size]]
                best[i] = np.maximum(best[i], sums.max(axis=0))
        pooled = np.concatenate([np.maximum(b + bias, 0) for b, bias in zip(best, self.biases)])
        return float(pooled @ self.output[:-1] + self.output[-1])

    def language(self, rows: np.ndarray) -> int:
        return int(np.bincount(self.languages[rows], minlength=len(FUNCTION_WORDS) + 1)[1:].argmax())

    def score(self, text: bytes, responses: list[list[np.ndarray]]) -> float:
        """Between 0 and 1; ``TOXIC_FROM`` stands for the threshold of the text's language."""
        rows = self.rows(word_hashes(text))
        above = self.logit(rows, responses) - self.thresholds[self.language(rows)] + np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        return float(1 / (1 + np.exp(-np.clip(above, -50, 50))))


def train(texts: list[np.ndarray], toxic: np.ndarray, dimensions: int = 8, filters: int = 8, min_docs: int = 3, epochs: int = 6, seed: int = 7) -> ToxicityModel:
    """Fit the network to word hashes of labelled texts; a fifth of them sets the thresholds.

    Words in fewer than ``min_docs`` texts stay unknown.  Embeddings start from the log odds
    of the labels in one dimension and from noise in the others.  With only one label, or no
    texts, every text gets the same low score.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held = np.zeros(len(texts), bool)
    held[order[: len(texts) // 5]] = True
    fitted = np.flatnonzero(~held)

    distinct = [np.unique(texts[i]) for i in fitted]
    cues = np.array([[xxhash.xxh32_intdigest(w) for w in words] for words in FUNCTION_WORDS.values()], np.uint32)
    seen, counts = np.unique(np.concatenate([*distinct, np.zeros(0, np.uint32)]), return_counts=True)
    hashes = np.union1d(seen[counts >= min_docs], cues.ravel())
    languages = np.zeros(len(hashes) + 1, np.int64)
    for i, own in enumerate(cues):
        languages[np.searchsorted(hashes, own) + 1] = i + 1

    kernels = [rng.normal(0, 0.3, (width, dimensions, filters)) for width in WIDTHS]
    for kernel in kernels:
        kernel[:, 0] = np.abs(kernel[:, 0]) * np.where(np.arange(filters) % 2, -1, 1)
    model = ToxicityModel(hashes, rng.normal(0, 0.05, (len(hashes) + 1, dimensions)), kernels, [np.zeros(filters) for _ in WIDTHS], np.append(np.tile(np.where(np.arange(filters) % 2, -0.1, 0.3), len(WIDTHS)), -2.0), languages, np.zeros(len(FUNCTION_WORDS)))
    rows = [model.rows(text) for text in texts]
    with_label = [np.bincount(np.concatenate([*(np.unique(rows[i]) for i in fitted if toxic[i] == label), [0]]), minlength=len(hashes) + 1) for label in (0, 1)]
    totals = [max((toxic[fitted] == label).sum(), 1) for label in (0, 1)]
    model.embeddings[:, 0] = np.log((with_label[1] + 0.5) / (totals[1] + 1)) - np.log((with_label[0] + 0.5) / (totals[0] + 1))
    model.embeddings[0] = 0
    if len(set(toxic[fitted])) < 2:
        model.output[:], model.output[-1] = 0, -5
        return model

    weight = np.where(toxic == 1, totals[0] / totals[1], 1.0) ** 0.5
    weights = [model.embeddings, model.output, *model.kernels, *model.biases]
    past = [np.full_like(w, 1e-3) for w in weights]
    for epoch in range(epochs):
        for start in range(0, len(fitted), 32):
            some = rng.permutation(fitted)[:32] if start == 0 else fitted[start : start + 32]
            grads = _gradients(model, [rows[i] for i in some], toxic[some], weight[some])
            for w, g, p in zip(weights, grads, past):
                where = np.flatnonzero(g.any(axis=tuple(range(1, g.ndim)))) if g.ndim > 1 else slice(None)
                p[where] += g[where] ** 2
                w[where] -= 0.05 * g[where] / np.sqrt(p[where])
        rng.shuffle(fitted)
    model.embeddings[0] = 0

    responses = model.responses()
    check = np.flatnonzero(held)
    logits = np.array([model.logit(rows[i], responses) for i in check])
    spoken = np.array([model.language(rows[i]) for i in check])
    overall = _threshold(logits, toxic[check], 0.0)
    model.thresholds = np.array([_threshold(logits[spoken == i], toxic[check][spoken == i], overall) for i in range(len(FUNCTION_WORDS))])
    return model


def _gradients(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss; only the words that a filter responds to most take part."""
    flat, starts = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
    pooled, places = [], []
    for kernel, bias in zip(model.kernels, model.biases):
        total = len(flat) - len(kernel) + 1
        sums = sum(model.embeddings[flat[i : i + total]] @ part for i, part in enumerate(kernel))
        place = np.stack([a + sums[a : max(b - WIDTHS[-1], a + 1)].argmax(axis=0) for a, b in zip(starts, starts[1:])])
        places.append(place)
        pooled.append(np.maximum(np.take_along_axis(sums, place, 0) + bias, 0))
    features = np.concatenate([*pooled, np.ones((len(rows), 1))], axis=1)
    error = (1 / (1 + np.exp(-features @ model.output)) - toxic) * weight / len(rows)
    back = error[:, None] * model.output[:-1] * (features[:, :-1] > 0)
    embeddings, kernels, biases = np.zeros_like(model.embeddings), [], []
    for kernel, place, own in zip(model.kernels, places, np.split(back, len(WIDTHS), axis=1)):
        biases.append(own.sum(axis=0))
        grads = np.zeros_like(kernel)
        for i, part in enumerate(kernel):
            words = flat[place + i]
            grads[i] = np.einsum("bf,bfd->df", own, model.embeddings[words])
            np.add.at(embeddings, words, own[..., None] * part.T)
        kernels.append(grads)
    embeddings[0] = 0
    return [embeddings, error @ features, *kernels, *biases]


def _threshold(logits: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The middle of the gap between neighbouring outputs that makes the fewest errors."""
    if toxic.sum() < 5 or (toxic == 0).sum() < 5:
        return default
    order = np.argsort(logits)
    z, y = logits[order], toxic[order]
    errors = np.cumsum(y)[:-1] + (y == 0)[::-1].cumsum()[::-1][1:]
    best = np.flatnonzero(errors == errors.min())
    middle = best[len(best) // 2]
    return float((z[middle] + z[middle + 1]) / 2)


def held_out(doc_id) -> F.Column:
    """Every third document by a checksum of its doc_id; their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most_of_each: int = 4000, most_words: int = 5000) -> ToxicityModel:
    """Train on up to ``most_of_each`` toxic and as many clean labelled documents.

    Only word hashes of these bounded samples reach Spark's driver; documents of over
    ``most_words`` words are left out of the sample, though not of the scoring.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_of_each) for label in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        words = [word_hashes(text) for text in texts]
        return {"words": pa.array([w.tobytes() if len(w) <= most_words else None for w in words], pa.binary())}

    rows = map_texts(chosen, work, "words binary", ["doc_id", "toxic"]).where("words is not null").toPandas().sort_values("doc_id")
    return train([np.frombuffer(words, np.uint32) for words in rows["words"]], rows["toxic"].to_numpy(np.int64))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """document (the input row), doc_id and score, from 0 to 1, for every document.

    Only the text decides a score.  A null or empty text gets the score of a text without
    known words.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        responses = model.value.responses()
        return {"score": pa.array([model.value.score(text, responses) for text in texts], pa.float64())}

    return map_texts(packed(docs), work, "score double", ["document", "doc_id"])


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic."""
    return unpacked(toxicity_scores(docs, labels).where(F.col("score") < TOXIC_FROM), docs.columns)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return toxicity_scores(docs, read_table(spark, source_dir, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
