"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is the TF-IDF vector of its hashed 1- to 3-grams of letters. Document
frequencies come from every learnable document; the weights are fitted on a bounded
number of them with follow-the-regularised-leader (L1 keeps the weights sparse, L2 small),
and a temperature makes the probabilities honest on rows that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_BITS = 15
GRAMS = 1 << GRAM_BITS
UNDETERMINED = "und"
# Characters handled at once: a text of any length needs no more memory than this.
CHUNK = 1_000_000

_SPACE = np.uint64(32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_grams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased letters of ``text``, chunk by chunk.

    Every run of other characters counts as one space.
    """
    for start in range(0, len(text), CHUNK):
        chunk = text[start : start + CHUNK].lower()
        codes = np.frombuffer(chunk.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        ascii_letter = (codes >= 97) & (codes <= 122)
        letter = ascii_letter | (codes >= 0xAA) & (codes != 0xD7) & (codes != 0xF7) & ~((codes >= 0x2000) & (codes < 0x2C00))
        codes = np.where(letter, codes, _SPACE)
        codes = codes[letter | np.concatenate(([True], letter[:-1]))]
        two = (codes[:-1] << np.uint64(21)) | codes[1:]
        three = (two[:-1] << np.uint64(21)) | codes[2:]
        for grams in (codes, two, three):
            yield ((grams + np.uint64(1)) * _MIX) >> np.uint64(64 - GRAM_BITS)


def gram_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of a text and each one's share of all, in percent."""
    counts = np.zeros(GRAMS, np.int64)
    for grams in letter_grams(text):
        counts += np.bincount(grams.astype(np.int64), minlength=GRAMS)
    found = np.flatnonzero(counts)
    return found, counts[found] * (100.0 / max(1, counts.sum()))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (n-grams, languages), inverse document frequency included
    bias: np.ndarray
    temperature: float


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs, over all rows of ``texts (text)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(GRAMS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(GRAMS, bool)
                for grams in letter_grams(text):
                    seen[grams] = True
                total += seen
        found = np.flatnonzero(total)
        yield pd.DataFrame({"gram": found, "n": total[found]})

    rows = texts.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(GRAMS)
    found[rows["gram"].to_numpy(np.int64)] = rows["n"]
    return found


def sampled(labelled: DataFrame, rows: int) -> pd.DataFrame:
    """About ``rows`` labelled texts, the same number of each language, as gram vectors.

    A row is taken by the hash of its id, so the choice does not depend on partitions.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    each = rows / max(1, len(counts))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, each / n))) for k, n in counts.items()], F.lit(0.0))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1e6
    chosen = labelled.where(place < share).select("doc_id", "text", "lang")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [gram_shares(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang": batch["lang"],
                    "grams": [g.astype(np.int32) for g, _ in grams],
                    "shares": [s.astype(np.float32) for _, s in grams],
                }
            )

    kinds = f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, lang string, grams array<int>, shares array<float>"
    return chosen.mapInPandas(vectors, kinds).toPandas().sort_values("doc_id", ignore_index=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05, epochs: int = 3, seed: int = 7,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression, one row at a time.

    Each weight follows from the sum ``z`` of its corrected gradients and the sum ``n`` of their
    squares; one whose ``z`` stays within ``l1`` is exactly zero.
    """
    z, n = np.zeros((GRAMS + 1, classes)), np.zeros((GRAMS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        held = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, held / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            at, x = rows[row]
            at, x = np.append(at, GRAMS), np.append(x, 1.0)  # the last place is the bias
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[row]] -= 1.0
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:GRAMS], w[GRAMS]


def train(docs: DataFrame, rows: int = 3000) -> LanguageModel:
    """Fit a model on ``docs (doc_id, text, lang)``; rows without text or lang teach nothing.

    ``rows`` bounds the texts that the weights are fitted on. A corpus without
    labels gives a model of no languages, which finds every text undetermined.
    """
    labelled = docs.where("text is not null and lang is not null")
    sample = sampled(labelled, rows)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros(0), 1.0)
    frequency = document_frequencies(labelled)
    idf = np.log((1.0 + frequency.max()) / (1.0 + frequency)) + 1.0
    vectors = [(np.asarray(g, np.int64), np.asarray(s, float) * idf[np.asarray(g, np.int64)]) for g, s in zip(sample["grams"], sample["shares"])]
    labels = sample["lang"].map(languages.index).to_numpy()
    check = np.arange(len(labels)) % 5 == 0
    if check.all() or len(labels) < 50:
        check[:] = False
    weights, bias = fit_ftrl([v for v, c in zip(vectors, check) if not c], labels[~check], len(languages))
    temperature = 1.0
    if check.any():
        logits = np.array([x @ weights[at] + bias for (at, x), c in zip(vectors, check) if c])
        hits = (np.arange(len(logits)), labels[check])
        loss = lambda t: -np.log(_softmax(logits / t)[hits] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.25, 8.0, 41), key=loss))
    return LanguageModel(languages, (weights * idf[:, None] * 100.0).astype(np.float32), bias, temperature)


def predict(model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct.

    A text that is NULL or has no letter is ``und`` with score 0. Ties go to the
    language that sorts first.
    """
    languages, weights, bias, temperature = model.languages, model.weights, model.bias, model.temperature

    @F.pandas_udf("lang_pred string, score double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            total, grams = np.zeros(len(languages)), 0
            for g in letter_grams(t or "") if languages else ():
                total += weights.take(g.astype(np.int64), axis=0).sum(axis=0, dtype=np.float64)
                grams += len(g)
            if not grams:
                found.append((UNDETERMINED, 0.0))
                continue
            chance = _softmax((total / grams + bias) / temperature)
            best = int(chance.argmax())
            found.append((languages[best], float(chance[best])))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(known, of_texts(text)).otherwise(none)
