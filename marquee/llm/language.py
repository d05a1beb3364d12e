"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per hash bucket and one
column per language: a few hundred kilobytes at any corpus size, so it travels
to the executors with the scoring function. Texts are scored whole, in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marquee.llm.sampling import bounded_sample

UNDETERMINED = "und"
BUCKETS = 1 << 15
BLOCK_CHARS = 1 << 18
_PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]``: log-probability of an n-gram bucket in a language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray


def _has_letter(text: str) -> bool:
    """Whether any character is a letter by its Unicode category; numbers such as "½" are not."""
    return any(map(str.isalpha, text))


def _ngrams(text: str) -> np.ndarray:
    """Hash buckets of the text's letter bigrams and trigrams; case is ignored."""
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    pairs = codes[1:-1] * np.uint32(0x9E3779B1) + codes[2:] * np.uint32(0x85EBCA6B)
    triples = (pairs ^ (codes[:-2] * np.uint32(0xC2B2AE35))) * np.uint32(0x27D4EB2F)
    return np.concatenate([(pairs * np.uint32(0x165667B1)) >> np.uint32(17), triples >> np.uint32(17)])


def _blocks(text: str) -> Iterator[str]:
    for start in range(0, len(text), BLOCK_CHARS):
        yield text[start:start + BLOCK_CHARS]


def fit_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
                       id_col: str = "doc_id", per_language: int = 2000) -> LanguageModel:
    """Learn from at most about ``per_language`` labelled documents of each language.

    Rows with a null text or label teach nothing. Without any labelled row the
    model knows no language and every text is undetermined.
    """
    rows = (docs.where(F.col(text_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")))
    sample = bounded_sample(rows, "id", "label", per_language).select("label", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for label, text in zip(batch["label"], batch["text"]):
                known = totals.setdefault(label, np.zeros(BUCKETS + 1, dtype=np.int64))
                known[BUCKETS] += 1
                for block in _blocks(text):
                    known[:BUCKETS] += np.bincount(_ngrams(block), minlength=BUCKETS)
            for label, known in totals.items():
                found = np.flatnonzero(known)
                yield pd.DataFrame({"label": label, "bucket": found, "n": known[found]})

    # Counted where the sample is read, added up by Spark: at most one number per language and bucket comes back.
    totals: dict[str, np.ndarray] = {}
    counted = sample.mapInPandas(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    for label, rows in counted.toPandas().groupby("label"):
        totals[label] = np.zeros(BUCKETS + 1, dtype=np.int64)
        totals[label][rows["bucket"]] = rows["n"]
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    counts = np.stack([totals[x] for x in languages], axis=1).astype(np.float64)
    smoothed = counts[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
                         np.log(counts[BUCKETS] / counts[BUCKETS].sum()))


def _predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    if text is None or not model.languages or not _has_letter(text):
        return UNDETERMINED, 0.0
    likelihood = model.priors.copy()
    for block in _blocks(text):
        counts = np.bincount(_ngrams(block), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        likelihood += counts[seen] @ model.weights[seen].astype(np.float64)
    odds = np.exp(likelihood - likelihood.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct ``(lang, score)``: the likeliest learned language and its posterior probability.

    A null text, or one without a letter, is ``und`` with score 0. Equal
    likelihoods go to the alphabetically first language.
    """

    @F.pandas_udf(_PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_predict(model, x) for x in texts], columns=["lang", "score"])

    return predict(text)
