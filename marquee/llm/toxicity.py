"""Toxicity scores from a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation, reported speech or
other, and each clause closes with an end symbol. Five small transducers read
them: one accepts insulting clauses, one threatening clauses, the others mark
target, negation and quotation. Composed into one machine they tell which clauses
are abuse, and in what context ("you are a ...", "is not a ...", "he said ...").
Only accepted clauses count. A single insulting word that is aimed at nobody is
not accepted; further ones in the same text are. How much each kind of clause
counts is learned from labels, as are the insults that the word lists lack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import bounded_sample
from marquee.llm.staging import staged
from marquee.llm.word_memory import WordMemory

# Words of each symbol in English, German, French and Spanish.
INSULTS = """idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb imbecile
    dumm dummkopf trottel abschaum wertlos widerlich idiote crétin stupide ordure minable dégoûtant
    idiota imbécil estúpido basura inútil asqueroso patético""".split()
THREATS = """kill hurt destroy beat smash murder töten umbringen zerstören verprügeln
    tuer frapper détruire matar golpear destruir""".split()
TARGETS = "you your yours u du dich dir euch ihr tu toi te vous tú te usted ustedes vosotros".split()
NEGATIONS = "not never no isn't aren't don't won't nicht kein keine nie pas jamais aucun nunca ningún tampoco".split()
REPORTS = """said says told claimed wrote quoted called sagte schrieb nannte behauptete
    dit écrit affirmé appelé dijo escribió llamó afirmó""".split()
SYMBOLS = OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

STEM_LENGTHS = (4, 5, 6)
NEGATED_WORDS = 3
SMOOTHING = 0.5
FIT_TASKS = 32
REMEMBERED_WORDS = 300_000
_CLAUSE = re.compile(r"[.,;:!?\n|]+")
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol]`` is the next state; entering a state emits ``marks[state]``."""

    moves: dict[tuple[int, int], int]
    marks: tuple[int, ...]

    def step(self, state: int, symbol: int) -> int:
        return self.moves.get((state, symbol), state)


# States: nothing yet, an insult before, a target, an insulting clause. An insult needs a target in its clause or
# an insult before it, in this clause or an earlier one.
INSULTING = Transducer({(0, INSULT): 1, (0, TARGET): 2, (1, INSULT): 3, (1, TARGET): 3, (2, INSULT): 3,
                        (2, END): 0, (3, END): 1}, (0, 0, 0, 1))
# States: nothing yet, a threat, a target, both in one clause.
THREATENING = Transducer({(0, THREAT): 1, (0, TARGET): 2, (1, TARGET): 3, (2, THREAT): 3,
                          (1, END): 0, (2, END): 0, (3, END): 0}, (0, 0, 0, 1))
# Once a target or a report is read, the rest of the clause is aimed or quoted.
AIMED = Transducer({(0, TARGET): 1, (1, END): 0}, (0, 1))
QUOTED = Transducer({(0, REPORT): 1, (1, END): 0}, (0, 1))
# A negation holds for the next few words.
NEGATED = Transducer({(s, x): NEGATED_WORDS if x == NEGATION else 0 if x == END else max(0, s - 1)
                      for s in range(NEGATED_WORDS + 1) for x in SYMBOLS}, (0,) + (1,) * NEGATED_WORDS)


def compose(*machines: Transducer) -> tuple[dict[tuple[int, int], int], list[tuple[int, ...]]]:
    """One machine that runs all of ``machines`` side by side: its moves, and the marks of each state."""
    states = list(product(*(range(len(m.marks)) for m in machines)))
    number = {s: n for n, s in enumerate(states)}
    moves = {(number[s], x): number[tuple(m.step(q, x) for m, q in zip(machines, s))]
             for s in states for x in SYMBOLS}
    return moves, [tuple(m.marks[q] for m, q in zip(machines, s)) for s in states]


_MOVES, _MARKS = compose(INSULTING, THREATENING, AIMED, NEGATED, QUOTED)
FEATURES = ("insult", "aimed insult", "negated insult", "quoted insult", "threat", "density")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insulting words and stems, and of the clause features."""

    lexicon: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 1.0))
    weights: tuple[float, ...] = (2.0, 1.0, -1.0, -1.0, 1.0, 0.0)
    bias: float = -2.0


_SYMBOLS = {w: s for s, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
            for w in words}


class ClauseReader:
    """Measures the abuse in texts against one lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.words = WordMemory(self._weight, REMEMBERED_WORDS)
        self.chunks = WordMemory(self._abusive, REMEMBERED_WORDS)

    def _weight(self, word: str) -> float:
        weight = self.lexicon.get(word, 0.0)
        for length in STEM_LENGTHS:
            if len(word) > length:
                weight = max(weight, self.lexicon.get(word[:length] + "*", 0.0))
        return weight

    def _abusive(self, chunk: str) -> bool:
        return any(self._weight(w) or _SYMBOLS.get(w) == THREAT for w in _WORD.findall(chunk))

    def features(self, text: str | None) -> list[float]:
        """Abuse found in the accepted clauses of a whole text, by ``FEATURES``; zeros without any."""
        sums = [0.0] * len(FEATURES)
        text = (text or "").lower()
        if not any(self.chunks.all(text.split())):
            return sums
        clauses = _CLAUSE.split(text)
        state = 0
        for clause in clauses:
            words = _WORD.findall(clause)
            found = []
            for word, weight in zip(words, self.words.all(words)):
                symbol = INSULT if weight else _SYMBOLS.get(word, OTHER)
                if symbol in (INSULT, THREAT):
                    found.append((symbol, weight, state))
                state = _MOVES[state, symbol]
            insulting, threatening, aimed, _, _ = _MARKS[state]  # a target after the insult counts too
            state = _MOVES[state, END]
            for symbol, weight, at in found:
                _, _, _, negated, quoted = _MARKS[at]
                if symbol == THREAT:
                    sums[4] += threatening * (not negated) * (not quoted)
                elif insulting:
                    sums[0] += weight
                    sums[1] += weight * aimed
                    sums[2] += weight * negated
                    sums[3] += weight * quoted
        return [float(np.log1p(x)) for x in sums[:5]] + [float(min(1.0, 10 * sums[0] / len(clauses)))]


@lru_cache(maxsize=2)
def _reader(lexicon: tuple[tuple[str, float], ...]) -> ClauseReader:
    return ClauseReader(dict(lexicon))


def _learn_lexicon(sample: DataFrame, least_phrases: int, least_ratio: float) -> dict[str, float]:
    """Words and word beginnings that stand in toxic documents ``least_ratio`` times as often as in others.

    Occurrences are counted by distinct phrase (the word with its neighbours),
    so many copies of one document do not make its words look toxic.
    """

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = [""] + _WORD.findall(text.lower()) + [""]
                for before, word, after in zip(words, words[1:], words[2:]):
                    phrase = crc32(f"{before} {word} {after}".encode())
                    rows.add((word, toxic, phrase))
                    rows.update((word[:n] + "*", toxic, phrase) for n in STEM_LENGTHS if len(word) > n)
            yield pd.DataFrame(list(rows), columns=["stem", "toxic", "phrase"])

    counts = (sample.mapInPandas(phrases, "stem string, toxic int, phrase long").distinct()
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    sizes = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not sizes[0] or not sizes[1]:
        return {}
    ratio = ((F.col("toxic") + SMOOTHING) / sizes[0]) / ((F.col("clean") + SMOOTHING) / sizes[1])
    rows = counts.where((F.col("toxic") >= least_phrases) & (ratio >= least_ratio)).select("stem", ratio).collect()
    return {stem: float(np.log(value) / np.log(least_ratio)) for stem, value in rows}


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights, the bias last, of a logistic regression with a quadratic penalty, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    shrink = penalty * np.diag([1.0] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (labels - p) - shrink @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 4000, least_phrases: int = 12,
                       least_ratio: float = 20.0) -> ToxicityModel:
    """Learn from the ``text`` of about ``per_label`` documents of each label.

    ``labels`` has one row per ``doc_id`` with ``toxic``, 0 or 1. The sample is
    drawn from the labels alone, so only its documents are fetched. Null labels
    and texts teach nothing. Unless both labels occur, the word lists and
    default weights apply.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r[0]: r[1] for r in labels.where("toxic is not null").groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel()
    drawn = bounded_sample(labels, "doc_id", "toxic", per_label)  # a few thousand ids at any size
    sample = staged(docs.where(F.col("text").isNotNull()).select("doc_id", "text")
                    .join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "toxicity-sample").repartition(FIT_TASKS)
    lexicon = dict.fromkeys(INSULTS, 1.0) | _learn_lexicon(sample, least_phrases, least_ratio)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ClauseReader(lexicon)
        for batch in batches:
            yield pd.DataFrame({"x": [reader.features(t) for t in batch["text"]], "toxic": batch["toxic"]})

    measured = sample.mapInPandas(measure, "x array<double>, toxic int").toPandas()
    labels = measured["toxic"].to_numpy(dtype=float)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(lexicon)
    *weights, bias = _logistic(np.array(measured["x"].tolist()), labels)
    # The sample holds more toxic rows than the corpus does.
    bias += np.log(totals[1] / totals[0]) - np.log(labels.sum() / (len(labels) - labels.sum()))
    return ToxicityModel(lexicon, tuple(weights), float(bias))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability, 0 to 1, that each whole text is toxic; a null text scores as an empty one."""
    lexicon = tuple(model.lexicon.items())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        x = np.array([_reader(lexicon).features(t) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights) + model.bias, -30, 30))))

    return score(text)
