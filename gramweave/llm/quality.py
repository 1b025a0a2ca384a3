"""Rates documents with a model learned from weak labels.

Heuristic labellers each look for one fault and vote for it or stay silent. Two of
them count word stems that are telling in documents rated toxic before, in any language.
Expectation-maximisation over the counts of vote patterns estimates how often each
labeller is right, without any rating, and gives every pattern its posterior. On
a bounded sample of the documents these posteriors train a linear scorer over hashed
words, which then rates all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.session import materialize

FINE, JUNK, TOXIC = 0, 1, 2
CLASSES = 3
#: Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = frozenset((
    "a and are as for in is it of on that the this to was with "
    "auf das den der die ein ist mit nicht und von zu "
    "dans des en est et la le les pour que un une "
    "con de del el los no por se su y"
).split())
#: Insults, which hardly occur in neutral prose.
INSULTS = frozenset((
    "bastard clown creep dumb disgusting filthy fool freak garbage idiot imbecile jerk loser moron "
    "pathetic retard scum stupid trash ugly vermin worthless "
    "abschaum arschloch dreckig dumm dummkopf ekelhaft erbärmlich trottel versager wertlos widerlich "
    "bouffon connard crétin débile dégoûtant imbécile minable ordure pathétique stupide "
    "asqueroso basura escoria estúpido gilipollas idiota imbécil inútil patético payaso"
).split())
WORD = re.compile(r"[^\W_]+")
MARKS = b"#$%&*|<>{}[]=_~^\\/@+!"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Each labeller and the fault that it votes for.
LABELLERS = {
    "many_marks": JUNK,
    "shouting": JUNK,
    "no_prose": JUNK,
    "repetition": JUNK,
    "stutter": JUNK,
    "odd_word_length": JUNK,
    "insults": TOXIC,
    "stems_of_4_letters": TOXIC,
    "stems_of_5_letters": TOXIC,
}
STEM_LETTERS = (4, 5)
#: Rated documents that the telling stems are taken from, about.
RATED_ROWS = 20_000
#: A telling stem is in so many toxic documents, and so many times as frequent there as elsewhere.
STEM_DOCUMENTS = 5
STEM_RATIO = 6
#: Log-likelihood ratio from which the number of telling stems in a text speaks for toxic.
STEM_EVIDENCE = 3
FEATURES = 1 << 16
WEIGHTS = FEATURES + 1 + len(LABELLERS)
SAMPLE_ROWS = 5_000
#: Texts taken out of an Arrow batch at once, to bound a worker's memory.
SLICE_ROWS = 256
EM_ROUNDS = 50
TRAINING_ROUNDS = 120


@dataclass(frozen=True)
class TellingStems:
    """Beginnings of words that toxic documents use often, with their share of all words in toxic and in other documents."""

    letters: int
    stems: frozenset[str] = frozenset()
    toxic_rate: float = 1e-3
    other_rate: float = 1e-3

    def found(self, words: list[str], distinct: set[str]) -> bool:
        """Whether words with such a stem are as frequent as in toxic documents, for a text of this length."""
        telling = {w for w in distinct if w[: self.letters] in self.stems}
        if not telling:
            return False
        hits = sum(map(telling.__contains__, words))
        gain = math.log(self.toxic_rate / self.other_rate)
        return hits * gain - len(words) * (self.toxic_rate - self.other_rate) > STEM_EVIDENCE


@dataclass(frozen=True)
class QualityModel:
    """The scorer's weights and the telling stems of each length."""

    weights: np.ndarray
    stems: tuple[TellingStems, ...]


def learn_stems(docs: DataFrame, ratings: DataFrame, rated_rows: int = RATED_ROWS) -> tuple[TellingStems, ...]:
    """Telling stems of each length, from about ``rated_rows`` rated documents.

    ``ratings`` has ``doc_id`` and ``toxic`` (1 or 0; null says nothing). Copies of a text
    count once, and a text counts for no stem more often than once in 50 words, so that
    neither a much copied nor a monotonous document makes its own words telling.
    """
    ratings = ratings.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    share = rated_rows / max(1, ratings.count())
    if share < 1:
        ratings = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    rated = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ratings), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    # The ratings are broadcast: about rated_rows ids, however many there are.
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    # The stem of no letters, which all words share, counts the words of each text.
    counts = materialize(
        rated.select(F.xxhash64("text").alias("text_no"), "toxic", F.explode(words).alias("word"))
        .select("text_no", "toxic", "word", F.explode(F.array(*map(F.lit, (0, *STEM_LETTERS)))).alias("letters"))
        .where(F.length("word") >= F.col("letters"))
        .groupBy("text_no", "toxic", "letters", F.substring("word", F.lit(1), F.col("letters")).alias("stem"))
        .agg(F.count("*").alias("found"))
    )
    sizes = counts.where("letters = 0").select("text_no", F.col("found").alias("n"), "toxic")
    n_words = {r.toxic: r.n for r in sizes.groupBy("toxic").agg(F.sum("n").alias("n")).collect()}
    if len(n_words) < 2:
        return tuple(map(TellingStems, STEM_LETTERS))
    found = F.least("found", 1 + F.floor(F.col("n") / 50))
    in_toxic, in_others = (F.sum(F.when(F.col("toxic") == which, found).otherwise(0)) for which in (True, False))
    telling = (
        counts.where("letters > 0")
        .join(sizes.drop("toxic"), "text_no")
        .groupBy("letters", "stem")
        .agg(F.count_if("toxic").alias("documents"), in_toxic.alias("in_toxic"), in_others.alias("in_others"))
        .where(F.col("documents") >= STEM_DOCUMENTS)
        .where((F.col("in_toxic") + 0.5) / n_words[True] > STEM_RATIO * (F.col("in_others") + 0.5) / n_words[False])
        .collect()
    )
    out = []
    for letters in STEM_LETTERS:
        own = [r for r in telling if r.letters == letters]
        rates = sum(r.in_toxic for r in own) / n_words[True], (sum(r.in_others for r in own) + 0.5) / n_words[False]
        out.append(TellingStems(letters, frozenset(r.stem for r in own), *rates))
    return tuple(out)


def votes(text: str, words: list[str], distinct: set[str], stems: tuple[TellingStems, ...]) -> list[bool]:
    """Whether each labeller finds its fault in a text, in the order of LABELLERS."""
    data, n = text.encode("utf-8", "replace"), max(1, len(words))
    return [
        len(data) - len(data.translate(None, MARKS)) > 0.06 * len(data),
        len(data) - len(data.translate(None, CAPITALS)) > 0.3 * len(data),
        n > 20 and sum(map(COMMON_WORDS.__contains__, words)) < 0.01 * n,
        n > 20 and len(distinct) < 0.1 * n,
        n > 5 and sum(map(eq, words, words[1:])) > 0.2 * n,
        not 2 <= len(text) / n <= 20,
        not INSULTS.isdisjoint(distinct),
        *(s.found(words, distinct) for s in stems),
    ]


class WordNumbers(dict):
    """Feature number of each word, remembered for words met before. Each task has its own, so that none outlives it."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word) % FEATURES
        return value


def describe(text: str, stems: tuple[TellingStems, ...], numbers: WordNumbers | None = None) -> tuple[int, np.ndarray | None]:
    """The votes on a text, as bits of a number, and the numbers of its distinct words, if these are asked for."""
    words = WORD.findall(text.lower())
    distinct = set(words)
    pattern = sum(vote << i for i, vote in enumerate(votes(text, words, distinct, stems)))
    if numbers is None:
        return pattern, None
    return pattern, np.fromiter(map(numbers.__getitem__, distinct), np.int32, len(distinct))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Posterior of each class for each pattern of votes, by expectation-maximisation.

    ``patterns`` has a row of true or false for each labeller. Labellers are built
    to be rarely wrong, which is held against the data by a prior worth as much as all
    documents. How many of the faulty documents each one finds is left to the data.
    """
    finds = np.array(list(LABELLERS.values()))[:, None] == np.arange(CLASSES)  # labeller, class
    belief = np.where(finds, 0.5, 0.001)
    weight = np.where(finds, 0.01, 1.0) * counts.sum()
    rates, prior = belief, np.array([0.8, 0.1, 0.1])
    for _ in range(EM_ROUNDS):
        score = np.log(prior) + patterns @ np.log(rates) + ~patterns @ np.log(1 - rates)
        posterior = np.exp(score - score.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        share = posterior * counts[:, None]
        rates = (patterns.T @ share + weight * belief) / (share.sum(axis=0) + weight)
        prior = (share.sum(axis=0) + 1) / (counts.sum() + CLASSES)
    return posterior


class _Batch:
    """Documents as one sparse matrix: words weigh 1 / sqrt(their number); each vote and a constant weigh 1."""

    def __init__(self, described: list[tuple[int, np.ndarray]]):
        rows = [
            np.append(words, [FEATURES, *(FEATURES + 1 + i for i in range(len(LABELLERS)) if pattern >> i & 1)])
            for pattern, words in described
        ]
        self.sizes = np.array([len(r) for r in rows])
        self.starts, self.features = np.cumsum(self.sizes) - self.sizes, np.concatenate(rows)
        words = np.repeat([max(1, len(w)) for _, w in described], self.sizes)
        self.values = np.where(self.features < FEATURES, 1 / np.sqrt(words), 1).astype(np.float32)[:, None]

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        logits = np.add.reduceat(weights[self.features] * self.values, self.starts, axis=0)
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def gradient(self, error: np.ndarray) -> np.ndarray:
        each = np.repeat(error.astype(np.float32), self.sizes, axis=0) * self.values
        return np.stack([np.bincount(self.features, e, WEIGHTS) for e in each.T], axis=1)


def train_scorer(described: list[tuple[int, np.ndarray]], targets: np.ndarray) -> np.ndarray:
    """Weights of a linear scorer that predicts the class shares in ``targets``, by accelerated gradient steps."""
    batch = _Batch(described)
    weights = ahead = np.zeros((WEIGHTS, CLASSES), np.float32)
    for k in range(TRAINING_ROUNDS):
        error = (batch.probabilities(ahead) - targets) / len(described)
        stepped = (ahead - 0.5 * (batch.gradient(error) + 1e-5 * ahead)).astype(np.float32)
        weights, ahead = stepped, stepped + k / (k + 3) * (stepped - weights)
    return weights


def fit_quality(docs: DataFrame, ratings: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns telling stems from ``ratings``, if there are any, and then all the rest from ``docs``."""
    stems = tuple(map(TellingStems, STEM_LETTERS)) if ratings is None else learn_stems(docs, ratings)
    return QualityModel(_fit_scorer(docs, stems, sample_rows), stems)


def _fit_scorer(docs: DataFrame, stems: tuple[TellingStems, ...], sample_rows: int) -> np.ndarray:
    """Estimates the labellers' accuracies over all ``docs`` and trains the scorer's weights.

    The scorer learns from about ``sample_rows`` documents, picked by a hash of id and
    text; besides their features only the counts of vote patterns reach the driver.
    Without documents, everything is rated fine.
    """

    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array([describe(t.as_py() or "", stems)[0] for t in texts], pa.int32())

    # Both values come from one function: two would keep two Python workers per task, and their memory, alive.
    @F.arrow_udf("pattern int, features array<int>")
    def described_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = WordNumbers()
        for texts in batches:
            found = [describe(t.as_py() or "", stems, numbers) for t in texts]
            columns = pa.array([p for p, _ in found], pa.int32()), pa.array([f for _, f in found], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays(columns, names=["pattern", "features"])

    counted = docs.select(pattern("text").alias("pattern")).groupBy("pattern").count().collect()
    if not counted:
        weights = np.zeros((WEIGHTS, CLASSES), np.float32)
        weights[FEATURES, FINE] = 10
        return weights
    numbers, counts = np.array([tuple(r) for r in counted]).T
    posterior = fit_label_model((numbers[:, None] >> np.arange(len(LABELLERS)) & 1).astype(bool), counts.astype(float))
    share = min(1.0, sample_rows / counts.sum())
    picked = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) <= int(share * (1 << 40)))
    sample = picked.select(described_text("text").alias("d")).select("d.pattern", "d.features").toArrow()
    if not len(sample):
        return _fit_scorer(docs, stems, 2 * sample_rows)
    of = dict(zip(numbers.tolist(), posterior, strict=True))
    patterns = sample["pattern"].to_pylist()
    described = [(p, f.values.to_numpy()) for p, f in zip(patterns, sample["features"], strict=True)]
    return train_scorer(described, np.stack([of[p] for p in patterns]))


def quality_of(text: Column, model: QualityModel) -> Column:
    """``fine``, ``junk`` and ``toxic`` probabilities of a string column. Texts without a word are junk."""

    @F.arrow_udf("fine double, junk double, toxic double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = WordNumbers()
        for texts in batches:
            p = np.zeros((len(texts), CLASSES))
            for at in range(0, len(texts), SLICE_ROWS):
                own = [t.as_py() or "" for t in texts.slice(at, SLICE_ROWS)]
                part = p[at : at + SLICE_ROWS]
                part[:] = _Batch([describe(t, model.stems, numbers) for t in own]).probabilities(model.weights)
                part[[not WORD.search(t) for t in own]] = np.eye(CLASSES)[JUNK]
            yield pa.StructArray.from_arrays([pa.array(c) for c in p.T], names=["fine", "junk", "toxic"])

    return rate(text)


def rate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows of ``docs`` with ``p_fine``, ``p_junk``, ``p_toxic`` and ``keep``.

    A document is kept where "fine" is at least as likely as the other two together.
    Null texts, and texts without a word, are junk. Columns with these names are replaced.
    """
    rated = docs.withColumn("_quality", quality_of(F.col("text"), model))
    for name in ("fine", "junk", "toxic"):
        rated = rated.withColumn(f"p_{name}", F.col("_quality")[name])
    return rated.withColumn("keep", F.col("p_fine") >= 0.5).drop("_quality")
