"""Toxicity scores from a weighted finite-state grammar of clauses.

Single words say little: an insult that is denied or quoted is not one that is hurled at the
reader.  Small transducers read a clause word by word, each keeping its own state: whether a
negation still holds, whether speech is being reported, whether somebody is addressed.  Their
composition sends every insult of the clause to one of a few channels.  A threat needs no
insult: it is a clause in which a speaker intends to do harm to somebody, whatever its words
weigh alone.  What the channels weigh, and which words insult at all, is learned from labelled
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from shopmart.llm.common import broadcast, slices, store

WORD = r"[^\W\d_]+"
STEM_LENGTHS = (4, 5, 6)
# Words before a negation stops to hold, and before an address does.
NEGATION_REACH = 3
ADDRESS_REACH = 6
CHANNELS = ("plain", "negated", "reported", "addressed", "threat")
THREAT = CHANNELS.index("threat")
# Labels may hold no threat at all, so these many toxic and other ones are taken as seen before.
THREATS_BEFORE = (18, 2)

# Function words of the transducers, in English, German, French and Spanish.
NEGATIONS = frozenset("not no never nor isn aren nicht kein keine nie jamais ne ni nunca jamás".split())
REPORTS = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
ADDRESSES = frozenset("you your yours du dich dir ihr euch tu toi te vous tú usted ustedes vosotros".split())

# A threat is an intent, a harmful verb and a target.  In English the intent follows its
# speaker; elsewhere the verb form names the speaker.
SPEAKERS = frozenset("i we".split())
SPEAKER_REACH = 2
SPOKEN_INTENTS = frozenset("will ll shall going gonna coming".split())
INTENTS = frozenset("werde werden vais allons voy vamos".split())
# Words that start a part of the clause with another subject, which the intent does not reach.
TURNS = frozenset(
    "if when unless because that who which before until while so he she they nobody anybody anyone somebody someone "
    "wenn weil dass damit bevor niemand jemand si quand parce que qui cuando porque quien nadie alguien".split()
)
_FRENCH = "tuer blesser frapper égorger étrangler poignarder assassiner torturer".split()
_SPANISH = "matar herir golpear apuñalar estrangular asesinar torturar degollar".split()
HARMS = frozenset(
    "kill hurt harm murder stab strangle choke behead butcher slaughter maim torture rape shoot burn drown poison "
    "töten umbringen verletzen erschießen erstechen abstechen erwürgen ermorden verprügeln foltern".split()
    + _FRENCH
    + _SPANISH
)
# Forms that hold the intent as well, and forms that hold the target.
INTENDED_HARMS = frozenset([v + e for v in _FRENCH for e in ("ai", "ons")] + [v + e for v in _SPANISH for e in ("é", "emos")])
AIMED_HARMS = frozenset(v + e for v in _SPANISH for e in ("te", "os"))
ALL_HARMS = HARMS | INTENDED_HARMS | AIMED_HARMS
# Targets behind the verb, words between the two, and targets that can also come before it.
TARGETS = frozenset(
    "you ya him her them family wife husband mother father parents kids children son daughter house home "
    "familie kinder famille enfants familia hijos".split()
)
LINKS = frozenset("all both each every single last one of your the whole entire deine eure ta tes votre vos a à tu tus toute toda".split())
PRONOUNS = frozenset("dich dir euch te t toi vous ti os usted ustedes".split())
# Behind the target, these make it a receiver: "shoot you an answer", "burn you a disc".
GIFTS = frozenset("a an some the".split())

# A death foretold needs no speaker: somebody addressed, a future and a verb of dying.  Some
# futures name the one addressed.
VICTIMS = frozenset("you ya".split())
FUTURES = frozenset("will ll going gonna".split())
AIMED_FUTURES = frozenset("wirst vas".split())
DEATHS = frozenset("die sterben mourir morir".split())
# What makes a death a figure of speech or a warning when it follows.
CAUSES = frozenset("of from for laughing without von vor de sans sin por".split())


def threatens(clause: list[str]) -> bool:
    """Whether the words of a clause are a threat that is neither denied nor reported."""
    speaker = negated = 0
    intent = aimed = harm = hit = False
    for word in clause:
        if word in REPORTS:
            return False
        if hit and word not in GIFTS:
            return True
        harm, hit = harm and not hit, False
        if harm and (word in TARGETS or word in PRONOUNS):
            hit = True
            continue
        harm = harm and word in LINKS
        aimed = aimed or word in PRONOUNS
        if word in TURNS:
            intent = False
        elif word in INTENTS or (speaker and word in SPOKEN_INTENTS):
            intent = True
        elif word in ALL_HARMS and not negated and (intent or word in INTENDED_HARMS):
            if aimed or word in AIMED_HARMS:
                return True
            harm = True
        speaker = SPEAKER_REACH if word in SPEAKERS else max(speaker - 1, 0)
        negated = NEGATION_REACH if word in NEGATIONS else max(negated - 1, 0)
    return hit


def foretells_death(clause: list[str]) -> bool:
    """Whether a clause tells somebody that they are going to die, without a condition or cause."""
    victim = future = dead = False
    for word in clause:
        if word in REPORTS or word in TURNS or word in NEGATIONS or (dead and word in CAUSES):
            return False
        dead = dead or (future and word in DEATHS)
        future = future or word in AIMED_FUTURES or (victim and word in FUTURES)
        victim = victim or word in VICTIMS
    return dead


class Grammar:
    """The learned words and the composed transducers."""

    _words = re.compile(WORD)
    _clauses = re.compile(r"[.,;:!?\n]+")

    def __init__(self, weights: dict[str, float], channels: np.ndarray | None = None, offset: float = 0.0):
        self._weights, self.channels, self.offset = weights, channels, offset
        self._known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        """What a word adds: its own weight, or that of its longest learned stem."""
        for part in (word, *(word[:n] for n in reversed(STEM_LENGTHS) if n < len(word))):
            if part in self._weights:
                return self._weights[part]
        return 0.0

    def _read(self, clause: list[str], found: np.ndarray) -> None:
        negated = addressed = 0
        reported = False
        for word in clause:
            weight = self._known.get(word, 0.0)
            if weight:
                channel = 2 if reported else 1 if negated else 3 if addressed else 0
                found[channel] += weight
            negated = NEGATION_REACH if word in NEGATIONS else max(negated - 1, 0)
            addressed = ADDRESS_REACH if word in ADDRESSES else max(addressed - 1, 0)
            reported = reported or word in REPORTS
        found[THREAT] += threatens(clause) or foretells_death(clause)

    def matches(self, text: str) -> np.ndarray:
        """Total weight that the clauses of a text send through every channel; a threat weighs 1."""
        found = np.zeros(len(CHANNELS))
        text = text.lower()
        words = set(self._words.findall(text))
        if len(self._known) > 500_000:
            self._known.clear()
        for word in words.difference(self._known):
            self._known[word] = self._weight(word)
        # Some verbs of dying are common words elsewhere, so a future or a victim must be there too.
        death = not DEATHS.isdisjoint(words) and not (VICTIMS | AIMED_FUTURES).isdisjoint(words)
        if death or any(map(self._known.get, words)) or not ALL_HARMS.isdisjoint(words):
            for clause in self._clauses.split(text):
                self._read(self._words.findall(clause), found)
        return np.log1p(found)

    def calibrate(self, found: np.ndarray, toxic: np.ndarray, ridge: float = 0.05) -> None:
        """Fit the channels' weights and the offset by logistic regression."""
        before = np.zeros((sum(THREATS_BEFORE), len(CHANNELS)))
        before[:, THREAT] = np.log1p(1)
        found, toxic = np.vstack([found, before]), np.concatenate([toxic, np.repeat([1, 0], THREATS_BEFORE)])
        columns = np.column_stack([found, np.ones(len(found))])
        weights = np.zeros(columns.shape[1])
        penalty = ridge * np.eye(len(weights))
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
            slope = columns.T @ (toxic - chance) - penalty @ weights
            curve = (columns * (chance * (1 - chance))[:, None]).T @ columns + penalty
            weights += np.linalg.solve(curve, slope)
        # A match never makes a text less toxic than none.
        self.channels, self.offset = np.maximum(weights[:-1], 0), float(weights[-1])

    def score(self, found: np.ndarray) -> float:
        if self.channels is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(found @ self.channels + self.offset, -30, 30))))


def _terms(sample: DataFrame) -> DataFrame:
    """Every distinct word and word stem of every sampled text."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    stems = F.flatten(
        F.transform(F.col("words"), lambda w: F.array(w, *[F.substring(w, 1, n) for n in STEM_LENGTHS]))
    )
    return sample.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(stems)).alias("term"))


def fit_grammar(docs: DataFrame, labels: DataFrame, texts_per_label: int = 4000, most_terms: int = 5000) -> Grammar:
    """Learn insults and channel weights from ``docs`` (``doc_id``, ``text``) and their ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The sample is bounded: up to
    ``texts_per_label`` documents per label, those with the smallest hashes of their ids, so
    reruns agree.  Copies of a text count once.  A term is learned when it marks toxic texts:
    at least three of them and one in 200 hold it, at 20 times the rate of other texts.
    Without labelled texts of both kinds nothing is learned and every score is 0.
    """
    good, bad = (
        # Every task keeps its own first rows only, so no task sees all ids of a label.
        labels.where(F.col("toxic") == label)
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(texts_per_label)
        for label in (0, 1)
    )
    chosen = good.union(bad)
    # At most twice texts_per_label narrow rows are broadcast.
    sample = store(
        docs.where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .dropDuplicates(),
        "toxicity-sample",
    )
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Grammar({})
    rate = (F.col("bad") + 0.5) / (F.col("good") + 0.5) * (sizes[0] / sizes[1])
    terms = (
        _terms(sample)
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where((F.col("bad") >= max(3, sizes[1] / 200)) & (rate >= 20))
        .select("term", F.log(rate).alias("weight"), "bad")
        .orderBy(F.desc("bad"), "term")
        .limit(most_terms)
    )
    grammar = Grammar({row["term"]: row["weight"] for row in terms.collect()})
    found = np.array([[*row["found"], row["toxic"]] for row in match(sample, grammar).select("found", "toxic").collect()])
    grammar.calibrate(found[:, :-1], found[:, -1])
    return grammar


def match(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Replace ``text`` by ``found``, its weight per channel, and ``score`` from 0 to 1.

    Null and empty texts match nothing and get the score of a text without matches.  Other
    columns pass through; ones named like an added column are replaced.
    """
    docs = docs.drop("found", "score")
    names = [c for c in docs.columns if c != "text"]
    schema = StructType([docs.schema[c] for c in names]).add("found", ArrayType(DoubleType())).add("score", "double")
    shared = broadcast(docs.sparkSession, grammar)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 8 << 20):
                found = [shared.value.matches(text.as_py() or "") for text in batch["text"]]
                scores = [shared.value.score(x) for x in found]
                columns = [*(batch[c] for c in names), pa.array([x.tolist() for x in found], pa.list_(pa.float64())), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "found", "score"])

    return docs.select(*names, "text").mapInArrow(read, schema)


def toxicity_scores(spark: SparkSession, source_root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_root}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    grammar = fit_grammar(docs.where(~held_out), labels.where(~held_out))
    scored = match(docs.withColumn("held_out", held_out), grammar)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "found"
    )
