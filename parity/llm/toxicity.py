"""Score documents for toxicity with a grammar over their clauses.

Words become symbols: insult, threat, target, negation or reporting verb.  Three small
weighted transducers read the symbols of a clause and rescale what an insult or threat weighs: one looks for
the person it is aimed at, one for a negation before it, one for reported speech.  They are
composed into one machine, which runs over every clause that has an insult or threat; the
clause weights of a document add up to its score.

Insults are learned from labelled documents as word beginnings that are much more
frequent in toxic ones, so inflected forms and other languages are covered as far as
labels show them.  Each counts once for every different pair of neighbouring words, so
copies of one document don't make its words look like insults.

Defined cases: null and empty texts score 0; repeated rows are each scored; without labels only the
listed words count.
"""

from __future__ import annotations

import re
from itertools import product
from math import exp, log, log1p
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.labelled import training_texts
from parity.llm.shared import map_rows

TRAINING_DOCUMENTS = (1500, 1500)  # clean and toxic ones at most
TOXIC_FROM = 0.7
STEM_LENGTHS = range(4, 9)
SURE = 12.0  # log likelihood ratio from which a word beginning counts as an insult
#: Insults known without labels, with their weight.
KNOWN_INSULTS = dict.fromkeys(("idiot", "moron", "stupid", "scum", "worthless", "pathetic", "disgusting", "loser"), 3.0)
THREATS = frozenset("kill hurt destroy stab shoot strangle murder töten umbringen tuer tuerai matar mataré".split())
TARGETS = frozenset("you your he she they him them her du dich ihr euch tu toi vous te tú usted ustedes".split())
NEGATIONS = frozenset("not never isn't aren't wasn't nicht kein keine niemals jamais nunca".split())
REPORTS = frozenset("said says called calls wrote quoted claimed sagte nannte dit appelle dijo llamó".split())
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.,;:!?()\n\"“”]+")


class Transducer:
    """Rewrites nothing but weights: ``arcs[state, symbol] = (next state, factor)``.

    A missing arc goes one state down towards 0 with factor 1, which is how a
    mark such as a negation wears off after some words.
    """

    def __init__(self, size: int, arcs: dict[tuple[int, str], tuple[int, float]]):
        self.size, self.arcs = size, arcs

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.arcs.get((state, symbol), (max(0, state - 1), 1.0))


def marked(mark: str, reach: int, factors: dict[str, float], without: dict[str, float]) -> Transducer:
    """After ``mark``, the next ``reach`` symbols are scaled by ``factors``, all others by ``without``."""
    arcs = {(s, mark): (reach, 1.0) for s in range(reach + 1)}
    for symbol in ("insult", "threat"):
        arcs |= {(s, symbol): (max(0, s - 1), factors.get(symbol, 1.0)) for s in range(1, reach + 1)}
        arcs[0, symbol] = (0, without.get(symbol, 1.0))
    return Transducer(reach + 1, arcs)


def compose(*machines: Transducer) -> dict[tuple[int, ...], dict[str, tuple[tuple[int, ...], float]]]:
    """All machines at once: their states side by side, their factors multiplied."""
    symbols = ("insult", "threat", "target", "negation", "report", "other")
    table = {}
    for states in product(*[range(m.size) for m in machines]):
        table[states] = {}
        for symbol in symbols:
            steps = [m.step(s, symbol) for m, s in zip(machines, states)]
            factor = 1.0
            for _, f in steps:
                factor *= f
            table[states][symbol] = (tuple(s for s, _ in steps), factor)
    return table


#: Read from left to right.
GRAMMAR = compose(
    marked("target", 4, {"insult": 1.5}, {}),
    marked("negation", 3, {"insult": 0.3, "threat": 0.2}, {}),
    marked("report", 6, {"insult": 0.5, "threat": 0.3}, {}),
)
#: Read from right to left, because a threat comes before the person it is aimed at.
AIM = marked("target", 3, {}, {"threat": 0.1})


class ToxicityModel:
    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.heads = {s[:4] for s in insults} | {t[:4] for t in THREATS}

    def insult(self, word: str) -> float:
        return max((self.insults.get(word[:k], 0.0) for k in range(4, min(len(word), 12) + 1)), default=0.0)

    def symbol(self, word: str) -> tuple[str, float]:
        if word[:4] in self.heads and (weight := self.insult(word)):
            return "insult", weight
        if word in THREATS:
            return "threat", 3.0
        return ("target" if word in TARGETS else "negation" if word in NEGATIONS
                else "report" if word in REPORTS else "other"), 0.0

    def clause(self, words: list[str]) -> float:
        read = [self.symbol(w) for w in words]
        if not any(weight for _, weight in read):
            return 0.0
        aim, aimed = 0, []
        for symbol, _ in reversed(read):
            aim, factor = AIM.step(aim, symbol)
            aimed.append(factor)
        state, total = (0, 0, 0), 0.0
        for (symbol, weight), ahead in zip(read, reversed(aimed)):
            state, factor = GRAMMAR[state][symbol]
            total += factor * ahead * weight
        return total

    def score(self, text: str | None) -> float:
        low = (text or "").lower()
        if not any(w[:4] in self.heads for w in set(_WORD.findall(low))):
            return 0.0
        return 1 - exp(-sum(self.clause(_WORD.findall(c)) for c in _CLAUSE.split(low)) / 2)


def word_beginnings(text: str | None) -> dict[str, int]:
    """Every beginning of a word, with a hash of the words around one of its occurrences."""
    words = _WORD.findall((text or "").lower())
    found: dict[str, int] = {}
    for before, w, after in zip(["", *words], words, [*words[1:], ""]):
        if len(w) >= 4 and w not in found:
            around = crc32(f"{before} {after}".encode())
            for k in STEM_LENGTHS:
                if k <= len(w):
                    found.setdefault(w[:k], around)
    return found


def toxicity_model(documents: DataFrame, labels: DataFrame, allowed: Column) -> ToxicityModel:
    """Learn insults from ``labels`` (``doc_id, toxic``) of the documents that ``allowed`` admits."""
    sample = training_texts(documents, labels, "toxic", allowed, TRAINING_DOCUMENTS)

    def make():
        def beginnings(texts, label):
            rows = [(s, c, v) for t, v in zip(texts, label) for s, c in word_beginnings(t).items()]
            rows += [("", i, v) for i, v in enumerate(label)]
            return [list(c) for c in zip(*rows)] or [[], [], []]
        return beginnings
    rows = map_rows(sample.select("text", "label"), make, "stem string, around long, label int")
    counts = rows.groupBy("stem").agg(F.count_distinct(F.when(F.col("label") == 1, F.col("around"))).alias("toxic"),
                                      F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("all"))
    frequent = counts.filter((F.col("stem") == "") | ((F.col("toxic") >= 3) & (F.col("toxic") > 10 * F.col("clean"))))
    seen = {r["stem"]: (r["toxic"], r["clean"], r["all"]) for r in frequent.collect()}
    _, clean, toxic = seen.pop("", (0, 0, 0))
    return ToxicityModel(KNOWN_INSULTS | insult_stems({s: v[:2] for s, v in seen.items()}, toxic, clean))


def insult_stems(seen: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the word beginnings that tell toxic documents from clean ones.

    ``seen`` has the toxic and clean documents of each.  A beginning gives way to a longer
    one that has nine tenths of its toxic documents, so that it fits as few other words as possible.
    """
    def sure(t: int, c: int) -> bool:
        return t * log(t / (t + c) * (toxic + clean) / toxic) >= SURE
    good = {s: v for s, v in seen.items() if sure(*v)}
    longer: dict[str, int] = {}
    for s, (t, _) in good.items():
        longer[s[:-1]] = max(t, longer.get(s[:-1], 0))
    return {s: min(5.0, log1p(t) + log((clean + 1) / (toxic + 1)) - log1p(c) + 1) for s, (t, c) in good.items()
            if longer.get(s, 0) < 0.9 * t and not any(
                s[:k] in good and longer.get(s[:k], 0) < 0.9 * good[s[:k]][0] for k in range(4, len(s)))}


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The toxicity from 0 to 1 of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return score(text)
