"""Toxicity of documents from a lexicon learned on labelled rows.

Word beginnings that mark toxic documents form the lexicon.  Words are matched with
at most one typing error, and the words around a match tell abuse from quotation:
a term inside quotation marks or next to a word of reporting counts for less, one
next to an address of the reader for more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored
from tillroll.llm.lexicon import STRIPPED, Lexicon
from tillroll.llm.word_cache import WordCache
from tillroll.session import ship_package

SAMPLE = 5_000  # labelled documents of each kind that the lexicon is learned from, about
TERM_LENGTHS = range(3, 13)
LEXICON_TERMS = 2_000
EVIDENCE = 15.0  # least log-likelihood ratio, times two, of a term against chance
LIMIT = 0.7
WINDOW = 6
# Words that report what others say, and words that address the reader.
REPORTING = frozenset("said says say called calls wrote writes word words term quote quoted quotes reported slur insult".split())
ADDRESS = frozenset("you your yours you're youre ur".split())
OPENING, CLOSING = tuple("\"“„«‘'"), tuple("\"”“»’'")


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _context(words: list[str], i: int) -> float:
    """What the words around number ``i`` make of a term there: 1 as it stands, less in a quotation, more in an address."""
    around = words[max(0, i - WINDOW) : i + WINDOW + 1]
    here = min(i, WINDOW)
    plain = {w.strip(STRIPPED) for w in around}
    quoted = any(w.startswith(OPENING) for w in around[: here + 1]) and any(w.rstrip(".,;:!?").endswith(CLOSING) for w in around[here:])
    return (0.3 if quoted else 1.0) * (0.3 if plain & REPORTING else 1.0) * (1.5 if plain & ADDRESS else 1.0)


WORDS_KEPT = 200_000  # words whose match a Python worker remembers at least, during a task


def _matched(batches: Iterator[pa.Array], terms: tuple[str, ...], judge: Callable[[Callable, pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """``judge`` of every batch of a task, given a function word -> match in the lexicon, or an empty one."""
    lexicon = Lexicon(list(terms))
    words = WordCache(lambda word: lexicon.find(word.strip(STRIPPED)) or (), WORDS_KEPT)
    for texts in batches:
        yield judge(words.__getitem__, texts)
    words.forget()


def _ratio(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def learn(labelled: DataFrame, sample: int = SAMPLE) -> dict:
    """A model from rows (doc_id, text, toxic): terms, weights of exact and misspelled matches, and a logistic curve.

    About ``sample`` documents of each kind are read, chosen by a hash of their id;
    rows without a label are left out.  Without labels the model knows no terms and
    scores every text 0.5.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.filter("toxic is not null")
    counts = {bool(r.toxic): r["count"] for r in labelled.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    share = F.when(F.col("toxic") > 0, sample / max(counts.get(True, 0), 1)).otherwise(sample / max(counts.get(False, 0), 1))
    chosen = stored(labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
                    .select("text", (F.col("toxic") > 0).cast("int").alias("toxic")))

    @F.arrow_udf("array<struct<term: string, before: string>>")
    def beginnings(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            words = [w.strip(STRIPPED) for w in _words(value.as_py())]
            first = {w[:k]: before for before, w in zip(reversed(["", *words][: len(words)]), reversed(words), strict=True)
                     for k in TERM_LENGTHS if k <= len(w)}
            found.append([{"term": t, "before": b} for t, b in first.items()])
        return pa.array(found, pa.list_(pa.struct([("term", pa.string()), ("before", pa.string())])))

    n_toxic, n_all = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    n_clean = n_all - n_toxic
    prior = math.log((counts.get(True, 0) + 0.5) / (counts.get(False, 0) + 0.5))
    if not n_toxic or not n_clean:
        return {"offset": prior, "slope": 1.0, "terms": (), "weights": {}}

    t, c = F.col("t").cast("double"), F.col("c").cast("double")
    gain = 2 * (t * F.log(t * n_all / ((t + c) * n_toxic)) + F.when(c > 0, c * F.log(c * n_all / ((t + c) * n_clean))).otherwise(0.0))
    rows = (
        # A term counts once for each word it follows: what copies of one text repeat is no evidence.
        chosen.select("toxic", F.inline(beginnings("text"))).groupBy("term", "before", "toxic").agg(F.lit(1))
        .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .filter(t / n_toxic > 10 * c / n_clean).withColumn("gain", gain).filter(F.col("gain") >= EVIDENCE)
        .orderBy(F.desc("gain"), "term").limit(LEXICON_TERMS).collect()
    )
    # Of beginnings of one another, the longest that is nearly as frequent stands for all.
    seen = {r.term: r for r in rows}
    shorter = {r.term[:k] for r in rows for k in TERM_LENGTHS if k < len(r.term) and r.term[:k] in seen and r.t >= 0.9 * seen[r.term[:k]].t}
    terms = tuple(sorted(term for term in seen if term not in shorter
                         and not any(term[:k] in seen and term[:k] not in shorter for k in TERM_LENGTHS if k < len(term))))

    def near_terms(find: Callable, texts: pa.Array) -> pa.Array:
        found = [{m[0] for m in map(find, _words(x.as_py())) if m and m[1]} for x in texts]
        return pa.array([sorted(f) for f in found], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def misspelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _matched(batches, terms, near_terms)

    near = {r.term: (r.t, r.c) for r in chosen.select("toxic", F.explode(misspelled("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).collect()}
    weights = {}
    for i, term in enumerate(terms):
        exact, (t1, c1) = seen[term], near.get(i, (0, 0))
        weights[i, 0] = _ratio(exact.t, exact.c, n_toxic, n_clean)
        # Misspellings count like the term itself until the sample shows that clean words look like them.
        weights[i, 1] = max(0.0, _ratio(t1 + exact.t / 10, c1 + exact.c / 10, n_toxic, n_clean))
    model = {"offset": prior, "slope": 1.0, "terms": terms, "weights": weights}
    sums = _judged(chosen, model, "text").groupBy(F.round("_judged.evidence", 1).alias("x"), "toxic").count().collect()
    return model | _calibrated([(r.x, r.toxic, r["count"]) for r in sums], n_toxic, n_clean, prior)


def _calibrated(sums: list[tuple[float, int, int]], n_toxic: int, n_clean: int, prior: float) -> dict:
    """Offset and slope of the logistic curve that fits the sample, weighted as the labels occur.

    Sums of weights overstate the case, as rare words of clean texts match some term by chance.
    The curve stays near the prior and a slope of 1 where the sample says little.
    """
    x, toxic, count = (np.array(c, float) for c in zip(*sums, strict=True))
    count *= np.where(toxic > 0, 1.0, math.exp(-prior) * n_toxic / n_clean)
    design, start = np.stack([np.ones_like(x), x], 1), np.array([prior, 1.0])
    curve, ridge = start.copy(), np.diag([0.5, 5.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -50, 50)))
        slope = design.T @ (count * (toxic - chance)) - ridge @ (curve - start)
        bend = (design * (count * chance * (1 - chance))[:, None]).T @ design + ridge
        curve += np.clip(np.linalg.solve(bend, slope), -1, 1)
    return {"offset": float(curve[0]), "slope": float(max(curve[1], 0.0))}


def _judged(docs: DataFrame, model: dict, text: str) -> DataFrame:
    """``docs`` with ``_judged``: the sum of the weights of the terms found in the text, and the terms."""
    shared = docs.sparkSession.sparkContext.broadcast((model["terms"], model["weights"]))

    def weigh(find: Callable, texts: pa.Array) -> pa.Array:
        terms, weights = shared.value
        sums, found = [], []
        for value in texts:
            words, best = _words(value.as_py()), {}
            for i, match in enumerate(map(find, words)):
                if match and weights[match]:
                    best[match[0]] = max(best.get(match[0], 0.0), weights[match] * _context(words, i))
            sums.append(sum(best.values()))
            found.append([terms[t] for t in sorted(best)])
        return pa.StructArray.from_arrays([pa.array(sums, pa.float64()), pa.array(found, pa.list_(pa.string()))], ["evidence", "terms"])

    @F.arrow_udf("struct<evidence: double, terms: array<string>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _matched(batches, shared.value[0], weigh)

    return docs.withColumn("_judged", judge(F.col(text)))


def score(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is toxic, and ``terms``, those found in it.

    Whole texts are read.  Null and empty texts get the score of a text without any
    term.  Columns of ``docs`` named like a result are replaced.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("score", "terms")]
    chance = 1 / (1 + F.exp(-(F.lit(model["offset"]) + F.lit(model["slope"]) * F.col("_judged.evidence"))))
    return _judged(docs.select(*columns), model, text).select(*columns, chance.alias("score"), "_judged.terms")


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of the labelled documents; of several labels the highest counts."""
    labels = stored(labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
