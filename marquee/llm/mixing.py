"""Sampling a corpus so that its sources, languages and topics get the shares that they should.

Tokens are summed up in cells of equal source, language and topic. Iterative proportional
fitting rakes the cells' weights until the sums along each dimension meet their targets. A
document is then drawn with the probability that its cell calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

DIMENSIONS = ["source", "lang", "topic"]
#: Default targets are the shares found, raised to this power: large groups give way to small ones.
TEMPER = 0.7
#: Share of all tokens to draw.
BUDGET = 0.5
#: Raking ends when no group is off its target by more than this share, or after so many rounds.
TOLERANCE, ROUNDS = 1e-3, 50
SEED = 17

#: Words that speak for a topic, in English, German, French and Spanish.
TOPICS = {
    "law": "license licence copyright rights court law lizenz gericht gesetz recht licence droit loi tribunal licencia derechos ley",
    "computing": "token password http https api software server code computer passwort rechner logiciel ordinateur contraseña programa",
    "health": "patient doctor disease health hospital arzt krankheit gesundheit médecin maladie santé médico enfermedad salud",
    "business": "market price company bank money markt preis firma geld marché prix entreprise argent mercado precio empresa dinero",
    "science": "theory experiment energy research physics theorie forschung energie recherche physique teoría investigación energía",
    "sport": "team match game player season spiel mannschaft spieler équipe joueur saison equipo partido jugador temporada",
}


def _parts(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")


def text_profile(text: Column) -> Column:
    """A struct of ``n_tokens`` (words) and ``topic``: the one with most of its words in the text.

    A text without any is ``general``; of equal topics the first in the alphabet counts."""
    lexicon = {topic: F.array(*map(F.lit, sorted(set(words.split())))) for topic, words in TOPICS.items()}

    def topic(found: Column) -> Column:
        scores = F.array(*(F.struct((-F.size(F.array_intersect(found, own))).alias("n"), F.lit(t).alias("topic")) for t, own in lexicon.items()))
        return F.when(F.size(found) == 0, "general").otherwise(F.array_min(scores)["topic"])

    def profile(words: Column) -> Column:
        found = F.array_intersect(words, F.array_distinct(F.flatten(F.array(*lexicon.values()))))
        n = F.size(words) - F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0) - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
        return F.struct(n.cast("long").alias("n_tokens"), F.get(F.transform(F.array(found), topic), F.lit(0)).alias("topic"))

    return F.get(F.transform(F.array(_parts(text)), profile), F.lit(0))


def profiled(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``doc_id``, the dimensions (empty if null), ``n_tokens``."""
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")]
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", *named, text_profile(F.col("text")).alias("p")).select(
        "row", "doc_id", "source", "lang", "p.topic", "p.n_tokens"
    )


def tempered_targets(cells: DataFrame, power: float = TEMPER) -> DataFrame:
    """``dimension``, ``value`` and ``share``: shares found in ``cells``, made more even."""
    along = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS))).alias("d")
    sums = cells.select(along, "n_tokens").groupBy("d.dimension", "d.value").agg((F.sum("n_tokens") ** power).alias("part"))
    total = sums.groupBy("dimension").agg(F.sum("part").alias("total"))
    return sums.join(total, "dimension").select("dimension", "value", (F.col("part") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``cells`` with ``weight``: their share of all tokens once every group meets its target.

    A group without a target gets none of the weight. Targets that no weights can meet together
    leave the cells where the last round put them."""
    cells = saved(cells.filter("n_tokens > 0").withColumn("weight", F.col("n_tokens").cast("double")), "cells")
    for _ in range(ROUNDS):
        off = F.lit(0.0)
        for dimension in DIMENSIONS:
            wanted = targets.filter(F.col("dimension") == dimension).select(F.col("value").alias(dimension), "share")
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("sum"))
            factors = sums.join(wanted, dimension, "left").select(dimension, F.coalesce(F.try_divide("share", "sum"), F.lit(0.0)).alias("factor"))
            cells = cells.join(factors, dimension).withColumn("weight", F.col("weight") * F.col("factor"))
            off = F.greatest(off, F.when(F.col("factor") > 0, F.abs(F.col("factor") - 1)).otherwise(0))
            cells = cells.withColumn("off", off).drop("factor")
            off = F.col("off")
        cells = saved(cells, "raked")
        worst = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if worst is None or worst <= TOLERANCE:
            break
    return cells


def sampling_rates(cells: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The dimensions with ``probability`` and ``weight``, so that about ``budget`` of all tokens are drawn.

    A cell that should give more tokens than it has is taken whole, and its documents carry the
    missing rest as a ``weight`` above 1."""
    rate = F.col("weight") / F.col("n_tokens")
    low, high = cells.agg(F.min(F.when(rate > 0, rate)), F.max(rate)).first()
    if not high:
        return cells.select(*DIMENSIONS, F.lit(0.0).alias("probability"), F.lit(1.0).alias("weight"))
    total = cells.agg(F.sum("n_tokens")).first()[0]
    low, high = budget / high / 2, 1 / low
    for _ in range(3):  # each round narrows the scale 64-fold
        steps = [low * (high / low) ** (k / 64) for k in range(65)]
        drawn = cells.agg(*(F.sum(F.least(F.lit(1.0), rate * s) * F.col("n_tokens")).alias(f"s{k}") for k, s in enumerate(steps))).first()
        at = max((k for k in range(64) if drawn[k] <= budget * total), default=0)
        low, high = steps[at], steps[at + 1]
    scaled = rate * low
    probability = F.least(F.lit(1.0), scaled)
    return cells.select(*DIMENSIONS, probability.alias("probability"), F.greatest(F.lit(1.0), scaled).alias("weight"))


def mixed(docs: DataFrame, targets: DataFrame | None = None, budget: float = BUDGET) -> DataFrame:
    """Every row of ``docs`` as :func:`profiled`, with ``probability``, ``weight`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``. Whether a document is drawn depends on
    its ``doc_id`` alone, so repeated rows share their fate. Texts without words are not drawn."""
    documents = profiled(docs)
    cells = saved(documents.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")), "cells")
    targets = saved(tempered_targets(cells) if targets is None else targets, "targets")
    rates = saved(sampling_rates(rake(cells, targets), budget), "rates")
    drawn = F.xxhash64(F.lit(SEED), "doc_id").bitwiseAND(F.lit(2**53 - 1)) / float(2**53)
    return documents.join(rates, DIMENSIONS, "left").select(
        "row",
        "doc_id",
        *DIMENSIONS,
        "n_tokens",
        F.coalesce("probability", F.lit(0.0)).alias("probability"),
        F.coalesce("weight", F.lit(1.0)).alias("weight"),
        ((F.col("n_tokens") > 0) & (drawn < F.coalesce("probability", F.lit(0.0)))).alias("kept"),
    )


def sample(docs: DataFrame, targets: DataFrame | None = None, budget: float = BUDGET) -> DataFrame:
    """The rows of ``docs`` that are drawn."""
    return mixed(docs, targets, budget).filter("kept").select("row.*")
