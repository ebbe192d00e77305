"""Quality rules whose cutoffs are learned with a guarantee on wrongly rejected documents.

Every rule compares one measure of a text with a cutoff. A quarter of the labelled documents
proposes, in each stratum (language) on its own, the cutoff of every rule that best separates
good from bad, and ranks the rules by what they gain. The other documents, held out, decide how
many of them are used: one rule after the other joins in, for as long as the exact binomial tail
rules out that all of them together reject too many good documents. The first failure ends the
sequence, so it needs no correction of its own; strata share the error probability evenly
(Bonferroni).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

#: Largest share of good documents that all learned rules together may reject in a stratum, and
#: the chance that this promise fails anywhere.
FALSE_REJECTIONS = 0.02
ERROR = 0.05
#: One labelled document in so many proposes cutoffs; the others test them.
PROPOSING = 4
#: Bad documents that a rule must catch for each good one that it rejects.
WORTH = 10

_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"

#: Rule: measure, and its ladder of cutoffs. A text above the cutoff is rejected.
_SHARES = [0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("try_divide(n_symbols, word_chars)", _SHARES),
    "capitals": ("try_divide(n_capitals, word_chars)", _SHARES),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", _SHARES),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", _SHARES),
    "long_words": ("try_divide(word_chars, n_words)", [7, 8, 9, 10, 12, 14, 16, 20, 25, 30, 40, 60, 100]),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in ``words``.

    Windows are compared by a 64-bit hash. To find equal ones, the hashes are sorted together with
    the windows' positions."""
    last = F.size(words) - 3
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(hashes: Column) -> Column:
        keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
        again = _let(F.sort_array(keyed), lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["at"])),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
            lambda seen: seen["n"],
        )

    distinct = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    return F.when(last < 1, 0).otherwise(_let(hashes, lambda h: F.when(distinct(h), 0).otherwise(covered(h))))


def text_measures(text: Column) -> Column:
    """A struct of counts over one whole text; null counts as empty.

    ``n_words`` and ``word_chars`` (words and their characters), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line), ``n_repeat_words``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, _BLANKS, "")) > 0)
    long = lambda c, name: c.cast("long").alias(name)
    of_words = _let(
        words,
        lambda w: F.struct(
            long(F.size(w), "n_words"), long(F.length(F.array_join(w, "")), "word_chars"), long(_repeated_words(w), "n_repeat_words")
        ),
    )
    of_lines = _let(
        lines, lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))
    )
    return F.struct(
        of_words.alias("words"),
        of_lines.alias("lines"),
        long(F.regexp_count(text, F.lit(_SYMBOLS)), "n_symbols"),
        long(F.regexp_count(text, F.lit(r"\p{Lu}")), "n_capitals"),
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` (the language, empty if null) and all counts of each row."""
    stratum = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), stratum.alias("stratum"), text_measures(F.col("text")).alias("m")).select(
        "doc_id", "stratum", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals"
    )


def base_failed() -> Column:
    """Whether a text is too short, or says mostly what it has said already."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """The exact chance of at most ``k`` hits in ``n`` trials that hit at ``rate``."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = n * F.log1p(F.lit(-rate))

    def add(seen: Column, j: Column) -> Column:
        term = seen["term"] + F.log((n - j + 1) / j) + odds
        total = F.greatest(seen["total"], term) + F.log1p(F.exp(-F.abs(seen["total"] - term)))
        return F.when(j == 0, seen).otherwise(F.struct(term.alias("term"), total.alias("total")))

    steps = F.sequence(F.lit(0).cast("long"), k.cast("long"))
    return F.aggregate(steps, F.struct(start.alias("term"), start.alias("total")), add, lambda seen: F.exp(seen["total"]))


def _above(kind: str) -> Column:
    """How many of the rule's ``texts`` of this kind lie above the rung."""
    add = lambda n, x: n + F.when(x["passed"] > F.col("rung"), x[kind]).otherwise(0)
    return F.aggregate("texts", F.lit(0).cast("long"), add)


def _proposed(labelled: DataFrame) -> DataFrame:
    """``stratum`` and ``rules``: rules that catch bad texts, the one with the largest gain first."""
    passed = []
    for at, (rule, (_, cutoffs)) in enumerate(RULES.items()):
        ladder = F.array(*(F.lit(float(c)) for c in cutoffs))
        rungs = F.size(F.filter(ladder, lambda cutoff: F.col("values")[at] > cutoff))
        passed.append(F.struct(F.lit(rule).alias("rule"), F.lit(at).alias("at"), ladder.alias("ladder"), rungs.alias("passed")))
    counts = (
        labelled.select("stratum", "good", F.explode(F.array(*passed)).alias("r"))
        .groupBy("stratum", "r.rule", "r.at", "r.ladder", "r.passed")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    return (
        counts.groupBy("stratum", "rule", "at", "ladder")
        .agg(F.collect_list(F.struct("passed", "good", "bad")).alias("texts"))
        .select("*", F.posexplode("ladder").alias("rung", "cutoff"))
        .withColumn("gain", _above("bad") - WORTH * _above("good"))
        .filter("gain > 0")
        .groupBy("stratum", "rule", "at")
        .agg(F.max(F.struct("gain", "cutoff")).alias("best"))
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list(F.struct("best.gain", "best.cutoff", "rule", "at")), asc=False).alias("rules"))
    )


def learned_cutoffs(
    measures: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR
) -> DataFrame:
    """``stratum`` and ``cutoffs`` (rule to cutoff) for strata with at least one safe rule.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows where either is null are
    ignored, and of repeated labels the worst counts. Texts that fail the base rules are left
    out, as no learned rule decides on them."""
    labels = labels.select(F.col("doc_id").cast("long"), "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    values = F.array(*(F.coalesce(F.expr(measure), F.lit(0.0)) for measure, _ in RULES.values()))
    labelled = measures.filter(~base_failed()).join(labels.filter("quality in (0, 1)"), "doc_id").select(
        "stratum", (F.col("quality") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSING)) == 0).alias("proposes"), values.alias("values")
    )
    labelled = saved(labelled, "labelled")
    proposed = saved(_proposed(labelled.filter("proposes")), "proposed-rules")
    rejects = F.transform("rules", lambda r: F.get("values", r["at"]) > r["cutoff"])
    held_out = (
        labelled.filter("good and not proposes")
        .join(proposed, "stratum")
        .groupBy("stratum", F.array_position(rejects, True).alias("rejected_by"))
        .agg(F.count("*").alias("n"))
        .groupBy("stratum")
        .agg(F.sum("n").alias("n_good"), F.collect_list(F.struct("rejected_by", "n")).alias("texts"))
    )
    # Good texts that the rules up to this one reject together.
    lost = F.aggregate("texts", F.lit(0).cast("long"), lambda n, x: n + F.when(x["rejected_by"].between(1, F.col("place") + 1), x["n"]).otherwise(0))
    risk = F.when(F.col("lost") < F.col("n_good") * false_rejections, binomial_tail(F.col("lost"), F.col("n_good"), false_rejections)).otherwise(1.0)
    return (
        held_out.join(proposed, "stratum")
        .select("stratum", "n_good", "texts", F.posexplode("rules").alias("place", "rule"))
        .withColumn("lost", lost)
        .filter(risk * proposed.count() <= error)
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule.rule", "rule.cutoff"))).alias("cutoffs"))
    )


def above_cutoff() -> Column:
    """Whether any rule with a cutoff in ``cutoffs`` rejects the row."""
    rejects = [F.coalesce(F.expr(measure) > F.col("cutoffs")[rule], F.lit(False)) for rule, (measure, _) in RULES.items()]
    return F.array_contains(F.array(*rejects), True)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``. Null texts count as empty and fail the base
    rules. Strata with too few labels for any guarantee have base rules only."""
    measures = saved(measured(docs), "measures")
    cutoffs = saved(learned_cutoffs(measures, labels), "cutoffs")
    return (
        measures.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~above_cutoff())
        .drop("cutoffs")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that all quality rules keep, with their own columns."""
    cutoffs = saved(learned_cutoffs(saved(measured(docs), "measures"), labels), "cutoffs")
    judged = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"),
        text_measures(F.col("text")).alias("m"),
    ).select("row", "stratum", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals")
    return judged.join(cutoffs, "stratum", "left").filter(~base_failed() & ~above_cutoff()).select("row.*")
