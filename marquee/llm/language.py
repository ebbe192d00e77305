"""Language of texts from all evidence at hand, weighed by Bayes' rule.

The text speaks through letter triples, whose frequencies are learned from the texts themselves
by their declared language. The declared language and the suffix of the address count as far as
they agree with the texts elsewhere. What a host publishes otherwise is the prior: its counts,
smoothed by those of its domain, and these by those of all texts. All of these are grouped
aggregations, so a host with a third of all texts is summed up in every task first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved
from marquee.llm.words import slices, text_bytes

BUCKETS = 1 << 12
#: Text handled at once: every byte takes some 50 bytes of memory meanwhile.
SLICE_BYTES = 1 << 20
#: Letter triples that a language needs to get a model: some lines of text, in a corpus of any size.
#: Smoothing keeps a model of little text from taking texts that another one fits.
LEAST_TRIPLES = 100
#: Neighbouring triples overlap, so together they count as a third; beyond ``ENOUGH`` a longer
#: text says nothing new.
OVERLAP, ENOUGH = 3.0, 300.0
#: Texts that an aggregate of a wider group is worth in a smaller one.
SMOOTHING = 10.0
#: No language: every triple is as likely as any other.
UNKNOWN = "und"
UNKNOWN_SHARE = 0.001
LEAST_PROBABILITY = 0.5

_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 97 else 32 for b in range(256)], dtype=np.uint32)


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every three bytes in a row that hold a letter, and the text they are in."""
    data, offsets = text_bytes(texts)
    codes = _FOLDED[data]
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    packed = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = (text[:-2] == text[2:]) & (codes[1:-1] != 32)
    hashed = packed[inside] * np.uint32(0x9E3779B1)
    return (hashed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64), text[:-2][inside]


def primary_tag(declared: Column) -> Column:
    """``en`` for ``en-GB`` or ``EN_us``; null if nothing is declared."""
    return F.nullif(F.regexp_extract(F.lower(declared.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit(""))


def language_models(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages declared with some text, and the log frequencies of letter triples in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        for batch in slices(batches, "text", SLICE_BYTES):
            bucket, text = letter_triples(batch.column("text"))
            names, which = np.unique(np.array(batch.column("declared").to_pylist(), dtype=str), return_inverse=True)
            table = np.bincount(which[text] * BUCKETS + bucket, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names.tolist(), table, strict=True):
                counts[name] += row
        for name, row in counts.items():
            some = np.flatnonzero(row)
            yield pa.record_batch([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(row[some])], names=["language", "bucket", "n"])

    rows = texts.filter("declared is not null").select("declared", "text").mapInArrow(count, "language string, bucket long, n long")
    counted = saved(rows.groupBy("language", "bucket").agg(F.sum("n").alias("n")), "letter-triples")
    enough = counted.groupBy("language").agg(F.sum("n").alias("all"), F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
    rows = sorted(enough.filter(F.col("all") >= LEAST_TRIPLES).collect(), key=lambda row: row.language)
    languages = [row.language for row in rows]
    table = np.full((len(languages) + 1, BUCKETS), 0.5)
    for k, row in enumerate(rows):
        table[k, row.buckets] += row.counts
    table[-1] = 1
    return [*languages, UNKNOWN], np.log(table / table.sum(axis=1, keepdims=True))


def _with_text_evidence(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """``texts`` with ``text`` replaced by its log likelihood in each language."""
    others = [c for c in texts.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            bucket, text = letter_triples(batch.column("text"))
            n = np.bincount(text, minlength=batch.num_rows)
            worth = np.minimum(n / OVERLAP, ENOUGH) / np.maximum(n, 1)
            sums = np.stack([np.bincount(text, row[bucket], batch.num_rows) * worth for row in model], axis=1)
            columns = [*(batch.column(c) for c in others), pa.array(list(sums), pa.list_(pa.float64()))]
            yield pa.record_batch(columns, names=[*others, "likelihood"])

    schema = ", ".join(f"{name} {kind}" for name, kind in texts.select(others).dtypes)
    return texts.mapInArrow(score, f"{schema}, likelihood array<double>")


def _largest(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _shares(guesses: DataFrame, key: str, n: int) -> DataFrame:
    """For each value of ``key``, how many texts of each language it has."""
    counted = guesses.filter(F.col(key).isNotNull()).groupBy(key, "guess").agg(F.count("*").cast("double").alias("n"))
    counts = counted.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("guess", "n"))).alias("n"))
    every = F.sequence(F.lit(0), F.lit(n - 1))
    return counts.select(key, F.transform(every, lambda k: F.coalesce(F.try_element_at("n", k), F.lit(0.0))).alias("n"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _smoothed(counts: Column, wider: Column) -> Column:
    size = _total(counts) + SMOOTHING
    return F.zip_with(counts, wider, lambda n, share: (n + SMOOTHING * share) / size)


def identify(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``language`` and ``probability`` for every row of ``texts``.

    ``texts`` has ``doc_id``, ``text``, ``declared`` (language tag), ``host`` and ``suffix`` (of the
    address); each may be null and then says nothing. The language is ``und`` where the letters
    follow none of the languages known from declarations, or where there are no letters."""
    texts = texts.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        primary_tag(F.col("declared")).alias("declared"),
        "host",
        "suffix",
        F.coalesce(~F.col("text").cast("string").rlike(r"\p{L}"), F.lit(True)).alias("silent"),
    )
    languages, model = language_models(texts)
    n = len(languages)
    found = saved(_with_text_evidence(texts, model), "text-evidence")
    guesses = found.filter("not silent").select("declared", "host", "suffix", _domain(F.col("host")).alias("domain"), _largest(F.col("likelihood")).alias("guess"))

    overall = _overall(guesses, n)
    shares = F.array(*map(F.lit, overall))
    domains = _shares(guesses, "domain", n).select("domain", _smoothed(F.col("n"), shares).alias("wider"))
    hosts = _shares(guesses, "host", n).withColumn("domain", _domain(F.col("host"))).join(domains, "domain")
    priors = hosts.select("host", F.transform(_smoothed(F.col("n"), F.col("wider")), lambda share: F.log(share)).alias("host_says"))
    # How much likelier each language is where this is declared, or the address ends so.
    says = lambda key: _shares(guesses, key, n).select(
        key, F.zip_with(_smoothed(F.col("n"), shares), shares, lambda own, all_: F.log(own / all_)).alias(f"{key}_says")
    )
    for key, table in (("host", priors), ("declared", says("declared")), ("suffix", says("suffix"))):
        found = found.join(saved(table, f"{key}-evidence"), key, "left")
    nothing = F.array(*[F.lit(0.0)] * n)
    evidence = [
        F.col("likelihood"),
        F.coalesce("host_says", F.array(*(F.lit(float(np.log(s))) for s in overall))),
        F.coalesce("declared_says", nothing),
        F.coalesce("suffix_says", nothing),
    ]
    scores = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), evidence)
    judged = found.select("doc_id", "silent", scores.alias("scores"))
    weights = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    return judged.select(
        "doc_id",
        F.when(F.col("silent"), UNKNOWN).otherwise(F.get(F.array(*map(F.lit, languages)), _largest(F.col("scores")))).alias("language"),
        F.when(F.col("silent"), 1.0).otherwise(1 / _total(weights)).alias("probability"),
    )


def _domain(host: Column) -> Column:
    """The last two parts of a host's name."""
    return F.substring_index(host, ".", -2)


def _overall(guesses: DataFrame, n: int) -> list[float]:
    counts = np.zeros(n)
    for row in guesses.groupBy("guess").count().collect():
        counts[row.guess] = row["count"]
    shares = (counts + 1) / (counts + 1).sum() * (1 - UNKNOWN_SHARE)
    shares[-1] = UNKNOWN_SHARE
    return (shares / shares.sum()).tolist()


def of_documents(docs: DataFrame) -> DataFrame:
    """Languages of documents, with ``lang`` as declared and ``source`` as host."""
    return identify(docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").cast("string").alias("host"), F.lit(None).cast("string").alias("suffix")))


def of_pages(pages: DataFrame) -> DataFrame:
    """Languages of raw pages, with the language that the markup declares and the address.

    Markup, scripts and styles are taken out of the text."""
    markup = F.coalesce(F.col("html").cast("string"), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][\w+.-]*://([^/?#:]+)", 1)), F.lit(""))
    text = F.regexp_replace(markup, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return identify(
        pages.select(
            F.col("page_id").alias("doc_id"),
            text.alias("text"),
            F.regexp_extract(markup, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([\w-]+)""", 1).alias("declared"),
            host.alias("host"),
            F.substring_index(host, ".", -1).alias("suffix"),
        )
    ).withColumnRenamed("doc_id", "page_id")


def kept() -> Column:
    """Whether a text is in a language, and clearly so."""
    return (F.col("language") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY)


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a known language; rows that share a ``doc_id`` go together, and
    those without one stay."""
    rejected = saved(of_documents(docs).filter(~kept()).select("doc_id").distinct(), "no-language")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
