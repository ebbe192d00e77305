"""The language model on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm import maxent
from marquee.llm.queries import document_likelihoods
from marquee.llm.words import find_words

SCHEMA = "doc_id long, text string, word string, n long, row long"


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "clash", 1, 1) for k, text in enumerate(texts)], SCHEMA).repartition(3)


def test_thousands_of_words_in_pairs_are_learned(spark):
    words = [f"w{k}" for k in range(5000)]
    choose = random.Random(1)
    partner = dict(zip(words, choose.sample(words, len(words))))
    text = lambda: " ".join(f"{w} {partner[w]}" for w in choose.choices(words, k=150))
    held_out = F.col("doc_id") % 5 == 0
    rows = maxent.score_texts(documents(spark, [text() for _ in range(400)]), held_out).filter("held_out").collect()
    # Every second word is certain after the one before it.
    assert sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_probabilities_add_up_to_one(spark):
    texts = ["a b c a b d", "b c a", None, "", "a b"]
    docs = documents(spark, texts)
    counted = maxent.word_counts(docs.select("text"))
    model = maxent.trained(docs.select("text"), maxent.with_contexts(docs.select("text"), maxent.tree(counted)))
    # All ways through the tree after one context, by any word that takes them.
    hashes = np.arange(maxent.PARTS**model.depth, dtype=np.uint64) << np.uint64(64 - maxent.BITS * model.depth)
    seen = maxent.tokens(find_words(pa.array(["a b"])))
    after_b = np.repeat(maxent.contexts(*seen)[:, 2:3], len(hashes), axis=1)
    assert abs(np.exp(maxent.log_steps(hashes, after_b, model)).sum() - 1) < 1e-4
    shares = {r.word: r.n for r in counted.collect()}
    assert round(model.last.sum()) == sum(shares.values()) + len(shares)


def test_odd_rows_have_scores(spark):
    docs = documents(spark, [None, "", "  \n", "one", "one", "x" * 100_000])
    rows = maxent.score_texts(docs.unionByName(docs.limit(2)), F.lit(None).cast("boolean")).collect()
    assert len(rows) == 8 and all(np.isfinite(r.score) and r.score < 0 and r.n_known == r.n_tokens for r in rows)
    unseen = maxent.score_texts(docs, F.lit(True)).collect()
    assert len(unseen) == 6 and all(np.isfinite(r.score) and r.n_known == r.train_tokens == 0 for r in unseen)
    assert maxent.score_texts(docs.filter("false"), F.lit(False)).count() == 0


def test_held_out_documents_are_likelier_than_by_single_words(spark, odd):
    rows = document_likelihoods(spark, odd).filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
