"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    extraction,
    language,
    licenses,
    maxent,
    mixing,
    near_dedup,
    quality,
    token_counts,
    warc,
)
from marquee.llm.components import connected_components
from marquee.llm.words import find_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ori", "ul", "em")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark, texts: list[str | None], repeat: bool = True):
    """Documents with these texts, plus columns that clash, a null row and a repeated row."""
    rows = [(k, t, "en", f"src{k % 3}", None, "clash") for k, t in enumerate(texts)]
    odd = [rows[0], (None, None, None, None, None, None)] if repeat and rows else []
    return spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)


EMPTY: list[str | None] = []


def test_words_are_found_as_by_a_pattern():
    texts = [None, "", " a", "Ab  c\td\n", "é É ß", "x" * 300_000 + " y"]
    found = find_words(pa.array(texts, pa.string()))
    expected = [(k, w.encode()) for k, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    spans = zip(found.text.tolist(), found.start, found.end, strict=True)
    assert [(k, found.data[a:b].tobytes()) for k, a, b in spans] == expected


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 110)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 110)}


def shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_as_by_comparing_all_pairs(spark):
    texts: list[str | None] = ["", "One two", "one  TWO", None]
    for group in range(6):
        base = prose(group, 60)
        for copy in range(12):
            edited = list(base)
            for _ in range(copy % 4):
                edited[random.Random(copy + group).randrange(60)] = f"edit{copy}"
            texts.append(" ".join(edited))
    sets = [shingles(t, 3) for t in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_dedup.near_duplicates(documents(spark, texts), 3, 0.85).collect()
    assert len(found) == len(texts) + 2
    named = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert named.pop(None) == (0, None, True)
    assert named == {k: (len(sets[k]), component[k], component[k] == k) for k in range(len(texts))}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    base = prose(1, 80)
    texts = [" ".join([*base[:k], f"own{k}", *base[k + 1 :]]) for k in range(0, 60, 2)]
    found = near_dedup.near_duplicates(documents(spark, texts, repeat=False), 3, 0.85).collect()
    assert {r.component_id for r in found} == {0}


def test_signatures_estimate_similarity():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    signed = near_dedup.superminhash(np.append(a, b), np.repeat([0, 1], 1000), 2, 200)
    assert abs((signed[0] == signed[1]).mean() - 800 / 1200) < 0.1


def test_text_measures_as_by_plain_python(spark):
    texts = [None, "", "a a a a", "x y z\nx y z\n\n x", "one # two | <b>\none # two | <b>", " ".join(prose(3, 400))]
    measured = quality.measured(documents(spark, texts, repeat=False)).collect()
    for row in measured:
        text = texts[row.doc_id] or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + i for k, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(again), len(lines), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_lines, row.n_dup_lines, row.n_symbols) == expected


def test_repeats_are_found_around_a_window_with_half_the_same_hash(spark):
    text = "w304702 a b one w388486 a b two w304702 a b"
    assert quality.measured(documents(spark, [text], repeat=False)).first().n_repeat_words == 6


def test_binomial_tail_is_exact(spark):
    from math import comb

    for k, n in ((0, 10), (3, 40), (40, 2000)):
        exact = sum(comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1))
        found = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), 0.02)).first()[0]
        assert found == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    good, bad = [" ".join(prose(k, 80)) for k in range(1600)], [" ".join(w + "##" for w in prose(k, 80)) for k in range(200)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(k, int(k < 1600)) for k in range(1800)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert len(kept & set(range(1600))) >= 0.98 * 1600 and not kept & set(range(1600, 1800))
    unlabelled = quality.quality_verdicts(docs, labels.limit(0))
    assert unlabelled.filter("kept").count() == 1801


def test_cutoffs_need_enough_held_out_texts(spark):
    good, bad = [" ".join(prose(k, 80)) for k in range(400)], [" ".join(w + "##" for w in prose(k, 80)) for k in range(60)]
    measures = quality.measured(documents(spark, good + bad, repeat=False))
    labels = spark.createDataFrame([(k, int(k < 400)) for k in range(460)], "doc_id long, quality int")
    n = 400 * 3 // 4
    safe = 1 - 0.05 ** (1 / n)  # the rate at which n good texts, none of them rejected, are just proof enough
    assert quality.learned_cutoffs(measures, labels, 1.2 * safe).first().cutoffs["symbols"] > 0
    assert quality.learned_cutoffs(measures, labels, 0.8 * safe).count() == 0


def test_licences_named_quoted_and_edited(spark):
    mit = next(text for label, text in licenses.TEMPLATES if label == "mit" and len(text) > 200)
    texts = ["the MIT License, the apache license", mit.replace("modify", "mend"), "license mit", " ".join(mit.split()[:20])]
    found = {r.doc_id: r for r in licenses.license_spans(documents(spark, texts)).collect()}
    assert [(p.label, p.first_word) for p in found[0].phrases] == [("mit", 1), ("apache", 4)]
    assert [s.license for s in found[1].spans] == ["mit"] and found[1].spans[0].coverage > 0.9
    assert not found[2].phrases and not found[3].spans and found[None].n_words == 0


def test_mixture_meets_its_targets(spark):
    docs = documents(spark, [" ".join(prose(k, 50)) for k in range(300)])
    targets = [("source", "src0", 0.6), ("source", "src1", 0.2), ("source", "src2", 0.2), ("lang", "en", 1.0), ("topic", "general", 1.0)]
    judged = mixing.mixed(docs, spark.createDataFrame(targets, "dimension string, value string, share double"), budget=0.3)
    shares = {r.source: r.n for r in judged.groupBy("source").agg(F.sum(F.expr("probability * weight * n_tokens")).alias("n")).collect()}
    total = sum(shares.values())
    assert shares["src0"] / total == pytest.approx(0.6, abs=0.01) and total == pytest.approx(0.3 * 301 * 50, rel=0.05)
    assert mixing.sample(docs).columns == docs.columns


def test_benchmark_copies_are_found_even_if_edited(spark):
    items = [" ".join(prose(900 + k, 40)) for k in range(3)]
    edited = items[1].split()
    edited[9] = edited[25] = "changed"
    texts = [" ".join([*prose(1, 90), items[0], *prose(2, 90)]), " ".join([*prose(3, 30), *edited]), " ".join(prose(4, 300)), " ".join(items[2].split()[:15])]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert (found[0, 0].first_word, found[0, 0].last_word) == (90, 129) and found[0, 0].similarity == 1
    assert decontamination.benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_however_common(spark):
    item = " ".join(prose(77, 6))
    docs = documents(spark, [" ".join([*prose(k, 30), item, *prose(k + 50, 30)]) for k in range(9)], repeat=False)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.benchmark_passages(docs, benchmark).count() == 9


def test_benchmark_items_with_a_single_common_seed_left_are_found(spark):
    item = prose(78, 20)
    edited = [w if k not in (4, 9, 14) else "changed" for k, w in enumerate(item)]
    docs = documents(spark, [" ".join([*prose(k, 30), ", ".join(edited).title(), *prose(k + 50, 30)]) for k in range(9)], repeat=False)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert [r.similarity for r in found] == [pytest.approx((17 - 3 * decontamination.EDIT) / 20)] * 9


def test_benchmark_copies_with_evenly_spread_edits_are_found(spark):
    replaced, widened = prose(79, 19), prose(80, 40)
    texts = [[w if k not in (4, 9, 14) else "changed" for k, w in enumerate(replaced)], [x for k, w in enumerate(widened) for x in ([w, "put", "in"] if k % 3 == 2 else [w])]]
    docs = documents(spark, [" ".join([*prose(k, 400), *text, *prose(k + 50, 400)]) for k, text in enumerate(texts)], repeat=False)
    benchmark = spark.createDataFrame([(0, " ".join(replaced)), (1, " ".join(widened))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert found == {(0, 0): pytest.approx(15.25 / 19), (1, 1): pytest.approx((40 - 26 * decontamination.EDIT) / 40)}


def test_language_model_beats_single_words_on_held_out_texts(spark):
    order = {w: random.Random(w).sample(WORDS, 3) for w in WORDS}

    def chain(seed: int) -> str:
        rng, out = random.Random(seed), [WORDS[seed % len(WORDS)]]
        for _ in range(200):
            out.append(rng.choice(order[out[-1]]))
        return " ".join(out)

    texts = [chain(k) for k in range(120)]
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = [r for r in maxent.score_texts(documents(spark, [*texts, "unseen"], repeat=False), held_out).collect()]
    training = Counter()
    for k, text in enumerate([*texts, "unseen"]):
        if zlib.crc32(str(k).encode()) % 7 != 2:
            training.update([*text.split(), None])
    n, v = sum(training.values()), len(training)
    for row in rows:
        tokens = [*[*texts, "unseen"][row.doc_id].split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in training for t in tokens), n)
        assert row.base_score == pytest.approx(sum(np.log10((training[t] + 1) / (n + v + 1)) for t in tokens))
    unseen = [r for r in rows if r.held_out]
    assert unseen and sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


PAGE = """<html lang="en"><head><title>t</title><script>var p="</p>";</script></head><body><div>Site   of things</div>
<nav>menu</nav><div><p>{0} &amp; more<br>text<p>Next&nbsp;one<div class="comments">bad</div></div><footer>f</footer></body></html>"""


def test_page_text_without_site_templates(spark):
    pages = [(k, f"http://a.example/{k}", PAGE.format(f"Page {k}")) for k in range(8)] + [(9, None, None), (None, "x", "<p>y")]
    found = {r.page_id: r.text for r in extraction.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Page {k} & more text\nNext one" for k in range(8)} | {9: "", None: "y"}


def test_page_text_keeps_articles_and_pages_published_again(spark):
    body = "<html><body><div><p>About us</p></div>{0}<div>Page {1}</div></body></html>"
    article = "<article><h1>News</h1><ul><li>one<li>two</ul></article>"
    again = [(k, "http://a.example/", body.format(article, k)) for k in range(8)]
    copies = [(k, "http://b.example/", "<div><p>All of it</p><ul><li>one</ul></div>") for k in range(10, 18)]
    plain = [(k, "http://c.example/", body.format(f"<div>Text {k}</div>", k)) for k in range(20, 28)]
    pages = spark.createDataFrame([*again, *copies, *plain], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.page_texts(pages).collect()}
    assert {found[k] for k in range(8)} == {"News\none\ntwo"} and {found[k] for k in range(10, 18)} == {"All of it\none"}
    assert [found[k] for k in range(20, 28)] == [f"Text {k}\nPage {k}" for k in range(20, 28)]


def test_template_of_a_section_of_a_large_site_is_cut_out(spark):
    body = "<div><p>Text {0}</p>{1}</div>"
    pages = [(k, "http://a.example/", body.format(k, "<div>Menu of the section</div>" if k < 9 else "")) for k in range(200)]
    found = extraction.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Text {k}" for k in range(200)}


def test_repeated_blocks_in_a_wrapper_of_their_own_are_cut_out(spark):
    body = "<div><p>Text {0}</p><a href='/'><div>Offer</div></a><center><my-box><div>Menu</div></my-box></center></div>"
    pages = spark.createDataFrame([(k, "http://a.example/", body.format(k)) for k in range(8)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extraction.page_texts(pages).collect()} == {k: f"Text {k}" for k in range(8)}


def test_archives_round_trip(spark, scratch):
    body = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    pages = [(3, "u v", body), (5, None, body), (4, "w", body), (6, "x", "short"), (7, "x", "short"), (8, "x", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/w")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        3: ("response", None), 4: ("revisit", 3), 5: ("revisit", 3), 6: ("response", None), 7: ("response", None), 8: ("response", None),
    }
    assert bytes(found[3].payload).decode() == body and found[5].payload_bytes == len(body.encode())
    assert found[5].payload_digest == found[3].payload_digest


def test_languages_from_text_markup_and_host(spark):
    kinds = {"en": "the and that with from", "de": "der die und nicht schön", "fr": "les une avec être déjà"}
    rows = [(k, " ".join(random.Random(k).choices(kinds[l].split(), k=40)), l, f"{l}.example") for k in range(60) for l in [list(kinds)[k % 3]]]
    odd = [(100, rows[1][1], None, None), (101, rows[1][1], "en", None), (102, "12 34", "en", "en.example"), (103, None, None, None), (104, "Ja", None, "de.example")]
    texts = spark.createDataFrame([*rows, *odd], "doc_id long, text string, declared string, host string").withColumn("suffix", F.lit(None).cast("string"))
    found = {r.doc_id: r.language for r in language.identify(texts).collect()}
    assert all(found[k] == l for k, _, l, _ in rows)
    assert [found[k] for k in range(100, 105)] == ["de", "de", "und", "und", "de"]


def test_languages_with_a_tiny_share_of_the_texts_are_known(spark):
    russian = "и в не на что он как это все она так его но да ты".split()
    rare = [(k, " ".join(random.Random(k).choices(russian, k=60)), "ru") for k in range(4)]
    common = [(k, "the and that with from " * 20_000, "en") for k in range(10, 20)]
    texts = spark.createDataFrame([*rare, *common], "doc_id long, text string, lang string").withColumn("source", F.lit("one"))
    assert {r.doc_id: r.language for r in language.of_documents(texts).collect()} == {k: l for k, _, l in [*rare, *common]}
    assert language.in_known_languages(texts).count() == 14


def test_tokens_as_the_library_counts_them():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    parts = ["a", "'s", "'", "'re", "'l", " ", "  ", "\n", "\t", "12", "!", "...", "é", "日本", "　", "<|endoftext|>", "<|endo", "S", "the", "\U0001f600", "x'd"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(3000))]
    library = tokenizers.Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert token_counts.TokenCounter(path).count(pa.array(texts, pa.string())).tolist() == expected


def test_empty_tables(spark, scratch):
    docs, labels = documents(spark, EMPTY), spark.createDataFrame([], "doc_id long, quality int")
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns
    assert quality.good_documents(docs, labels).count() == 0
    assert mixing.sample(docs).count() == 0
    assert language.in_known_languages(docs).count() == 0
    assert licenses.license_spans(docs).count() == 0
    assert maxent.score_texts(docs, F.lit(False)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.page_texts(pages).count() == 0
    warc.write_archives(pages, f"{scratch}/w")
    assert warc.read_archives(spark, f"{scratch}/w").count() == 0
