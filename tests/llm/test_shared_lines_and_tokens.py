"""Shared lines, matching tokens and the hash tree against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import alignment, line_dedup, merkle
from marquee.llm.queries import aligned_tokens, unshared_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lines string, place long"
TEXTS = [
    None, "", " ", "Menu\nFirst text\n\n menu\t\nend", "menu\nonly here", "MENU\r\n", "\n\nmenu", "Ünder\nünder",
    "two  spaces   here ", "tab\there\n\n x", "don't <s> <|endoftext|> stop", "a ▁ b", "ﬁne", "日本語のテキスト and more", "x" * 3000,
    "zero\x00byte",
]


def documents(spark, texts=TEXTS):
    rows = [(k, t, ("en", "sr", None)[k % 3], "web", len(t or ""), "clash", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("broadcast_lines", [1000, 1])
@pytest.mark.parametrize("min_chars", [0, 1])
def test_shared_lines_go_from_every_document(spark, broadcast_lines, min_chars):
    docs = documents(spark)
    rows = [(r.doc_id, (r.text or "").split("\n")) for r in docs.collect()]
    shared = Counter(k for _, lines in rows for k in {line_key(line) for line in lines} if len(k) >= min_chars)
    expected = []
    for doc_id, lines in rows:
        kept = [line for line in lines if shared[line_key(line)] < 3]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.without_shared_lines(docs, 3, min_chars, broadcast_lines)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert sum(e[3] for e in expected) >= 4


def test_shared_lines_of_no_documents(spark):
    assert line_dedup.without_shared_lines(no_documents(spark)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_groups_do_not_depend_on_the_pieces_of_the_merge(size):
    random = np.random.default_rng(size)
    for _ in range(50):
        a, b = (np.unique(np.append(random.integers(1, 60, random.integers(0, 40)), 60)) for _ in "ab")
        common = sorted(set(a) & set(b))
        group_a, group_b = alignment.matching_groups(a, b, size)
        assert group_a.tolist() == [sum(c < end for c in common) for end in a]
        assert group_b.tolist() == [sum(c < end for c in common) for end in b]


def tokenizer_paths() -> list[str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the tokenizers' files")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(both: alignment.Tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Token by token, with both libraries applied to the whole text."""
    whole = (" " + (text or "")).encode()
    left = [(k, both.bytes_a[k]) for k in both.a.encode(whole.decode(), add_special_tokens=False).ids]
    right = [(k, both.bytes_b[k]) for k in both.b.encode(text or "")]
    if not text or b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
        return []
    groups, ends = [([], [])], [0, 0]
    while left or right:
        side = int(ends[1] < ends[0] or not left)
        token, piece = (left, right)[side].pop(0)
        groups[-1][side].append(token)
        ends[side] += len(piece)
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("broadcast_keys", [1_000_000, 2])
def test_token_links_match_a_walk_over_all_pairs(spark, broadcast_keys):
    paths = tokenizer_paths()
    both = alignment.load_tokenizers(*paths)
    docs = documents(spark)
    groups = [(r.doc_id, groups_of(both, r.text)) for r in docs.collect()]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for _, found in groups]
    texts = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)
    written = lambda ids: ",".join(map(str, ids))
    expected = [
        (
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), linked.total(),
            ";".join(f"{written(a)}|{written(b)}" for a, b in found),
            sum(n for pair, n in linked.items() if texts[pair] == most[pair[0]]), sum(n * texts[pair] for pair, n in linked.items()),
        )
        for (doc_id, found), linked in zip(groups, links)
    ]
    got = alignment.link_strengths(docs, *paths, broadcast_keys=broadcast_keys)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert sum(not e[1] for e in expected) == 3 and alignment.link_strengths(no_documents(spark), *paths).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[k : k + 2])) for k in range(0, len(digests), 2)]
    return digests[0]


def leaf(row) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("broadcast_nodes", [1000, 0])
def test_a_manifest_finds_changed_and_missing_rows(spark, broadcast_nodes):
    docs = documents(spark, TEXTS * 3)
    trees = defaultdict(list)
    for row in docs.collect():
        trees[row.lang].append((row.doc_id, leaf(row)))
    subroots = {lang: fold([digest for _, digest in sorted(rows)]) for lang, rows in trees.items()}
    root = fold([subroots[lang] for lang in (None, "en", "sr")])

    copy = docs.filter("doc_id <> 20").withColumn("text", F.when(F.col("doc_id") == 10, "changed").otherwise(F.col("text")))
    found = merkle.verified(copy, merkle.manifest(docs, levels=2), broadcast_nodes).collect()
    assert Counter((r.key, r.leaf) for r in found) == Counter(pair for rows in trees.values() for pair in rows)
    assert {r.root for r in found} == {root} and {r.subroot for r in found} == set(subroots.values())
    assert {r.key for r in found if not r.verified} == {10, 20}
    assert all(r.folded_root == root for r in found if r.verified)
    assert [r.folded_root for r in found if r.key == 20] == [None]


def test_manifests_of_one_row_and_of_none(spark):
    one = documents(spark).filter("doc_id = 5")
    (only,) = merkle.verified(one, merkle.manifest(one)).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == "" and only.verified
    assert merkle.verified(one, merkle.manifest(no_documents(spark))).count() == 0


def test_jobs_over_the_documents_table(spark, sf001):
    n_docs = spark.read.parquet(f"{sf001}/documents.parquet").count()
    lines = unshared_lines(spark, sf001).collect()
    assert len(lines) == n_docs and {len(r.kept_sha256) for r in lines} == {64}
    tokenizer_paths()
    tokens = aligned_tokens(spark, sf001).collect()
    assert len(tokens) == n_docs and {len(r.groups_sha256) for r in tokens} <= {0, 64}
