"""Test lexical search against brute-force scoring of all pairs, using synthetic texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendscope.llm import lexical_search
from sendscope.llm.arrays import counts_to_offsets
from sendscope.llm.dual_tree import (
    TopMatches,
    SparseVectors,
    build_item_tree,
    tree_order,
)
from sendscope.llm.lexical_search import Bm25, search_documents
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_words,
    random_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(docs, items, k=10, k1=8, b=90):
    term_freqs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    n_docs = len(term_freqs)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)

    def score(terms, counts):
        norm = 100 - b + b * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * norm))
            for term in terms & counts.keys()
        )

    rows = []
    for item_id, text in items:
        terms = set(tokenize(text))
        top_k = sorted(
            (-score(terms, counts), doc_id) for doc_id, counts in term_freqs
        )[:k]
        rows += [
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def sparse(matrix):
    rows, terms = matrix.nonzero()
    return SparseVectors(
        counts_to_offsets((matrix > 0).sum(axis=1)), terms, matrix[rows, terms]
    )


def run_search(items, documents, k, per_tree):
    top = TopMatches(build_item_tree(sparse(items)), np.zeros(len(items), np.int64), k)
    for start in range(0, len(documents), per_tree):
        batch = documents[start : start + per_tree]
        top.search(-start - np.arange(len(batch)), sparse(batch), items.shape[1])
    return top


@pytest.mark.parametrize(
    ("block_bytes", "tree_cells", "k", "scoring"),
    [(2**20, 2**22, 10, Bm25()), (700, 900, 3, Bm25(k1_tenths=12, b_percent=75))],
)
def test_ranking_matches_brute_force_bm25(
    spark, make, monkeypatch, block_bytes, tree_cells, k, scoring
):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", tree_cells)
    rng = random.Random(2)
    vocab = ["The", "the", "É", "é", "a_1", "x y", *random_words(0, 300)]

    def sample_text(length):
        return " ".join(
            rng.choices(vocab, [1 / (1 + n) for n in range(len(vocab))], k=length)
        )

    docs = [(n, sample_text(rng.randint(0, 60))) for n in range(400)]
    docs += [(-n, docs[n % 3][1]) for n in range(1, 200)]
    items = [(n, sample_text(rng.randint(1, 15))) for n in range(40)] + [
        (99, docs[1][1])
    ]
    results = search_documents(
        make_docs_df(spark, docs), make.of(ITEM_SCHEMA, items), k, scoring
    )
    assert_same_rows(
        results, brute_force_bm25(docs, items, k, scoring.k1_tenths, scoring.b_percent)
    )


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 20), st.integers(1, 150), st.integers(1, 4), st.integers(0, 2**32)
)
def test_top_k_is_exact_for_any_tree_shape(n_items, n_documents, k, seed):
    rng = np.random.default_rng(seed)
    items, documents = (
        rng.integers(-6, 3, (n, 12)).clip(0) for n in (n_items, n_documents)
    )
    items[:, 0] += 1
    documents[:, 1] += 1
    top = run_search(items, documents, k, per_tree=100)
    for scores, doc_ids, products in zip(
        top.scores, top.doc_ids, items @ documents.T, strict=True
    ):
        expected = sorted((-score, -n) for n, score in enumerate(products) if score)[:k]
        assert [
            (-score, doc) for score, doc in zip(scores, doc_ids) if score
        ] == expected


def test_score_bounds_prune_most_pairs():
    rng = np.random.default_rng(0)

    def make_clustered_vectors(n, density):
        topic_mask = np.arange(800) // 100 == rng.integers(0, 8, (n, 1))
        vectors = rng.integers(50, 100, (n, 800)) * (
            topic_mask & (rng.random((n, 800)) < density)
        )
        vectors[:, 0] = 1
        return vectors

    items = make_clustered_vectors(64, 0.1)
    documents = make_clustered_vectors(4096, 0.3)
    items = items[tree_order(sparse(items))]
    top = run_search(items, documents, 3, per_tree=512)
    assert top.scores.tolist() == np.sort(items @ documents.T)[:, :-4:-1].tolist()
    assert top.pairs_scored < len(items) * len(documents) / 10


def test_edge_case_rows_match_brute_force_bm25(spark, make):
    long_text = f"{random_text(0, LONG_TEXT_WORDS)} needle"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, "Rare fish")] * 2,
        (5, long_text),
        (6, "fish"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "42"),
        (None, "needle"),
        (4, "rare fish"),
        (5, long_text),
    ]
    split_items = [*items[:4], (4, "rare"), (4, "rare"), (4, "FISH"), items[5]]
    results = search_documents(
        with_extra_columns(
            make_docs_df(spark, [*docs, (None, "rare")]), "terms", "score", "item_id"
        ),
        with_extra_columns(
            make.of(ITEM_SCHEMA, split_items), "term", "block", "item", "doc_id"
        ),
    )
    assert_same_rows(results, brute_force_bm25(docs, items))


def test_supports_string_item_ids(spark, make):
    items = make.of("item_id string, text string", [("first", "b")])
    results = search_documents(make_docs_df(spark, [(1, "a"), (2, "b")]), items)
    assert collect_rows(results, "item_id", "rank", "doc_id") == [("first", 1, 2)]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_rows(spark, make, docs, items):
    results = search_documents(make_docs_df(spark, docs), make.of(ITEM_SCHEMA, items))
    assert [dtype for _, dtype in results.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert results.isEmpty()


def test_length_norm_does_not_overflow_on_large_corpus():
    assert Bm25().length_norm(10**8, 10**11, 10**14) == 9_000_010
