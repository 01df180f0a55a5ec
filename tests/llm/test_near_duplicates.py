"""Test near-duplicate groups against a brute-force comparison of all pairs."""

import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from sendscope.llm import near_duplicates
from sendscope.llm.arrays import hash_to_range, splitmix64
from sendscope.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from sendscope.llm.superminhash import UNSET, superminhash
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    apply_random_edits,
    random_words,
    shingle_set,
    reference_connected_components,
    random_text,
    with_extra_columns,
)
from tests.support import assert_same_rows


def brute_force_clusters(rows, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_early_stopping_matches_full_permutation_signature():
    slots, counts = 24, np.array([1, 0, 3, 40, 300])
    elements = splitmix64(np.arange(counts.sum()))
    expected = np.full((len(counts), slots), UNSET)
    for set_index, element in zip(np.repeat(np.arange(len(counts)), counts), elements):
        perm = list(range(slots))
        hashes = splitmix64(element ^ splitmix64(np.arange(slots)))
        for rank in range(slots):
            swap_index = rank + hash_to_range(hashes, slots - rank)[rank]
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            candidate = rank << 32 | int(hashes[rank]) & 0xFFFFFFFF
            expected[set_index, perm[rank]] = min(
                expected[set_index, perm[rank]], candidate
            )
    assert (superminhash(elements, counts, slots) == expected).all()


def test_large_set_signature_avoids_allocating_permutation_per_element():
    counts = np.array([3, 1_000_000])
    elements = splitmix64(np.arange(counts.sum()))
    tracemalloc.start()
    try:
        signatures = superminhash(elements, counts, SimilarityConfig().slots)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (signatures != UNSET).all()
    assert peak < 8 * elements.nbytes


def test_small_set_estimates_have_lower_variance_than_minhash():
    elements = splitmix64(np.arange(1000 * 30)).reshape(1000, 30)
    left, right = (
        superminhash(subset.ravel(), np.full(1000, 20), 128)
        for subset in (elements[:, :20], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.65 * (1 / 3) * (2 / 3) / 128


@pytest.mark.parametrize("width", [2, 5])
def test_large_group_with_borderline_pairs_matches_brute_force(
    spark, without_broadcast, monkeypatch, width
):
    for name, limit in (
        ("PROBES_PER_SLICE", 16),
        ("PANEL_SHINGLES", 2000),
        ("TILE_ROWS", 32),
    ):
        monkeypatch.setattr(near_duplicates, name, limit)
    base_words = random_words("base", 200)
    sliding_window_words = random_words("scroll", 900)
    texts = [apply_random_edits(base_words, n % 16, n) for n in range(300)]
    texts += [
        apply_random_edits(text.split(), 3, -n) for n, text in enumerate(texts[:100])
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 200])
        for start in range(0, 700, 20)
    ]
    texts += [
        f"{random_text('shared', 120)} {random_text(n, 10 + n)}" for n in range(60)
    ]
    rows = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    groups = near_duplicate_groups(
        make_docs_df(spark, rows), SimilarityConfig(shingle_words=width)
    )
    assert_same_rows(groups, brute_force_clusters(rows, width))


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    long_doc = random_words("long", LONG_TEXT_WORDS)
    texts = [
        "a b c d e f",
        "A B c\td\ne",
        "p q r s t",
        "p q r s",
        "É",
        "é",
        "one",
        " ONE ",
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        " ".join(long_doc),
        apply_random_edits(long_doc, 500, 0),
        " ".join(long_doc[:9000]),
    ]
    rows = list(enumerate(texts))
    docs = with_extra_columns(
        make_docs_df(spark, rows), "bucket", "group", "kept", "n_shingles"
    )
    expected = brute_force_clusters(rows, 2)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
        10,
        11,
        12,
        12,
        14,
    ]
    assert_same_rows(
        near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "same text"),
        (1, "same text"),
        (1, "same text"),
        (None, "no id"),
        (3, None),
    ]
    deduped_df = drop_near_duplicates(
        with_extra_columns(make_docs_df(spark, rows), "kept", "row")
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "row", "odd.name"]
    assert_same_rows(
        deduped_df, [(1, "same text", *["clutter"] * 3), (3, None, *["clutter"] * 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
