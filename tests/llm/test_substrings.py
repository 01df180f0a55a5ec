"""Tests that substring deduplication matches a brute-force sliding-window scan."""

import random

import pytest

from sendscope.llm import substrings
from sendscope.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_text,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed_indices = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result.append((doc_id, remaining_words, len(words), len(removed_indices)))
    return result


def cut(spark, rows, window):
    result_df = remove_repeated_passages(
        make_docs_df(spark, rows).repartition(3), window
    )
    return sorted(
        (doc_id, words_of(text), *counts)
        for doc_id, text, *counts in collect_rows(result_df)
    )


@pytest.mark.parametrize("window", [1, 3, 12, 20])
def test_matches_brute_force_on_small_vocabulary(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "PILE_BYTES", 2000)
    rng = random.Random(window)
    fragments = ["a ", "a  ", "a\n", "a ", "a ", "é\t", "A "]
    rows = [
        (n - 9, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for n in range(200)
    ]
    assert cut(spark, rows, window) == brute_force(rows, window)


def test_matches_brute_force_on_duplicate_overlapping_periodic_and_long_texts(
    spark, without_broadcast
):
    texts = [
        f"{random_text(n, 30)} {random_text('shared', 60)}\n{random_text(-n, 30)}"
        for n in range(1, 300)
    ]
    texts += [random_text("copy", 100)] * 200 + ["x y " * 5000, None, "", " ", "short"]
    texts += [f"first {random_text(size, size)}" for size in (19, 20)]
    texts += [f"{random_text(size, size)} second" for size in (19, 20)]
    texts += [f"{random_text('long', LONG_TEXT_WORDS)} {random_text('long', 25)}"]
    rows = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    assert cut(spark, rows, 20) == brute_force(rows, 20)


def test_preserves_whitespace_extra_columns_and_edge_case_rows(spark):
    rows = [
        (1, " a b c\n"),
        (1, " a b c\n"),
        (2, " x\n\na  b\tc y\n"),
        (3, "a b c"),
        (4, None),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, [*rows, (None, "a b c")]), "spans", "others", "n_words"
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [
        *docs_df.drop("n_words").columns,
        "n_words",
        "n_removed",
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "spans", "n_removed"),
        [
            (1, " a b c\n", "clutter", 0),
            (1, " a b c\n", "clutter", 0),
            (2, " x\n\ny\n", "clutter", 3),
            (3, "", "clutter", 3),
            (4, None, "clutter", 0),
            (None, "a b c", "clutter", 0),
        ],
    )


def test_span_count_is_bounded_by_word_count_for_heavily_duplicated_row(spark):
    passage = random_text("shared", 60)
    unique_text = random_text("own", 30)
    docs_df = make_docs_df(
        spark, [(1, passage), *[(2, f"{passage} {unique_text}")] * 3000]
    )
    ((doc_id, spans),) = substrings.spans_by_document(docs_df).collect()
    assert (
        doc_id == 2
        and len(spans) <= 60 < substrings.find_repeated_spans(docs_df).count()
    )
    counts_df = (
        remove_repeated_passages(docs_df).groupBy("doc_id", "text", "n_removed").count()
    )
    assert sorted(counts_df.collect()) == [
        (1, passage, 0, 1),
        (2, unique_text, 60, 3000),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()
