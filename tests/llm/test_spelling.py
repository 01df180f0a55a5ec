"""Tests spelling variant groups against a brute-force comparison. Words and typos are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sendscope.llm import bloom, spelling
from sendscope.llm.arrays import splitmix64
from sendscope.llm.spelling import (
    VariantConfig,
    group_spelling_variants,
    extract_words,
    generate_candidate_edits,
)
from sendscope.sources.scratch import ScratchDir
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows

PERMISSIVE_RULE = VariantConfig(min_letters=1, min_count=1, min_ratio=2)


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_variants(counts, config):
    freq = {
        w: c
        for w, c in counts.items()
        if len(w) >= config.min_letters and c >= config.min_count
    }
    neighbors = {
        word: [other for other in freq if is_one_edit_apart(word, other)]
        for word in freq
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbors[word]
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if freq[form] >= config.min_ratio * freq[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            freq[w],
            len(neighbors[w]),
            freq.get(forms.get(w)),
        )
        for w in freq
    ]


def make_words_df(make, counts):
    return make.of("word string", [(word,) for word in Counter(counts).elements()])


@pytest.mark.parametrize("blocks_per_broadcast", [4, 2**19])
def test_matches_brute_force_on_dense_vocabulary(
    make, monkeypatch, without_broadcast, blocks_per_broadcast
):
    monkeypatch.setattr(spelling, "BLOCKS_PER_BROADCAST", blocks_per_broadcast)
    monkeypatch.setattr(spelling, "PROBES_AT_ONCE", 500)
    rng = random.Random(1)
    words = ("".join(rng.choices("\0abé😀", k=rng.randint(1, 6))) for _ in range(1200))
    counts = {word: rng.choice([1, 2, 2, 5, 11, 23]) for word in words}
    config = VariantConfig(min_letters=2, min_count=2, min_ratio=2)
    assert_same_rows(
        group_spelling_variants(make_words_df(make, counts), config),
        brute_force_variants(counts, config),
    )


def test_resolves_preferred_forms_with_ties_and_chains(make):
    chain_counts = {"a" * length: 2**length for length in range(1, 8)}
    tied_counts = {"xez": 1, "xéz": 2, "xfz": 2, "exz": 9}
    rows = collect_rows(
        group_spelling_variants(
            make_words_df(make, chain_counts | tied_counts), PERMISSIVE_RULE
        )
    )
    by_word = {word: rest for word, *rest in rows}
    assert by_word["a"] == ["aa", "aaaaaaa", 2, 1, 4]
    assert by_word["aaaaaaa"] == [None, "aaaaaaa", 128, 1, None]
    assert by_word["xez"] == ["xfz", "xfz", 1, 2, 2]
    assert by_word["xéz"] == [None, "xéz", 2, 2, None]
    assert by_word["exz"] == [None, "exz", 9, 0, None]


def test_extract_words_lowercases_only_ascii_and_splits_on_non_word_characters(spark):
    words_df = extract_words(make_docs_df(spark, [(1, "ÉCOLE's 2nd_Straße a×b œuf")]))
    assert [word for _, word in collect_rows(words_df)] == [
        "École",
        "s",
        "nd",
        "straße",
        "a×b",
        "uf",
    ]


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "colours " * 5),
        *[(3, "Colors, short short short")] * 5,
        (4, f"{'go ' * LONG_TEXT_WORDS}{'colors ' * 20}"),
        (5, f"{long_word} " * 25 + f"{long_word[:-1]}c " * 5),
    ]
    words_df = extract_words(
        with_extra_columns(make_docs_df(spark, rows), "word", "col")
    )
    blank_df = spark.createDataFrame(
        [(6, None), (6, "")] * 5, words_df.schema.toNullable()
    )
    assert_same_rows(
        group_spelling_variants(
            with_extra_columns(words_df.union(blank_df), "n", "form", "root", "near")
        ),
        [
            ("colors", None, "colors", 25, 1, None),
            ("colours", "colors", "colors", 5, 1, 25),
            (long_word, None, long_word, 25, 1, None),
            (f"{long_word[:-1]}c", long_word, long_word, 5, 1, 25),
        ],
    )


def test_handles_empty_input(spark):
    result_df = group_spelling_variants(extract_words(make_docs_df(spark, [])))
    assert (
        result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result_df.isEmpty()
    )


def test_prunes_most_out_of_vocabulary_edits_before_shuffle(spark, make):
    words = {word for word in random_words(0, 8000) if len(word) >= 6}
    with ScratchDir(spark) as scratch:
        edits_df = generate_candidate_edits(
            make.of("word string, n long", [(w, 1) for w in words]), scratch
        )
        assert edits_df.count() < len(words) / 10


def test_bloom_filter_matches_each_member_in_exactly_one_block_range(spark):
    shard = range(10, 60)
    hashes = splitmix64(np.arange(101_000))
    entries_df = spark.createDataFrame(
        pa.Table.from_batches([bloom.build_entries(hashes[:1000], shard)])
    )
    blocks_df = bloom.merge_entries(entries_df)
    matches = []
    for block_range in (range(0, 25), range(25, 70)):
        matches += bloom.positives(
            hashes, shard, block_range, bloom.fetch_block_range(blocks_df, block_range)
        ).tolist()
    assert sorted(matches)[:1000] == list(range(1000)) and len(matches) < 1030


def test_config_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="each other's form"):
        VariantConfig(min_ratio=1)
