"""Test per-source targets, shard assignment by the splitting tree, and the mixed output."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from sendscope.llm import mixing
from sendscope.llm.mixing import MixConfig, SplittingTree, capped_shares, plan_mix
from tests.llm.corpus import LONG_TEXT_WORDS, random_text, with_extra_columns, words_of
from tests.support import assert_same_rows, collect_rows

RECIPE = MixConfig(
    (3, 1, 2), volume=1.5, max_repeats=2, exact=True, block_words=16, shard_words=500
)
SCHEMA = "doc_id long, source string, text string"

# In code point order the sources are Z, a, é and null, with 1000, 6000, 2000 and 1000 words.
SOURCES = ["Z"] * 20 + ["a"] * 120 + ["é"] * 40 + [None] * 20
ROWS = [
    (n, source, random_text(n, 37 + 26 * (n % 2))) for n, source in enumerate(SOURCES)
]
TARGETS = {"Z": 2000, "a": 7000, "é": 4000, None: 2000}


def test_capped_shares_redistributes_excess():
    assert capped_shares(Fraction(120), [3, 1, 2], [999] * 3) == [60, 20, 40]
    assert capped_shares(Fraction(120), [3, 1, 2, 0], [30, 999, 50, 999]) == [
        30,
        40,
        50,
        0,
    ]
    assert capped_shares(Fraction(120), [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_each_block_is_assigned_once_and_shards_are_balanced(shards):
    quotas = np.array([1000, 0, 1, 16, 333])
    batches = [
        SplittingTree(quotas, shards, seed=3).blocks(shard) for shard in range(shards)
    ]
    blocks = pa.concat_batches(batches).to_pydict()
    assert sorted(zip(blocks["source_number"], blocks["block"])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert np.ptp([len(batch) for batch in batches]) <= 1
    assert blocks["block"][:10] != list(range(10))


@pytest.mark.parametrize("urn_limit", [mixing.NUMPY_URN_LIMIT, 50])
def test_shard_block_counts_follow_hypergeometric_distribution(monkeypatch, urn_limit):
    monkeypatch.setattr(mixing, "NUMPY_URN_LIMIT", urn_limit)
    counts = [
        SplittingTree(np.array([300, 700]), 10, seed).share(6)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.3)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.08)


def test_trillion_blocks_are_partitioned_exactly():
    quotas = np.array([7 * 10**11, 3 * 10**11, 5])
    counts = np.stack(
        [SplittingTree(quotas, 9, seed=0).share(shard)[1] for shard in range(9)]
    )
    assert (
        counts.sum(axis=0).tolist() == quotas.tolist()
        and np.ptp(counts.sum(axis=1)) <= 1
    )


def test_plan_matches_sequential_reference(spark):
    mix = plan_mix(spark.createDataFrame(ROWS, SCHEMA), RECIPE)
    ordered_docs = mix.documents.orderBy(
        xxhash64("doc_key", lit(RECIPE.seed))
    ).collect()
    tree = SplittingTree(
        np.array([-(-target // 16) for target in TARGETS.values()]), 30, seed=0
    )
    assignments = pa.concat_batches(
        [tree.blocks(shard) for shard in range(30)]
    ).to_pylist()
    shard_by_block = {
        (row["source_number"], row["block"]): row["shard"] for row in assignments
    }
    expected = []
    for source_index, (source, target) in enumerate(TARGETS.items()):
        doc_ids = [row.doc_id for row in ordered_docs if ROWS[row.doc_id][1] == source]
        offset = 0
        for copy, doc_id in product(range(RECIPE.max_repeats), doc_ids):
            if n_words := min(len(words_of(ROWS[doc_id][2])), target - offset):
                expected.append(
                    (doc_id, copy, n_words, shard_by_block[source_index, offset // 16])
                )
                offset += n_words
    sampled = mix.draws.join(mix.documents, "doc_key")
    assert_same_rows(sampled.select("doc_id", "copy", "words", "shard"), expected)


@pytest.mark.parametrize("exact", [True, False])
def test_mixed_rows_meet_source_targets(spark, without_broadcast, exact):
    docs = with_extra_columns(
        spark.createDataFrame(ROWS, SCHEMA), "size", "shard", "doc_key", "row"
    )
    mix = plan_mix(docs, replace(RECIPE, exact=exact))
    mixed = mix.apply(docs).collect()
    usage = mix.usage().collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    for row in mixed:
        full_text = ROWS[row.doc_id][2]
        assert row.size == "clutter"
        assert full_text.startswith(row.text) if exact else full_text == row.text
        words_by_source[row.source] += len(words_of(row.text))
        words_by_doc[row.doc_id] += len(words_of(row.text))
    assert words_by_source == pytest.approx(TARGETS, abs=0 if exact else 32)
    assert {row.source: row.target for row in usage} == TARGETS
    assert all(row.taken == words_by_doc[row.doc_id] <= 2 * row.size for row in usage)

    shards = [[row for row in mixed if row.shard == shard] for shard in range(30)]
    assert all(
        [row.position for row in rows] == list(range(len(rows))) for rows in shards
    )
    assert np.mean([len({row.source for row in rows}) for rows in shards]) > 3


def test_plan_depends_on_seed_but_not_row_order_or_duplicates(spark):
    def collect_draws(rows, seed):
        docs = spark.createDataFrame(rows, SCHEMA).repartition(len(rows) // 90)
        return set(collect_rows(plan_mix(docs, replace(RECIPE, seed=seed)).draws))

    assert (
        collect_draws(ROWS, 0)
        == collect_draws(ROWS[::-1] * 2, 0)
        != collect_draws(ROWS, 1)
    )


def test_handles_edge_case_rows_and_weights_by_source_name(spark):
    long_text = random_text(0, LONG_TEXT_WORDS)
    rows = [(1, "a", None), (2, "blank", " "), (None, "a", "x y")]
    rows += [(3, "left out", "z"), (4, None, long_text)]
    config = MixConfig({"a": 1, "blank": 1, None: 1}, volume=3, max_repeats=2)
    usage = plan_mix(spark.createDataFrame(rows, SCHEMA), config).usage()
    assert_same_rows(
        usage.select("doc_id", "size", "target", "taken"),
        [(1, 0, 4.0, 0), (2, 0, 0.0, 0), (None, 2, 4.0, 4), (3, 1, 0.0, 0)]
        + [(4, LONG_TEXT_WORDS, 2.0 * LONG_TEXT_WORDS, 2 * LONG_TEXT_WORDS)],
    )


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    mix = plan_mix(docs, RECIPE)
    assert mix.usage().isEmpty() and mix.apply(docs).isEmpty()
