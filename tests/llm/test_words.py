"""Test the vectorized batch kernels against pure Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sendscope.llm.arrays import slices_by_weight
from sendscope.llm.batches import build_tiles, rebatch_by_group
from sendscope.llm.words import shingle_sets, split_words
from tests.llm.corpus import shingle_set, words_of

TEXTS = st.lists(
    st.none() | st.text("abAB é😀\0\t\n\x0b\x0c\r\x1c\xa0", max_size=60), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_tokenized_and_hashed_by_bytes(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [tokens[a:b] for a, b in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    hashes, counts = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [shingle_set(text, width) for text in texts]
    assert counts.tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(set().union(*expected))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes().tolist())) == 100


def test_element_over_weight_limit_gets_its_own_slice():
    assert list(slices_by_weight(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_rebatch_merges_groups_split_across_batches():
    keys_per_batch = ([1, 1, 2], [2], [], [2, 3, 4], [4])
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_per_batch
    ]
    groups = [
        batch["key"][a:b].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for a, b in pairwise(offsets)
    ]
    assert groups == [[1, 1], [2, 2, 2], [3], [4, 4]]


def test_tiles_are_bounded_and_cover_each_query_target_pair_once(spark):
    df = spark.range(300).selectExpr(
        "id", "0 AS scope", "100 AS n_queries", "300 AS n_targets"
    )
    tiles = {}
    for row in build_tiles(df.filter("id < 100"), df, "id", 20).collect():
        tiles.setdefault((row.query_block, row.target_block), ([], []))[
            row.is_query
        ].append(row.id)
    pairs = [
        (q, t) for targets, queries in tiles.values() for q in queries for t in targets
    ]
    assert len(pairs) == len(set(pairs)) == 100 * 300
    assert max(len(targets) + len(queries) for targets, queries in tiles.values()) < 70
