"""Test that fingerprints give unbiased estimates of the Jaccard similarity of shingle sets."""

import numpy as np
import pyarrow as pa
import pytest

from sendscope.llm.arrays import hash_to_range, splitmix64
from sendscope.llm.fingerprints import Fingerprinter
from sendscope.llm.words import shingles
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    apply_random_edits,
    jaccard,
    random_words,
    shingle_set,
    random_text,
    with_extra_columns,
)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    df = spark.createDataFrame(pairs, "text string, other string")
    compared = fingerprinter.compare(
        with_extra_columns(df, "fingerprint", "near_other"), "other"
    )
    return [row.near_other for row in compared.select("near_other").collect()]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("n_words", [20, 2000])
def test_estimates_are_accurate_and_unbiased(spark, n_words, bits):
    texts = [random_words(seed, n_words) for seed in range(200)]
    pairs = [
        (" ".join(words), apply_random_edits(words, n_words // 20, n))
        for n, words in enumerate(texts)
    ]
    exact = [jaccard(shingle_set(a, 5), shingle_set(b, 5)) for a, b in pairs]
    errors = (
        np.array(compute_similarities(spark, pairs, Fingerprinter(bits=bits))) - exact
    )
    assert abs(errors.mean()) < 0.012
    assert errors.std() < {1: 0.065, 4: 0.042}[bits]


@pytest.mark.parametrize("n_words", [1, 9, 300])
def test_densification_fills_empty_bins_from_first_non_empty_probe(n_words):
    texts = pa.array([random_text("sparse", n_words)])
    hashes = np.sort(shingles(texts, 5)[0])[::-1]
    bin_minima = dict(zip(hash_to_range(hashes, 256).tolist(), hashes.tolist()))

    def expected_min(bin_id):
        probes = hash_to_range(
            splitmix64(bin_id + 256 * np.arange(10_000)), 256
        ).tolist()
        return next(
            bin_minima[probe] for probe in [bin_id, *probes] if probe in bin_minima
        )

    assert Fingerprinter().minima(texts)[0].tolist() == [
        expected_min(i) for i in range(256)
    ]


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(compute_similarities(spark, [(f"a{n}", f"b{n}") for n in range(300)])) < 0.1
    )


def test_similarity_of_blank_equivalent_and_very_long_texts(spark):
    head = random_text(1, LONG_TEXT_WORDS)
    tail = random_text(2, LONG_TEXT_WORDS)
    pairs = [
        (None, " \n"),
        ("", "word"),
        ("A  b\tc", "a b c"),
        (f"{head} {tail}", head),
    ]
    assert (
        compute_similarities(spark, pairs * 2)
        == [1, 0, 1, pytest.approx(0.5, abs=0.1)] * 2
    )
    assert compute_similarities(spark, []) == []


def test_fingerprints_are_bit_packed_and_null_gives_null_similarity(spark):
    fingerprinter = Fingerprinter(bins=128, bits=2)
    df = spark.sql("SELECT 'some words' AS text, binary(NULL) AS missing")
    df = df.withColumn("print", fingerprinter.fingerprint("text"))
    packed, similarity = df.select(
        "print", fingerprinter.likeness("print", "missing")
    ).first()
    assert (len(packed), similarity) == (32, None)
