"""Test held-out accuracy, rejection and edge cases. The three toy languages are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from sendscope.llm.language import fit_language_model, identify_language
from sendscope.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_rows

# The language "two" is written in two scripts, which a single centroid would fit badly.
ALPHABETS = [
    ("one", "aeioukltn"),
    ("two", "aeiourszv"),
    ("two", "аеиоурсзв"),
    ("three", "äöühgfb"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text((letters, n), 3 + n, letters))
        for lang, letters in ALPHABETS
        for n in range(90)
    ]
    mislabelled = [("three", random_text(n, 80, ALPHABETS[0][1])) for n in range(12)]
    invalid_rows = [(None, "text"), ("one", None), ("digits", "123")]
    train_df = spark.createDataFrame(
        rows + mislabelled + invalid_rows, ["lang", "text"]
    )
    return fit_language_model(train_df)


def judge(spark, model, texts):
    predictions = identify_language(make_docs_df(spark, enumerate(texts)), model)
    return collect_rows(predictions.orderBy("doc_id"), "lang_pred", "rejected")


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out = (
        document_languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    accuracy, rejection_rate, min_score, max_score = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))", "min(score)", "max(score)"
    ).first()
    assert (
        accuracy > 0.99 and rejection_rate < 0.01 and 0 <= min_score <= max_score <= 1
    )


def reference_counts(text):
    letters = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
    counts = np.zeros(2**14)
    for ngram in (
        letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)
    ):
        ngram_hash = 0
        for letter in ngram:
            ngram_hash = (ngram_hash ^ (ord(letter) + 1)) * 0x9E3779B1 % 2**32
        counts[ngram_hash >> 18] += 1
    return counts


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    alphabets = dict(ALPHABETS)
    rows = [
        (lang, random_text(n, 20, letters))
        for lang, letters in alphabets.items()
        for n in range(9)
    ]
    texts = [
        f"{random_text('new', 15, letters).title()}, 42!"
        for letters in (*alphabets.values(), "aeäöх")
    ]
    counts = np.stack([reference_counts(text) for _, text in rows])
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    centroids = normalize(
        normalize(np.sqrt(counts) * idf).reshape(len(alphabets), 9, -1).sum(axis=1)
    )
    cosines = (
        normalize(np.sqrt([reference_counts(text) for text in texts]) * idf)
        @ centroids.T
    )

    model = fit_language_model(spark.createDataFrame(rows, ["lang", "text"]), 1)
    predictions = identify_language(
        make_docs_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    languages, scores = zip(*collect_rows(predictions, "lang_pred", "score"))
    assert list(languages) == [list(alphabets)[best] for best in cosines.argmax(axis=1)]
    assert scores == pytest.approx(cosines.max(axis=1), abs=1e-4)


def test_fits_centroid_per_script_and_ignores_mislabelled_rows(spark, model):
    texts = [
        random_text(("new", n), 40, letters).upper()
        for _, letters in ALPHABETS
        for n in range(20)
    ]
    assert judge(spark, model, texts) == [
        (lang, False) for lang, _ in ALPHABETS for _ in range(20)
    ]
    assert (
        set(model.languages) == {"one", "two", "three"}
        and model.languages.count("two") > 1
    )


def test_rejects_unseen_script_but_accepts_short_text(spark, model):
    unseen_text = random_text(0, 60, "αβγδεζηθ")
    short_text = random_text(0, 3, ALPHABETS[0][1])
    (lang_pred, rejected), short_prediction = judge(
        spark, model, [unseen_text, short_text]
    )
    assert (
        lang_pred in model.languages and rejected and short_prediction == ("one", False)
    )


def test_very_long_text_is_classified_without_truncation(spark, model):
    text = f"{random_text(0, 3000, ALPHABETS[0][1])} {random_text(0, LONG_TEXT_WORDS, ALPHABETS[3][1])}"
    assert judge(spark, model, [text]) == [("three", False)]


def test_handles_non_alphabetic_text_duplicate_rows_and_column_name_collisions(
    spark, model
):
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3 = ½ …")]
    predictions = identify_language(
        with_extra_columns(make_docs_df(spark, rows), "score", "lang"), model
    )
    actual = collect_rows(predictions, "lang", "lang_pred", "score", "rejected")
    assert actual == [("clutter", "und", 0, True)] * 4
    assert (
        get_physical_plan(predictions.filter(~col("rejected"))).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert judge(spark, empty_model, ["words", "123"]) == [
        ("und", False),
        ("und", True),
    ]
    assert judge(spark, empty_model, []) == []


def test_ties_are_broken_by_language_name(spark):
    train_df = spark.createDataFrame(
        [("b", "same text"), ("a", "same text")], ["lang", "text"]
    )
    assert judge(spark, fit_language_model(train_df), ["same text"]) == [("a", False)]
