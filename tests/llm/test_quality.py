"""Tests each step of the quality classifier against a reference, using synthetic clean and corrupt text."""

import math
import random
from collections import Counter
from statistics import mean, pstdev

import numpy as np
import pytest

from sendscope.llm.quality import (
    TrainingConfig,
    fit_quality_model,
    isotonic_regression,
    score_quality,
)
from sendscope.llm.queries import document_quality, read_table
from sendscope.llm.text_statistics import BYTE_CLASSES, STATISTICS, with_statistics
from sendscope.sources.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_words,
    random_text,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(words[:3] * 30),
]


def reference_statistics(text):
    data = (text or "").encode()
    words = words_of(text)
    lines = [
        tuple(line_words)
        for line in (text or "").split("\n")
        if (line_words := words_of(line))
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    log_sizes = [math.log(len(word.encode())) for word in words] or [0]

    def sqrt_ratio(count, items):
        return math.sqrt(count / max(len(items), 1))

    stats = {
        name: sqrt_ratio(sum(b in members for b in data), data)
        for name, members in BYTE_CLASSES.items()
    }
    for name, units in (("words", words), ("phrases", trigrams), ("lines", lines)):
        stats[f"repeated_{name}"] = sqrt_ratio(len(units) - len(set(units)), units)
    byte_probs = [n / len(data) for n in Counter(data).values()]
    return stats | {
        "byte_entropy": -sum(p * math.log2(p) for p in byte_probs),
        "log_words": math.log1p(len(words)),
        "log_word_size": mean(log_sizes),
        "word_size_spread": pstdev(log_sizes),
        "short_words": sqrt_ratio(
            sum(len(word.encode()) <= 3 for word in words), words
        ),
        "commonest_word": sqrt_ratio(max(Counter(words).values(), default=0), words),
        "log_words_per_line": math.log1p(len(words) / max(len(lines), 1)),
        "finished_lines": sqrt_ratio(
            sum(line[-1][-1] in ".?!" for line in lines), lines
        ),
    }


@pytest.fixture(scope="module")
def labelled(make):
    rows = []
    for n in range(400):
        words = random_words(n, 40 + n)
        rows.append(
            (n, " ".join(words), 1) if n % 4 else (n, TEXT_CORRUPTIONS[n % 3](words), 0)
        )
    return materialize(
        with_statistics(make.of("doc_id long, text string, quality int", rows))
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(labelled.filter("doc_id < 300"))


def test_statistics_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "A b. A b.\n\nA b. A  b.\r\nÉté 42 #!\nb. A",
        random_text(0, 300),
        "x",
    ]
    stats_df = with_statistics(make_docs_df(spark, enumerate(texts)).coalesce(1))
    for text, values in collect_rows(stats_df, "text", "statistics"):
        assert dict(zip(STATISTICS, values)) == pytest.approx(
            reference_statistics(text), abs=1e-6
        )


def test_features_approximate_gaussian_kernel(labelled, model):
    statistics = np.array(
        [values for (values,) in collect_rows(labelled, "statistics")]
    )
    points = model.features.standardised(statistics)
    features = model.features(statistics)
    kernel = np.exp(
        -((points[:, None] - points) ** 2).sum(axis=2) / (2 * len(STATISTICS))
    )
    assert np.abs(features @ features.T - kernel).mean() < 0.05


def test_weights_match_ridge_solution_regardless_of_partitioning_and_duplicates(
    labelled, model
):
    train_df = labelled.filter("doc_id < 300")
    statistics, labels = map(
        np.array, zip(*collect_rows(train_df, "statistics", "quality"))
    )
    n_features = model.features.size
    design_matrix = np.vstack(
        [model.features(statistics), math.sqrt(model.penalty) * np.eye(n_features)]
    )
    expected, *_ = np.linalg.lstsq(
        design_matrix, np.append(labels - labels.mean(), np.zeros(n_features))
    )
    assert model.weights == pytest.approx(expected, abs=1e-7)
    duplicated_df = train_df.union(train_df.filter("doc_id < 9")).repartition(7)
    assert fit_quality_model(duplicated_df).weights == pytest.approx(expected, abs=1e-7)


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(0)
    totals = rng.integers(0, 6, 40)
    positives = rng.binomial(totals, np.linspace(0.2, 0.8, 40))
    knots, levels = isotonic_regression(np.arange(40), positives, totals)

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / totals[first : last + 1].sum()

    expected = [
        max(min(positive_rate(a, b) for b in range(knot, 40)) for a in range(knot + 1))
        for knot in knots
    ]
    assert knots.tolist() == np.flatnonzero(
        totals
    ).tolist() and levels == pytest.approx(expected)


def test_learns_nonlinear_boundary_with_calibrated_scores(make):
    rng, rows = random.Random(0), []
    for n in range(6000):
        values = [rng.uniform(-1, 1), rng.random(), *[0.0] * (len(STATISTICS) - 2)]
        in_band = abs(values[0]) < 0.5
        rows.append((n, values, in_band, int(rng.random() < (0.9 if in_band else 0.2))))
    examples_df = make.of(
        "id int, statistics array<float>, inside boolean, quality int", rows
    )
    scored_df = score_quality(
        examples_df.filter("id >= 5000"), fit_quality_model(examples_df.limit(5000))
    )
    mean_scores = dict(collect_rows(scored_df.groupBy("inside").avg("score")))
    assert mean_scores == pytest.approx({True: 0.9, False: 0.2}, abs=0.05)


def test_classifies_held_out_clean_and_corrupt_text(labelled, model):
    scored_df = score_quality(labelled.filter("doc_id >= 300"), model)
    assert scored_df.filter(
        "predicted != quality OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_handles_edge_case_rows(spark, model):
    clean_text = random_text("odd", 200)
    corrupt_tail_text = (
        f"{clean_text} {TEXT_CORRUPTIONS[0](random_words(0, LONG_TEXT_WORDS))}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, corrupt_tail_text),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, rows), "statistics", "score", "predicted", "label"
    )
    scored_df = materialize(score_quality(with_statistics(docs_df), model))
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert scored_df.filter(
        "label = 'clutter' AND score BETWEEN 0 AND 1"
    ).count() == len(rows)
    assert scores[1] == pytest.approx(scores[2]) and scores[3] == pytest.approx(
        scores[None]
    )
    assert scores[4] < 0.5 < scores[3]
    assert score_quality(with_statistics(docs_df.limit(0)), model).collect() == []


def test_null_statistics_yield_null_prediction(make, model):
    stats_df = make.of(
        "statistics array<float>", [(None,), ([0.0] * len(STATISTICS),)]
    ).coalesce(1)
    assert [
        row.predicted is None for row in score_quality(stats_df, model).collect()
    ] == [True, False]


@pytest.mark.parametrize(
    ("label", "score"), [("NULL", 0.5), ("7", 0.5), ("0", 0), ("1", 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(labelled, label, score):
    train_df = with_extra_columns(
        labelled.selectExpr("statistics", f"int({label}) AS mark"), "fold"
    )
    scored_df = score_quality(labelled, fit_quality_model(train_df, "mark"))
    assert collect_rows(scored_df.select("score", "predicted").distinct()) == [
        (score, math.ceil(score))
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    result_df = materialize(document_quality(spark, sample_dir))
    joined_df = read_table(spark, sample_dir, "labels").join(result_df, "doc_id")
    assert (
        joined_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.97
    )

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_df = joined_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(document_quality(spark, str(tmp_path)), result_df)


def test_config_rejects_single_fold():
    with pytest.raises(ValueError, match="two folds"):
        TrainingConfig(folds=1)
