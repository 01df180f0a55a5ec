"""Tests for the masked language model: normalization, bidirectional context and document scoring."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sendscope.llm.pseudo_likelihood import (
    NUM_WORD_CLASSES,
    TrainingConfig,
    _train_partition,
    fit_masked_model,
    score_documents,
)
from sendscope.llm.queries import read_table
from sendscope.llm.window_network import BLOCK_ROWS, Adam, NetworkShape, WindowNetwork
from sendscope.llm.words import split_words
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from tests.support import collect_rows

COUNTS = np.arange(20, 0, -1)


def make_sequential_text(seed, n_words):
    """Generate synthetic words whose index advances by one or two each time, modulo 40."""
    rng = random.Random(seed)
    steps = [rng.randrange(40), *rng.choices((1, 2), k=n_words - 1)]
    return [f"w{index % 40}" for index in np.cumsum(steps)]


def whole_gradient(network, contexts, targets):
    """Return the dense gradient in the weights' layout, with zeros for tokens not in the batch."""
    gradient = network.gradient(contexts, targets)
    embeddings = np.zeros_like(network.layers(network.weights).embeddings)
    embeddings[gradient.tokens] = gradient.embeddings
    return np.append(embeddings, gradient.later_layers)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_docs_df(
        spark, [(n, " ".join(make_sequential_text(n, 100))) for n in range(600)]
    ).repartition(3)
    return fit_masked_model(docs_df, TrainingConfig(mask_rate=1.0, batch_size=64))


@pytest.fixture
def network():
    untrained = WindowNetwork.untrained(
        COUNTS, NetworkShape(reach=2, embedding=3, hidden=4), seed=0
    )
    return replace(
        untrained, weights=np.random.default_rng(1).normal(size=len(untrained.weights))
    )


def test_probabilities_sum_to_one_and_initialize_to_unigram_frequencies(network):
    contexts = np.tile([3, 25, 0, 7], (20, 1))
    all_tokens = np.arange(20)
    assert np.exp(
        network.log_probabilities(contexts, all_tokens)
    ).sum() == pytest.approx(1)
    untrained = WindowNetwork.untrained(COUNTS, NetworkShape(), seed=0)
    predicted = np.exp(untrained.log_probabilities(contexts, all_tokens))
    assert predicted == pytest.approx(COUNTS / COUNTS.sum(), rel=1e-5)


@pytest.mark.parametrize("offset", [-1000, 1000])
def test_probabilities_and_gradient_are_stable_for_extreme_logits(network, offset):
    contexts = np.tile([3, 25, 0, 7], (20, 1))
    all_tokens = np.arange(20)
    shifted = replace(network, row_prior=network.row_prior.astype(float) + offset)
    for method in (WindowNetwork.log_probabilities, whole_gradient):
        expected = method(network, contexts, all_tokens)
        assert method(shifted, contexts, all_tokens) == pytest.approx(
            expected, abs=1e-9
        )


@pytest.mark.parametrize("batch_size", [30, 2 * BLOCK_ROWS])
def test_gradient_matches_finite_differences(network, batch_size):
    examples = np.random.default_rng(2).integers(20, size=(batch_size, 5))
    contexts = examples[:, 1:]
    targets = examples[:, 0]

    def loss(step):
        perturbed = replace(network, weights=network.weights + step)
        return -perturbed.log_probabilities(contexts, targets).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert whole_gradient(network, contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_sparse_adam_updates_match_dense_reference(network):
    reference = replace(network, weights=network.weights.copy())
    optimizer = Adam(network, 0.01)
    n_embedding_weights = network.layers(network.weights).embeddings.size
    beta1 = np.where(np.arange(len(reference.weights)) < n_embedding_weights, 0, 0.9)
    m = 0
    v = 0
    for step, batch in enumerate(
        np.random.default_rng(3).integers(20, size=(40, 2, 5)), 1
    ):
        optimizer.step(network.gradient(batch[:, 1:], batch[:, 0]))
        gradient = whole_gradient(reference, batch[:, 1:], batch[:, 0])
        m = beta1 * m + (1 - beta1) * gradient
        v = 0.99 * v + 0.01 * gradient**2
        step_size = 0.01 * np.sqrt(1 - 0.99**step) / (1 - beta1**step)
        reference.weights[:] -= step_size * m / (np.sqrt(v) + 1e-6)
    assert network.weights == pytest.approx(reference.weights, abs=1e-8)


def test_context_is_bidirectional_and_excludes_target_and_other_documents(network):
    contexts = network.contexts(
        np.array([1, 2, 3, 4]), np.array([3, 0, 1]), np.arange(4)
    )
    assert contexts.tolist() == [
        [25, 25, 2, 3],
        [25, 1, 3, 25],
        [1, 2, 25, 25],
        [25] * 4,
    ]


def test_ranks_held_out_text_above_shuffled_above_random(spark, model):
    words = make_sequential_text("held out", 300)
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, 300)),
        random_text(0, 300),
    ]
    scored_df = score_documents(make_docs_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    fluent_score, shuffled_score, random_score = (
        row.score for row in scored_df.collect()
    )
    assert fluent_score > -1.2 and -np.log(40) > shuffled_score > random_score


def test_pseudo_log_likelihood_sums_masked_word_log_probabilities(model):
    texts = pa.array([" ".join(make_sequential_text(7, 12))])
    padding = [model.network.side**2] * 2
    padded = padding + model.tokens(split_words(texts)).tolist() + padding
    expected = sum(
        model.network.log_probabilities(
            np.array([padded[i - 2 : i] + padded[i + 1 : i + 3]]), np.array([padded[i]])
        ).item()
        for i in range(2, 14)
    )
    assert model.score(texts)["pseudo_log_likelihood"][0].as_py() == pytest.approx(
        expected, 1e-4
    )


@pytest.mark.parametrize("carried", [0, 40])
def test_scores_match_reference_implementation(spark, without_broadcast, carried):
    corpus = [make_sequential_text(n, 60) + [f"rare{n % 30}ing"] for n in range(40)]
    docs_df = make_docs_df(spark, enumerate(map(" ".join, corpus)))
    trained = fit_masked_model(
        docs_df, TrainingConfig(own_tokens=10, carried_counts=carried, batch_size=64)
    )
    assert len(trained.carried) == carried
    network = trained.network
    counts = Counter(word for words in corpus for word in words)
    layers = network.layers(network.weights)
    padding = [network.side**2] * 2
    word_to_token = dict(
        zip(counts, trained.tokens(split_words(pa.array([" ".join(counts)]))))
    )

    def softmax_at(logits, index):
        return np.exp(logits[index]) / np.exp(logits).sum()

    def reference_log_prob(words, i):
        padded = padding + [word_to_token[word] for word in words] + padding
        token = word_to_token[words[i]]
        inputs = layers.embeddings[padded[i : i + 2] + padded[i + 3 : i + 5]].ravel()
        hidden = np.tanh(inputs @ layers.to_hidden + layers.hidden_bias)
        row, column = divmod(token, network.side)
        column_logits = (
            layers.to_column @ (hidden * layers.row_gates[row])
            + network.column_prior[row]
        )
        token_prob = softmax_at(
            layers.to_row @ hidden + network.row_prior, row
        ) * softmax_at(column_logits, column)
        same_token_counts = [
            n for word, n in counts.items() if word_to_token[word] == token
        ]
        unseen_count = same_token_counts.count(1) + 1 if token < NUM_WORD_CLASSES else 0
        return np.log(
            token_prob * counts[words[i]] / (sum(same_token_counts) + unseen_count)
        )

    expected = [
        sum(reference_log_prob(words, i) for i in range(len(words))) for words in corpus
    ]
    scored_rows = score_documents(docs_df, trained).orderBy("doc_id").collect()
    assert [row.pseudo_log_likelihood for row in scored_rows] == pytest.approx(
        expected, rel=1e-4
    )


def test_model_is_independent_of_partitioning(spark):
    docs_df = make_docs_df(
        spark, [(n, " ".join(make_sequential_text(n % 150, 100))) for n in range(200)]
    )
    config = TrainingConfig(words_per_trainer=2000, batch_size=64)
    single_partition, multi_partition = (
        fit_masked_model(docs_df.repartition(n), config).network for n in (1, 13)
    )
    assert single_partition.weights == pytest.approx(multi_partition.weights, abs=1e-6)


def test_trained_model_beats_unigram_baseline_on_held_out_sample_documents(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    trained = fit_masked_model(docs_df.filter("doc_id % 5 > 0"))
    unigram_network = replace(
        trained.network, weights=np.zeros_like(trained.network.weights)
    )
    trained_score, baseline_score = (
        score_documents(docs_df.filter("doc_id % 5 = 0"), candidate)
        .selectExpr("avg(score)")
        .first()[0]
        for candidate in (trained, replace(trained, network=unigram_network))
    )
    assert trained_score > baseline_score + 0.1


def test_words_outside_top_vocabulary_are_scored_by_count_and_context(spark):
    common_texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 10_000, 100)
    ]
    # The first two words have the same letters and suffix, so only their counts differ.
    texts = ["abing", "baing", "left right", "right left", "unseen"]
    corpus = common_texts * 31 + ["abing"] * 6 + ["baing"] + ["left right"] * 30
    trained = fit_masked_model(
        make_docs_df(spark, enumerate(corpus)), TrainingConfig(mask_rate=1.0)
    )
    scored_df = score_documents(make_docs_df(spark, enumerate(texts)), trained).orderBy(
        "doc_id"
    )
    rows = scored_df.collect()
    frequent_score, singleton_score, ordered_score, swapped_score, unseen_score = (
        row.score for row in rows
    )
    assert [row.n_rare for row in rows] == [0, 0, 0, 0, 1]
    assert frequent_score - singleton_score == pytest.approx(np.log(6), abs=1e-4)
    assert ordered_score > swapped_score and singleton_score > unseen_score


def test_unseen_words_in_same_class_differ_by_byte_probabilities(spark, model):
    scored_df = score_documents(
        make_docs_df(spark, enumerate(["wing", "w1éwing"])), model
    )
    short_score, long_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    byte_probs = (model.byte_counts + 1) / (model.byte_counts + 1).sum()
    assert long_score - short_score == pytest.approx(
        np.log(byte_probs[list("w1é".encode())]).sum(), abs=1e-4
    )


def test_every_word_is_a_training_target(model):
    batch = pa.record_batch(
        {"text": [" ".join(make_sequential_text(n, 100)) for n in range(30)]}
    )
    (output_batch,) = _train_partition(model, TrainingConfig(), 0, iter([batch]))
    assert output_batch["values"].flatten()[-1].as_py() == 3000


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(make_sequential_text(1, LONG_TEXT_WORDS))
    rows = [
        (1, None),
        (None, " "),
        (2, "W1 w2\tunseen"),
        (2, "w1 w2 unseen"),
        (3, long_text),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, rows), "score", "n_words", "digest", "given", "_salt"
    )
    scored_df = score_documents(docs_df, model)
    assert (
        set(docs_df.columns) <= set(scored_df.columns)
        and scored_df.first().digest == "clutter"
    )
    null_row, blank_row, raw_row, normalized_row, long_row = collect_rows(
        scored_df, "n_words", "n_rare", "pseudo_log_likelihood", "score"
    )
    assert null_row == blank_row == (0, 0, 0, None)
    assert raw_row[:2] == (3, 1) and raw_row == pytest.approx(normalized_row)
    assert long_row[0] == LONG_TEXT_WORDS and long_row[3] > -1.2


def test_handles_empty_input(spark):
    empty_model = fit_masked_model(make_docs_df(spark, []))
    assert score_documents(make_docs_df(spark, []), empty_model).isEmpty()
    assert (
        -30
        < score_documents(make_docs_df(spark, [(1, "word")]), empty_model).first().score
        < 0
    )
