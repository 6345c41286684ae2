"""Tests that the attention model is causal, normalised and learns from context."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cataloom.llm import attention, queries, training
from cataloom.llm.language_model import train_language_model
from cataloom.llm.subwords import load_vocabulary, encode_words
from tests.llm.brute_force import lowercase_ascii, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

VOCAB_SIZE = 150


@pytest.fixture
def network():
    initial = attention.AttentionNetwork.initial(np.arange(VOCAB_SIZE, 0, -1), seed=1)
    return attention.AttentionNetwork(
        2 * initial.table.astype(np.float64), initial.class_bounds
    )


def predict_probabilities(network, symbols):
    (batch,) = attention.iter_window_batches(
        np.array(symbols), np.array([0, len(symbols)]), padding=0
    )
    return np.exp(network.log_probabilities(batch)[batch.real])


def make_full_batch(counts):
    """Build a full batch from variable-length texts, sampling symbols in proportion to `counts`."""
    rng = np.random.default_rng(5)
    bounds = np.cumsum([0, *rng.integers(1, 100, size=400)])
    symbols = rng.choice(len(counts), bounds[-1], p=counts / counts.sum())
    batch = next(attention.iter_window_batches(symbols, bounds, padding=0))
    assert len(batch.symbols) == attention.WINDOWS_PER_BATCH
    return batch


def compute_reference_score(model, text):
    """Compute a text's log10 probability one subword at a time, without batching or masking."""
    vocabulary = model.speller.vocabulary.value
    symbol_by_token = model.speller.symbol_of.value
    token_ids = [
        n
        for word in split_words(lowercase_ascii(text))
        for n in vocabulary.encode_ordinary(f" {word}")
    ]
    overlap = attention.CONTEXT_LENGTH - attention.STRIDE + 1
    symbols = symbol_by_token[
        [vocabulary.eot_token] * overlap + token_ids + [vocabulary.eot_token]
    ]
    weights = model.network.weights
    bounds = model.network.class_bounds
    score = 0

    def softmax(logits):
        exp_logits = np.exp(np.float64(logits))
        return exp_logits / exp_logits.sum()

    for position, symbol in enumerate(symbols[overlap:]):
        context = weights.inputs[
            symbols[position - position % attention.STRIDE : position + overlap]
        ][::-1]
        attention_output = (
            softmax(
                context @ (context[0] @ weights.query)
                + weights.distance[: len(context)]
            )
            @ context
        )
        hidden = (
            context[0] * (1 + attention_output @ weights.scale)
            + attention_output @ weights.shift
        )
        hidden[-1] = 1
        class_id = np.searchsorted(bounds, symbol, "right") - 1
        in_class_probs = softmax(
            weights.outputs[bounds[class_id] : bounds[class_id + 1]] @ hidden
        )
        score += math.log10(
            softmax(weights.classes @ hidden)[class_id]
            * in_class_probs[symbol - bounds[class_id]]
        )
    return score


def assert_unigram_scores(actual, texts, train_texts):
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lowercase_ascii(text)), None]
    )
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        token_counts = [
            counts[token]
            for token in [*split_words(lowercase_ascii(texts[doc_id])), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        probs = (np.array(token_counts) + 1) / (counts.total() + len(counts) + 1)
        assert row.base_score == pytest.approx(np.log10(probs).sum(), rel=1e-9)
        assert -math.inf < row.score < 0
    return counts.total()


def test_windows_predict_each_symbol_once_within_document_bounds():
    lengths = [1, attention.STRIDE, attention.STRIDE + 1, 7000]
    bounds = np.cumsum([0, *lengths])
    predicted = []
    for batch in attention.iter_window_batches(
        np.arange(bounds[-1]), bounds, -1, np.random.default_rng(0)
    ):
        for symbols, mask, doc_index in zip(*batch):
            predicted.extend(symbols[-attention.STRIDE :][mask])
            assert all(
                bounds[doc_index] <= s < bounds[doc_index + 1]
                for s in symbols
                if s != -1
            )
    assert sorted(predicted) == list(range(bounds[-1]))


@pytest.mark.parametrize("place", [0, 5, attention.STRIDE - 1, attention.STRIDE, 29])
def test_predictions_are_normalised_and_causal(network, place):
    symbols = list(np.random.default_rng(2).integers(VOCAB_SIZE, size=30))
    variants = [
        predict_probabilities(network, [*symbols[:place], s, *symbols[place + 1 :]])
        for s in range(VOCAB_SIZE)
    ]
    assert sum(probs[place] for probs in variants) == pytest.approx(1)
    assert all(np.allclose(probs[:place], variants[0][:place]) for probs in variants)


@pytest.mark.parametrize("shift", [-500, 60, 500])
def test_attention_is_invariant_to_score_shift(network, shift):
    symbols = np.random.default_rng(4).integers(VOCAB_SIZE, size=41)
    before = predict_probabilities(network, symbols)
    network.weights.distance[:] += shift
    assert predict_probabilities(network, symbols) == pytest.approx(before)


@pytest.mark.parametrize("shift", [0, 100])
def test_gradients_match_finite_differences(network, shift):
    network.weights.distance[:] += shift
    rng = np.random.default_rng(3)
    bounds = network.class_bounds
    symbols = rng.integers(VOCAB_SIZE, size=41)
    (batch,) = attention.iter_window_batches(
        symbols, np.array([0, len(symbols)]), padding=0
    )
    rows, gradient = network.gradient(batch)
    assert len(set(rows)) == len(rows)
    for name in attention.Weights._fields:
        step = np.zeros_like(network.table)
        step_view = getattr(attention.AttentionNetwork(step, bounds).weights, name)
        step_view[:] = rng.normal(0, 1e-6, step_view.shape)
        loss_plus, loss_minus = (
            -np.log(
                predict_probabilities(
                    attention.AttentionNetwork(network.table + delta, bounds), symbols
                )
            ).sum()
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step[rows]).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize(
    ("method", "vectors"), [("log_probabilities", 5), ("gradient", 13)]
)
def test_peak_memory_per_prediction_is_bounded(network, method, vectors):
    batch = make_full_batch(np.arange(VOCAB_SIZE, 0, -1))
    tracemalloc.start()
    try:
        getattr(network, method)(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak / batch.real.size / network.table[0].nbytes < vectors


@pytest.mark.parametrize("symbols", [3, 20_000])
def test_full_batch_matches_accumulated_micro_batches(symbols):
    counts = 1 / np.arange(1, symbols + 1)
    initial = attention.AttentionNetwork.initial(counts, seed=1)
    batch = make_full_batch(counts)
    network = attention.AttentionNetwork(
        2 * initial.table.astype(np.float64), initial.class_bounds
    )
    log_probs = []
    gradient_sum = np.zeros_like(network.table)
    for start in range(0, len(batch.symbols), 32):
        micro_batch = attention.WindowBatch(
            *(field[start : start + 32] for field in batch)
        )
        log_probs.append(network.log_probabilities(micro_batch))
        rows, gradient = network.gradient(micro_batch)
        gradient_sum[rows] += gradient
    assert np.allclose(
        network.log_probabilities(batch), np.vstack(log_probs), rtol=1e-9
    )
    rows, gradient = network.gradient(batch)
    assert len(set(rows)) == len(rows)
    gradient_sum[rows] -= gradient
    assert np.abs(gradient_sum).max() < 1e-9


@pytest.mark.parametrize("shift", [-500, -25, 25, 500])
@pytest.mark.parametrize("name", ["classes", "outputs"])
def test_predictions_are_invariant_to_logit_shift(network, name, shift):
    network = attention.AttentionNetwork(
        network.table.astype(np.float32), network.class_bounds
    )
    symbols = np.random.default_rng(4).integers(VOCAB_SIZE, size=41)
    before = predict_probabilities(network, symbols)
    getattr(network.weights, name)[:, -1] += shift
    assert predict_probabilities(network, symbols) == pytest.approx(before, rel=1e-3)


def test_only_shared_matrices_use_reduced_learning_rate(network):
    batch = make_full_batch(np.arange(VOCAB_SIZE, 0, -1))
    expected = network.table.copy()
    for row, gradient in zip(*network.gradient(batch)):
        learning_rate = 0.1 if row >= len(expected) - 3 * attention.EMBEDDING_DIM else 1
        expected[row] -= learning_rate * gradient / math.sqrt(gradient @ gradient + 1)
    attention.Optimiser(network, np.zeros(len(expected))).learn(batch, rate=1)
    assert np.allclose(network.table, expected)


def test_encode_words_matches_tokenizer_for_any_word_length():
    vocabulary = load_vocabulary()
    rng = random.Random(0)
    words = ["the", "日本\U0001f600", "<|endoftext|>", "ab" * 50_000, "a" * 3001]
    for parts in (
        "etaoinsh",
        ["the", "'s", "é", "42", "?!", "\xa0", "\x1c", "\U0001f600"],
    ):
        words.append("".join(rng.choices(parts, k=5000)))
    for word, token_ids in zip(
        words, encode_words(pa.array(words), vocabulary).to_pylist()
    ):
        assert (
            vocabulary.decode(token_ids) == f" {word}"
            and vocabulary.eot_token not in token_ids
        )
        assert token_ids == vocabulary.encode_ordinary(f" {word}")


def test_word_encoding_is_independent_of_adjacent_words():
    vocabulary = load_vocabulary()
    parts = [
        "the",
        "'s",
        "é",
        "42",
        "?!",
        "\xa0",
        "\N{EM SPACE}",
        "\x00",
        "\u0301",
        "\U0001f600",
    ]
    rng = random.Random(0)
    words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(3000)]
    expected = [vocabulary.encode_ordinary(f" {word}") for word in words]
    assert encode_words(pa.array(words), vocabulary).to_pylist() == expected
    assert encode_words(pa.array([], pa.string()), vocabulary).to_pylist() == []


def test_query_counts_only_training_documents(spark, sample_corpus, sample_texts):
    actual = collect_by_id(queries.language_model_scores(spark, sample_corpus))
    held_out = {n for n in sample_texts if zlib.crc32(str(n).encode()) % 7 == 2}
    train_texts = [text for n, text in sample_texts.items() if n not in held_out]
    token_count = assert_unigram_scores(actual, sample_texts, train_texts)
    assert {row.train_tokens for row in actual.values()} == {token_count}
    assert {n for n, row in actual.items() if row.held_out} == held_out


def test_attention_uses_context_two_words_back_in_held_out_text(spark):
    def make_text(seed, target_by_cue):
        cues = random.Random(seed).choices(list(target_by_cue), k=400)
        return " ".join(f"{cue} is {target_by_cue[cue]}" for cue in cues)

    correct = {"sky": "blue", "fire": "red"}
    swapped = {"sky": "red", "fire": "blue"}
    model = train_language_model(
        make_corpus(spark, [make_text(n, correct) for n in range(700)], partitions=2)
    )
    actual = collect_by_id(
        model.score(
            make_corpus(spark, [make_text(-1000, correct), make_text(-1000, swapped)])
        )
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score, rel=0.01)
    assert actual[0].score > 0.4 * actual[0].base_score
    assert actual[0].score > actual[1].score + 400


def test_score_matches_per_subword_reference(spark, sample_texts):
    texts = [*EDGE_CASE_TEXTS, *list(sample_texts.values())[:8]]
    model = train_language_model(make_corpus(spark, texts[2::2]))
    actual = collect_by_id(model.score(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].score == pytest.approx(
            compute_reference_score(model, text), rel=1e-4
        )


def test_two_rare_subwords_predict_different_successors(spark):
    vocabulary = load_vocabulary()
    rng = random.Random(0)
    subwords = vocabulary.decode_batch([[token_id] for token_id in range(30_000)])
    words = [subword[1:] for subword in subwords if re.fullmatch(" [a-z]+", subword)]
    common, (a, b, after_a, after_b) = words[:3000], words[-4:]
    phrases = [*common, *common, f"{a} {after_a}", f"{b} {after_b}"]
    texts = [" ".join(rng.sample(phrases, len(phrases))) for _ in range(20)]
    model = train_language_model(make_corpus(spark, texts))
    assert model.speller.symbol_of.value[vocabulary.encode(f" {a} {b}")].min() >= len(
        common
    )

    eval_texts = [f"{a} {after_a} {b} {after_b}", f"{a} {after_b} {b} {after_a}"]
    actual = collect_by_id(model.score(make_corpus(spark, eval_texts)))
    assert actual[0].score > actual[1].score + 2


def test_model_is_independent_of_partition_count(spark, sample_texts):
    texts = list(sample_texts.values())[:100]
    single_partition_model, multi_partition_model = (
        train_language_model(
            make_corpus(spark, texts, partitions), first_shard_symbols=15_000
        )
        for partitions in (1, 32)
    )
    assert np.allclose(
        single_partition_model.network.table,
        multi_partition_model.network.table,
        rtol=0,
        atol=1e-5,
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_catalogs):
    scores_df = queries.language_model_scores(spark, str(sample_catalogs / "sf0.1"))
    score, base_score = (
        scores_df.where("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > 0.97 * base_score


@pytest.mark.parametrize("symbols", [1, 10**7, 4 * 10**13])
def test_schedule_covers_one_epoch_with_bounded_rounds_and_shard_size(symbols):
    rounds = training.build_schedule(symbols)
    assert sum(step.shards * step.symbols for step in rounds) == pytest.approx(symbols)
    assert len(rounds) < 60 and max(step.symbols for step in rounds) < 10**8
    assert rounds[0].first_rate > rounds[-1].last_rate == 0


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_scores_edge_case_texts_for_any_broadcast_limit(
    spark, large_plans, broadcast_words
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(n, 50, 30 + n) for n in range(20)],
        "x" * 3000,
    ]
    texts = dict(
        enumerate([*train_texts, make_random_text(1, 100_000, 90), "UNSEEN " * 50])
    )
    docs = with_conflicting_columns(make_corpus(spark, texts.values()))
    model = train_language_model(
        docs.where(f"doc_id < {len(train_texts)}"), None, broadcast_words
    )
    assert len(model.speller.frequent_words.value[0]) <= broadcast_words
    actual = collect_by_id(model.score(docs))
    assert_unigram_scores(actual, texts, train_texts)

    rescored_rows = model.score(
        make_corpus(spark, [(None, train_texts[9])] * 2, partitions=1)
    ).collect()
    assert [row.score for row in rescored_rows] == pytest.approx(
        [actual[9].score] * 2, rel=1e-5
    )


def test_handles_empty_training_or_scoring_input(spark):
    model = train_language_model(make_corpus(spark, []))
    assert_unigram_scores(
        collect_by_id(model.score(make_corpus(spark, ["a b"]))), {0: "a b"}, []
    )
    assert_rows(model.score(make_corpus(spark, [])), [])
