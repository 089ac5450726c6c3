"""Tests for language identification on held-out texts."""

import numpy as np

from tenderhouse.llm import queries
from tenderhouse.llm.corpus import read_documents
from tenderhouse.llm.language_id import UNDETERMINED, LanguageIdentifier, TrainingConfig
from tenderhouse.llm.subwords import Calibration, Network, softmax, hash_subwords
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)


def collect_predictions(identifier: LanguageIdentifier, df) -> list[tuple]:
    return collect_sorted_tuples(
        df.select("doc_id", identifier.predict().alias("p")), "doc_id", "p.*"
    )


def to_byte_array(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def test_subwords_ignore_case_and_respect_word_boundaries():
    def get_subword_hashes(text: str) -> list[int]:
        return sorted(filter(None, hash_subwords(to_byte_array(text), 2**20).ravel()))

    assert get_subword_hashes("Ab, 12 cd\n") == sorted(
        get_subword_hashes("cd\n") + get_subword_hashes("ab\n")
    )
    assert len(set(get_subword_hashes("ab\n"))) == len(
        ["<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )


def test_logits_match_output_layer_on_mean_embedding_for_few_and_many_labels():
    data = to_byte_array("some made up words\n")
    buckets = hash_subwords(data, 256)
    for num_labels in (3, 30):
        network = Network.untrained(256, 8, num_labels)
        network.parameters[1:256] = np.random.default_rng(0).normal(size=(255, 8))
        expected = network.parameters[256:] @ network.parameters[
            buckets[buckets > 0]
        ].mean(axis=0)
        logits, _ = network.frozen().logits(data, np.zeros(1, int))
        np.testing.assert_allclose(logits[0], expected, atol=1e-5)


def test_calibration_corrects_overconfidence_and_meets_precision_target():
    rng = np.random.default_rng(0)
    true_logits = 3 * rng.normal(size=(6000, 3))
    labels = (softmax(true_logits).cumsum(axis=1) < rng.random((6000, 1))).sum(axis=1)
    logits = 2 * true_logits
    subword_counts = np.full(6000, 10**6)
    calibration = Calibration.fit(
        logits[:3000], subword_counts[:3000], labels[:3000], precision=0.95
    )

    probabilities = calibration.probabilities(logits[3000:], subword_counts[3000:])
    confidence = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels[3000:]
    assert abs(confidence.mean() - is_correct.mean()) < 0.02
    assert (
        is_correct.mean() < 0.9
        and is_correct[confidence >= calibration.threshold].mean() > 0.93
    )


def test_identifies_known_languages_and_rejects_unknown_languages(spark):
    labeled_rows = [
        {"text": generate_text(n, 80, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(60)
    ]
    edge_cases = [{**row, "lang": "aa"} for row in EDGE_CASE_ROWS] + [
        {"text": "unlabelled", "lang": None}
    ]
    train_df = with_clashing_columns(documents(spark, labeled_rows + edge_cases))
    identifier = LanguageIdentifier.fit(
        train_df, TrainingConfig(max_training_rows=150, steps=1500)
    )

    languages = [lang for lang in SYLLABLES for _ in range(30)]
    test_texts = [
        generate_text(900 + n, 4 + n % 30, lang) for n, lang in enumerate(languages)
    ]
    predictions = collect_predictions(identifier, documents(spark, test_texts))
    assert [lang for _, lang, _, _ in predictions] == languages
    assert np.mean([accepted for *_, accepted in predictions]) > 0.9

    predictions = collect_predictions(
        identifier, documents(spark, ["είναι κάτι άλλο", "12 + 3!", *EDGE_CASE_ROWS])
    )
    by_id = {doc_id: rest for doc_id, *rest in predictions}
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert by_id[0][0] in SYLLABLES and by_id[0][2] is False
    assert [by_id[i] for i in (1, -1, -2, -3)] == [[UNDETERMINED, 0, False]] * 4
    assert by_id[-4][0] == by_id[-7][0] == by_id[None][0] == "aa"


def test_predicts_undetermined_without_training_data(spark):
    identifier = LanguageIdentifier.fit(documents(spark, []))
    assert collect_predictions(identifier, documents(spark, ["words"])) == [
        (0, UNDETERMINED, 0, False)
    ]
    assert collect_predictions(identifier, documents(spark, [])) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_predictions(spark, sample_dir).filter("held_out")
    label_pairs = collect_sorted_tuples(
        held_out_df.join(read_documents(spark, sample_dir), "doc_id"),
        "lang_pred",
        "lang",
    )
    assert np.mean([predicted == lang for predicted, lang in label_pairs]) > 0.98
