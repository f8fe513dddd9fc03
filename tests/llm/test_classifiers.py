"""Tests for the language identification and toxicity classifiers."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placeflow.llm import queries
from placeflow.llm.languages import LanguageModel, Network
from placeflow.llm.toxicity import FactorizationMachine, ToxicityModel, hash_terms
from placeflow.llm.training import sample_balanced_by_label
from tests.llm.corpus import create_test_df, make_edge_case_documents, generate_words
from tests.support import assert_same_rows, get_data_folder

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, toxic int"
ALPHABETS = {"first": "abcdefgh", "second": "stuvwxyé"}


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id < 4000 THEN 'usual' END AS label"
    )
    sample = sample_balanced_by_label(df, 100, "id")
    minority, majority = sorted(sample.groupBy("label", "label_rows").count().collect())
    assert minority == ("rare", 7, 7) and majority == (
        "usual",
        3993,
        pytest.approx(50, abs=20),
    )
    assert all(
        sample_balanced_by_label(df, max_rows, "id").count() <= max_rows
        for max_rows in range(2, 8)
    )
    assert_same_rows(sample_balanced_by_label(df.repartition(3), 100, "id"), sample)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(
            param + 0.2 * rng.standard_normal(param.shape)
            for param in Network.random(3, 2, rng)
        )
    )
    symbols = np.array([[1, 2], [2, 2], [3, 1], [1, 256], [2, 256]])
    labels = np.array([0, 1])

    def compute_loss(weights):
        return -np.log(
            Network(*weights).run(symbols)[0][labels, :, [0, 1]].T[symbols != 256]
        ).mean()

    for index, gradient in enumerate(network.gradients(symbols, labels)):
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        plus, minus = (
            [w + sign * delta if n == index else w for n, w in enumerate(network)]
            for sign in (1, -1)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_language_id_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.language_id(spark, sample_dir)
    held_out = predictions.where("held_out").join(docs, "doc_id")
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    masked_label = "IF(crc32(CAST(doc_id AS string)) % 3 = 1, 'hidden', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.language_id(spark, str(tmp_path)), predictions)


def test_language_filter_drops_unknown_scripts_and_keeps_sample_documents(
    spark, sample_dir
):
    docs = queries.read_table(spark, sample_dir, "documents")
    model = LanguageModel.fit(docs)
    unknown_script_rows = [
        (0, " ".join(generate_words(0, 200, alphabet)))
        for alphabet in ("абвгдежзорстуя", "漢字仮名文章", "αβγδεσω")
    ]
    assert model.keep_identified(create_test_df(spark, unknown_script_rows)).isEmpty()
    assert model.keep_identified(docs).count() == docs.count()


def test_language_model_learns_byte_sequence_order(spark):
    rows = [
        (doc_id, pattern * (20 + doc_id), pattern)
        for doc_id in range(20)
        for pattern in ("abc", "acb")
    ]
    docs = create_test_df(spark, rows, LABELLED_DOCUMENT_SCHEMA)
    predictions = LanguageModel.fit(docs).identify(docs).collect()
    assert [(row.lang_pred, row.score > 0.9) for row in predictions] == [
        (lang, True) for *_, lang in rows
    ]


def test_language_id_uses_full_text_and_handles_edge_cases(spark):
    rows = [
        (seed, " ".join(generate_words(seed, 40, ALPHABETS[lang])), lang)
        for seed in range(9)
        for lang in ALPHABETS
    ]
    model = LanguageModel.fit(
        create_test_df(
            spark,
            [*rows, (None, None, "third"), (50, "abc", None)],
            LABELLED_DOCUMENT_SCHEMA,
        ),
        steps=60,
    )
    mixed_text = " ".join(
        generate_words(0, 5000, ALPHABETS["first"])
        + generate_words(1, 15_000, ALPHABETS["second"])
    )
    docs = create_test_df(
        spark, [(1, mixed_text), (2, "12 + 3 🙂"), *make_edge_case_documents()]
    )
    predictions = model.identify(docs).collect()
    assert [row.doc_id for row in predictions] == [
        1,
        2,
        *(doc_id for doc_id, _ in make_edge_case_documents()),
    ]
    assert predictions[0].lang_pred == "second" and 0.7 < predictions[0].score < 0.8
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred not in ALPHABETS
    }
    assert undetermined == {(doc_id, 0) for doc_id in (2, 9001, 9002, 9003)}
    filtered_docs = model.keep_identified(docs)
    assert (
        filtered_docs.dtypes == docs.dtypes
        and filtered_docs.count() == len(predictions) - 4
    )


def test_language_model_trains_on_all_parts_of_long_text(spark):
    parts = [
        " ".join(generate_words(0, 3000, alphabet))
        for alphabet in ("abcd", "efgh", "ijkl", "wxyz")
    ]
    docs = create_test_df(
        spark,
        [(1, " ".join(parts[:3]), "long"), (2, parts[3], "other")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    model = LanguageModel.fit(docs, steps=80)
    assert (
        model.probabilities(pa.array([part[:500] for part in parts[:3]]))[:, 0] > 0.9
    ).all()


def test_language_id_matches_reference_and_picks_first_label_on_tie(spark):
    def iter_hidden_states(segment, direction):
        state = np.zeros(3)
        for byte in segment:
            input_proj = network.inputs[:, direction, byte]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = np.clip(input_proj[:2] + hidden_proj[:2] + 0.5, 0, 1)
            yield (
                state := state
                + update * (np.tanh(input_proj[2] + reset * hidden_proj[2]) - state)
            )

    network = Network.random(3, 3, np.random.default_rng(0))
    text = " ".join(generate_words(0, 30, "abcé"))
    probs = []
    for segment in (
        text.encode()[offset : offset + 64]
        for offset in range(0, len(text.encode()), 64)
    ):
        for forward, backward in zip(
            iter_hidden_states(segment, 0),
            [*iter_hidden_states(segment[::-1], 1)][::-1],
        ):
            exp_logits = np.exp(
                forward @ network.readout[0]
                + backward @ network.readout[1]
                + network.bias
            )
            probs.append(exp_logits[:2] / exp_logits.sum())
    mean_probs = np.mean(probs, axis=0)
    docs = create_test_df(spark, [(1, text)])
    prediction = LanguageModel(("a", "b"), network).identify(docs).first()
    assert prediction == (
        1,
        "ab"[mean_probs.argmax()],
        pytest.approx(mean_probs.max(), abs=1e-5),
    )
    tied_model = LanguageModel(
        ("a", "b"), network._replace(readout=0 * network.readout)
    )
    assert tied_model.identify(docs).first().lang_pred == "a"


def test_passages_split_at_language_boundaries_and_cover_edge_case_documents(spark):
    rows = [
        (seed, " ".join(generate_words(seed, 40, ALPHABETS[lang])), lang)
        for seed in range(9)
        for lang in ALPHABETS
    ]
    model = LanguageModel.fit(
        create_test_df(spark, rows, LABELLED_DOCUMENT_SCHEMA), steps=60
    )
    parts = [
        " ".join(generate_words(0, 200, alphabet)) + " "
        for alphabet in (*ALPHABETS.values(), "абвгдежз")
    ]
    passages = (
        model.passages(create_test_df(spark, [(1, "".join(parts))]))
        .where("end - start > 20")
        .collect()
    )
    assert [(row.lang_pred, row.score > 0.7) for row in passages] == [
        (lang, True) for lang in (*ALPHABETS, "und")
    ]
    assert [row.end for row in passages] == pytest.approx(
        np.cumsum([len(part) for part in parts]), abs=30
    )
    passage_lengths = model.passages(
        create_test_df(spark, make_edge_case_documents())
    ).selectExpr("doc_id", "end - start AS size")
    text_lengths = create_test_df(spark, make_edge_case_documents()[3:]).selectExpr(
        "doc_id", "length(text) AS size"
    )
    assert_same_rows(
        *(df.groupBy("doc_id").sum("size") for df in (passage_lengths, text_lengths))
    )
    assert model.passages(create_test_df(spark, [])).isEmpty()


def test_language_model_without_labels_predicts_und_and_drops_only_texts_without_letters(
    spark,
):
    model = LanguageModel.fit(create_test_df(spark, [], LABELLED_DOCUMENT_SCHEMA))
    docs = create_test_df(spark, [(1, "word"), (2, "42"), (3, None)])
    assert_same_rows(
        model.identify(docs), [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    )
    assert_same_rows(model.keep_identified(docs).select("doc_id"), [(1,)])
    assert model.identify(create_test_df(spark, [])).isEmpty()


def test_log_odds_sums_linear_terms_and_pairwise_interactions():
    values, weights, *factors = np.random.default_rng(0).standard_normal((5, 6))
    scaled = np.array(factors) * values
    term_indices = np.array([0, 2, 3, 5])
    interactions = sum(
        scaled[:, a] @ scaled[:, b] for a in term_indices for b in term_indices if a < b
    )
    model = FactorizationMachine(
        np.arange(6), values, weights, np.array(factors), np.ones(1)
    )
    log_odds, _ = model.log_odds(term_indices, np.zeros(4, int), 2)
    assert log_odds == pytest.approx(
        [1 + (weights * values)[term_indices].sum() + interactions, 1]
    )


def test_toxicity_scores_do_not_leak_held_out_labels(spark, tmp_path):
    folder = get_data_folder("sf0.1")
    labels = queries.read_table(spark, folder, "labels")
    predictions = queries.toxicity_scores(spark, folder)
    positive_rates = dict(
        predictions.where("held_out")
        .join(labels, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
    flipped_label = (
        "IF(crc32(CAST(doc_id AS string)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    labels.selectExpr("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), predictions)


def test_toxicity_model_learns_nonlinear_pairwise_interactions(spark):
    # Synthetic insults and groups. Each insult is toxic when paired with its own group and non-toxic with the other.
    cases = [
        ("blarg zorks", 1),
        ("snerd quibs", 1),
        ("blarg quibs", 0),
        ("snerd zorks", 0),
        *[("", 0)] * 4,
    ]
    rows = [
        (doc_id, " ".join([*generate_words(doc_id, 20), cases[doc_id % 8][0]]))
        for doc_id in range(1200)
    ]
    labels = create_test_df(
        spark, [(doc_id, cases[doc_id % 8][1]) for doc_id in range(800)], LABEL_SCHEMA
    )
    scores = (
        ToxicityModel.fit(create_test_df(spark, rows), labels)
        .score(create_test_df(spark, rows[800:]))
        .collect()
    )
    assert all((row.score >= 0.5) == cases[row.doc_id % 8][1] for row in scores)


def test_toxicity_scoring_uses_full_text_and_handles_edge_cases(spark):
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 20) + ["blarg"] * (doc_id % 4 == 0)))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)),
        (0, 0),
        (None, 1),
        (9001, 1),
        (9002, None),
    ]
    model = ToxicityModel.fit(
        create_test_df(spark, rows + make_edge_case_documents()),
        create_test_df(spark, labels, LABEL_SCHEMA),
    )
    scores = model.score(
        create_test_df(
            spark, [(1, "pad " * 400_000 + "BLARG!"), *make_edge_case_documents()]
        )
    ).collect()
    expected = [
        (1, True),
        *((doc_id, False) for doc_id, _ in make_edge_case_documents()),
    ]
    assert [(row.doc_id, row.score >= 0.5) for row in scores] == expected
    assert scores[1].score == scores[2].score > 0


@pytest.mark.parametrize("max_terms", [3000, 1_000_000])
def test_toxicity_model_respects_max_terms_and_is_not_biased_by_duplicated_text(
    spark, max_terms
):
    # The insult is synthetic.
    benign_text = " ".join(generate_words("copied", 40))
    texts = [
        " ".join(generate_words(seed, 20) + ["blarg"] * (seed % 4 == 0))
        for seed in range(600)
    ]
    rows = list(
        enumerate(texts + [f"{benign_text} blarg {max(i, 150)}" for i in range(300)])
    )
    labels = create_test_df(
        spark, [(doc_id, int("blarg" in text)) for doc_id, text in rows], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(create_test_df(spark, rows), labels, max_terms=max_terms)
    assert len(model.machine.terms) <= max_terms
    scores = model.score(
        create_test_df(spark, [(1, benign_text), (2, "some blarg")])
    ).collect()
    assert [row.score >= 0.5 for row in scores] == [False, True]


def test_toxicity_model_fits_filtered_corpus_with_long_text_and_matches_reference_scores(
    spark,
):
    # The insult is synthetic.
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 20) + ["blarg"] * (doc_id % 4 == 0)))
        for doc_id in range(200)
    ]
    long_text = " ".join(generate_words("huge", 8000))
    labels = spark.range(1_000_000).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    model = ToxicityModel.fit(
        create_test_df(spark, [*rows, (201, long_text)]), labels, max_terms=30_000
    )
    terms, values, weights, factors, (bias,) = model.machine
    assert np.isin(hash_terms(pa.array([long_text]))[0], terms).all()
    for (doc_id, text), (_, score) in zip(
        rows, model.score(create_test_df(spark, rows[:20])).collect()
    ):
        term_indices = np.flatnonzero(np.isin(terms, hash_terms(pa.array([text]))[0]))
        log_odds = bias + sum(weights[index] * values[index] for index in term_indices)
        log_odds += sum(
            values[a] * values[b] * factors[:, a] @ factors[:, b]
            for a, b in combinations(term_indices, 2)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-5) and (
            score >= 0.5
        ) == (doc_id % 4 == 0)


def test_toxicity_without_labels_or_documents(spark):
    docs = create_test_df(spark, [(1, "word"), (2, None)])
    model = ToxicityModel.fit(docs, create_test_df(spark, [], LABEL_SCHEMA))
    assert all(0.4 < row.score < 0.5 for row in model.score(docs).collect())
    assert model.score(create_test_df(spark, [])).isEmpty()
