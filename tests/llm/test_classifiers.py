"""Tests for the quality and toxicity classifiers. The spam text and abusive words are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import quality
from candlemill.llm.learning import sample_labelled_docs
from candlemill.llm.passages import NUM_PASSAGE_FEATURES, PASSAGE_WORDS, encode_passages
from candlemill.llm.quality import QualityModel
from candlemill.llm.toxicity import ClassifierChain, terms_of
from tests.comparing import collect_sorted_rows
from tests.llm.gradients import assert_gradients
from tests.llm.prose import TextGenerator, documents, with_clashing_columns

SPAM_TEXT = "BUY!! NOW!! $$$ " * 30


def make_labels(spark, rows, *label_cols):
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *label_cols))
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def embed_in_random_text(prose, num_words, snippet):
    words_before = prose.random.randint(0, num_words)
    return (
        f"{prose.text(words_before)} {snippet} {prose.text(num_words - words_before)}"
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    prose = TextGenerator(seed=1)
    rows = [
        (
            doc_id,
            embed_in_random_text(
                prose, prose.random.randint(20, 900), SPAM_TEXT * (doc_id % 3 == 0)
            ),
        )
        for doc_id in range(300)
    ]
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)], "quality"
    )
    return QualityModel.fit(documents(spark, rows), labels_df, steps=400)


@pytest.fixture(scope="module")
def chain(spark):
    prose = TextGenerator(seed=2)
    label_rows = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(700)
    ]
    rows = [
        (
            doc_id,
            embed_in_random_text(prose, 60, "grumwit " * rude + "thwackem" * violent),
        )
        for doc_id, rude, violent in label_rows
    ]
    labels_df = make_labels(
        spark, [(*row, max(row[1:])) for row in label_rows], "rude", "violent", "toxic"
    )
    return ClassifierChain.fit(
        documents(spark, rows), labels_df, ["rude", "violent", "toxic"]
    )


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    labels_df = make_labels(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)], "quality"
    )
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, ["quality"], 10)
    ) == [(1, 1, "b"), (2, 0, None)]
    assert sample_labelled_docs(docs_df, labels_df, ["quality"], 1).count() == 1


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in quality.init_weights(rng).items()
    }
    features = rng.random((9, NUM_PASSAGE_FEATURES))
    counts = np.array([1, 5, 3])
    targets = np.array([1, 0, 1])
    gradients = quality.compute_gradients(weights, features, counts, targets)
    assert_gradients(
        weights,
        gradients,
        lambda perturbed: quality.forward(perturbed, features, counts).scores,
        targets,
    )


def test_attention_focuses_on_spam_passage(quality_model, prose):
    texts = pa.array([f"{prose.text(1200)} {SPAM_TEXT}", prose.text(1200)])
    features, counts = encode_passages(texts)
    result = quality.forward(quality_model.weights, features, counts)
    assert result.attention[counts[0] - 2 : counts[0]].sum() > 0.8
    assert result.scores[0] < 0.1 and result.scores[1] > 0.9


@pytest.mark.parametrize(
    ("bounds", "sampled"),
    [({}, 6), ({"total_passages": 250}, 3), ({"total_passages": 1}, 1)],
)
def test_training_does_not_truncate_sampled_documents(
    spark, prose, monkeypatch, bounds, sampled
):
    seen_lengths = set()
    original_forward = quality.forward
    lengths = range(100, 106)

    def forward_spy(weights, features, counts):
        seen_lengths.update(counts.tolist())
        return original_forward(weights, features, counts)

    monkeypatch.setattr(quality, "forward", forward_spy)
    docs_df = documents(
        spark,
        [
            (num_passages, prose.text(num_passages * PASSAGE_WORDS))
            for num_passages in lengths
        ],
    )
    QualityModel.fit(
        docs_df,
        make_labels(spark, [(doc_id, doc_id % 2) for doc_id in lengths], "quality"),
        steps=3,
        **bounds,
    )
    assert seen_lengths <= set(lengths) and len(seen_lengths) == sampled


def test_batch_scores_match_individual_scores(quality_model, prose):
    texts = ["", "one", "one", SPAM_TEXT, prose.text(200), " "]
    individual_scores = [quality_model.predict(pa.array([text]))[0] for text in texts]
    assert quality_model.predict(pa.array(texts)) == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_quality_scoring_and_filtering_handle_edge_cases(spark, quality_model, prose):
    good_rows = [
        (1, prose.text(400_000)),
        *[(2, prose.text(100))] * 2,
        (None, prose.text(100)),
    ]
    docs_df = documents(spark, [*good_rows, (3, SPAM_TEXT)])
    filtered_df = quality_model.keep_good(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and collect_sorted_rows(filtered_df, "doc_id", "text") == good_rows
    )
    (null_score,), (empty_score,) = collect_sorted_rows(
        documents(spark, [(1, None), (2, "")]).select(quality_model.score())
    )
    assert 0 <= null_score == empty_score <= 1


def test_chain_predicts_categories_for_unseen_texts(spark, chain, prose):
    snippets = ["", "grumwit", "thwackem", "Grumwit, thwackem!", "GRUMW1T", "grumwits"]
    rows = [
        *enumerate(embed_in_random_text(prose, 80, snippet) for snippet in snippets),
        (6, embed_in_random_text(prose, 100_000, "grumwit")),
    ]
    rows += [(7, prose.text(100_000)), (8, None), (9, ""), (9, ""), (None, "thwackem")]
    probabilities = collect_sorted_rows(
        documents(spark, rows)
        .select("doc_id", chain.probabilities().alias("p"))
        .select("doc_id", "p.*")
    )
    predictions = [
        "".join("01"[probability > 0.5] for probability in row[1:])
        for row in probabilities
    ]
    assert predictions == [
        "000",
        "101",
        "011",
        "111",
        "101",
        "101",
        "101",
        "000",
        "000",
        "000",
        "000",
        "011",
    ]


def test_last_classifier_uses_earlier_predictions(chain):
    assert [len(classifier["dense"]) for classifier in chain.links] == [2, 3, 4]
    assert (chain.links[-1]["dense"][2:] > 1).all()


def test_learns_rare_abusive_term_from_three_examples(spark, prose):
    train_snippets = ["grumwit"] * 30 + ["thwackem"] * 3 + [""] * 200
    docs_df = documents(
        spark,
        enumerate(
            embed_in_random_text(prose, 30, snippet) for snippet in train_snippets
        ),
    )
    labels_df = make_labels(
        spark,
        [(doc_id, int(bool(snippet))) for doc_id, snippet in enumerate(train_snippets)],
        "toxic",
    )
    model = ClassifierChain.fit(docs_df, labels_df, ["toxic"])
    test_snippets = ["grumwit", "thwackem", ""] * 20
    probabilities = model.predict(
        pa.array(
            [embed_in_random_text(prose, 30, snippet) for snippet in test_snippets]
        )
    ).field("toxic")
    assert [probability > 0.5 for probability in probabilities.to_pylist()] == [
        bool(snippet) for snippet in test_snippets
    ]


def test_terms_ignore_case_punctuation_and_duplicates():
    plain, noisy, punctuation_only = terms_of(
        pa.array(["some words", "S0ME... some,WORDS", " ?! "])
    ).to_pylist()
    assert plain == noisy and punctuation_only == []


def test_nearby_words_with_shared_prefix_add_terms():
    related_words = ["grumwitsa", "grumwitse", "grumwitso"]
    gap = " and" * 999 + " "
    adjacent_terms, distant_terms = map(
        set,
        terms_of(
            pa.array([" ".join(related_words) + gap, gap.join(related_words)])
        ).to_pylist(),
    )
    assert distant_terms < adjacent_terms


def test_long_symbol_run_is_not_decoded_as_leetspeak():
    plain, trailing_symbols, obfuscated = terms_of(
        pa.array(["grass", "grass$$$", "gra$$"])
    ).to_pylist()
    assert plain == trailing_symbols == obfuscated


def test_length_feature_is_consistent_between_training_and_inference(spark, prose):
    cases = [
        (40, "grumwit", 1),
        (400, "grumwit", 0),
        *[(40, "", 0), (400, "", 0)] * 7,
    ] * 60
    rows = [
        (doc_id, embed_in_random_text(prose, num_words, snippet))
        for doc_id, (num_words, snippet, _) in enumerate(cases)
    ]
    labels_df = make_labels(
        spark, [(doc_id, toxic) for doc_id, (*_, toxic) in enumerate(cases)], "toxic"
    )
    model = ClassifierChain.fit(documents(spark, rows), labels_df, ["toxic"])
    short_score, long_score = model.predict(
        pa.array(
            [
                embed_in_random_text(prose, num_words, "grumwit")
                for num_words in (40, 400)
            ]
        )
    ).field("toxic")
    assert short_score.as_py() > 0.5 > long_score.as_py()


def test_models_fitted_without_labels_return_neutral_scores(spark):
    docs_df = documents(spark, [])
    labels_df = make_labels(spark, [], "quality", "toxic")
    model = QualityModel.fit(docs_df, labels_df)
    untrained_chain = ClassifierChain.fit(
        docs_df, labels_df, ["toxic"], {"rude": ["grumwit"]}
    )
    assert model.predict(pa.array([SPAM_TEXT])).tolist() == [0.5]
    assert untrained_chain.predict(pa.array(["grumwit"]))[0]["toxic"].as_py() < 0.05
    assert docs_df.select(model.score(), untrained_chain.probabilities()).isEmpty()


def test_merges_labels_of_duplicate_texts(spark, prose):
    abusive = [f"{prose.text(30)} grobnak" for _ in range(30)]
    clean = [prose.text(30) for _ in range(200)]
    docs_df = documents(spark, enumerate(abusive + abusive + clean))
    label_vectors = [(1, 0)] * 30 + [(0, 1)] * 30 + [(0, 0)] * 200
    rows = [(doc_id, *labels) for doc_id, labels in enumerate(label_vectors)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, insult int, threat int")
    chain = ClassifierChain.fit(docs_df, labels_df, ["insult", "threat"])
    assert min(chain.predict(pa.array(abusive[:1]))[0].as_py().values()) > 0.5
