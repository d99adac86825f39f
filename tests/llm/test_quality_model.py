import numpy as np
import pyarrow as pa
import pytest

from aerocohort.llm import queries
from aerocohort.llm.boosting import BoostingTrainer
from aerocohort.llm.corpus import Corpus, sample_labelled_examples
from aerocohort.llm.kernels.additive import FEATURES, AdditiveModel, Term, measure
from aerocohort.llm.quality_model import QualityClassifier
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import prose, collect_row_counts

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(60, seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def classifier(spark, documents):
    docs = documents([prose(60, n) if n % 3 else junk(n) for n in range(90)] + [None])
    labels = [(n, int(n % 3 > 0)) for n in range(91)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    return QualityClassifier.fit(docs, create_small_df(spark, labels, LABEL_SCHEMA))


def test_features_match_hand_computed_values():
    features = measure(pa.array(["", "Go go 42, à#!\nx y z\nx y z", None]))
    assert not features[[0, 2]].any()
    expected_ratios = [1.3, 1.0, 0.1, 0.2, 0.1, 0.1, 0.1, 0.3, 0.0, 0.1]
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        dict(zip(FEATURES, [10, *expected_ratios, 1 / 3, 10 / 3]))
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def evaluate_accuracy(trainer: BoostingTrainer) -> float:
        model = trainer.fit(features[:2000], labels[:2000])
        log_odds = model.intercept + model.contributions(features[2000:]).sum(axis=1)
        return np.mean((log_odds > 0) == labels[2000:])

    assert evaluate_accuracy(BoostingTrainer(pairs=0)) < 0.6
    assert evaluate_accuracy(BoostingTrainer(pairs=1)) > 0.9


def test_lookup_tables_match_reference_boosted_trees():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (400, 2)).astype(float)
    labels = (rng.random(400) < (1 + features.prod(axis=1)) / 27).astype(int)
    model = BoostingTrainer(pairs=1, cycles=3).fit(features, labels)
    log_odds = np.full(400, model.intercept)

    def evaluate_leaf(mask: np.ndarray) -> tuple[float, float]:
        """Return the gain and Newton step of a leaf."""
        probabilities = 1 / (1 + np.exp(-log_odds[mask]))
        gradient = (labels[mask] - probabilities).sum()
        hessian = (probabilities * (1 - probabilities)).sum() + 1
        return gradient**2 / hessian, gradient / hessian

    def select_best_tree(trees: list[list[np.ndarray]]) -> list[np.ndarray]:
        return max(
            trees, key=lambda leaves: sum(evaluate_leaf(mask)[0] for mask in leaves)
        )

    def split_node(mask: np.ndarray, splits: list[np.ndarray]) -> list[np.ndarray]:
        return select_best_tree(
            [[mask], *([mask & split, mask & ~split] for split in splits)]
        )

    first_splits, second_splits = (
        [values <= threshold for threshold in range(6)] for values in features.T
    )
    quadrants = [
        [a & b, a & ~b, ~a & b, ~a & ~b] for a in first_splits for b in second_splits
    ]
    for splits in [first_splits, second_splits] * 3 + [None] * 3:
        if splits:
            leaves = [
                mask
                for child in split_node(labels >= 0, splits)
                for mask in split_node(child, splits)
            ]
        else:
            leaves = select_best_tree(quadrants)
        log_odds += 0.1 * sum(mask * evaluate_leaf(mask)[1] for mask in leaves)
    assert model.intercept + model.contributions(features).sum(axis=1) == pytest.approx(
        log_odds
    )


def test_score_sums_contributions_and_reports_first_weakest_term_on_tie():
    terms = [Term((n,), (np.array([2.5]),), np.array([-1.0, 0.5])) for n in (1, 0)]
    result = AdditiveModel(0.25, terms).score(
        pa.array(["a b", "long words", "three long words"])
    )
    assert result.field("weakest_term").to_pylist() == ["word_length", "words", None]
    log_odds = np.array([-1.75, -0.25, 1.25])
    assert result.field("score").to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_detects_low_quality_text_and_reports_weakest_term(classifier, documents):
    good, bad = classifier.score(documents([prose(70, 500), junk(501)])).collect()
    assert good.score > 0.9 and bad.score < 0.1
    assert "symbols" in bad.weakest_term


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    scored_df = queries.quality_classifier(spark, data_dir)
    held_out_rows = (
        scored_df.filter("held_out")
        .join(Corpus(spark, data_dir).labels(), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97
    assert [dtype for _, dtype in scored_df.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]


def test_sample_is_bounded_and_deterministic(spark, documents):
    docs = documents(["text"] * 50)
    labels = create_small_df(spark, enumerate([1] * 50), LABEL_SCHEMA)
    first, second = (
        collect_row_counts(
            sample_labelled_examples(
                docs.repartition(num_partitions), labels, "quality", 7
            ),
            "doc_id",
        )
        for num_partitions in (1, 5)
    )
    assert first == second and first.total() == 7


def test_handles_edge_case_rows(classifier, odd_documents, documents):
    rows = classifier.score(odd_documents).collect()
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in rows)
    assert rows[0].score == rows[1].score and rows[5].score == rows[6].score
    assert classifier.score(documents([])).collect() == []


def test_empty_training_set_gives_neutral_scores(spark, odd_documents):
    untrained = QualityClassifier.fit(
        odd_documents, create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert set(
        collect_row_counts(untrained.score(odd_documents), "score", "weakest_term")
    ) == {(0.5, None)}
