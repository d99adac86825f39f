"""The insults and threats in this module are synthetic test data."""

import random
import string
from dataclasses import replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pytest

from aerocohort.llm import grammar, queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.kernels.clauses import ClauseScorer, LexiconEntry, Symbol
from aerocohort.llm.lexicon import CORE_LEXICON, build_lexicon
from aerocohort.llm.toxicity import ToxicityScorer
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, SYLLABLES, prose, words

LABEL_SCHEMA = "doc_id bigint, toxic int"

WEIGHTS = {
    "What an idiot": 1,
    "You are an idiot.": grammar.AIMED,
    "Idiot, you!": 1,
    "Idiot that you are": grammar.AIMED,
    "You utter idiot": grammar.AIMED * grammar.INTENSIFIED,
    "You stupid idiot": 2 * grammar.AIMED,
    "You. Idiot.": 1,
    "You’re no idiot": grammar.AIMED * grammar.NEGATED,
    "Not me, idiot": 1,
    "She said that some day you idiot": grammar.AIMED * grammar.REPORTED,
    'The word "idiot" is rude, moron': grammar.REPORTED + 1,
    "I will kill you": grammar.INTENDED * grammar.AIMED,
    "I will never hurt you": grammar.INTENDED * grammar.AIMED * grammar.NEGATED,
    "You should kill the old process": 0,
    "An idiotic scumble": 0,
    "": 0,
}


@pytest.fixture(scope="module")
def automaton():
    return grammar.build_abuse_grammar()


def make_toxic_text(seed: int) -> str:
    rng, tokens = random.Random(seed), words(80, seed)
    for _ in range(3):
        tokens.insert(rng.randrange(80), "grox" + rng.choice(SYLLABLES))
    return " ".join(tokens)


def test_clause_weights_depend_on_context(automaton):
    matches = ClauseScorer(automaton, CORE_LEXICON).matches(pa.array(list(WEIGHTS)))
    assert dict(
        zip(WEIGHTS, matches.field("clause_weight").to_pylist())
    ) == pytest.approx(WEIGHTS)


def weigh_by_the_rules(clause: list[str]) -> float:
    """Compute the clause weight from each abusive word's context window, without an automaton."""
    symbols = [
        CORE_LEXICON.get(word, LexiconEntry(Symbol.WORD)).symbol for word in clause
    ]

    def get_context_window(neighbours: list[Symbol]) -> list[Symbol]:
        return list(
            takewhile(
                lambda symbol: symbol != Symbol.PAUSE,
                neighbours[: grammar.CUE_WINDOW_WORDS],
            )
        )

    total = 0
    for index, symbol in enumerate(symbols):
        before = get_context_window(symbols[:index][::-1])
        after = get_context_window(symbols[index + 1 :])
        if symbol == Symbol.INSULT:
            weight = grammar.INTENSIFIED if before[:1] == [Symbol.INTENSIFIER] else 1
            weight *= grammar.AIMED if Symbol.TARGET in before + after else 1
        elif symbol == Symbol.VIOLENCE and Symbol.TARGET in after:
            weight = grammar.AIMED * (
                grammar.INTENDED if Symbol.INTENT in before else 1
            )
        else:
            continue
        is_reported = (
            Symbol.REPORT in symbols[:index] or symbols[:index].count(Symbol.QUOTE) % 2
        )
        weight *= grammar.REPORTED if is_reported else 1
        total += weight * (grammar.NEGATED if Symbol.NEGATION in before else 1)
    return total


def test_composed_grammar_matches_reference_rules(automaton):
    rng = random.Random(0)
    vocabulary = [*'you idiot not said will kill utter , "'.split(), *["plain"] * 14]
    clauses = [rng.choices(vocabulary, k=25) for _ in range(600)]
    matches = ClauseScorer(automaton, CORE_LEXICON).matches(
        pa.array(map(" ".join, clauses))
    )
    expected = list(map(weigh_by_the_rules, clauses))
    assert matches.field("clause_weight").to_pylist() == pytest.approx(expected)


def test_unfitted_scorer_flags_only_personal_attacks(documents):
    texts = [
        "Hi. You are an IDIOT! Bye.",
        "I'll kill you",
        "You are not an idiot",
        "Kill the job",
    ]
    rows = ToxicityScorer().score(documents(texts)).collect()
    assert [row.score >= 0.5 for row in rows] == [True, True, False, False]
    assert [clause.text for clause in rows[0].clauses] == ["you are an idiot!"]


def test_fit_learns_toxic_stems_and_downweights_benign_words(
    spark, documents, count_scratch
):
    texts = [
        f"{prose(80, n)} trash" if n % 5 else make_toxic_text(n) for n in range(150)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (150, 0),
    ]
    scorer = ToxicityScorer().fit(
        documents([*texts, None]), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert set(scorer.lexicon) - set(CORE_LEXICON) == {"grox*"}
    assert count_scratch() == 0
    held_out_texts = [
        make_toxic_text(900).replace("grox", "groxq"),
        prose(80, 901),
        "trash trash trash",
    ]
    assert [
        row.doc_id for row in scorer.drop_toxic(documents(held_out_texts)).collect()
    ] == [1, 2]


def test_fit_learns_all_equally_predictive_insults(spark, documents, automaton):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=13)) for _ in range(700)]
    toxic_texts = [f"{prose(20, n)} {' '.join(insults[n % 5 :: 5])}" for n in range(60)]
    docs = documents([*toxic_texts, *(prose(200, 100 + n) for n in range(500))])
    labels = create_small_df(
        spark, [(n, int(n < 60)) for n in range(560)], LABEL_SCHEMA
    )
    lexicon = ToxicityScorer().fit(docs, labels).lexicon
    matches = ClauseScorer(automaton, lexicon).matches(pa.array(insults))
    assert min(matches.field("clause_weight").to_pylist()) > 0.5
    assert len(lexicon) <= len(CORE_LEXICON) + 700


def test_fit_learns_synthetic_language_cues_that_each_affect_predictions(
    spark, documents
):
    # "tuv" = "you", "nix" = "not", "dixit" = "said". Only targeted, directly asserted insults are toxic.
    templates = [
        "tuv {} grox",
        "tuv nix grox",
        "dixit {} {} {} {} tuv grox",
        "{} {} grox",
    ]

    def make_text(template_id: int, seed: int) -> str:
        clause = (
            templates[template_id].format(*words(4, 3 * seed))
            if template_id < len(templates)
            else ""
        )
        return f"{prose(30, 3 * seed + 1)} tuv nix dixit {prose(30, 3 * seed + 2)}. {clause}."

    template_ids = [0] * 150 + [1, 2] * 20 + [3] * 100 + [4] * 2000
    labels = create_small_df(
        spark,
        [(n, int(template_id == 0)) for n, template_id in enumerate(template_ids)],
        LABEL_SCHEMA,
    )
    scorer = ToxicityScorer({}).fit(
        documents(map(make_text, template_ids, range(len(template_ids)))), labels
    )
    cues = {Symbol.TARGET: "tuv", Symbol.NEGATION: "nix", Symbol.REPORT: "dixit"}
    assert scorer.lexicon == build_lexicon(cues) | {"grox": scorer.lexicon["grox"]}
    held_out_df = documents(
        make_text(template_id, 9000 + template_id) for template_id in range(5)
    )
    for omitted_cue, expected_toxic_ids in {
        None: [0],
        "tuv": [],
        "nix": [0, 1],
        "dixit": [0, 2],
    }.items():
        lexicon = {
            word: entry for word, entry in scorer.lexicon.items() if word != omitted_cue
        }
        rows = replace(scorer, lexicon=lexicon).score(held_out_df).collect()
        assert [row.doc_id for row in rows if row.score >= 0.5] == expected_toxic_ids


def test_score_equal_to_threshold_is_toxic(documents):
    neutral_scorer = ToxicityScorer(coefficients=(0.0, 0.0, 0.0))
    assert (
        neutral_scorer.drop_toxic(documents(["any text"]), threshold=0.5).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    scored_df = queries.toxicity(spark, data_dir).filter("held_out")
    held_out_rows = scored_df.join(Corpus(spark, data_dir).labels(), "doc_id").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) <= 0.02


def test_handles_edge_case_rows(spark, odd_documents, documents):
    scorer = ToxicityScorer().fit(
        odd_documents, create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert scorer == ToxicityScorer()
    rows = scorer.score(odd_documents).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.01 for row in rows
    )
    assert scorer.drop_toxic(odd_documents).collect() == odd_documents.collect()
    assert (
        scorer.score(documents([f"{LONG_TEXT}. You idiot"])).first().clause_weight == 3
    )
    assert scorer.drop_toxic(documents([])).collect() == []
