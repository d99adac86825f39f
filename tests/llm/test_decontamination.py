import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.decontamination import Decontaminator
from aerocohort.llm.kernels.alignment import (
    BenchmarkIndex,
    WordCounter,
    smith_waterman,
    word_lists,
)
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import (
    LONG_TEXT,
    NAMELESS_TEXT,
    OWN_TEXT,
    replace_words,
    prose,
    collect_row_counts,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage) -> int:
    """Compute the Smith-Waterman score cell by cell using the standard recurrence."""
    prev_row, best = [0] * (len(passage) + 1), 0
    for word in item:
        row = [0]
        for n, passage_word in enumerate(passage):
            diagonal = prev_row[n] + (2 if word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[n + 1] - 1, row[n] - 1))
        prev_row, best = row, max(best, *row)
    return best


def test_smith_waterman_matches_reference():
    rng = np.random.default_rng(0)
    items = rng.integers(4, size=(60, 12))
    passages = rng.integers(4, size=(60, 30))
    alignments = smith_waterman(items, passages).T
    for item, passage, (score, start, end) in zip(items, passages, alignments):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_matches_near_duplicates_but_not_short_phrases(spark, documents):
    items = [prose(40, seed) for seed in range(6)] + [
        "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    ]
    shuffled = random.Random(0).sample(items[5].split(), 40)
    copies = [
        items[0],
        items[1].upper().replace(" ", " —\n"),
        replace_words(items[2], 9, 0),
        " ".join(
            f"{word} well" if n % 4 == 3 else word
            for n, word in enumerate(items[3].split())
        ),
        " ".join(items[4].split()[10:16]),
        " ".join(shuffled),
        f"他说{items[6]}是吗",
    ]
    docs_df = documents(
        f"{prose(30, 50 + n)} {c} {prose(30, 70 + n)}" for n, c in enumerate(copies)
    )
    benchmark_df = create_small_df(spark, enumerate(items), ITEM_SCHEMA)
    matches = sorted(
        Decontaminator(block_words=130).matches(docs_df, benchmark_df).collect()
    )
    assert [row[:2] for row in matches] == [(n, n) for n in (0, 1, 2, 3, 6)]
    assert matches[0][2:] == matches[1][2:] == (80, 1.0, 30, 70)
    for n in (2, 3):
        assert matches[n].score == reference_alignment_score(
            items[n].split(), copies[n].split()
        )


def test_matches_equal_brute_force_alignment(spark, documents):
    rng = random.Random(0)
    edit_ops = [lambda word: "other", lambda word: f"{word} added", lambda word: ""]
    edits = [
        (lambda n, step=step: n % step == step - 1, [op])
        for step in (2, 3, 4)
        for op in edit_ops
    ]
    edits += [
        (lambda n, rate=rate: rng.random() < rate, edit_ops) for rate in (0.3, 0.5)
    ]
    items = [prose((20, 40, 60)[seed % 3], seed) for seed in range(66)]
    texts = []
    for index, item in enumerate(items):
        should_edit, ops = edits[index % len(edits)]
        words = enumerate(item.split())
        edited_words = (
            rng.choice(ops)(word) if should_edit(n) else word for n, word in words
        )
        texts.append(
            f"{prose(5, 100 + index)} {' '.join(edited_words)} {prose(5, 200 + index)}"
        )
    expected = Counter(
        (doc_id, item_id, score)
        for doc_id, text in enumerate(map(str.split, texts))
        for item_id, item in enumerate(map(str.split, items))
        if (score := reference_alignment_score(item, text)) >= min(len(item), 26)
    )
    matches_df = Decontaminator().matches(
        documents(texts), create_small_df(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert (
        len(expected) > 45
        and collect_row_counts(matches_df, "doc_id", "item_id", "score") == expected
    )


def test_high_frequency_item_keeps_alignment_seeds(spark, documents, as_if_large):
    item = prose(20, 0)
    docs_df = documents(
        f"{prose(5, n + 1)} {item if n % 4 else ''}" for n in range(4000)
    )
    clean_df = Decontaminator().drop_contaminated(
        docs_df, create_small_df(spark, [(0, item)], ITEM_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 4000, 4))


def test_shared_passage_matches_every_item(spark, documents):
    passage = prose(60, 0)
    questions = [prose(20, 100 + n) for n in range(12)]
    items = [(n + 5, f"{passage} {question}") for n, question in enumerate(questions)]
    question_words = " ".join(sorted(" ".join(questions).split()))
    docs_df = documents([replace_words(passage, 5, 1), items[7][1], question_words])
    matches_df = Decontaminator().matches(
        docs_df, create_small_df(spark, items, ITEM_SCHEMA)
    )
    texts = [replace_words(passage, 5, 1), items[7][1]]
    assert collect_row_counts(matches_df, "doc_id", "item_id", "score") == Counter(
        (doc_id, item_id, reference_alignment_score(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    )


def test_batched_alignment_matches_unbatched(monkeypatch):
    passage = prose(20, 0)
    items = [f"{passage} {prose(n, 100 + n)}" for n in range(30)]
    texts = [
        f"{prose(n, n)} {replace_words(passage, n, n)} {prose(90, 9)} {passage}"
        for n in range(4)
    ]
    seeds = [{"place": 0, "shape": 0}, {"place": 9, "shape": 1}]
    columns = {
        "item_id": range(30),
        "words": word_lists(pa.array(items)),
        "seeds": [seeds] * 30,
    }
    index = BenchmarkIndex(pa.table(columns), 3)
    docs = [pa.record_batch({"doc_id": range(4), "text": texts})]
    (unbatched,) = index.find(docs)
    monkeypatch.setattr("aerocohort.llm.kernels.alignment._HITS_AT_ONCE", 5)
    batches = list(index.find(docs))
    assert [len(batch) for batch in batches] == [4] * 30
    assert (
        pa.Table.from_batches(batches).sort_by("doc_id").to_pylist()
        == unbatched.to_pylist()
    )


def test_counts_words_in_one_pass_across_blocks(
    spark, documents, monkeypatch, count_scratch
):
    vocab_sizes = []

    def word_counter_spy(words):
        vocab_sizes.append(len(words))
        return WordCounter(words)

    monkeypatch.setattr("aerocohort.llm.decontamination.WordCounter", word_counter_spy)
    vocabulary = [f"w{n}" for n in range(30)]
    items = [" ".join(random.Random(seed).sample(vocabulary, 30)) for seed in range(4)]
    benchmark_df = create_small_df(spark, enumerate(items), ITEM_SCHEMA)
    matches_df = Decontaminator(block_words=60).matches(documents(items), benchmark_df)
    assert collect_row_counts(matches_df, "doc_id", "item_id") == Counter(
        (n, n) for n in range(4)
    )
    assert (vocab_sizes, count_scratch()) == ([30], 1)


def test_job_finds_quoted_benchmark_items(spark, data_dir):
    corpus = Corpus(spark, data_dir)
    docs, items = (
        [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower())))
            for row in df.collect()
        ]
        for df in (corpus.documents(), corpus.benchmark())
    )
    expected = {
        (doc_id, item_id)
        for doc_id, doc in docs
        for item_id, item in items
        if item in doc
    }
    assert expected
    assert (
        set(
            collect_row_counts(
                queries.decontamination(spark, data_dir), "doc_id", "item_id"
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark, odd_documents):
    items = [
        (1, OWN_TEXT),
        (1, OWN_TEXT),
        (None, NAMELESS_TEXT),
        (2, LONG_TEXT.split("\n")[-1]),
    ]
    items += [(3, None), (4, ""), (5, "one id")]
    benchmark_df = create_small_df(spark, items, ITEM_SCHEMA).selectExpr(
        "*", "0 AS doc_id", "0 AS words"
    )
    actual = collect_row_counts(
        Decontaminator().matches(odd_documents, benchmark_df), "doc_id", "item_id"
    )
    assert actual == Counter([(6, 1), (None, None), (7, 2)])


def test_returns_first_passage_on_score_tie(spark, documents):
    docs_df = documents([f"{OWN_TEXT} {gap} {OWN_TEXT}" for gap in ("", prose(900, 9))])
    matches_df = Decontaminator().matches(
        docs_df, create_small_df(spark, [(0, OWN_TEXT)], ITEM_SCHEMA)
    )
    assert collect_row_counts(matches_df, "first_word", "end_word") == {(0, 80): 2}


def test_handles_empty_inputs(spark, documents, odd_documents):
    clean_df = Decontaminator().drop_contaminated(
        odd_documents, create_small_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_row_counts(clean_df, "*") == collect_row_counts(odd_documents, "*")
    benchmark_df = create_small_df(spark, [(0, OWN_TEXT)], ITEM_SCHEMA)
    assert Decontaminator().matches(documents([]), benchmark_df).collect() == []
