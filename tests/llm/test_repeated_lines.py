import random
from collections import Counter

import pytest

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus
from aerocohort.llm.repeated_lines import LineDedup
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, SHARED_TEXT, collect_row_counts


def brute_force_line_dedup(texts: list[str], dedup: LineDedup) -> list[str]:
    """Deduplicate by comparing every block of lines, of any length, with all earlier blocks."""
    seen, results = set(), []
    doc_frequency = Counter(line for text in texts for line in set(text.split("\n")))
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for first in range(len(non_blank_indices)):
            for last in range(first, len(non_blank_indices)):
                block = tuple(
                    lines[index] for index in non_blank_indices[first : last + 1]
                )
                is_long = (
                    len(block) >= dedup.min_lines
                    or len("".join(block)) >= dedup.min_chars
                )
                is_boilerplate = (
                    len(block) == 1 and doc_frequency[block[0]] >= dedup.min_documents
                )
                if (is_long or is_boilerplate) and block in seen:
                    removed.update(
                        range(non_blank_indices[first], non_blank_indices[last] + 1)
                    )
                seen.add(block)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
    return results


@pytest.mark.parametrize(
    "min_documents", [76, 999], ids=["some boilerplate", "no boilerplate"]
)
@pytest.mark.parametrize("shortest_run", [(1, 999), (3, 12), (5, 999)])
def test_removes_only_later_occurrences_of_duplicate_blocks(
    documents, shortest_run, min_documents
):
    dedup = LineDedup(*shortest_run, min_documents)
    rng = random.Random(0)
    lines = ["a", "b", "c", "", " ", "seven 7", "a line of many characters", "é😀"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(20))) for _ in range(120)]
    rows = dedup.report(documents(texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == brute_force_line_dedup(texts, dedup)


def test_frequent_block_is_kept_only_in_first_document(documents, as_if_large):
    texts = [f"head {n}\nhome\n\nnews\ncontact\nbody {n}\nhome" for n in range(300)]
    rows = LineDedup().report(documents(texts)).orderBy("doc_id").collect()
    assert rows[0][1:] == (7, 1, [6], texts[0].removesuffix("\nhome"))
    for row in rows[1:]:
        assert row[1:] == (
            7,
            5,
            [1, 2, 3, 4, 6],
            f"head {row.doc_id}\nbody {row.doc_id}",
        )


def test_removes_short_boilerplate_and_counts_duplicate_rows_once(documents):
    docs = documents(["one\nLog in\nYes.", "Log in\ntwo\nYes.", "three\nLog in"])
    deduped_df = LineDedup().remove_repeats(docs.union(docs))
    assert collect_row_counts(deduped_df, "text") == {
        ("one\nLog in\nYes.",): 2,
        ("two\nYes.",): 2,
        ("three",): 2,
    }


def test_short_line_repeated_within_one_document_is_not_boilerplate(documents):
    source_code = "\n".join(f"if case == {n}:\nelse:" for n in range(5))
    report_df = LineDedup().report(documents([source_code, "prose\nelse:"]))
    assert collect_row_counts(report_df, "text", "n_removed") == {
        (source_code, 0): 1,
        ("prose\nelse:", 0): 1,
    }


def test_only_ascii_whitespace_counts_as_blank(documents):
    texts = [" \t\x0b\x0c\r", "\xa0", "\x1c", "\tu", "0", "B"] * 2 + [
        None,
        "",
        "\n",
        "é\n\nz",
    ]
    rows = LineDedup(min_lines=1).report(documents(texts)).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows if row.n_removed] == [7, 8, 9, 10, 11]
    assert [row.n_lines for row in rows[-5:]] == [1, 0, 1, 2, 3]


def test_query_matches_brute_force(spark, tiny_dir):
    texts = [
        doc.text
        for doc in Corpus(spark, tiny_dir).documents().orderBy("doc_id").collect()
    ]
    actual = [
        row.text
        for row in queries.line_dedup(spark, tiny_dir).orderBy("doc_id").collect()
    ]
    assert actual == brute_force_line_dedup(texts, LineDedup()) != texts


def test_updates_n_chars_after_removing_lines(documents):
    deduped_df = LineDedup().remove_repeats(
        documents([LONG_TEXT, f"new\n{LONG_TEXT}", LONG_TEXT])
    )
    assert set(collect_row_counts(deduped_df, "doc_id", "n_chars")) == {
        (0, len(LONG_TEXT)),
        (1, 3),
    }


def test_handles_edge_case_rows(odd_documents, documents):
    flagged_rows = [
        (doc_id, text, text == SHARED_TEXT and doc_id != 4)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = Counter(
        (doc_id, "" if is_duplicate else text, int(is_duplicate))
        for doc_id, text, is_duplicate in flagged_rows
    )
    assert (
        collect_row_counts(
            LineDedup().report(odd_documents), "doc_id", "text", "n_removed"
        )
        == expected
    )
    expected_df = odd_documents.filter(
        f"doc_id = 4 OR text IS DISTINCT FROM '{SHARED_TEXT}'"
    )
    assert collect_row_counts(
        LineDedup().remove_repeats(odd_documents), "*"
    ) == collect_row_counts(expected_df, "*")
    assert LineDedup().report(documents([])).collect() == []
