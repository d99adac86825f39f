"""Synthetic text data for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = "ba ke li mo nu ra se ti vo zu pla tre".split()

CLASHING_COLUMNS = (
    "score kept row rank text_hash record words lines count label n_words n_tokens token_ids "
    "digest node scope item_id removed lang_pred"
).split()

# Fragments that exercise every branch of the tokenizers' split patterns and normalisation.
FRAGMENTS = [
    *"'stdmrvel",
    *(
        "re",
        "ve",
        "ll",
        "'S",
        "the",
        "ing",
        "1",
        "23",
        "½",
        "!",
        "</w>",
        "中",
        "😀",
        "ß",
    ),
    *(" ", "  ", "\n", "\t", " ", " ", "\x85", "\x1c", "\x00"),
    *("É", "é", "̸", "İ", "Σ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a single line of random words."""
    return " ".join(words(count, seed, syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def make_edge_case_strings(count: int) -> list[str]:
    """Generate random fragment sequences, plus single words far longer than any token."""
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]
    long_word = "".join(rng.choices("abcdefgh", k=3000))
    return [
        *random_strings,
        "a" * 3000,
        "b" + "a" * 5000,
        "ab" * 700,
        " " * 2000 + "x",
        "!" * 4001,
        long_word,
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row of the given columns, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


SHARED_TEXT = prose(80, 1)
OWN_TEXT = prose(80, 2)
NAMELESS_TEXT = prose(80, 3)
LONG_TEXT = "\n".join(prose(50, 1000 + line) for line in range(3500))

EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \n\t", "en", None, 3),
    (4, SHARED_TEXT, None, "web", len(SHARED_TEXT)),
    (5, SHARED_TEXT, "en", "web", len(SHARED_TEXT)),
    (6, OWN_TEXT, "en", "web", len(OWN_TEXT)),
    (6, OWN_TEXT, "en", "web", len(OWN_TEXT)),
    (7, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (8, "one id", "en", "web", 6),
    (8, "with two texts", "en", "web", 14),
    (None, NAMELESS_TEXT, "en", "web", len(NAMELESS_TEXT)),
    (None, SHARED_TEXT, "en", "web", len(SHARED_TEXT)),
]
