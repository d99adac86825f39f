"""Compute exact token counts with a finite-state transducer, without materializing the tokens.

The tokenizer's lowercasing, word splitting and merges are compiled into one deterministic
transducer whose transitions carry counts. Tasks split their texts into equal-length chunks, compute
the state maps of all chunks in parallel, and compose the maps with a prefix scan.
No shuffle is required.
"""

import json
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from aerocohort.llm.corpus import apply_arrow_udf
from aerocohort.llm.kernels.counting import Vocabulary, count_tokens

# The normalization and pre-tokenization steps the transducer implements, in tokenizer file format.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def with_token_counts(docs: DataFrame, tokenizer_file: Path | str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizers library produces for each ``text``.

    The file must define a lowercasing BPE with an end-of-word suffix. No BOS or EOS token is added,
    and a special token appearing in the text counts as one token. Null or empty text has 0 tokens,
    and texts are never truncated. Rows are counted independently, including duplicates. Other
    columns pass through, but an existing ``n_tokens`` is replaced. Empty input returns an empty
    result.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": tuple(vocabulary)}
    )
    return docs.withColumn(
        "n_tokens", apply_arrow_udf(partial(count_tokens, broadcast_vocab), "bigint")
    )


def read_vocabulary(tokenizer_file: Path | str) -> Vocabulary:
    """Read a tokenizer definition, raising ``ValueError`` if the transducer would miscount it."""
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = definition["model"]
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        (definition["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or [step["type"] for step in pre_tokenizers] != ["Split", "ByteLevel"]
        or pre_tokenizers[0]["pattern"] != {"Regex": WORD_PATTERN}
        or not model.get("end_of_word_suffix")
    ):
        raise ValueError(f"{tokenizer_file} defines no lower-casing BPE with word ends")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    special_tokens = [token["content"] for token in definition["added_tokens"]]
    return Vocabulary(merges, model["end_of_word_suffix"], special_tokens)
