"""Readers for the vocabulary files of public tokenizers."""

import base64
import json
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Files used by the jobs: multilingual BPE ranks, and a lowercasing BPE with end-of-word markers.
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Tokenizer pair used for alignment: a byte-level BPE and a SentencePiece model.
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, falling back to ``TOKENIZER_DIR``.

    The file is read only on the machine that submits the job, which ships the tables to the tasks.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, filename)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some bytes have no token"
        )
    return ranks


def read_byte_level_tokens(path: Path | str) -> list[bytes]:
    """Read token bytes by id from a byte-level BPE ``.json`` with the standard pre-tokenizer."""
    config = json.loads(Path(path).read_bytes())
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    all_special = all(token["special"] for token in config["added_tokens"])
    if config["normalizer"] or not is_standard or not all_special:
        raise ValueError(
            f"{path} is no plain byte-level tokenizer with the usual split pattern"
        )
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {0x100 + offset: byte for offset, byte in enumerate(non_printable)}
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1))
    return [token.translate(byte_decoder).encode("latin-1") for token in tokens]


def read_pieces(path: Path | str) -> list[bytes]:
    """Read piece bytes by id from a SentencePiece model. Pieces must not span words."""
    model = SentencePieceProcessor(model_file=str(path))
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(
            f"{path} has pieces that reach from a word into the space after it"
        )
    return pieces
