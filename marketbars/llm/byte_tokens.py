"""Token ids of the byte-level vocabulary with 50,257 entries.

The ids equal those of the ``tokenizers`` library with byte_bpe_50k.json.
They are made from the same vocabulary as a list of ranks, which takes about
a third of the time.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

from marketbars.llm.worker import remembered

#: How the vocabulary splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary's ranks from ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_bytes(ranks: bytes) -> dict[bytes, int]:
    """The id of every token by its bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of the given ranks, made once in each Python process."""
    return remembered(
        ("byte encoding", ranks),
        lambda: tiktoken.Encoding(
            "byte_bpe_50k",
            pat_str=SPLIT,
            mergeable_ranks=token_bytes(ranks),
            special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
        ),
    )


def encode(text: str, vocabulary: tiktoken.Encoding, special: bool = True) -> np.ndarray:
    """The ids of a whole text as 16-bit integers; with ``special``, the end-of-text mark in a text is its own token."""
    if special and END_OF_TEXT in text:
        return np.array(vocabulary.encode(text, allowed_special="all"), np.uint16)
    return np.array(vocabulary.encode_ordinary(text), np.uint16)
