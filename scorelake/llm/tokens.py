"""Token ids of whole texts."""

from __future__ import annotations

import base64
import os

import tiktoken

# How a byte-level BPE of this kind splits a text before it merges bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


class TokenBytes:
    """Encodes a text as 32-bit token ids on end, in the machine's byte order.

    ``path`` names a file of merge ranks (one base64 token and its id a line); the
    end-of-text mark has the id after the last.  Ids equal those that the
    ``tokenizers`` library gives for the same vocabulary, at several times the speed.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLITS, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: max(ranks.values()) + 1})

    def __call__(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").tobytes()


def default_ranks() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
