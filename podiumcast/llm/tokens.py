"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# How texts are split before byte pairs are merged: contractions, words,
# numbers and signs with the blank before them, and blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The rank file of the English vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_tokenizer(path: str) -> str:
    """The rank file's content, which Spark sends to the executors with the job."""
    with open(path, encoding="ascii") as file:
        return file.read()


# The vocabulary's one control token; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.  With ``control_tokens``
    the name of the control token becomes its id, as in the published tokenizer;
    otherwise it is ordinary text, so that the id can separate documents."""

    def __init__(self, rank_file: str, control_tokens: bool = False):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)} if control_tokens else {})

    def encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def text_encoder(rank_file: str, control_tokens: bool = False) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    return TextEncoder(rank_file, control_tokens)
