"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Long runs of what the pattern's \s stands for; it gives up on about a million such characters in a row.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{1000,}")
GAP_TEXT = 100_000  # only longer texts are searched for such runs


class Encoder:
    """Turns texts into little-endian 32-bit ids."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each.

        Long gaps are encoded apart, which gives the same ids; a gap's last
        character belongs to what follows it.
        """
        ids, done = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) > GAP_TEXT else ():
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            ids += self.coding.encode_ordinary(text[done : gap.start()])
            ids += self.coding._encode_single_piece(text[gap.start() : end])
            done = end
        ids += self.coding.encode_ordinary(text[done:])
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    return Encoder(folder)
