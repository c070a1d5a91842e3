"""Token ids of whole texts, by a byte-level BPE tokenizer file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np

# How the tokenizer divides a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART = 1 << 20
LONG_BLANK = re.compile(r"\s{1000}")
WORD_END = re.compile(r"[A-Za-z0-9](?= )")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer file: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Encoder:
    """Ids as the ``tokenizers`` library gives them, several times faster.

    ``tiktoken`` does the work with the vocabulary of the same file. It cannot read very long runs of white space,
    so texts that have one go to ``tokenizers``. Names of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.careful = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self.careful.encode_special_tokens = True
        letters, special = _byte_letters(), self.careful.get_added_tokens_decoder()
        ranks = {bytes(letters[letter] for letter in token): rank
                 for token, rank in self.careful.get_vocab(with_added_tokens=False).items() if rank not in special}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _parts(self, text: str) -> Iterator[str]:
        """Long texts in parts that end with a word before a space, where no token crosses."""
        start = 0
        while len(text) - start > PART:
            end = WORD_END.search(text, start + PART)
            if end is None:
                break
            yield text[start:end.end()]
            start = end.end()
        yield text[start:] if start else text

    def ids(self, text: str) -> np.ndarray:
        found = [self.careful.encode(part, add_special_tokens=False).ids
                 if len(part) >= 1000 and LONG_BLANK.search(part) else self.fast.encode_ordinary(part)
                 for part in self._parts(text)]
        return np.concatenate([np.array(part, "<u4") for part in found])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once by each Python worker."""
    return Encoder(path)
