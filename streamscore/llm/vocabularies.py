"""Reading the vocabulary files of public tokenizers.

Byte-level vocabularies write each byte of a token as one character: printable
Latin-1 bytes as themselves, the others, in order, as the characters from 256 on.
"""

from __future__ import annotations

import os
from functools import lru_cache

from tokenizers import Tokenizer


def _byte_of() -> dict[str, int]:
    plain = [b for b in range(33, 256) if not 127 <= b <= 160 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


BYTE_OF = _byte_of()


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(map(BYTE_OF.__getitem__, token))


def vocabulary_file(name: str) -> str:
    """The file ``name`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with this JSON definition, built once in each process; it never cuts or pads a text."""
    built = Tokenizer.from_str(definition)
    built.no_truncation()
    built.no_padding()
    return built
