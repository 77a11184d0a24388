"""Token ids of texts by the ``tokenizers`` library's byte-level models, with each distinct piece encoded once."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from gigscope.llm.pretokens import PieceEncoder, bare_pieces, spaced_pieces


@lru_cache(1)
def _byte_symbols() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def _composed(text: str) -> str:
    """Canonical composition; a capital I with dot lower-cases to two characters, so it does that first."""
    return unicodedata.normalize("NFC", text).replace("İ", "i̇")


@lru_cache(4)
def text_encoder(path: str) -> PieceEncoder:
    """The encoder for a byte-level BPE file, kept for the life of the Python process.

    Special tokens' strings inside a text are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, symbols = tokenizer.model, _byte_symbols()
    lower = tokenizer.normalizer is not None

    def encode(pieces: list[str]) -> list[list[int]]:
        if lower:
            pieces = [p.replace("Σ", "σ").lower() for p in pieces]
        return [[t.id for t in model.tokenize(p.encode().decode("latin-1").translate(symbols))] for p in pieces]

    return PieceEncoder(encode, bare_pieces if lower else spaced_pieces, _composed if lower else None)
