"""Byte-level BPE vocabularies, and fast tokenization of texts word by word."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from shopfloor.functions.shipping import ship_by_value

ship_by_value(__name__)

#: How byte-level vocabularies cut a text before merging.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: Longer pieces hardly ever come again, and would fill a task's memory.
LONGEST_REMEMBERED = 60


@dataclass
class Vocabulary:
    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer in JSON form.

    Such files write each byte as a printable character: printable Latin-1 characters stand
    for themselves, the other bytes follow from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(itself)]
    byte_of = {chr(b): b for b in itself} | {chr(0x100 + i): b for i, b in enumerate(others)}
    plain = lambda token: bytes(byte_of[c] for c in token)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
    return Vocabulary(
        {plain(token): i for token, i in content["model"]["vocab"].items() if token not in special},
        [(plain(a), plain(b)) for a, b in pairs],
        special,
    )


class _Irregular(Exception):
    """White space follows a space, so the text can't be cut at its spaces."""


class _Pieces(dict):
    """Encoded pieces of text, each made when first asked for."""

    def __init__(self, encode: Callable[[str], bytes], space: str):
        super().__init__()
        self.encode, self.space = encode, space

    def __missing__(self, piece: str) -> bytes:
        if self.space and (not piece or piece[0].isspace()):
            raise _Irregular
        made = self.encode(self.space + piece)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = made
        return made


class PieceEncoder:
    """Encodes texts with ``encode`` (text to bytes), remembering what it made of each piece.

    Byte-level vocabularies never join text across a single space, so a text is the sum of
    its pieces, each with the space before it. At most ``limit`` short pieces are remembered.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 150_000):
        self.encode, self.limit = encode, limit
        self.first, self.later = _Pieces(encode, ""), _Pieces(encode, " ")

    def __call__(self, text: str) -> bytes:
        if len(self.first) + len(self.later) > self.limit:
            self.first.clear()
            self.later.clear()
        first, *later = text.split(" ")
        try:
            return b"".join([self.first[first], *map(self.later.__getitem__, later)])
        except _Irregular:
            return self.encode(text)
