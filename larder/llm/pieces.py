"""Tokenize texts piece by piece with a memo of pieces seen before."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import regex

MEMO_PIECES = 500_000  # pieces one Python worker remembers, about 100 MB


class PieceMemo:
    """What ``encode`` gives for each piece, kept between batches and tasks.

    ``encode`` takes a list of distinct pieces and returns one value, never
    None, for each. Once half the limit is new, pieces that were not asked for
    since the half before are forgotten. That changes the speed only, never a
    value.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = MEMO_PIECES):
        self._encode, self._limit = encode, limit
        self._recent, self._older = {}, {}

    def __call__(self, pieces: list[str]) -> list:
        found = list(map(self._recent.get, pieces))
        if None not in found:
            return found
        missing = {p for p, value in zip(pieces, found) if value is None}
        added = {p: self._older[p] for p in missing if p in self._older}
        new = [p for p in missing if p not in added]
        if new:
            added.update(zip(new, self._encode(new)))
        if len(self._recent) + len(added) > self._limit // 2:
            self._recent, self._older = {}, self._recent
        self._recent.update(added)
        return [added[p] if value is None else value for p, value in zip(pieces, found)]


#: A space before a character that is no white space. Byte-level vocabularies
#: attach such a space to what follows, so a token never reaches across it.
split_before_words = re.compile(r" (?=\S)").split


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizers`` JSON definition, once for each worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


#: How byte-level tokenizers split a text unless their definition says otherwise.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of letters, digits and marks that no normalization but lower-casing
#: changes. Without "|", none holds a special token such as <|endoftext|>.
is_plain = re.compile(r" ?[!-{}~À-ÖØ-öø-ÿ]+").fullmatch

#: Byte-level vocabularies write each byte as a character: printable ones as
#: themselves, the others as those from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(BYTE_CHARACTERS[0x20])


def piece_encoder(definition: str) -> Callable[[list[str]], list[list[int]]]:
    """Gives the ids of each of many short pieces under a byte-level BPE definition.

    The library spends most of its time on a short piece outside the model, so
    plain pieces go to the model directly.
    """
    tokenizer, rules = load_tokenizer(definition), json.loads(definition)
    steps = (rules["normalizer"] or {}).get("normalizers", [])
    lower = any(step["type"] == "Lowercase" for step in steps)
    splits = [s["pattern"]["Regex"] for s in rules["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
    parts = regex.compile(splits[0] if splits else BYTE_LEVEL_SPLIT).findall
    model = tokenizer.model.tokenize

    def plain(piece: str) -> list[int]:
        piece = piece.lower() if lower else piece
        if piece.isascii():  # printable ASCII is written as itself, and letters alone are one part
            found = [piece] if piece.isalpha() else parts(piece)
            return [t.id for p in found for t in model(p.replace(" ", _SPACE))]
        return [t.id for p in parts(piece) for t in model(p.encode().decode("latin-1").translate(BYTE_CHARACTERS))]

    def encode(pieces: list[str]) -> list[list[int]]:
        others = [p for p in pieces if not is_plain(p)]
        known = dict(zip(others, (e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        return [known[p] if p in known else plain(p) for p in pieces]

    return encode


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
