"""Token ids of whole texts, from a tokenizer file of the tokenizers library.

Most words of a corpus repeat, so the merges of a piece are looked up in a cache
of bounded size. Texts of Latin-1 characters are cut into pieces here, by the
split rules of the two supported kinds of file; any other text, and any other
kind of file, goes through the library's own pipeline. So does a text that holds
the string of an added token, such as an end mark. Both ways give equal ids.
"""

from __future__ import annotations

import json
import re
from array import array

from tokenizers import Tokenizer

CACHE_PIECES = 1_000_000
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_DIGIT = "0-9²³¹¼½¾"
_SPACE = "\\t-\\r \\x85\\xa0"
_ENDINGS = "'(?:s|t|re|ve|m|ll|d)"
# Pieces with the space before them, and pieces without white space and digits one by one.
_WITH_SPACE = f" ?[{_LETTER}]+|{_ENDINGS}| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_WITHOUT_SPACE = f"[{_LETTER}]+|{_ENDINGS}|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+"


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Merged(dict):
    """Ids of pieces, found on first use; emptied when full."""

    def __init__(self, model):
        self.model = model
        characters = _byte_characters()
        self.characters = {c: "".join(characters[b] for b in chr(c).encode()) for c in range(256)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        ids = array("I", [t.id for t in self.model.tokenize(piece.translate(self.characters))]).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to 32-bit little-endian ids, as the library does by default but without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split, normal = rules.get("pre_tokenizer") or {}, rules.get("normalizer")
        self.lower = normal is not None
        added = [re.escape(t["content"]) for t in rules.get("added_tokens") or []]
        self.added = re.compile("|".join(added), re.IGNORECASE) if added else None
        self.pieces = None
        if split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not normal:
            self.pieces = re.compile(_WITH_SPACE)
        elif normal and [n.get("type") for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]:
            self.pieces = re.compile(_WITHOUT_SPACE)
        self.merged = _Merged(self.tokenizer.model)

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if self.pieces is None or not (text.isascii() or _latin(text)) or self.added and self.added.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.lower:
            text = text.lower()
        return b"".join(map(self.merged.__getitem__, self.pieces.findall(text)))


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a file, built once in each process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
