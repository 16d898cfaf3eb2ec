"""Token ids of texts from public vocabularies, with the ids of known words looked up instead of computed.

Both tokenizers never join characters across the start of a word.  A text is
therefore cut there, and each distinct piece is encoded once per process.  The
ids equal those of the whole text encoded in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

#: Characters with the Unicode property White_Space, as a regular-expression class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word of Latin letters, with the space before it.
WORD = r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]++"
#: Such a word up to white space or a mark that ends it; other characters with the space before them;
#: white space before a word that brings its own space; other white space.
BYTE_LEVEL_PIECE = re.compile(rf"{WORD}(?![^{SPACE}.,;:!?])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A word with all spaces before it, or a line break with the word after it.
PIECE_WITH_SPACES = re.compile(r" +[^ \n]*|\n[^ \n]*")


class Encoder:
    """Encodes texts by looking up their pieces; ``encode`` gives the ids of a piece not seen yet.

    The table starts anew once it holds ``limit`` ids, so memory stays bounded
    whatever the texts are.
    """

    def __init__(self, piece: re.Pattern, encode: Callable[[str], list[int]], limit: int = 1 << 22):
        self.pieces, self.encode, self.limit = piece.findall, encode, limit
        self.clear()

    def clear(self) -> None:
        encode = self.encode
        ids, ends = array("i"), array("q", [0])

        class Slots(dict):
            def __missing__(self, piece: str) -> int:
                ids.extend(encode(piece))
                ends.append(len(ids))
                self[piece] = slot = len(ends) - 2
                return slot

        self.slots, self.ids, self.ends = Slots(), ids, ends

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        found = [self.pieces(t) for t in texts]
        if len(self.ids) > self.limit:
            self.clear()
        slot = self.slots.__getitem__
        slots = np.fromiter((s for pieces in found for s in map(slot, pieces)), np.int64)
        ends = np.frombuffer(self.ends, np.int64)
        sizes = (ends[1:] - ends[:-1])[slots]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(ends[slots] - stops[:-1], sizes) + np.arange(stops[-1])
        flat = np.frombuffer(self.ids, np.int32)[at] if len(at) else np.zeros(0, np.int32)
        bounds = np.concatenate([[0], np.cumsum([len(pieces) for pieces in found])]).astype(np.int64)
        return flat, np.diff(stops[bounds])


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def byte_level(path: str, added_tokens: bool = True) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encoder of a byte-level vocabulary in JSON; loaded once per process.

    With ``added_tokens``, the names of added tokens inside a text become those
    tokens; otherwise they are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not added_tokens
    one_word, model = re.compile(WORD).fullmatch, tokenizer.model
    letters = dict(enumerate(byte_letters()))

    def encode_piece(piece: str) -> list[int]:
        if one_word(piece):
            return [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(letters))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    encoder = Encoder(BYTE_LEVEL_PIECE, encode_piece)
    names = [t.content for t in tokenizer.get_added_tokens_decoder().values()] if added_tokens else []

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        named = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids, np.int32)
                 for i, t in enumerate(texts) if any(n in t for n in names)}
        ids, sizes = encoder(["" if i in named else t for i, t in enumerate(texts)])
        if named:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            parts = [named.get(i, p) for i, p in enumerate(parts)]
            ids, sizes = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, sizes

    return encode


@lru_cache(maxsize=2)
def piece_level(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encoder of a SentencePiece model that adds a space before a text; loaded once per process."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def encode(piece: str) -> list[int]:
        # the model puts a space before every text but an empty one: it is the piece's own, or dropped again
        if piece == " ":
            return model.encode("\n")[:1]
        return model.encode(piece[1:]) if piece[0] == " " else model.encode(piece)[1:]

    encoder = Encoder(PIECE_WITH_SPACES, encode)
    # the model reads its own mark for a space, U+2581, as a space
    return lambda texts: encoder([f" {t}".replace("\u2581", " ") if t else t for t in texts])


def runs(texts: list[str], size: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` with about ``size`` characters each, so that a batch of long texts is not held as ids at once."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
