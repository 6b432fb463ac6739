"""Encoding whole texts with a public BPE vocabulary, word by word.

A byte-pair vocabulary never merges across the words its own split pattern
finds, so a text's ids are the ids of its words in order.  ``TextEncoder``
keeps the ids of the words it has met, which makes encoding several times
faster than handing over whole texts, and gives the same ids.  Texts for which
cutting at blanks would not be exact (special tokens written out, unusual
white space) go to the tokenizer as a whole.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from array import array

import numpy as np

#: Words whose ids one worker keeps; the memory is released beyond it.
REMEMBERED_WORDS = 500_000

# Words between blanks, and the signs behind each that no split pattern joins to
# its letters (an apostrophe may be).
_LATIN_WORDS = re.compile("(?<![^ ])(\n?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)(?![^ ])").findall
_CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
_OTHER_SPACE = re.compile(r"[^\S \n]").search
_SEPARATORS = re.compile("[\x1c-\x1f]").search

# Byte-level vocabularies write every byte as a visible character: itself, or for
# those that can't be seen, one from 256 on.
_SEEN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_hidden = iter(range(0x100, 0x200))
_VISIBLE = "".join(chr(b if b in _SEEN else next(_hidden)) for b in range(0x100))
_BLANK, _LINE_END = _VISIBLE[0x20], _VISIBLE[0x0A]

_encoders: dict[tuple[str, int], TextEncoder] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, end_id: int) -> TextEncoder:
    """This process's encoder of a vocabulary, loaded once."""
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = TextEncoder(path, end_id)
    return _encoders[path, end_id]


def forget_encoders() -> None:
    """Drop this process's encoders and the words they remember."""
    _encoders.clear()


def ids_crc32(ids: bytes | memoryview | np.ndarray) -> int:
    """Unsigned CRC-32 of ids stored as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids) & 0xFFFFFFFF


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, ending each with ``end_id``."""

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._end = np.array([end_id], dtype="<u4").tobytes()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Either blanks belong to the word behind them, or they are dropped
        # and case is ignored.
        self._drops_space = not self._ids(" ")
        self._lowers = self._ids("A") == self._ids("a")
        self._words: dict[str, bytes | None] = {}
        self._chunks: dict[str, bytes | None] = {}
        self._marks: dict[str, bytes] = {}
        self._line_end = self._ids("\n")

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text and the end id; a null text is empty."""
        if not text:
            return self._end
        if any(s in text for s in self._special):
            return self._ids(text) + self._end
        if self._drops_space:
            if _SEPARATORS(text):
                return self._ids(text) + self._end
            return self._joined(text.split(), self._words, self._learn_word) + self._end
        first, *rest = text.replace("\n", " \n").split(" ")
        ids = self._joined(rest, self._words, self._learn_word) if first and not _OTHER_SPACE(first) else None
        if ids is not None:
            return self._ids(first) + ids + self._end
        ids = self._joined(_CHUNKS(text), self._chunks, self._learn_chunk)
        return (self._ids(text) if ids is None else ids) + self._end

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _joined(self, words: list[str], known: dict, learn) -> bytes | None:
        """Ids of words in order, or None if one of them can't stand alone."""
        new = set(words).difference(known)
        if new:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                self._marks.clear()
                new = set(words)
            learn(new)
        try:
            return b"".join(map(known.__getitem__, words))
        except TypeError:
            return None

    def _learn_word(self, words: set[str]) -> None:
        """``words`` follow one blank each, except those that begin with a line break."""
        known, signs = self._words, self._marks
        latin = _LATIN_WORDS(" ".join(words))
        stems = " ".join({stem for stem, _ in latin}.difference(known))
        if stems:
            shown, _ = codecs.charmap_decode((stems.lower() if self._lowers else stems).encode(), "strict", _VISIBLE)
            blank = "" if self._drops_space else _BLANK
            tokenize = self._tokenizer.model.tokenize
            for stem, symbols in zip(stems.split(" "), shown.split(_BLANK), strict=True):
                if symbols[0] == _LINE_END:
                    known[stem] = self._line_end + array("I", [t.id for t in tokenize(symbols[1:])]).tobytes()
                else:
                    known[stem] = array("I", [t.id for t in tokenize(blank + symbols)]).tobytes()
        for stem, marks in latin:
            if marks:
                if marks not in signs:
                    signs[marks] = self._ids(marks)
                known[stem + marks] = known[stem] + signs[marks]
        for word in words.difference(known):
            if self._drops_space:
                known[word] = self._ids(word)
            elif word in ("", "\n") or _OTHER_SPACE(word):
                known[word] = None
            else:
                known[word] = self._ids(word if word[0] == "\n" else " " + word)

    def _learn_chunk(self, chunks: set[str]) -> None:
        for chunk in chunks:
            self._chunks[chunk] = None if _OTHER_SPACE(chunk) else self._ids(chunk)
