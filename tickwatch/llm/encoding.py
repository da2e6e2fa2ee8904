"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Texts are cut before every single space that stands between two visible
characters. Byte-level and word-level tokenizers never build a token across
such a place, so the pieces' ids put together are the text's ids. Words repeat
so often that most pieces come from the worker's cache. Texts that hold one of the
tokenizer's added tokens, such as ``<|endoftext|>``, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from tickwatch.llm.kept import kept

CUT = re.compile(r"(?<=\S) (?=\S)")
#: Texts without this can be cut at every space.
UNEVEN = re.compile(r" \s|[^\S ] |^ | $")
#: Pieces that a worker remembers before those unused since the last such moment go.
REMEMBERED = 150_000
#: Longer pieces are not remembered.
LONG_PIECE = 48


class Encoder:
    """Encodes texts with a tokenizer file's content; ids are small integers."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._learn_words()
        self.known = Known(self._encode)

    def _learn_words(self) -> None:
        """Find out how the tokenizer hands a word of European letters to its model, from each letter by itself.

        Such words then need no splitting. Tokenizers that keep a word, the marks after it and a line
        break apart are recognised by an example; others split every piece themselves.
        """
        spaced, *rest = self._parts(" ab.*\nab")
        self.mark, self.letters = spaced.removesuffix("ab"), {}
        self.breaks = rest[1:-1]
        if spaced[-2:] == "ab" and rest[:1] == [".*"] and rest[-1] == "ab" and len(self.breaks) < 2:
            for letter in filter(str.isalpha, map(chr, range(0x300))):
                parts = self._parts("a" + letter)
                if len(parts) == 1 and parts[0][:1] == "a":
                    self.letters[ord(letter)] = parts[0][1:]
        # Apostrophes are left out, since some tokenizers tie them to letters.
        self.plain = re.compile("([%s]+)([!-&(-/:-@\\[-`{-~]*)" % "".join(map(chr, self.letters))) if self.letters else None

    def _parts(self, text: str) -> list[str]:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [x for x, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _ids(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _model(self, *words: str) -> bytes:
        return self._ids([t.id for word in words if word for t in self.model.tokenize(word)])

    def _encode(self, piece: str) -> bytes:
        """The ids of a piece, named as in ``encode``."""
        mark, text = ("", piece[1:]) if piece[0] == " " else (self.mark, piece)
        if self.plain:
            word = self.plain.fullmatch(text)
            if word:
                return self._model(mark + word[1].translate(self.letters), word[2])
            line, found, more = piece.partition("\n")
            if found and line.strip() and more and not line[-1].isspace() and not more[0].isspace():
                return self.known[line] + self._model(*self.breaks) + self.known[" " + more]
        return self._ids(self.tokenizer.encode(" " + text if piece[0] != " " else text, add_special_tokens=False).ids)

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text followed by ``end_id``; null is an empty text."""
        end, result = self._ids([end_id]), []
        for text in texts:
            if text and self.added and self.added.search(text):
                # The tokenizer takes such tokens out of the text before it looks at the words around them.
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                result.append(np.frombuffer(self._ids(ids) + end, self.dtype))
                continue
            pieces = (text or "").split(" ") if not text or not UNEVEN.search(text) else CUT.split(text)
            # The space before a piece goes without saying, so the first piece, which has none, is marked by one.
            pieces[0] = " " + pieces[0]
            result.append(np.frombuffer(b"".join(map(self.known.__getitem__, pieces)) + end, self.dtype))
            self.known.tidy()
        return result


class Known(dict):
    """Ids of pieces seen lately; others are encoded when they are asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece)
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids

    def tidy(self) -> None:
        """Forget what wasn't used since the last time that this many pieces had come together."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, kept across tasks."""
    return kept(("encoder", definition), lambda: Encoder(definition))


def read_definition(path: str) -> str:
    """Read a tokenizer file where the job is started; tasks get its content."""
    with open(path, encoding="utf-8") as file:
        return file.read()
