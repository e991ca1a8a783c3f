"""Byte-level BPE encoding that remembers words.

Web text repeats its words, so most words' ids come from a table.  The table may be used
wherever one space, one line end or a blank line stands between two other characters: the
tokenizer always splits there, before the space and around each line end.  A text with other white
space next to these, or with the string of an added token such as ``<|endoftext|>``, is encoded
whole, so the ids are always those of the tokenizers library.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from operator import attrgetter
from string import punctuation

WORDS_KEPT = 400_000
_ID = attrgetter("id")


class _Words(dict):
    """Ids of what stands between white space, as 32-bit integers in bytes.  Once it is full,
    other words are encoded each time."""

    def __init__(self, encode_word, lead: str, bare: "_Words | None" = None):
        super().__init__()
        self._encode_word, self._lead = encode_word, lead
        self._bare = self if bare is None else bare

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise ValueError("white space next to a space or line end")
        word = piece.rstrip(punctuation)
        if word != piece and word.isalpha():  # split before the punctuation, which stays whole
            ids = self[word] + self._bare[piece[len(word) :]]
        else:
            ids = self._encode_word(self._lead + piece)
        if len(self) < WORDS_KEPT:
            self[piece] = ids
        return ids


class _Letters(dict):
    """The tokenizer's own spelling of single characters."""

    def __init__(self, split):
        super().__init__()
        self._split = split

    def __missing__(self, character: str) -> str:
        spelt = self[character] = self._split.pre_tokenize_str(character)[0][0]
        return spelt


class Encoder:
    """Encodes texts with a tokenizer file of the tokenizers library (byte-level BPE without a
    prefix space).  Strings of added tokens inside a text become those tokens' ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._split, self._model = self._tokenizer.pre_tokenizer, self._tokenizer.model
        self._letters = _Letters(self._split)
        self._first = _Words(self._word, "")
        self._later = _Words(self._word, " ", self._first)
        self._line_end = self._word("\n")

    def _word(self, word: str) -> bytes:
        if word.isalpha() or word[0] == " " and word[1:].isalpha():  # never split further
            if word.isascii():  # a byte-level vocabulary spells these letters as they are
                return self._merged(word.replace(" ", self._letters[" "]))
            return self._merged("".join([self._letters[c] for c in word]))
        return b"".join([self._merged(part) for part, _ in self._split.pre_tokenize_str(word)])

    def _merged(self, part: str) -> bytes:
        return array("I", map(_ID, self._model.tokenize(part))).tobytes()

    def encode_whole(self, text: str) -> bytes:
        """The ids of a text straight from the tokenizer."""
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers in bytes."""
        for token in self._added:
            if token in text:
                return self.encode_whole(text)
        if "\n\n" in text and ("\n\n\n" in text or "\n\n " in text or text.endswith("\n\n")):
            return self.encode_whole(text)
        try:
            return self._line_end.join([self._line(line) for line in text.split("\n")])
        except ValueError:
            return self.encode_whole(text)

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        start = self._first[first] if first else b""
        return start + b"".join(map(self._later.__getitem__, later))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once in each worker."""
    return Encoder(path)
