"""Token ids of whole texts by the tokenizers library, one cached word at a time."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer

# A space before a character other than white space always starts a new pre-token of byte-level BPE.
_WORD_START = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?=\s)")
# So do what follows letters, letters after a symbol that can't begin a contraction, and a line after a single break.
_PART_START = re.compile(r"(?<=[^\W\d_])(?=[\W_])|(?<=[^\w\s'])(?=[^\W\d_])|(?<=\S\n)(?=\S)")
CACHED_WORDS = 750_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE names each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class _Words(dict):
    """Ids, as little-endian 32-bit bytes, of words with a space before them.

    When it is full, words seen since then stay and all others make room.
    """

    def __init__(self, encode: Callable[[str], bytes], encode_letters: Callable[[str], bytes], whole: tuple[str, ...]):
        """``whole`` lists texts that have an id of their own, whatever they consist of."""
        super().__init__()
        self.encode, self.encode_letters, self.whole, self.older = encode, encode_letters, whole, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            if word.isalpha():
                ids = self.encode_letters(" " + word)
            elif word[-1:] in (".", ",") and word[-2:-1].isalpha():
                ids = self[word[:-1]] + self.encode(word[-1])
            elif any(w in word for w in self.whole):
                ids = self.encode(" " + word)
            else:
                first, *others = _PART_START.split(word)
                ids = self[first] if first.isalpha() else self.encode(" " + first)
                ids += b"".join([self.encode_letters(x) if x.isalpha() else self.encode(x) for x in others])
        self[word] = ids
        return ids


class WordwiseTokenizer:
    """Byte-level BPE with a space as part of the word after it; gives the ids that encoding the whole text gives."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        merges, letters = tokenizer.model, str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        space = _byte_letters()[ord(" ")]

        def encode(text: str) -> bytes:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

        def encode_letters(text: str) -> bytes:
            # Letters are one pre-token, so the merges apply to them directly.
            named = text.replace(" ", space) if text.isascii() else text.encode().decode("latin-1").translate(letters)
            return array("I", [t.id for t in merges.tokenize(named)]).tobytes()

        self._encode = encode
        self._words = _Words(lru_cache(maxsize=1024)(encode), encode_letters, tuple(t.content for t in tokenizer.get_added_tokens_decoder().values()))

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = text.split(" ") if _LOOSE_SPACE.search(text) is None else _WORD_START.split(text)
        return (self._encode(words[0]) if words[0] else b"") + b"".join(map(self._words.__getitem__, words[1:]))

    def know_words(self, words: Iterable[str], ids: Iterable[bytes]) -> None:
        """Take over the ids that ``ids`` gave for each of ``words`` with a space before it."""
        self._words.update(zip(words, ids, strict=True))

    def forget_words(self) -> None:
        """Free the memory of the cached words, which a worker process would else hold through tasks that encode nothing."""
        self._words.clear()
        self._words.older = {}


@lru_cache(maxsize=2)
def wordwise_tokenizer(path: str) -> WordwiseTokenizer:
    """The process's tokenizer for a vocabulary file."""
    return WordwiseTokenizer(path)


def subwords(path: str) -> list[str]:
    """Subwords of a vocabulary file in the order of their ids, in byte letters."""
    ids = Tokenizer.from_file(path).get_vocab()
    return sorted(ids, key=ids.__getitem__)
