"""Token ids of whole texts, with the ids of repeated words kept from text to text."""

import os
import re
from functools import lru_cache
from unicodedata import normalize

import numpy as np

PIECES = re.compile(r"\s*[^\W_]+|\s*(?:[^\w\s]|_)+[^\W_]*|\s+")
# What keeps a text from being encoded piece by piece: names of special tokens, control
# characters that Python but not the tokenizers' patterns count as white space, and the one letter
# whose lower case ends in a mark, which goes with the punctuation behind it.
WHOLE = re.compile("<\\||[\x1c-\x1f\u0130]")
MAX_KEPT = 1_000_000


class Encoder(dict):
    """Encodes texts by a ``tokenizers`` file as little-endian unsigned 32-bit ids.

    Byte-level and word-end BPE split a text before they merge, always between a word and the
    white space or punctuation behind it. So a text's ids are those of its pieces: a word with
    the white space before it, or punctuation with what follows it. The encoder is the table of
    the pieces met so far, and looks up a piece by encoding it when it is new.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        # Whether it joins a letter and an accent stored apart, which it does before it splits.
        self.composes = self._whole("e\u0301") == self._whole("\u00e9")
        # How letters reach the merges: the mark of a space before them, and each Latin letter
        # as the tokenizer spells it, lower-cased where it does so.
        self.mark = self._spelled(" A")[:-1]
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        self.spelling = {ord(c): self._spelled(" " + c).removeprefix(self.mark) for c in letters}

    def _spelled(self, text: str) -> str:
        lower = self.tokenizer.normalizer
        (first, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(
            lower.normalize_str(text) if lower else text)
        return first

    def _whole(self, text: str) -> bytes:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] in " \n" else piece
        if word.isalpha() and max(word) <= "\xff":
            if piece[0] == "\n":  # a line break is never merged with the word behind it
                ids = self["\n"] + self[word]
            else:
                word = word.translate(self.spelling)
                merged = self.merge(self.mark + word if piece[0] == " " else word)
                ids = b"".join([t.id.to_bytes(4, "little") for t in merged])
        else:
            ids = self._whole(piece)
        if len(self) < MAX_KEPT:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; no ids for NULL."""
        if not text:
            return b""
        if self.composes:
            text = normalize("NFC", text)
        if WHOLE.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, shared by its tasks."""
    return Encoder(path)
