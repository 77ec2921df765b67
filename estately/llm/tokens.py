"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct

import numpy as np

_MEMO_PIECES = 1_200_000
#: Signs that end a piece: together they are one part for the tokenizer.
_SIGNS = "!#$%&()*+,-./:;?@[]^_`{|}~"


class _Pieces(dict):
    """Ids (little-endian 32-bit) of pieces of text without white space, filled when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.spelled = tokenizer.pre_tokenizer[1].pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_SIGNS)
        signs, latin = piece[len(word):], word.isalpha() and max(word) <= "\xff"
        if latin and (signs or not word.islower()):
            ids = self[word.lower()] + (self[signs] if signs else b"")
        elif latin:
            # One lower-case word of Latin letters: no normalising or splitting is left to do.
            spelled = word if word.isascii() else self.spelled(word)[0][0]
            tokens = self.tokenizer.model.tokenize(spelled)
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class TokenEncoder:
    """Encodes texts as little-endian 32-bit ids, reusing the ids of pieces seen before.

    For BPE vocabularies with word ends, which lower the case and split at white space, letters,
    digits and signs: a text's ids are those of its white-space-separated pieces, one after the
    other. Each new word goes through the tokenizer's model once. The memory for pieces
    is bounded and starts anew when full, which changes the speed but not the ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.model.end_of_word_suffix != "</w>":
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self.pieces = _Pieces(tokenizer)

    def encode(self, text: str) -> bytes:
        if len(self.pieces) > _MEMO_PIECES:
            self.pieces.clear()
        parts = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.pieces.__getitem__, parts))


#: Space and line breaks with the text up to the next ones: no token of a byte-level BPE reaches over their start.
_RUN = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Other white space, which may form one token with a space beside it.
_RARE_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class _Runs(dict):
    """Ids (little-endian 32-bit) of runs of text with the space before them, filled when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.spelled = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, run: str) -> bytes:
        word = run.rstrip(_SIGNS)
        letters = word[1:] if word[:1] == " " else word
        if run[0] == "\n" and run[1:2] not in ("", " ", "\n"):
            ids = self["\n"] + self[run[1:]]
        elif letters.isalpha() and max(letters) <= "\u024f":
            if len(word) < len(run):
                ids = self[word] + self[run[len(word):]]
            else:
                # A word of Latin letters, with a space or not, is one part: no splitting is left to do.
                spelled = word.replace(" ", "\u0120") if word.isascii() else self.spelled(word)[0][0]
                tokens = self.tokenizer.model.tokenize(spelled)
                ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        else:
            ids = np.array(self.tokenizer.encode(run, add_special_tokens=False).ids, "<u4").tobytes()
        if len(run) < 64:
            self[run] = ids
        return ids


class ByteEncoder:
    """Encodes texts with a byte-level BPE vocabulary as little-endian 32-bit ids, reusing the ids of runs seen before."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        if "ByteLevel" not in str(self.tokenizer.pre_tokenizer):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        self.runs = _Runs(self.tokenizer)

    def encode(self, text: str) -> bytes:
        if _RARE_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.runs) > _MEMO_PIECES:
            self.runs.clear()
        return b"".join(map(self.runs.__getitem__, _RUN.findall(text)))


_encoders: dict[tuple, TokenEncoder | ByteEncoder] = {}


def encoder(path: str, kind: type = TokenEncoder) -> TokenEncoder | ByteEncoder:
    """This process's encoder for the vocabulary at ``path``."""
    if (path, kind) not in _encoders:
        _encoders[path, kind] = kind(path)
    return _encoders[path, kind]
