"""Token ids of whole texts, with the encodings of repeated words kept.

A byte-level BPE tokenizer splits a text before merging, and never merges across
a space between two visible characters. Such a text is the concatenation of its
space-separated pieces' encodings, and most pieces repeat, so each worker keeps
the ids of the pieces it has seen. A piece of letters alone is one unit of the
merging and goes to the model directly; marks after a word and a line end between
two visible characters are units of their own. Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
#: Pieces kept by each worker; beyond that it starts afresh.
KEPT_PIECES = 1_000_000

#: ASCII marks that are never merged with a word before them. An apostrophe can be, as in "it's".
MARKS = "".join(x for x in string.punctuation if x != "'")

#: A space beside other white space. It begins with a plain character, which is quick to find.
_LOOSE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")
_VISIBLE_ENDS = re.compile(r"\S\S").fullmatch
_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class _Shown(dict):
    """For ``str.translate``: how byte-level pre-tokenizing writes each character, one sign per byte."""

    write = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = shown = self.write(chr(code))[0][0]
        return shown


class _Pieces(dict):
    """The ids of each piece after ``lead`` (a space or nothing), as bytes, made when first asked for.

    ``inner`` has those of what follows within a piece, without a space before it.
    """

    def __init__(self, lead: str, tokenizer: Tokenizer, dtype: np.dtype, inner: _Pieces | None = None):
        super().__init__()
        self.inner = self if inner is None else inner
        self.lead, self.tokenizer, self.dtype, self.model = lead, tokenizer, dtype, tokenizer.model
        self.shown = _Shown()
        self.lead_shown = lead.translate(self.shown)

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            shown = piece if piece.isascii() else piece.translate(self.shown)
            ids = array(self.dtype.char, [t.id for t in self.model.tokenize(self.lead_shown + shown)]).tobytes()
        elif (word := piece.rstrip(MARKS)) != piece and word.isalpha():
            ids = self[word] + self.inner[piece[len(word):]]
        elif len(lines := piece.split("\n", 1)) == 2 and _VISIBLE_ENDS(lines[0][-1:] + lines[1][:1]):
            # Such a piece hardly ever repeats, so it is not kept.
            return self[lines[0]] + self.inner["\n"] + self.inner[lines[1]]
        else:
            ids = array(self.dtype.char, self.tokenizer.encode(self.lead + piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts with one tokenizer file; special-token strings in a text are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.vocabulary <= 1 << 16 else np.uint32)
        split = spec.get("pre_tokenizer") or {}
        self.in_pieces = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.heads = _Pieces("", self.tokenizer, self.dtype)
        self.rest = _Pieces(" ", self.tokenizer, self.dtype, self.heads)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        if not self.in_pieces:
            found = self.tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)
            return [np.array(x.ids, dtype=self.dtype) for x in found]
        for kept in (self.heads, self.rest):
            if len(kept) > KEPT_PIECES:
                kept.clear()
        out, rest = [], self.rest.__getitem__
        for x in texts:
            x = x or ""
            pieces = _CUT.split(x) if _LOOSE_SPACE.search(x) else x.split(" ")
            ids = [self.heads[pieces[0]]]
            ids.extend(map(rest, pieces[1:]))
            out.append(np.frombuffer(b"".join(ids), dtype=self.dtype))
        return out


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder of a tokenizer file; it lives as long as the Python worker."""
    return Encoder(path)
