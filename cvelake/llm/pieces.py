"""A SentencePiece model, and cutting texts into chunks that it treats one by one.

Pieces never run from text into a following space, past a line end, or from a letter
into a punctuation mark. So a text can be cut at these places, and the chunks encoded
apart: most of them recur, and their encodings can be kept.
"""

from __future__ import annotations

import os
import re

from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how pieces write a space
MODEL = "piece_bpe_32k.model"

MARKS = ".,:;!?#$%&*|\"')"
CACHE_SIZE = 200_000

_chunks = re.compile(r" +[^ \n]*|\n[^ \n]*").findall


def read_model(path: str | None = None) -> bytes:
    """A model file's content (0.5 MB), to be sent to the tasks. ``path`` defaults to
    the model in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def load_processor(model: bytes) -> SentencePieceProcessor:
    """The library's processor; raises if the model's pieces don't allow for chunks."""
    processor = SentencePieceProcessor(model_proto=model)
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        joined = any(a.isalpha() and b in MARKS for a, b in zip(piece, piece[1:]))
        if "\n" in piece or joined or re.search(f"[^{SPACE}]{SPACE}", piece):
            raise ValueError(f"piece {i} spans words, so texts can't be encoded in chunks")
    return processor


def chunk_keys(text: str) -> list[str]:
    """The chunks of ``text``, which encoding puts a space in front of.

    A chunk is given without its first space; one that starts with a line end is
    given whole. An empty text has no chunk.
    """
    if not text:
        return []
    if SPACE in text:  # to the model, the same as a space
        text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [c[1:] if c[0] == " " else c for c in _chunks(" " + text)]
    return text.replace("\n", " \n").split(" ")


class RecentlyUsed:
    """A bounded mapping that forgets what hasn't been used for longest, roughly: when
    the newer of two generations is full, the older one is dropped."""

    def __init__(self, size: int = CACHE_SIZE):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value
