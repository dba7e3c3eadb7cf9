"""Token ids of whole texts from a byte-level BPE tokenizer file.

Byte-level BPE never joins a character that is no white space with white space after it, so a
text's ids are the ids of its chunks (white space and the word after it) in a row. Words repeat,
so each worker keeps the ids of the chunks it has met; only new ones go through the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

# Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# A line feed, a word of Latin letters with its space, and marks other than apostrophes: whatever
# of them a chunk has, the splitting rules part them there and nowhere else.
_PARTS = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ɏ]+|)([!-&(-/:-@\\[-`{-~]*)")
_CACHED_CHUNKS = 1_000_000
# How byte-level vocabularies write a space.
SPACE_LETTER = "Ġ"


def default_tokenizer_file() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts to little-endian ids without special tokens; ``None`` counts as empty.

    ``dtype`` is the narrowest unsigned type that holds every id of the vocabulary.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.typecode = "H" if self.dtype.itemsize == 2 else "I"
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        self.by_chunk = (
            rules.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )
        self.letters = _byte_letters()
        self.chunks = _Chunks(self)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        if not self.by_chunk:
            return self._encode_whole(texts)
        return [self._encode_by_chunk(text) for text in texts]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_by_chunk(self, text: str) -> bytes:
        if len(self.chunks) > _CACHED_CHUNKS:
            self.chunks.clear()
        return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))

    def encode_chunk(self, chunk: str) -> bytes:
        if chunk[0] == " " and chunk.isascii() and chunk[1:].isalpha():
            return self._word_ids(SPACE_LETTER + chunk[1:])
        match = _PARTS.fullmatch(chunk)
        if not match:
            return self._encode_whole([chunk])[0]
        parts = [part for part in match.groups() if part]
        if len(parts) > 1:
            return b"".join([self.chunks[part] for part in parts])
        return self._word_ids(chunk.encode().decode("latin-1").translate(self.letters))

    def _word_ids(self, letters: str) -> bytes:
        """The ids of one word or one row of marks, given in the letters of the vocabulary."""
        return array(self.typecode, [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()


class _Chunks(dict):
    """Ids of chunks, encoded when first asked for."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self.encoder.encode_chunk(chunk)
        return ids


def _byte_letters() -> dict[int, int]:
    """The printable character by which byte-level vocabularies write each byte: printable
    Latin-1 characters stand for themselves, the others for the next characters from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: 256 + n for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a file, loaded once."""
    return TextEncoder(tokenizer_file)
