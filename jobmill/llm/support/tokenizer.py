"""Byte-level BPE tokenizers, loaded from tiktoken rank files."""

import base64
import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

# Pre-tokenization pattern. BPE merges never cross the boundaries of the pieces it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long whitespace pieces from `SPLIT_PATTERN` are handled separately: matching a very long one overflows tiktoken's stack.
_LONG_WHITESPACE_CHARS = 8192
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)(\s{{{_LONG_WHITESPACE_CHARS},}})(?!\S)"
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. Its `version` combines the rank file's name and content digest."""

    version: str
    encoding: tiktoken.Encoding

    @classmethod
    def load(
        cls,
        file_name: str,
        directory: str | None = None,
        control_tokens: Sequence[str] = (),
    ) -> "Tokenizer":
        """Load a rank file from `directory` (default: $TOKENIZER_DIR). Control token ids follow the highest rank."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        content = path.read_bytes()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        special_tokens = {
            token: token_id
            for token_id, token in enumerate(control_tokens, max(ranks.values()) + 1)
        }
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        encoding = tiktoken.Encoding(
            version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        return cls(version, encoding)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, never emitting control tokens. Pieces of any length are encoded without chunking."""
        if len(text) <= _LONG_WHITESPACE_CHARS:
            return self.encoding.encode_ordinary(text)
        encoders = cycle(
            [self.encoding.encode_ordinary, self.encoding._encode_single_piece]
        )
        return [
            token
            for encode, part in zip(encoders, _LONG_WHITESPACE_PATTERN.split(text))
            for token in encode(part)
        ]


def count_tokens_per_text(
    texts: pa.Array, tokenizers: Sequence[Tokenizer]
) -> list[np.ndarray]:
    """Return one array of per-text token counts for each tokenizer. Texts must be non-null.

    Pre-tokenization always splits between a visible ASCII character and a following space. Texts can therefore be
    split at those positions, so each distinct word is encoded only once.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    words = words.dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = words.indices.to_numpy()

    def count_tokens(tokenizer: Tokenizer) -> np.ndarray:
        tokens_per_word = np.fromiter(
            map(len, map(tokenizer.encode, distinct_words)), np.int64
        )
        return np.diff(
            np.append(0, np.cumsum(tokens_per_word[word_ids]))[
                np.searchsorted(word_offsets, offsets)
            ]
        )

    return [count_tokens(tokenizer) for tokenizer in tokenizers]
