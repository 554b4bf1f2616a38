"""Encode texts as token ids using a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from answerscape.llm.arrays import lengths_to_offsets
from answerscape.llm.texts import SPACE, SegmentCache, Texts

ID_TYPE = np.dtype("<u4")

_LETTERS = string.ascii_letters.encode()
# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

_IS_LETTER = bytes(byte in _LETTERS for byte in range(256))
_IS_NON_WHITE_SPACE = bytes(byte not in _WHITE_SPACE_STARTS for byte in range(256))


class Encoder:
    """Produces the ids of ``Tokenizer.encode`` without added special tokens, truncation or padding.

    A byte-level tokenizer never merges a word with the previous word or with trailing punctuation,
    so texts are split at those boundaries and each distinct segment is encoded once. For any other
    tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved = _LETTERS + "".join(token.content for token in added_tokens).encode()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and SPACE not in reserved
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._ends_word = bytes(
            byte < 128 and byte not in reserved for byte in range(256)
        )
        self._cache = SegmentCache(partial(_encode_each, tokenizer), pa.large_binary())

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        segments, offsets = texts.cut(self._boundaries(texts))
        encoded = Texts.of(self._cache(segments))
        return (
            np.frombuffer(encoded.data, ID_TYPE),
            encoded.offsets[offsets] // ID_TYPE.itemsize,
        )

    def _boundaries(self, texts: Texts) -> np.ndarray:
        def byte_mask(table: bytes) -> np.ndarray:
            return np.frombuffer(texts.data.translate(table), bool)

        split_mask = np.zeros(len(texts.data), bool)
        if self._splits_words and texts.data:
            split_mask[:-1] = (texts.codes[:-1] == SPACE) & byte_mask(
                _IS_NON_WHITE_SPACE
            )[1:]
            split_mask[texts.offsets - 1] = False
            split_mask[1:] |= (
                byte_mask(_IS_LETTER)[:-1] & byte_mask(self._ends_word)[1:]
            )
        return split_mask


def _encode_each(tokenizer: Tokenizer, segments: list[str]) -> pa.Array:
    """Encode all segments in one tokenizer call and return each segment's token ids as bytes."""
    encoding = tokenizer.encode(
        segments, is_pretokenized=True, add_special_tokens=False
    )
    counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(segments))
    id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
    return Texts(id_bytes, lengths_to_offsets(counts) * ID_TYPE.itemsize).to_arrow()
