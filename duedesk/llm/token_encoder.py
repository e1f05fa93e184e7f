"""Encode chunks of documents with the Hugging Face tokenizers library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duedesk.llm.arrays import as_bytes, flatten, split_at
from duedesk.llm.words import WordCache

_WORDS_PER_LINE = 200


class DocumentEncoder:
    """Encode each document to the same ids the tokenizer produces for its full text, followed by ``end_id``.

    If the tokenizer is guaranteed to encode words independently, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
        is_boundary = _token_boundary_table(json.loads(tokenizer_json))
        encode = self._encode_words if is_boundary.any() else self._encode_each
        self._words = WordCache(encode, self.dtype, is_boundary)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        ids, bounds = self._words(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds[1:] + np.arange(
            1, len(bounds)
        )

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield np.array(encoding.ids, self.dtype).tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words, batching them into lines where safe to reduce call overhead, then split by byte offset."""
        batchable_mask = [word[0] in " \n" and not word[-1].isspace() for word in words]
        batchable_words = [
            word for word, is_batchable in zip(words, batchable_mask) if is_batchable
        ]
        lines = [
            "".join(batchable_words[start : start + _WORDS_PER_LINE])
            for start in range(0, len(batchable_words), _WORDS_PER_LINE)
        ]
        ids = np.frombuffer(b"".join(self._encode_each(lines)), self.dtype)
        byte_offsets = np.append(0, self._token_bytes[ids].cumsum())
        bounds = byte_offsets.searchsorted(
            flatten(pa.array(batchable_words, pa.large_string()))[1]
        )
        batched_encodings = iter(as_bytes(split_at(ids, bounds * ids.itemsize)))
        unbatched_encodings = self._encode_each(
            [
                word
                for word, is_batchable in zip(words, batchable_mask)
                if not is_batchable
            ]
        )
        return (
            next(batched_encodings if is_batchable else unbatched_encodings)
            for is_batchable in batchable_mask
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocab_lengths = (
            (token_id, len(token))
            for token, token_id in self._tokenizer.get_vocab().items()
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().items()
        byte_lengths = dict(
            chain(
                vocab_lengths,
                (
                    (token_id, len(token.content.encode()))
                    for token_id, token in added_tokens
                ),
            )
        )
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )


def _token_boundary_table(tokenizer_config: dict) -> np.ndarray:
    """Build a table of byte pairs that always mark a token boundary. All false except for plain byte-level BPE."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[0x21:, list(b" \n")] = True
    is_boundary[np.ix_(list(ascii_letters.encode()), list(b"!,.:;?"))] = True

    def may_affect_boundaries(added_token: dict) -> bool:
        content = list(added_token["content"].encode())
        return (
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["single_word"]
            or is_boundary[content[:-1], content[1:]].any()
        )

    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    return is_boundary & (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not tokenizer_config.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(may_affect_boundaries, tokenizer_config.get("added_tokens") or [])
        )
    )
