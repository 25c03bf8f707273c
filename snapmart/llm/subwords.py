"""Byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from snapmart.llm.ragged import Ragged, group_start_mask, lengths_to_offsets
from snapmart.llm.tasks import BATCH_BYTES

DEFAULT_FILE = "byte_bpe_50k.json"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Limit the input per call, as the tokenizer uses a few hundred bytes of memory per token.
_BYTES_PER_CALL = 2**13
_WORDS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SubwordTokenizer:
    """A tokenizer stored as its JSON definition, so executors do not need a copy of the file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> SubwordTokenizer:
        """Load a `tokenizers` file, defaulting to `DEFAULT_FILE` in the `TOKENIZER_DIR` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        definition = file_path.read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = (
            pre_tokenizer.get("add_prefix_space")
            or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
            or any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )
        if alters_text or not splits_at_spaces:
            raise ValueError(
                "only byte-level tokenizers that keep the text as it is are supported"
            )
        return cls(definition)

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return _load_tokenizer(self.definition)[0].get_vocab_size()

    def encode_each(self, segments: pa.Array) -> Ragged:
        """Return the token ids of each valid UTF-8 segment, as if encoded independently.

        Segments starting at a word boundary are appended to the previous one to save tokenizer calls.
        """
        tokenizer, token_lengths, _ = _load_tokenizer(self.definition)
        spans = Ragged.from_arrow(segments)
        is_chunk_start = (
            group_start_mask(spans.starts // _BYTES_PER_CALL)
            | ~self._word_starts(spans)[spans.starts]
        )
        chunks = Ragged(
            spans.values, np.append(spans.starts[is_chunk_start], spans.offsets[-1])
        )
        ids_per_chunk = (
            tokenizer.encode_batch_fast(
                [bytes(chunk).decode()], add_special_tokens=False
            )[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(ids_per_chunk), np.int32)
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), spans.offsets)
        )

    def encode(self, texts: Ragged) -> Iterator[tuple[slice, Ragged]]:
        """Tokenize valid UTF-8 texts, yielding `(row_slice, token_ids)` for each chunk of texts."""
        word_ids, unique_words = self._number_words(texts)
        word_tokens = self.encode_each(unique_words)
        for row_slice, chunk in word_ids.portions(_WORDS_PER_BATCH):
            yield row_slice, expand_to_subword_ids(chunk, word_tokens)

    def _word_starts(self, texts: Ragged) -> np.ndarray:
        """Flag each space that precedes a word in the same text. No token crosses these boundaries."""
        _, _, is_word_start_byte = _load_tokenizer(self.definition)
        mask = np.zeros(len(texts.values) + 1, bool)
        space_idx = np.flatnonzero(texts.values[:-1] == 0x20)
        mask[space_idx] = is_word_start_byte[texts.values[1:][space_idx]]
        mask[texts.offsets - 1] = False
        return mask

    def _number_words(self, texts: Ragged) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning each text's word ids and the distinct words."""
        starts = []
        for row_slice, chunk in texts.portions(BATCH_BYTES):
            is_word_start = self._word_starts(chunk)
            is_word_start[chunk.firsts()] = True
            starts.append(
                (texts.offsets[row_slice.start] + np.flatnonzero(is_word_start)).astype(
                    np.int32
                )
            )
        words = Ragged(texts.values, np.concatenate([*starts, texts.offsets[-1:]]))
        encoded = words.to_binary().dictionary_encode()
        text_offsets = np.searchsorted(words.offsets, texts.offsets)
        return Ragged(encoded.indices.to_numpy(), text_offsets), encoded.dictionary


def expand_to_subword_ids(word_ids: Ragged, word_tokens: Ragged) -> Ragged:
    """Replace each word id with the subword ids in the corresponding row of `word_tokens`."""
    ids = [word_tokens.values[:0]]
    lengths = [np.zeros(0, np.int64)]
    for _, chunk in word_ids.portions(_WORDS_PER_BATCH):
        chunk_tokens = word_tokens.take(chunk.values)
        ids.append(chunk_tokens.values)
        lengths.append(np.diff(chunk_tokens.offsets[chunk.offsets]))
    return Ragged.of_lengths(np.concatenate(ids), np.concatenate(lengths))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray, np.ndarray]:
    """Return the tokenizer, each token's byte length, and a mask of bytes guaranteed to start a word."""
    # Disable parallelism by default, as Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    token_lengths = np.zeros(tokenizer.get_vocab_size(), np.int32)
    for token, token_id in tokenizer.get_vocab().items():
        token_lengths[token_id] = len(token)
    is_word_start_byte = np.arange(256) > 0x20
    is_word_start_byte[_UNICODE_SPACE_LEAD_BYTES] = False
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        content = token.content.encode()
        token_lengths[token_id] = len(content)
        is_word_start_byte[[word[0] for word in content.split()]] = False
        if content.endswith(b" "):
            is_word_start_byte[:] = False
    return tokenizer, token_lengths, is_word_start_byte
