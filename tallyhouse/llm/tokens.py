"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.kernels.arrays import flatten_bytes

# Each worker caches the token ids of this many words, using about 90 MB.
CACHED_WORDS = 600_000

_WORDS_PER_CALL = 4096
_SPACING_PROBE = " One two,  three\nfour\n\n5\tsix\r\nseven\x0b8\x0cnine. "
# Latin-1 letters with at most one trailing punctuation mark. Covers nearly all cache misses in European-language text.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
_PLAIN_PROBES = [
    word + suffix
    for word in (*_PLAIN_LETTERS, _PLAIN_LETTERS, "The", "words")
    for suffix in ("", *".,;:!?")
]
_AS_LOWER_BYTES = {
    ord(letter): ByteLevel(add_prefix_space=False).pre_tokenize_str(letter.lower())[0][
        0
    ]
    for letter in _PLAIN_LETTERS
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes texts as little-endian token ids of the smallest fitting ``id_type``, appending ``end_id`` to each.

    If the tokenizer discards whitespace, texts are encoded word by word and each word's ids are cached. If its only
    preprocessing of a plain word is to lowercase it and split off trailing punctuation, such words are passed
    directly to its model, at a third of the cost. Both properties are detected by encoding probe strings.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        self._end = self._pack([end_id])
        self._word_ids: dict[str, bytes] = {}
        self.drops_white_space = self._encode([_SPACING_PROBE])[0] == b"".join(
            self._encode(_SPACING_PROBE.split())
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.only_lowers_plain_words = (
            self.drops_white_space
            and all(
                set(content) - set(f"{_PLAIN_LETTERS}.,;:!?")
                for content in added_tokens
            )
            and list(map(self._encode_plain, _PLAIN_PROBES))
            == self._encode(_PLAIN_PROBES)
        )
        self._word_ids.clear()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token ids per text."""
        ids = (
            self._encode_words(texts)
            if self.drops_white_space
            else pa.array(self._encode(texts.to_pylist()))
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        if len(self._word_ids) > CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._word_ids = dict(islice(self._word_ids.items(), CACHED_WORDS // 2))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._remember([word for word in distinct_words if word not in self._word_ids])
        data, offsets = flatten_bytes(
            pa.array(map(self._word_ids.get, distinct_words), pa.binary()).take(
                words.indices
            )
        )
        text_offsets = offsets[word_lists.offsets.to_numpy()].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(text_offsets), pa.py_buffer(data)],
        )

    def _remember(self, words: Sequence[str]) -> None:
        fallback_words = []
        for word in words:
            if ids := self.only_lowers_plain_words and self._encode_plain(word):
                self._word_ids[word] = ids
            else:
                fallback_words.append(word)
        for batch in batched(fallback_words, _WORDS_PER_CALL):
            self._word_ids.update(zip(batch, self._encode(batch)))

    def _encode_plain(self, word: str) -> bytes | None:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return None
        letters, punctuation = match[1].lower(), match[2]
        for part in (letters, punctuation):
            if part not in self._word_ids:
                tokens = self._model.tokenize(
                    part if part.isascii() else part.translate(_AS_LOWER_BYTES)
                )
                self._word_ids[part] = self._pack([token.id for token in tokens])
        return self._word_ids[letters] + self._word_ids[punctuation]

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [self._pack(encoding.ids) for encoding in encodings]

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, end_id: int) -> Encoder:
    """Return the process-wide encoder, so that all tasks on a worker share its word cache."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, end_id)
