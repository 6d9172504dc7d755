"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Token ids are passed between operators as binary values of packed little-endian unsigned 32-bit integers, which
Spark stores, joins and checksums much faster than arrays.
"""

import codecs
import os
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimloom.llm.tasks import Batches, flatten, split_batches, unflatten

ID_TYPE = np.dtype("<u4")

# Memory limits: encoding uses over 10x the size of the input text, and appending to the cache temporarily doubles it.
_TEXT_BYTES_AT_ONCE = 2 * 2**20
_MEMO_BYTES = 16 * 2**20
_WORDS_PER_BATCH = 512

# Byte-level alphabet: printable Latin-1 bytes map to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# Latin letters with an optional leading space, which the byte-level pre-tokenizer passes to the model unsplit.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. ``path`` must be readable from all executors.

    If ``special_as_text`` is set, special tokens that appear literally in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    special_as_text: bool = False

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    @property
    def largest_id(self) -> int:
        """The largest possible token id, including ``end_id``."""
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, batches: Batches) -> Batches:
        """Replace the ``text`` column with ``ids``, its untruncated token ids followed by ``end_id``. Runs in a task."""
        encoder = _get_cached_encoder(self.path, self.special_as_text)
        for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = unflatten(
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )
            yield batch.drop_columns(["text"]).append_column("ids", terminated_ids)


class _CachingWordEncoder:
    """Encodes text by tokenizing each distinct word once and concatenating the cached token ids.

    A byte-level tokenizer never merges across the boundaries found by ``_mark_word_boundaries``, so the result is
    identical to tokenizing the full text. For any other tokenizer, texts are not split into words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.cuts_words = _splits_like_byte_level(tokenizer)
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, text_offsets = flatten(texts, np.dtype(np.uint8))
        is_boundary = (
            _mark_word_boundaries(content)
            if self.cuts_words
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten(content, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy().astype(ID_TYPE, copy=False), token_offsets.astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        while self.known_words.nbytes + self.known_ids.nbytes > _MEMO_BYTES:
            half = len(self.known_words) // 2
            self.known_words, self.known_ids = (
                self.known_words[:half],
                self.known_ids[:half],
            )
        word_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_id_batches = [
            self._ask(new_words[i : i + _WORDS_PER_BATCH])
            for i in range(0, len(misses), _WORDS_PER_BATCH)
        ]
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = pa.concat_arrays([self.known_ids, *new_id_batches])
        return self.known_ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize a batch of words. Plain words go directly to the model, since preprocessing dominates the runtime."""
        plain_mask = (
            np.asarray(
                pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD_PATTERN)
            )
            & self.cuts_words
        )
        tokenize = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        token_ids = [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
                if is_plain
                else encode(word.decode(), add_special_tokens=False).ids
            )
            for word, is_plain in zip(np.asarray(words), plain_mask.tolist())
        ]
        return pa.array(token_ids, self.known_ids.type)


@lru_cache(maxsize=1)
def _get_cached_encoder(path: str, special_as_text: bool) -> _CachingWordEncoder:
    """Return this worker process's encoder, reusing it and its word cache across tasks."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    return _CachingWordEncoder(tokenizer)


def _splits_like_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    may_split_token = any(
        token.content.isalpha() or set(token.content) & set(f" \n{_PUNCTUATION}")
        for token in added_tokens
    )
    return (
        is_standard_byte_level
        and tokenizer.normalizer is None
        and not is_context_sensitive
        and not may_split_token
    )


def _mark_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where a word ends before whitespace or punctuation, or starts a line."""
    second_prev = content[:-2]
    prev = content[1:-1]
    current = content[2:]
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_space = reduce(
        or_, (second_prev == byte for byte in b"\x80\x81\x9a\xa0\xc2")
    ) & (prev >= 0x80)
    before_space = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (prev > ord(" "))
        & ~may_be_space
    )
    # All characters with lead byte 0xC3 are letters, except the multiplication and division signs.
    after_letter = _is_ascii_letter(prev) | (
        (second_prev == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[2:-1] = before_space | (
        after_letter & np.frombuffer(current.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    is_boundary[2:-1] |= (
        is_boundary[1:-2]
        & (prev == ord("\n"))
        & (_is_ascii_letter(current) | (current == 0xC3))
    )
    return is_boundary


def _is_ascii_letter(content: np.ndarray) -> np.ndarray:
    return (content | np.uint8(0x20)) - np.uint8(ord("a")) < 26
