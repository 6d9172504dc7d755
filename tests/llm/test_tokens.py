"""Test that word-by-word encoding produces the same token ids as encoding the full text."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimloom.llm import tokens
from claimloom.llm.jobs import load_standard_vocabulary
from claimloom.llm.tokens import ID_TYPE, Vocabulary

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 ᠎   　.,'!7aZéà×@日𝔘",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def encode_to_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    batches = vocabulary.encode(
        iter([pa.record_batch({"text": pa.array(texts, pa.string())})])
    )
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for batch in batches
        for ids in batch["ids"].to_pylist()
    ]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_full_text_tokenization(monkeypatch, file_name):
    monkeypatch.setattr(tokens, "_TEXT_BYTES_AT_ONCE", 3000)
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 20_000)
    rng = random.Random(0)
    vocabulary = Vocabulary.named(file_name, end_id=2)
    texts = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(5000)
        ),
        "",
    ]
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert encode_to_ids(vocabulary, texts) == expected


def test_large_batch_encoding_has_bounded_peak_memory():
    vocabulary = load_standard_vocabulary()
    batch = pa.record_batch({"text": ["the cat sat on the mat. " * 100] * 2500})
    tracemalloc.start()
    try:
        assert (
            sum(chunk.num_rows for chunk in vocabulary.encode(iter([batch])))
            == batch.num_rows
        )
        assert tracemalloc.get_traced_memory()[1] < 3 * batch.nbytes
    finally:
        tracemalloc.stop()


def test_all_null_texts_encode_to_end_token():
    assert encode_to_ids(load_standard_vocabulary(), [None, None]) == [[2], [2]]


def test_special_token_literal_can_be_encoded_as_plain_text():
    assert encode_to_ids(load_standard_vocabulary(), ["<|endoftext|>"]) == [[50256, 2]]
    assert (
        50256
        not in encode_to_ids(
            replace(load_standard_vocabulary(), special_as_text=True), ["<|endoftext|>"]
        )[0]
    )
