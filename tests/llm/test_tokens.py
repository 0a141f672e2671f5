"""Tests that word-by-word tokenization produces the same token IDs as tokenizing whole texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from spokehouse.llm import tokens
from tests.llm.support import edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r.,'aZ7é́  \u0085　\x1c\0Σİà中🚲",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def both(tokenizer_name):
    path = tokens.resolve_tokenizer_path(tokenizer_name)
    return tokens.Encoder(path), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 9
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:])[:-1]] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8)
)
@example(["\n\n", "a"])
def test_encoder_matches_tokenizer_on_edge_case_texts(name, texts):
    assert_same_ids(*both(name), texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for texts in (
        [text or "" for _, text in edge_case_rows()],
        [generate_text(1, 500)],
        [generate_text(2, 500)],
    ):
        assert_same_ids(*both("word_bpe_49k.json"), texts)


def test_encoder_falls_back_to_whole_texts_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert_same_ids(tokens.Encoder(path), tokenizer, [generate_text(3, 200), ""])


def test_special_token_in_text_does_not_misalign_other_words():
    path = tokens.resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["before<|endoftext|>after and <|endoftext|>", "<|endof", "text|> the rest"]
    assert_same_ids(tokens.Encoder(path), Tokenizer.from_file(path), texts)
