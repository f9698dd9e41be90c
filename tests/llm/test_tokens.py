import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import tasks, tokens
from tallyard.llm.tokens import BYTE_BPE, WORD_BPE, CachingEncoder

CHARACTERS = " \n\t\r,.'<aZ9é😀Σ\u00a0\u2003\u3000\u0301\x85\x1c"
TEXT_FRAGMENTS = [*CHARACTERS, "  ", "'s", "the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def encoded(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizers, token_ids, monkeypatch, name
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 5000)
    encoder = CachingEncoder(tokenizers[name].to_str())
    assert encoder.by_word

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(TEXTS_STRATEGY)
    def assert_encodings_match(texts):
        assert encoded(encoder, texts) == [token_ids(text, name) for text in texts]

    assert_encodings_match()


def test_prepend_normalizer_falls_back_to_full_text_encoding(tokenizers):
    config = json.loads(tokenizers[BYTE_BPE].to_str())
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    encoder = CachingEncoder(json.dumps(config))
    assert not encoder.by_word
    assert encoded(encoder, ["a b, c"]) == [encoder.tokenizer.encode("a b, c").ids]


def test_token_bytes_match_tokenizer_decoding(tokenizers):
    tokenizer = tokenizers[BYTE_BPE]
    token_bytes = CachingEncoder(tokenizer.to_str()).spellings.to_pylist()
    decoded = [tokenizer.decode([n], False) for n in range(tokenizer.get_vocab_size())]
    assert [token.decode(errors="replace") for token in token_bytes] == decoded

    text = "".join(
        map(chr, [*range(0xD800)[::7], *range(256), *range(0xE000, 0x110000, 997)])
    )
    assert b"".join(token_bytes[n] for n in tokenizer.encode(text).ids) == text.encode()


def test_token_bytes_lookup_raises_for_lossy_tokenizer(tokenizers):
    with pytest.raises(ValueError, match="byte-level"):
        len(CachingEncoder(tokenizers[WORD_BPE].to_str()).spellings)


def test_slices_are_bounded_in_bytes_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["ab", None, "cd", "toolong", "", "e"]})
    slices = [
        texts.to_pylist()
        for _, texts in tasks.iter_text_slices([batch, batch.slice(0, 0)])
    ]
    assert slices == [["ab", "", "cd"], ["toolong"], ["", "e"]]
