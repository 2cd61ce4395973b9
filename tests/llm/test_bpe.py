"""Test BPE encoding and decoding against the tokenizers library as a reference."""

import json
from functools import cache
from itertools import pairwise
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import bpe
from paylens.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, PACKING_TOKENIZER]
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　'.|<1aAéÉßΣİ×ÿ́",
    *(
        "  ",
        "'s",
        "'LL",
        "aaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@cache
def loaded(name: str) -> tuple[bpe.Encoder, bpe.TokenTextTable, Tokenizer]:
    path = bpe.resolve_tokenizer_path(name)
    return bpe.Encoder(path), bpe.TokenTextTable(path), Tokenizer.from_file(str(path))


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    encoder, token_table, reference = loaded(name)
    ids, offsets = encoder.encode(pa.array(texts))

    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert token_table.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, False
    )


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from(["a", "aaaaaaa", "the", "ing", "ab", "é", "inter", "s"])
    )
)
def test_word_segmentation_does_not_change_token_ids(name, parts):
    (encoder, _, reference), word = loaded(name), "".join(parts)
    with patch.multiple(bpe, _LONG_WORD=6, _SEGMENT=3):
        ids, _ = encoder.encode(pa.array([word]))
    assert ids.tolist() == reference.encode(word, add_special_tokens=False).ids


@parametrize_tokenizers
def test_encodes_megabyte_long_word_exactly(name):
    encoder, _, reference = loaded(name)
    generator = TextGenerator(2)
    letters = generator.choices(ascii_lowercase, k=500_000)
    word = "".join([*generator.words(80_000), "a" * 100_001, *letters])
    ids, _ = encoder.encode(pa.array([word]))
    assert ids.tolist() == reference.encode(word, add_special_tokens=False).ids


@parametrize_tokenizers
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(name):
    _, token_table, reference = loaded(name)
    ids = np.random.default_rng(0).choice([*range(300), 49407, 50256, 60_000], 2000)
    decoded = token_table.decode(ids, np.array([0, len(ids)]))
    assert decoded.to_pylist() == [
        reference.decode(ids.tolist(), skip_special_tokens=False)
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_TOKENS", 50)
    encoder = bpe.Encoder(bpe.resolve_tokenizer_path(PACKING_TOKENIZER))
    generator = TextGenerator(0)
    for text in (generator.text(300) for _ in range(4)):
        expected = loaded(PACKING_TOKENIZER)[2].encode(text).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


@parametrize_tokenizers
def test_encodes_edge_case_rows_in_full_and_preserves_columns(spark, name):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(1).text(150_000), "same", "same"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    path = bpe.resolve_tokenizer_path(name)
    reference = loaded(name)[2]

    rows = bpe.decode(bpe.encode(docs_df, path), path).collect()

    assert len(rows) == len(texts) and set(rows) == set(
        bpe.round_trip(docs_df, path).collect()
    )
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.n_tokens == len(
            ids
        )
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert name != PACKING_TOKENIZER or row.decoded == (row.text or "")
        assert row["odd.name"] == "extra"
    assert bpe.encode(docs_df.limit(0), path).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(bpe.resolve_tokenizer_path(PACKING_TOKENIZER).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Unsupported"):
        bpe.Encoder(tmp_path / "other.json")
