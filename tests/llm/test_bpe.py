from __future__ import annotations

import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignals.llm import bpe
from tests.llm.corpus import make_documents_df, make_df, with_conflicting_columns, words


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(model_file):
    return bpe.Tokenizer.from_file(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return tokenizers.Tokenizer.from_file(str(model_file))


def expected_token_ids(reference_tokenizer, texts: list) -> list[list[int]]:
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_encode_matches_reference_and_round_trips(spark, tokenizer, library):
    texts = [
        None,
        "",
        " ",
        "It's we'LL  go\n\n\t 12,5 ",
        "<|endoftext|>",
        "a <|endoftext|> b<|endoftext|><|endoftext",
        "é😀\0中文",
    ]
    texts += [
        "a" * 100_001,
        "-" * 777 + " " * 99,
        " ".join(words(random.Random(15), 30_000)),
        texts[3],
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "ids decoded"
    )
    rows = sorted(
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer, output="decoded").collect()
    )
    assert [row.ids for row in rows] == expected_token_ids(library, texts)
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert sorted(bpe.round_trip(docs, tokenizer).collect()) == rows
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.text(max_size=4) | st.sampled_from([*" \n'sa0.=", "<|endoftext|>"])
        ).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected_token_ids(
        library, texts
    )


def test_encode_matches_reference_for_all_assigned_code_points(tokenizer, library):
    code_points = [
        cp
        for cp in range(0x110000)
        if unicodedata.category(chr(cp)) not in ("Cs", "Co", "Cn")
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[start : start + 50])
        for start in range(0, len(code_points), 50)
    ]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids, expected in zip(
            texts, encoded, expected_token_ids(library, texts)
        )
        if ids != expected
    ] == []


def test_decode_matches_reference_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(16)
    id_lists = [
        rng.choices([*range(256), 8582, 47249, 50256, 60_000], k=rng.randint(0, 30))
        for _ in range(400)
    ]
    ids_df = make_df(
        spark,
        "number int, ids array<int>",
        enumerate([*id_lists, None, [None, -1, 64]]),
    )
    decoded = [row.text for row in sorted(bpe.decode(ids_df, tokenizer).collect())]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_non_byte_level_models(model_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(model_file.with_name("word_bpe_49k.json"))
