from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignals.llm.pretokens import pretokenize

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"  ''\n\t\x1c\x85\xa0　stremvldS7٣.é中😀",
    "'ll",
    "'re",
    "'ve",
    "<a>",
    "<a> b",
    "<a",
]


def pretokenize_texts(texts: list, special_tokens=()) -> list[list[str]]:
    pretokens, offsets = pretokenize(pa.array(texts, pa.string()), special_tokens)
    return [
        pretokens[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)))
def test_pretokenize_matches_reference_regex(texts):
    assert pretokenize_texts(texts) == [regex.findall(PATTERN, text) for text in texts]

    special_tokens = ["<a>", "<a> b"]
    assert pretokenize_texts(texts, special_tokens) == [
        [
            pretoken
            for part in parts
            for pretoken in (
                [part] if part in special_tokens else regex.findall(PATTERN, part)
            )
        ]
        for parts in (regex.split("(<a> b|<a>)", text) for text in texts)
    ]


def test_pretokens_do_not_cross_document_boundaries():
    texts = ["it'", "s ", "so'l", "l", None, "", "<", "a>"]
    assert pretokenize_texts(texts, ["<a>"]) == [
        ["it", "'"],
        ["s", " "],
        ["so", "'", "l"],
        ["l"],
        [],
        [],
        ["<"],
        ["a", ">"],
    ]
