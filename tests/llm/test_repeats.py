from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignals.llm.repeats import maximal_repeats, remove_repeats
from shopsignals.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sorted_tuples,
    with_conflicting_columns,
    words,
)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for sort_key, text in sorted(texts, reverse=True):
        first_doc_by_window.update(
            dict.fromkeys(
                (
                    text[offset : offset + length]
                    for offset in range(len(text) - length + 1)
                ),
                sort_key,
            )
        )
    results = []
    for (doc_id, _), (sort_key, text) in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if first_doc_by_window[text[offset : offset + length]] < sort_key:
                removal_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted_tuples(results)


def run_remove_repeats(docs_df, length: int, **options) -> list[tuple]:
    rows = remove_repeats(docs_df, length, **options).collect()
    return sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(3)
    base_doc = words(rng, 100)
    boilerplate = words(rng, 14)
    long_doc = words(rng, 20_000)
    texts = [apply_random_edits(rng, base_doc, rng.randint(0, 3)) for _ in range(120)]
    texts += [
        words(rng, rng.randint(0, 30)) + boilerplate + words(rng, rng.randint(0, 30))
        for _ in range(250)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 20),
        *(
            long_doc[offset : offset + rng.randint(5, 12)]
            for offset in range(0, 20_000, 200)
        ),
    ]
    texts = [" ".join(text) for text in texts]
    texts += [
        None,
        "",
        "q" * 49,
        "q" * 49,
        "z" * 50,
        "z" * 50,
        "z" * 9_000,
        "ab" * 700,
        "ba" * 90,
        "\0" * 60,
        "\0" * 70,
    ]
    texts += ["only here " * 30, "ä" * 30 + "ö", "ä" * 30 + "ü"]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    return [*rows, rows[-3], rows[0], (None, texts[0]), (None, "new " * 20)]


@pytest.mark.parametrize(
    "length, sizes",
    [(50, {}), (50, {"block_bytes": 40_000}), (8, {"block_bytes": 100_000})],
)
def test_remove_repeats_matches_brute_force(spark, length, sizes):
    rows = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "block row shard start kept"
    )
    assert run_remove_repeats(docs_df, length, **sizes) == brute_force_remove_repeats(
        rows, length
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_remove_repeats_handles_empty_input_and_short_documents(spark, rows):
    assert run_remove_repeats(
        make_documents_df(spark, rows), 50
    ) == brute_force_remove_repeats(rows, 50)


def test_repeat_group_contains_all_occurrences_of_full_passage(spark):
    passage = " ".join(words(random.Random(4), 200))
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D{passage}"),
        (3, passage),
        (4, "E" * 80),
    ]
    group_id = hashlib.md5(passage.encode()).hexdigest()
    length = len(passage.encode())
    occurrences = [(1, 1), (2, 2), (2, length + 3), (3, 0)]
    assert sorted_tuples(
        maximal_repeats(make_documents_df(spark, rows)).collect()
    ) == sorted_tuples((group_id, length, *occurrence) for occurrence in occurrences)


def test_repeat_groups_contain_all_occurrences_of_frequent_passage(spark):
    rng = random.Random(5)
    passage = " ".join(words(rng, 25))
    texts = [
        passage.join(" ".join(words(rng, rng.randint(0, 150))) for _ in range(2))
        for _ in range(80)
    ]
    rows = [*enumerate([*texts, "z" * 2_000, "z" * 60]), (None, passage + passage)]
    encoded = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    for group_id, length, doc_id, start in maximal_repeats(
        make_documents_df(spark, rows), block_bytes=8_000
    ).collect():
        groups[group_id, encoded[doc_id][start : start + length]].append(
            (doc_id, start)
        )

    assert passage.encode() in {substring for _, substring in groups}
    for (group_id, substring), occurrences in groups.items():
        pattern = re.compile(b"(?=%s)" % re.escape(substring))
        expected = [
            (doc_id, match.start())
            for doc_id, text in encoded.items()
            for match in pattern.finditer(text)
        ]
        assert group_id == hashlib.md5(substring).hexdigest() and sorted_tuples(
            occurrences
        ) == sorted_tuples(expected)

    def get_windows(text: bytes) -> set[bytes]:
        return {text[offset : offset + 50] for offset in range(len(text) - 49)}

    doc_frequencies = Counter(
        window for text in encoded.values() for window in get_windows(text)
    )
    shared_windows = {window for window, count in doc_frequencies.items() if count > 1}
    assert {
        window for _, substring in groups for window in get_windows(substring)
    } == shared_windows


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"abab", b"aaaab"]), min_size=1, max_size=14
        ).map(b"".join),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_array_maximal_repeats_match_brute_force(passages):
    positions_by_substring = defaultdict(set)
    for passage_idx, passage in enumerate(passages):
        for start in range(len(passage)):
            for end in range(start + 8, len(passage) + 1):
                positions_by_substring[passage[start:end]].add((passage_idx, start))

    def is_extendable(occurrences: set, shift: int) -> bool:
        adjacent_bytes = {
            (
                passages[idx][offset + shift : offset + shift + 1]
                if offset + shift >= 0
                else b""
            )
            for idx, offset in occurrences
        }
        return len(adjacent_bytes) == 1 and adjacent_bytes != {b""}

    expected = [
        (len(substring), sorted(positions))
        for substring, positions in positions_by_substring.items()
        if len({passage_idx for passage_idx, _ in positions}) > 1
        and not is_extendable(positions, -1)
        and not is_extendable(positions, len(substring))
    ]
    suffix_array = SuffixArray.of(pa.array(passages), 8)
    occurrences = list(
        map(
            tuple,
            np.stack([suffix_array.passage, suffix_array.offset], axis=1).tolist(),
        )
    )
    repeats = suffix_array.maximal_repeats(suffix_array.passage)
    assert sorted(
        (repeat.length, sorted(occurrences[repeat.start : repeat.end]))
        for repeat in repeats
    ) == sorted(expected)
