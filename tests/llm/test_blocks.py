from __future__ import annotations

import random

import numpy as np
import pytest

from shopsignals.llm import blocks
from shopsignals.llm.arrays import splitmix64
from shopsignals.llm.jaccard import jaccard_join
from shopsignals.llm.repeats import remove_repeats
from tests.llm.corpus import make_documents_df, apply_random_edits, sorted_tuples, words


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(21)
    originals = [words(rng, rng.randint(1, 90)) for _ in range(60)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 1)))
        for _ in range(200)
    ]
    return make_documents_df(spark, enumerate([*texts, None, ""]))


@pytest.mark.parametrize("operator", [jaccard_join, remove_repeats])
def test_two_stage_shuffle_matches_direct_shuffle(docs, operator, monkeypatch):
    expected = sorted_tuples(operator(docs).collect())
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 1)
    assert sorted_tuples(operator(docs, block_bytes=3_000).collect()) == expected


def test_two_stage_shuffle_reduces_messages_per_block(docs, monkeypatch):
    corpus = blocks.DocumentBlocks.of(docs, "doc_id", "text", block_bytes=1_000)

    def max_messages_per_block() -> int:
        responses_df = corpus.look_up(
            lambda _: (np.sort(splitmix64(np.arange(5_000))), {}),
            {},
            lambda starts, block: starts,
        )
        return max(
            count for _, count in responses_df.groupBy("block").count().collect()
        )

    assert max_messages_per_block() == corpus.count > 50
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 50)
    assert max_messages_per_block() <= corpus.count**0.5 + 2
