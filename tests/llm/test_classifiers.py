from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col

from shopsignals.llm.quality import (
    SIGNALS,
    QualityModel,
    filter_by_quality,
    score_quality,
    extract_host_and_path,
    train_quality_model,
)
from shopsignals.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)
from shopsignals.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    sorted_tuples,
    with_conflicting_columns,
    words,
)


def url_columns() -> dict:
    return {"host": col("host"), "path": col("path")}


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs = make_documents_df(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 0), (4, 1), (5, 7), (6, 1), (None, 1)],
    )
    assert sorted_tuples(
        sample_labelled_documents(docs, labels, "toxic", "doc_id", "text", 9).collect()
    ) == [(1, 1.0, "a"), (2, 0.0, "")]
    assert (
        sample_labelled_documents(docs, labels, "toxic", "doc_id", "text", 1).count()
        == 1
    )


def test_counterfactuals_swap_whole_terms_within_category(spark):
    docs = make_documents_df(
        spark, [(1, "The cat saw a CAT. Concatenate! Red cat\nnothing")]
    )
    assert sorted_tuples(
        generate_counterfactuals(
            docs, [("cat", "dog"), ("red", "blue"), ("saw",)]
        ).collect()
    ) == sorted_tuples(
        [
            ("the cat saw a cat", "the dog saw a dog"),
            (" red cat", " blue cat"),
            (" red cat", " red dog"),
        ]
    )


def test_counterfactual_pairing_prevents_flagging_neutral_identity_mentions(spark):
    # Synthetic, deliberately biased sample: one identity term appears in every toxic text and in no other text.
    rng = random.Random(9)
    insults = ["dolt", "oaf", "twit", "dunce", "lout"]
    rows = [
        (
            doc_id,
            " ".join(
                words(rng, 12)
                + ([f"muslim {rng.choice(insults)}"] if doc_id % 4 == 0 else [])
            ),
        )
        for doc_id in range(800)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(800)]
    )
    eval_docs = [
        "my neighbour is Muslim",
        "my neighbour is Hindu",
        "what a “DUNCE”!",
        "kalo " * 20_000 + "oaf twit " * 100,
        "",
        None,
    ]
    eval_docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(eval_docs), (None, eval_docs[2])]),
        "score label",
    )

    def train_and_score(weight: float) -> list[float]:
        model = train_toxicity_model(
            with_conflicting_columns(docs, "label id"), labels, pairing_weight=weight
        )
        return [
            row.score
            for row in score_toxicity(eval_docs, model)
            .orderBy(asc_nulls_last("doc_id"))
            .collect()
        ]

    assert train_and_score(0.0)[0] > 0.5
    mention, other_mention, insult, trailing_insults, empty, null, duplicate = (
        train_and_score(1.0)
    )
    assert mention < 0.05 and abs(mention - other_mention) < 0.01
    assert insult == duplicate > 0.9 and trailing_insults > 0.9 and empty == null < 0.05


@pytest.mark.parametrize("lone_insult_is_toxic", [False, True])
def test_labels_determine_whether_single_insult_makes_long_text_toxic(
    spark, lone_insult_is_toxic
):
    # Synthetic data: 400-word texts with 0, 1 or 12 insults.
    rng = random.Random(11)
    insult_counts = [0, 0, 1, 12]
    rows = [
        (n, " ".join(words(rng, 400) + ["dunce"] * insult_counts[n % 4]))
        for n in range(240)
    ]
    labels = [
        (n, int(insult_counts[n % 4] > (0 if lone_insult_is_toxic else 1)))
        for n in range(240)
    ]
    model = train_toxicity_model(
        make_documents_df(spark, rows),
        make_df(spark, "doc_id long, toxic int", labels[:200]),
    )
    scored = (
        score_toxicity(make_documents_df(spark, rows[200:]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.span == (800 if lone_insult_is_toxic else 50)
    assert [(row.doc_id, int(row.score >= 0.3)) for row in scored] == labels[200:]


@pytest.mark.parametrize("label", [None, 0, 1])
def test_classifiers_handle_missing_or_single_class_labels(spark, label):
    docs = make_df(
        spark,
        "doc_id long, text string, host string, path string",
        [(1, "some words", "a", "b"), (2, None, None, None)],
    )
    labels = make_df(
        spark,
        "doc_id long, toxic int, quality int",
        [(1, label, label), (2, label, label)],
    )
    toxicity_model = train_toxicity_model(docs, labels)
    quality_model = train_quality_model(docs, labels)
    for score in (
        lambda df: score_toxicity(df, toxicity_model),
        lambda df: score_quality(df, quality_model, **url_columns()),
    ):
        assert [np.sign(row.score - 0.5) for row in score(docs).collect()] == [
            {None: 0, 0: -1, 1: 1}[label]
        ] * 2
        assert label is not None or score(docs.limit(0)).isEmpty()


def test_quality_filter_drops_only_low_quality_documents(spark):
    rng = random.Random(10)
    formatters = [" ".join] * 3 + [
        "### ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(sorted(tokens[:4] * 20)),
    ]
    rows = [
        (n, formatters[n % 6](words(rng, rng.randint(20, 300))), f"host{n % 7}", None)
        for n in range(360)
    ]
    rows += [
        (360, " ".join(words(rng, 50_000)), None, "x"),
        rows[300],
        rows[303],
        (None, "### " * 30, "", ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, host string, path string", rows),
        "score logit size",
    )
    model = train_quality_model(
        docs,
        make_df(
            spark, "doc_id long, quality int", [(n, int(n % 6 < 3)) for n in range(180)]
        ),
    )
    filtered_df = filter_by_quality(docs, model, **url_columns())
    assert filtered_df.columns == docs.columns
    assert sorted_tuples(filtered_df.select("doc_id").collect()) == sorted_tuples(
        row[:1] for row in rows if row[0] is None or row[0] % 6 < 3
    )


def test_borderline_texts_follow_site_prior_with_shrinkage_for_small_sites(spark):
    # The model uses word count only: zero words is low quality, one is borderline, three is high quality.
    weights = np.zeros(2 * len(SIGNALS) + 1)
    weights[SIGNALS.index("words")] = 8 / np.log(2)
    model = QualityModel(
        np.full(len(SIGNALS), np.log(2)), np.ones(len(SIGNALS)), weights, 0.0
    )
    sites = {
        ("fine", "a"): (95, 5),
        ("fine", "b"): (90, 10),
        ("fine", "ads"): (10, 30),
        ("spam", "a"): (5, 95),
    }
    sites |= {
        ("spam", "b"): (2, 98),
        ("new", "a"): (0, 1),
        ("fine", "unseen"): (0, 0),
        ("unseen", "a"): (0, 0),
    }
    rows = [
        (0, text, *site)
        for site, (num_good, num_bad) in sites.items()
        for text in ["a b c"] * num_good + [""] * num_bad
    ]
    rows += [(doc_id, "a", *site) for doc_id, site in enumerate(sites, 1)] + [
        (9, "a b c", "spam", "b")
    ]
    scored_df = score_quality(
        make_df(spark, "doc_id long, text string, host string, path string", rows),
        model,
        **url_columns(),
    )
    fine, _, ads, spam, _, new, new_path, new_host, high_quality = (
        scored_df.filter("doc_id > 0").orderBy("doc_id").collect()
    )
    assert fine.text_score == spam.text_score == 0.5
    assert (
        spam.score < 0.1 < ads.score < 0.35 and 0.7 < new_path.score < 0.9 < fine.score
    )
    assert new_path.score == new_path.host_rate
    assert (
        3 * spam.score
        < new.score
        < new_host.score
        == pytest.approx(207 / 450, abs=1e-3)
    )
    assert high_quality.score > 0.95


def test_extracts_host_and_path_from_urls(spark):
    urls = [
        "HTTPS://me@www.Example.com:8080/Blog/2/x?a=/b/",
        "http://example.org/page.html",
        "//example.net?x=/a/",
        "",
        None,
    ]
    actual = (
        make_documents_df(spark, enumerate(urls))
        .orderBy("doc_id")
        .select(*extract_host_and_path(col("text")))
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("example.com", "blog"),
        ("example.org", ""),
        ("example.net", ""),
        ("", ""),
        (None, None),
    ]
