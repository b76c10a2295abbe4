import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.documents import read_table
from tillstream.llm.pu_learning import Examples, corrected_risks, fit_weights, sigmoid
from tillstream.llm.toxicity import TrainingConfig, estimate_class_prior, train_toxicity
from tillstream.session import create_small_df

# Made-up words used as placeholders for insults.
INSULTS = ["snarf", "Blorgish", "blorging", "GRUMBO"]


def make_examples(*feature_counts):
    features, counts = zip(*feature_counts)
    return Examples.from_counts(
        pa.table(
            {"features": pa.array(features, pa.list_(pa.int64())), "count": counts}
        )
    )


def ids(spark, doc_ids):
    return create_small_df(spark, zip(doc_ids), "doc_id bigint")


def test_corrected_risk_matches_negative_class_risk():
    positives = make_examples(([0], 15), ([0, 1], 5))
    negatives = make_examples(([], 60), ([1], 20))
    unlabelled = make_examples(([0], 15), ([0, 1], 5), ([], 60), ([1], 20))
    weights = np.array([1.5, 0.4, -1.0])
    risks = corrected_risks(positives, unlabelled, weights, prior=0.2)
    assert risks[1][0] == pytest.approx(
        0.8 * negatives.shares @ sigmoid(negatives.margins(weights))
    )
    for index, perturbation in enumerate(1e-6 * np.eye(3)):
        for (risk, gradient), (perturbed_risk, _) in zip(
            risks, corrected_risks(positives, unlabelled, weights + perturbation, 0.2)
        ):
            assert (perturbed_risk - risk) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_clipping_prevents_divergence_when_risk_estimate_is_negative():
    positives = make_examples(([0], 10))
    unlabelled = make_examples(([0], 10), ([], 90))
    weights = fit_weights(positives, unlabelled, size=1, prior=0.2, penalty=1e-3)
    assert sigmoid(weights[1]) < 0.5 < sigmoid(weights.sum()) and weights[0] < 15


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(40, cues_per_pass=200, bag_documents=200)],
)
def test_detects_unlabelled_toxic_documents(spark, training):
    rng = random.Random(0)
    texts = [
        generate_text(40, doc_id)
        + (f" {rng.choice(INSULTS)}!" if doc_id % 10 == 0 else "")
        for doc_id in range(1500)
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, texts))
    positive_ids = [*range(0, 1500, 30), 0, 0, None, -5]
    model = train_toxicity(
        docs_df, ids(spark, positive_ids), prior=0.1, training=training
    )
    assert sorted(
        doc_id for doc_id, score in collect_tuples(model.score(docs_df)) if score >= 0.5
    ) == list(range(0, 1500, 10))
    unseen_scores = dict(
        collect_tuples(
            model.score(
                make_docs_df(
                    spark,
                    [
                        generate_text(50_000) + " snarf",
                        "Blorgified",
                        generate_text(50_000),
                        "",
                        None,
                    ],
                )
            )
        )
    )
    assert (
        min(unseen_scores[0], unseen_scores[1])
        > 0.5
        > unseen_scores[2]
        >= unseen_scores[3]
        == unseen_scores[4]
        > 0
    )


@pytest.mark.parametrize("confirmed", [[], [1, 5]])
def test_edge_case_scores_fall_back_to_prior_with_too_few_positives(spark, confirmed):
    scores = collect_tuples(
        train_toxicity(
            make_edge_case_df(spark), ids(spark, confirmed), prior=0.1
        ).score(make_edge_case_df(spark)),
        "score",
    )
    assert scores == [(pytest.approx(0.1),)] * len(make_edge_case_rows())


def test_handles_empty_inputs(spark):
    prior = estimate_class_prior(create_small_df(spark, [], "toxic int"))
    assert (
        train_toxicity(make_docs_df(spark, []), ids(spark, []), prior)
        .score(make_docs_df(spark, []))
        .isEmpty()
    )


def test_toxicity_scores_query_meets_holdout_f1_without_label_leakage(
    spark, sample_archive, tmp_path
):
    labels = dict(read_rows(sample_archive, "labels", "doc_id", "toxic"))
    scored_rows = sorted(collect_tuples(queries.toxicity_scores(spark, sample_archive)))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scored_rows
    )
    holdout_outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    tp, fn, fp = (
        holdout_outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert 2 * tp / (2 * tp + fn + fp) > 0.7

    read_table(spark, sample_archive, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    flipped_labels_df = read_table(spark, sample_archive, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(collect_tuples(queries.toxicity_scores(spark, str(tmp_path)))) == [
        pytest.approx(row) for row in scored_rows
    ]
