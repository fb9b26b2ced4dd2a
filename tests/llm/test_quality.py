"""Tests for the quality classifier, using clean and corrupted synthetic prose."""

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm import quality
from scorelake.llm.quality import QualityModel, extract_features, featurize_documents
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, generate_prose


def text_of(doc_id: int) -> str:
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    text = generate_prose(doc_id, 40 + doc_id % 300)
    words = text.split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 30)),
    ]
    return text if doc_id % 4 else corrupted_texts[doc_id % 3]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "_squared_errors", lambda *_: -np.arange(len(quality.SHRINKAGE_GRID))
    )
    pooled_weight, identity_weight = quality.SHRINKAGE_GRID[-1]
    rng = np.random.default_rng(0)
    is_positive = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, len(quality.FEATURE_NAMES))) * (1 + is_positive[:, None])
        + is_positive[:, None]
    )
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), ["doc_id", "statistics"]
    )
    model = QualityModel.fit(
        features_df,
        create_labels_df(spark, enumerate(is_positive.astype(int).tolist())),
    )

    samples_by_class = features[~is_positive], features[is_positive]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ) / len(features)
    densities = []
    for samples in samples_by_class:
        blended_cov = (1 - pooled_weight) * np.cov(
            samples.T, bias=True
        ) + pooled_weight * pooled_cov
        shrunk_cov = (1 - identity_weight) * blended_cov + identity_weight * np.diag(
            features.var(axis=0)
        )
        centered = features - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(
            axis=1
        )
        densities.append(
            len(samples)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.scores(features) == pytest.approx(densities[1] / sum(densities))


def test_classifies_held_out_documents(spark):
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(600)]
    edge_case_rows = [
        (600, None),
        (601, ""),
        (602, generate_prose(1, 150_000)),
        (None, text_of(1)),
        rows[1],
    ]
    docs_df = documents(spark, rows + edge_case_rows, "score", "statistics", "quality")
    labels = [(doc_id, min(doc_id % 4, 1)) for doc_id in range(300)]
    labels += [labels[0], (1, None), (2, 7), (None, 0), (9999, 0)]
    model = QualityModel.fit(
        featurize_documents(docs_df), create_labels_df(spark, labels)
    )

    scores = collect_sorted_rows(
        model.score(featurize_documents(docs_df)), "doc_id", "score"
    )
    assert len(scores) == 605 and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[600] == scores[601] and scores[None] == scores[1]
    assert all(
        (scores[doc_id] >= 0.7) == bool(doc_id % 4) for doc_id in range(300, 600)
    )
    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert {row["doc_id"] for row in accepted_df.collect()} == {
        doc_id for doc_id in scores if scores[doc_id] >= 0.7
    }


def test_features_use_full_text_and_are_independent_of_batch():
    texts = [generate_prose(1, 5000), generate_prose(1, 5000) + " END!!", None]
    batch_features = extract_features(pa.array(texts))
    assert (batch_features[0] != batch_features[1]).any()
    for text, features in zip(texts, batch_features):
        assert (extract_features(pa.array([text], pa.string()))[0] == features).all()


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(1, 0)], 0), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    features_df = featurize_documents(documents(spark, [(1, "same"), (2, "same")]))
    model = QualityModel.fit(features_df, create_labels_df(spark, labels))
    assert (
        collect_sorted_rows(model.score(features_df), "score")
        == [(pytest.approx(score),)] * 2
    )
    assert model.accepted(documents(spark, [])).isEmpty()
