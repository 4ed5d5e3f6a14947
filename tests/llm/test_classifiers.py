"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.classifiers.calibration import fit_logistic_regression, sigmoid
from halfstar.llm.classifiers.labels import get_valid_labels
from halfstar.llm.classifiers.quality import QualityModel, extract_features
from halfstar.llm.classifiers.statistics import FEATURE_NAMES, compute_text_features
from halfstar.llm.classifiers.toxicity import ToxicityModel
from halfstar.llm.queries import quality_scores, toxicity_scores
from tests.build import create_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    INSULTS,
    documents,
    generate_toxic_text,
    generate_text,
    read_table,
    write_corpus,
)

LABELS = "doc_id bigint, label int"


def _generate_corrupted_text(seed: int) -> str:
    """Generate text that is deliberately corrupted in one of three ways."""
    text = generate_text(seed, 60 + seed % 50)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text[:60] * 12,
    ][seed % 3]


def _collect_scores(docs_df, score_col) -> list[float]:
    return [row[0] for row in docs_df.select(score_col).collect()]


def test_toxicity_model_generalizes_from_capped_sample_and_scores_full_text(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 6 == 0 else generate_text(n))
        for n in range(600)
    ]
    rows += [(600, None), (None, ""), rows[1]]
    labels_df = documents(
        spark, [(n, int(n % 6 == 0)) for n in range(700)], "doc_id bigint, toxic int"
    )
    labels_df = labels_df.withColumn("label", labels_df.toxic)
    model = ToxicityModel.fit(documents(spark, rows), labels_df, max_rows_per_class=300)

    toxic = [
        *(generate_toxic_text(("new", n)) for n in range(20)),
        f"{generate_text('long', 30_000)} {' '.join(INSULTS).upper()}",
    ]
    clean = [
        *(generate_text(("new", n)) for n in range(20)),
        generate_text("long", 30_000),
        None,
        "",
        "",
        "?!",
    ]
    docs_df = documents(spark, [(None, text) for text in toxic + clean])
    assert [score >= 0.5 for score in _collect_scores(docs_df, model.score())] == [
        True
    ] * len(toxic) + [False] * len(clean)
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("text"), [(text,) for text in clean])


def test_quality_model_generalizes_and_scores_edge_cases(spark):
    rows = [
        (n, generate_text(n, 40 + 3 * n) if n % 4 else _generate_corrupted_text(n))
        for n in range(300)
    ] + [(0, None), (None, "")]
    features_df = documents(spark, rows).withColumn("statistics", extract_features())
    model = QualityModel.fit(
        features_df, create_df(spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS)
    )

    texts = [
        *(generate_text(("new", n), 200) for n in range(10)),
        *map(_generate_corrupted_text, range(1000, 1010)),
        None,
        "",
        "x" * 10**6,
    ]
    scores = _collect_scores(
        documents(spark, [(None, text) for text in texts]),
        model.score(extract_features()),
    )
    assert min(scores[:10]) > 0.7 > max(scores[10:20])
    assert scores[20] == scores[21] and all(0 <= score <= 1 for score in scores)


def test_quality_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    n_features = len(FEATURE_NAMES)
    labels = (np.arange(300) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(300, n_features))
        @ rng.normal(size=(n_features, n_features))
        * (1.2 - 0.2 * labels[:, None])
    )
    features_df = create_df(
        spark, enumerate(features.tolist()), "doc_id bigint, statistics array<double>"
    )
    model = QualityModel.fit(
        features_df,
        create_df(spark, enumerate(labels.tolist()), LABELS),
        pooling=0.3,
        shrinkage=0.2,
    )

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        blended_cov = (
            0.7 * class_covs[label] + 0.3 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(blended_cov) + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (sum(labels == label) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert _collect_scores(features_df, model.score()) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_computes_features_for_short_text():
    features = dict(
        zip(
            FEATURE_NAMES,
            compute_text_features(pa.array(["Go go go go!\n"]))[0],
            strict=True,
        )
    )
    assert np.expm1([features["length"], features["word_length"]]) == pytest.approx(
        [4, 2]
    )
    ratios = (
        np.sin(
            [
                features[name]
                for name in (
                    "upper_case",
                    "symbols",
                    "line_ends",
                    "top_word",
                    "repeated_phrases",
                )
            ]
        )
        ** 2
    )
    assert ratios == pytest.approx([1 / 14, 1 / 14, 1 / 14, 3 / 4, 1 / 4])


def test_empty_training_set_predicts_non_toxic_and_neutral_quality(spark):
    empty_df = documents(spark, [])
    labels_df = create_df(spark, [], LABELS)
    docs_df = documents(spark, [(1, generate_toxic_text(1))])
    assert (
        _collect_scores(docs_df, ToxicityModel.fit(empty_df, labels_df).score())[0]
        < 0.5
    )
    quality_col = QualityModel.fit(
        empty_df.withColumn("statistics", extract_features()), labels_df
    ).score(extract_features())
    assert (
        _collect_scores(docs_df, quality_col) == pytest.approx([0.5])
        and _collect_scores(empty_df, quality_col) == []
    )


def test_drops_conflicting_and_invalid_labels(spark):
    labels_df = create_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0)],
        LABELS,
    )
    assert_rows_equal(get_valid_labels(labels_df), [(1, 1), (5, 0)])


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] - 1)
    assert fit_logistic_regression(features, labels, np.ones(20_000)) == pytest.approx(
        [-1, 2, -1], abs=0.1
    )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [(toxicity_scores, "toxic", 5, 0), (quality_scores, "quality", 4, 2)],
)
def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, n_folds, fold
):
    true_labels = read_table(medium_dir, "labels").to_pandas()
    is_held_out = true_labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )
    flipped_labels = true_labels.assign(
        **{label: true_labels[label].where(~is_held_out, 1 - true_labels[label])}
    )
    rows = [row.values() for row in read_table(medium_dir, "documents").to_pylist()]
    flipped_dir = write_corpus(
        tmp_path, documents=rows, labels=flipped_labels.itertuples(index=False)
    )

    scored, flipped_scored = (
        true_labels.merge(query(spark, data_dir).toPandas())
        for data_dir in (medium_dir, flipped_dir)
    )
    assert list(scored.held_out) == list(is_held_out)
    assert list(scored.score) == pytest.approx(list(flipped_scored.score), abs=1e-6)
    is_correct = (scored.predicted == scored[label])[is_held_out]
    assert (
        is_correct.mean() > 0.93
        and is_correct.groupby(scored[label]).mean().min() > 0.6
    )
