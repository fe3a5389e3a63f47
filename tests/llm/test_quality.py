import math
import random

import numpy as np
import pytest

from rentlens.llm import queries
from rentlens.llm.quality import (
    Site,
    add_site_posteriors,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_column_by_key,
    with_conflicting_columns,
)

SCORED_SCHEMA = "n long, host string, path string, log_odds double"


def generate_text(rng: random.Random, is_good: bool) -> str:
    """Generate synthetic prose, deliberately corrupted unless `is_good` is true."""
    words = prose(rng, rng.randint(10, 300))
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return (
        " ".join(words).capitalize() + "." if is_good else rng.choice(corrupted_texts)
    )


def make_crawl_df(spark, rows):
    schema = "doc_id long, text string, url string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def collect_site_posteriors(spark, rows) -> list:
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    return sorted(
        add_site_posteriors(
            spark.createDataFrame(indexed_rows, SCORED_SCHEMA)
        ).collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [(n, generate_text(rng, n % 4), None) for n in range(400)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, None),
        (None, 0),
        (1, 1),
    ]
    return fit_quality(make_crawl_df(spark, rows), labels(spark, label_rows))


def test_posteriors_match_hand_computed_values(spark):
    # Within-host variance is 0.02 and between-host variance is (0.16 - 0.02) / 2, so the prior
    # strength is clamped to its minimum of two documents. The global rate is (2.4 + 1) / (4 + 2).
    evidence = [("a", 0.9), ("a", 0.7), ("b", 0.5), ("b", 0.3), (None, 0.4)]
    rows = collect_site_posteriors(
        spark, [(host, None, math.log(p / (1 - p))) for host, p in evidence]
    )
    global_rate = 3.4 / 6
    priors = [
        (other_prob + 2 * global_rate) / 3 for other_prob in (0.7, 0.9, 0.3, 0.5)
    ] + [global_rate]
    odds = [
        p / (1 - p) * q / (1 - q) * (1 - global_rate) / global_rate
        for (_, p), q in zip(evidence, priors)
    ]
    assert [row.host_posterior for row in rows] == pytest.approx(priors)
    assert [row.score for row in rows] == pytest.approx([x / (1 + x) for x in odds])


def test_site_posteriors_outperform_weak_classifier_and_shrink_sparse_hosts(either):
    rng = np.random.default_rng(12)
    rows = []
    true_labels = []
    for host, size in enumerate([300] + [12] * 60 + [1] * 20):
        host_rate = rng.beta(1, 1)
        for path in "abc"[:size]:
            path_rate = rng.beta(2 * host_rate, 2 * (1 - host_rate))
            for is_good in rng.random(size) < path_rate:
                rows.append(
                    (f"h{host}", path, rng.normal(1.1 if is_good else -1.1, 1.5))
                )
                true_labels.append(is_good)
    scored_rows = collect_site_posteriors(either, rows)
    text_accuracy, combined_accuracy = (
        np.mean(
            [
                (row[column] >= 0.5) == is_good
                for row, is_good in zip(scored_rows, true_labels)
            ]
        )
        for column in ("evidence", "score")
    )
    assert combined_accuracy > text_accuracy + 0.025
    assert all(row.score == pytest.approx(row.evidence) for row in scored_rows[-20:])


def test_identical_site_distributions_leave_scores_unchanged(spark):
    rows = [
        (host, path, log_odds)
        for host in "ab"
        for path in "xy"
        for log_odds in (-2.0, 1.0, 3.0)
    ]
    assert all(
        row.score == pytest.approx(row.evidence)
        for row in collect_site_posteriors(spark, rows)
    )


def test_drop_low_quality_filters_held_out_documents_and_preserves_columns(
    spark, model
):
    rng = random.Random(13)
    rows = [
        (n, generate_text(rng, n % 2), f"http://h{n % 7}.org/p{n % 3}/x")
        for n in range(200)
    ]
    rows += [
        (None, generate_text(rng, False), None),
        (1, generate_text(rng, False), "no url"),
    ]
    rows += [(201, ". ".join(generate_text(rng, True) for _ in range(500)), None)]
    input_df = make_crawl_df(spark, rows)
    filtered_df = drop_low_quality(input_df, model, Site.of_url("url"))
    assert filtered_df.columns == input_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 202, 2))


def test_scores_edge_case_rows(spark, model):
    urls = [None, "", "http://A.org", "http://a.org/x/y?z"]
    rows = [
        (n or None, text, urls[n % 4]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    scored_rows = score_quality(
        make_crawl_df(spark, rows), model, Site.of_url("url")
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {(row.host, row.path) for row in scored_rows} == {
        (None, ""),
        ("a.org", ""),
        ("a.org", "x"),
    }


def test_untrained_model_keeps_all_rows_at_threshold(spark):
    input_df = make_crawl_df(spark, [(1, "text", "http://a/b/"), (2, None, None)])
    site = Site.of_url("url")
    untrained_model = fit_quality(input_df, labels(spark, []))
    assert drop_low_quality(input_df, untrained_model, site).count() == 2
    assert score_quality(make_crawl_df(spark, []), untrained_model, site).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    label_by_id = read_column_by_key(data_dir, "labels", "doc_id", "quality")
    scored_rows = queries.document_quality(spark, data_dir).where("held_out").collect()
    assert (
        np.mean(
            [
                row.kept == label_by_id[row.doc_id]
                for row in scored_rows
                if row.doc_id in label_by_id
            ]
        )
        >= 0.9
    )
