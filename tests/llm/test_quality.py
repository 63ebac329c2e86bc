import math
import random
import re
import zlib

import pytest
from pyspark.sql.functions import lit

from openbell.llm import plans
from openbell.llm.quality import (
    Condition,
    RuleEnsemble,
    RuleFitConfig,
    drop_low_quality,
    fit_rules,
    parse_forest_rules,
)
from openbell.llm.text_statistics import STATISTICS, text_statistics
from tests.helpers import plan_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    query,
    add_clashing_columns,
    write_corpus,
)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    labels = [(i, int(rng.random() < 0.7)) for i in range(150)]
    return [
        (i, generate_text(rng, 40).replace(" ", " " if label else " | "))
        for i, label in labels
    ], labels


def test_holdout_predictions_match_labels(spark, data_dir):
    scored_df = plans.score_quality(spark, data_dir)
    rows = scored_df.collect()
    assert all(row.held_out == held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = dict(query(data_dir, "SELECT doc_id, quality FROM labels"))
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
    assert not re.search("Python|Exchange", plan_text(scored_df))


def test_concatenated_high_quality_documents_pass_filter(spark, data_dir):
    high_quality_rows = query(
        data_dir, "SELECT text FROM documents NATURAL JOIN labels WHERE quality = 1"
    )
    long_doc_df = make_dataframe(
        spark, [(0, "\n".join(text for (text,) in high_quality_rows))]
    )
    assert (
        drop_low_quality(long_doc_df, plans.fit_quality_model(spark, data_dir)).count()
        == 1
    )


def test_model_is_independent_of_holdout_labels_and_row_order(spark, tmp_path_factory):
    docs, labels = make_labelled_corpus()
    flipped_labels = [(i, 1 - label if held_out(i) else label) for i, label in labels]
    original_dir = write_corpus(
        tmp_path_factory.mktemp("one"), documents=docs, labels=labels
    )
    modified_dir = write_corpus(
        tmp_path_factory.mktemp("other"), documents=docs[::-1], labels=flipped_labels
    )
    model = plans.fit_quality_model(spark, original_dir)
    assert model.weights
    assert model.weights == pytest.approx(
        plans.fit_quality_model(spark, modified_dir).weights, abs=1e-6
    )


def test_text_statistics_for_short_and_null_text(spark):
    texts = ("No no no.\n\n12 $ words\nNo no no.", None)
    stats, null_stats = (
        spark.range(1).select(*(text_statistics(lit(t)) for t in texts)).first()
    )
    expected = [9, 31 / 9, 3, 2 / 31, 2 / 31, 2 / 31, 1 / 31]
    expected += [math.log(7, 10), 8 / 9, 0, math.log(3, 4), 2 / 3]
    assert stats == pytest.approx(expected)
    assert null_stats == [0] * len(STATISTICS)


def test_parses_one_rule_per_tree_path():
    tree = """  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 1.5E-2)
      Predict: 0.0
     Else (feature 0 > 1.5E-2)
      Predict: 1.0
    Else (feature 0 > 5.0)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0"""
    rules = {" and ".join(map(str, rule)) for rule in parse_forest_rules(tree, "ab")}
    left_rules = {"a <= 5", "a <= 0.015", "a <= 5 and a > 0.015"}
    assert rules == left_rules | {"a > 5", "a > 5 and b <= 2", "a > 5 and b > 2"}


def test_score_sums_weights_of_matching_rules(spark):
    is_long = Condition("n_words", True, 2)
    low_repetition = Condition("stutter_share", False, 0.25)
    model = RuleEnsemble(-2.0, {(is_long,): 0.5, (is_long, low_repetition): 3.0})
    docs_df = make_dataframe(spark, enumerate(["a b", "a a a", "a a b c"]))
    scores = [score for (score,) in docs_df.select(model.score()).collect()]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (-2, -1.5, 1.5)]
    )
    assert [row.doc_id for row in drop_low_quality(docs_df, model).collect()] == [2]
    assert (
        str(model).splitlines()[1] == "+3.000 if n_words > 2 and stutter_share <= 0.25"
    )


def test_fitting_and_scoring_handle_edge_case_rows(spark):
    rows, labels = make_labelled_corpus()
    rows += [*rows[:5], (None, "no id."), *enumerate(EDGE_CASE_TEXTS, 200)]
    edge_case_labels = [
        *labels[:5],
        (None, 1),
        (200, 0),
        (200, 1),
        (201, None),
        (210, 1),
        (999, 0),
    ]
    docs_df = add_clashing_columns(make_dataframe(spark, rows))
    model = fit_rules(
        docs_df,
        add_clashing_columns(
            make_dataframe(spark, labels + edge_case_labels, "labels")
        ),
    )
    assert all(0 < score < 1 for (score,) in docs_df.select(model.score()).collect())
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    high_quality_ids = {i for i, label in labels if label}
    assert {
        row.doc_id for row in filtered_df.filter("doc_id < 200").collect()
    } == high_quality_ids


def test_score_falls_back_to_base_rate_without_both_classes(spark):
    docs_df = make_dataframe(spark, [(i, "text") for i in range(9)])
    positive_labels_df = make_dataframe(spark, [(i, 1) for i in range(9)], "labels")
    single_class_model = fit_rules(
        docs_df, positive_labels_df, fitting=RuleFitConfig(max_examples=3)
    )
    empty_model = fit_rules(docs_df.limit(0), positive_labels_df)
    assert docs_df.select(
        single_class_model.score(), empty_model.score()
    ).first() == pytest.approx((0.8, 0.5))
