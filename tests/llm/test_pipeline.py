import random
from contextlib import nullcontext

import pytest

import corpus_pipeline
from openbell.llm import cross_entropy, plans
from openbell.llm.__main__ import main
from openbell.sources import files
from openbell.sources.files import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_clashing_columns,
    apply_random_edits,
    write_corpus,
)
from tests.test_lost_executor import assert_recovers_from_shuffle_loss


def write_synthetic_corpus(data_dir) -> str:
    """Write a corpus with known documents for each filter stage to remove.

    IDs 0-99 are clean, 100-139 are low quality, 200-219 are exact or near duplicates,
    300-304 contain benchmark contamination, and 400 onward are edge cases.
    """
    rng = random.Random(0)
    boilerplate = generate_text(rng, 55)
    benchmark_items = [generate_text(rng, 30) for _ in range(5)]
    texts = {
        i: generate_text(rng, 120) + f"\n{boilerplate}" * (i % 3 == 0)
        for i in range(100)
    }
    texts |= {i: generate_text(rng, 120).replace(" ", " | ") for i in range(100, 140)}
    texts |= {
        200 + i: apply_random_edits(rng, texts[i][:-1], i % 3) + "." for i in range(20)
    }
    texts |= {
        300 + i: f"{apply_random_edits(rng, item, i)} {generate_text(rng, 90)}"
        for i, item in enumerate(benchmark_items)
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    return write_corpus(
        data_dir,
        documents=[
            (i, texts[i], ("en", "de", None)[i % 3], f"src{i % 20}") for i in texts
        ],
        labels=[(i, int(i < 100), 0) for i in range(140)],
        benchmark=enumerate(benchmark_items),
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    docs = add_clashing_columns(plans.read_corpus_table(spark, data_dir))
    docs = docs.union(docs.filter("doc_id < 3"))
    expected = {*range(100), *range(200, 220), *range(300, 305)}
    *filters, (_, mix) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, (range(100, 140), range(200, 220), range(300, 305))
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        expected -= set(dropped_ids)
        assert {
            row.doc_id for row in filtered_df.filter("doc_id < 400").collect()
        } == expected
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df

    columns = ["doc_id", "text", "epoch", "tokens_taken"]
    mixed_rows = mix(spark, docs, data_dir).select(*columns).collect()
    n_words = sum(len((row.text or "").encode().split()) for row in docs.collect())
    assert sum(row.tokens_taken for row in mixed_rows) == int(0.9 * n_words)
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select(*columns).collect(), mixed_rows
    )


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, documents=[(i, "text") for i in range(4)])
    out_dir = f"{tmp_path}/out"

    def make_filter(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    failing_stage = make_filter("raise_error(concat('stopped at ', doc_id)) IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_filter("doc_id > 0")), ("b", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped at"):
        corpus_pipeline.run_resumable(spark, data_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", failing_stage), ("b", make_filter("doc_id < 3"))],
    )
    resumed_df = corpus_pipeline.run_resumable(spark, data_dir, out_dir)
    assert sorted(row.doc_id for row in resumed_df.collect()) == [1, 2]


def test_scoring_recovers_from_lost_shuffle_output(spark, data_dir, monkeypatch):
    docs = plans.read_corpus_table(spark, data_dir)
    models = cross_entropy.fit_models(docs, docs.filter("lang = 'en'"))

    def materialize_after_shuffle_loss(scores_df):
        assert_recovers_from_shuffle_loss(spark, scores_df)
        return materialize(scores_df)

    # Disable early cleanup: shuffle files must outlive the first collect to simulate their loss.
    monkeypatch.setattr(files, "early_shuffle_cleanup", nullcontext)
    monkeypatch.setattr(cross_entropy, "materialize", materialize_after_shuffle_loss)
    assert cross_entropy.score_corpus(models).count() == docs.count()


@pytest.mark.parametrize("plan", ["filter_urls", "fingerprint_documents"])
def test_plan_runs_from_cli(spark, tmp_path, plan):
    data_dir = write_corpus(
        tmp_path, documents=[(7, "text")], pages=[(7, "http://a.org/", "")]
    )
    main([plan, "--data", data_dir, "--out", f"{tmp_path}/result"])
    assert [row[0] for row in spark.read.parquet(f"{tmp_path}/result").collect()] == [7]
