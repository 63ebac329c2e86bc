import math
import random
from collections import Counter

import pytest

from openbell.llm import plans
from openbell.llm.cross_entropy import (
    NgramSettings,
    fit_models,
    score_corpus,
    score_new_documents,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    add_clashing_columns,
)


class ReferenceModels:
    """Dictionary-based reference implementation of the target and background n-gram models."""

    def __init__(self, rows, settings):
        self.settings = settings
        self.vocabulary = {word for _, text, _ in rows for word in self.words(text)}
        self.target = self.count(text for _, text, lang in rows if lang == "en")
        self.background = self.count(text for _, text, _ in rows)

    @staticmethod
    def words(text):
        return (text or "").encode().split()

    def events(self, text):
        """Return each token's (context, token) pairs, one per context length."""
        order = self.settings.order
        padded = ("<>",) * order + (*self.words(text), "<>")
        positions = range(order, len(padded))
        return [
            [(padded[i - n : i], padded[i]) for n in range(order)] for i in positions
        ]

    def count(self, texts):
        pairs = [
            pair for text in texts for ngrams in self.events(text) for pair in ngrams
        ]
        return Counter(pairs) + Counter((context, None) for context, _ in pairs)

    def loss(self, text, counts, scale, leave_one_out):
        doc_counts = self.count([text] * leave_one_out)
        bits = []
        n_symbols = len(self.vocabulary) + 2
        unigram_prior = self.settings.word_prior * n_symbols
        ngram_prior = self.settings.prior
        for ngrams in self.events(text):
            probability = 1 / n_symbols
            for context, word in ngrams:
                prior = scale * (ngram_prior if context else unigram_prior)
                count, total = (
                    counts[context, w] - doc_counts[context, w] for w in (word, None)
                )
                probability = (count + prior * probability) / (total + prior)
            bits.append(-math.log2(probability))
        return math.fsum(bits) / len(bits)

    def score(self, text, in_target=False, in_background=False):
        ratio = self.background[(), None] / max(self.target[(), None], 1)
        target_loss = self.loss(text, self.target, 1, in_target)
        background_loss = self.loss(text, self.background, ratio, in_background)
        return (
            len(self.words(text)) + 1,
            target_loss,
            background_loss,
            target_loss - background_loss,
        )


@pytest.mark.parametrize(("order", "max_broadcast"), [(1, 0), (2, 10**6), (5, 40)])
def test_scores_match_reference_models(spark, order, max_broadcast):
    rng = random.Random(0)
    settings = NgramSettings(order, prior=3.0)
    rows = [(i, generate_text(rng, rng.randrange(40), 15), "en") for i in range(20)]
    rows += [
        (i, generate_text(rng, rng.randrange(40), 30), "de") for i in range(20, 40)
    ]
    rows += [*rows[:2], *((None, text, None) for text in EDGE_CASE_TEXTS)]
    docs = add_clashing_columns(make_dataframe(spark, rows)).repartition(5)
    models = fit_models(
        docs, docs.filter("lang = 'en' OR doc_id IS NULL"), settings, max_broadcast
    )
    assert len(models.common.value.key) <= max_broadcast

    reference = ReferenceModels(rows, settings)
    expected = [
        (i, lang == "en", *reference.score(text, lang == "en", True))
        for i, text, lang in rows
    ]
    assert_same_rows(score_corpus(models).collect(), expected)
    unseen = [(1, generate_text(rng, 300, 15)), (2, "never seen"), (3, None)]
    scored_df = score_new_documents(make_dataframe(spark, unseen), models)
    assert_same_rows(
        scored_df.collect(), [(i, *reference.score(text)) for i, text in unseen]
    )


def test_large_vocabulary_has_no_collisions(spark):
    target_text, other_text = (
        " ".join(f"{prefix}{i}" for i in range(70_000)) for prefix in "ab"
    )
    docs = make_dataframe(spark, enumerate([target_text, other_text]))
    models = fit_models(docs, docs.filter("doc_id = 0"), max_broadcast=100)
    assert models.target.n_symbols == models.background.n_symbols == 140_002
    scored_df = score_new_documents(
        make_dataframe(spark, enumerate(["a69999", "b69999"])), models
    )
    in_domain, out_of_domain = sorted(scored_df.collect())
    assert in_domain.score < 0 < out_of_domain.score


def test_handles_empty_target_and_empty_corpus(spark):
    docs = make_dataframe(spark, [(1, "some words"), (2, "more")])
    scored_df = score_corpus(fit_models(docs, docs.limit(0)))
    assert [row.target_loss for row in scored_df.collect()] == pytest.approx(
        [math.log2(5)] * 2
    )
    empty_models = fit_models(docs.limit(0), docs)
    assert score_corpus(empty_models).collect() == []
    assert [row.score for row in score_new_documents(docs, empty_models).collect()] == [
        0.0,
        0.0,
    ]


def test_low_quality_documents_score_worse(spark, data_dir):
    labels = plans.read_corpus_table(spark, data_dir, "labels")
    rows = plans.score_cross_entropy(spark, data_dir).join(labels, "doc_id").collect()
    low_quality, high_quality = (
        [row.score for row in rows if row.quality == label] for label in (0, 1)
    )
    assert sum(a > b for a in low_quality for b in high_quality) > 0.9 * len(
        low_quality
    ) * len(high_quality)
