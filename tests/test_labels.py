from collections import Counter

import numpy as np

from openbell.plans import features, sql
from tests.helpers import assert_same_rows, query, write_tables
from tests.messy import make_messy_tables

HOLDOUT_SQL = f"""
    WITH labelled AS (
        SELECT symbol, trade_date, close_price / open_price AS ratio,
               (lead(open_price) OVER (PARTITION BY symbol ORDER BY pos) > open_price)::INT AS up
        FROM ({sql.build_statement("parts/known_prices")})
        WHERE open_price > 0 AND close_price > 0
        QUALIFY up IS NOT NULL
    )
    SELECT symbol, trade_date, up, ratio
    FROM labelled
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC)
            <= count(*) OVER (PARTITION BY symbol) // 10
"""


def area_under_curve(rows):
    positive_scores, negative_scores = (
        np.array([row[3] for row in rows if row[2] == label]) for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def test_balancing_keeps_minority_class_and_downsamples_uniformly(spark, any_dir):
    sampled = {tuple(row) for row in features.balance_classes(spark, any_dir).collect()}
    _, labelled = query(
        any_dir,
        f"""SELECT symbol, trade_date, x, next_up,
                   percent_rank() OVER (PARTITION BY symbol, next_up ORDER BY pos) < 0.5
            FROM ({sql.build_statement("parts/daily_features")}) WHERE next_up IS NOT NULL""",
    )
    assert sampled <= {row[:4] for row in labelled}
    counts_before, counts_after = (
        Counter((row[0], row[3]) for row in rows) for rows in (labelled, sampled)
    )
    for symbol, label in counts_before:
        assert counts_after[symbol, label] == min(
            counts_before[symbol, 0], counts_before[symbol, 1]
        )
    dropped_in_first_half = [row[4] for row in labelled if row[:4] not in sampled]
    assert (
        len(dropped_in_first_half) < 200 or 0.4 < np.mean(dropped_in_first_half) < 0.6
    )


def test_balancing_is_independent_of_input_order(spark, messy_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, daily_prices=make_messy_tables()["daily_prices"][::-1]
    )
    assert_same_rows(
        *(
            features.balance_classes(spark, d).collect()
            for d in (messy_dir, reversed_dir)
        )
    )
