"""Tests for the approximate pre-filter that removes non-matching rows before a join."""

import pytest

from gatebook.operators.sieve import sieve
from tests.support import to_sorted_rows


@pytest.mark.parametrize("max_blocks, most", [(100, 3000), (1, 20_000)])
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr("gatebook.operators.sieve.MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id % 10 = 0").selectExpr("int(key) AS key")
    candidate_ids, excluded_ids = (
        [n for n, _ in to_sorted_rows(split_df)]
        for split_df in sieve(df, keys_df, ["key"])
    )
    assert set(candidate_ids) >= set(range(0, 20_000, 10))
    assert len(candidate_ids) < most
    assert sorted(candidate_ids + excluded_ids) == list(range(20_000))
