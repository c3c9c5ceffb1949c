"""How near words are joined."""

import pytest

pytest.importorskip("spendgrid.llm.spelling")

from spendgrid.llm.spelling import near_words


def test_signatures_of_a_small_table_of_words_are_not_broadcast(spark):
    words = spark.sql("SELECT explode(array('letter', 'latter', 'winter')) AS word, 3L AS n")
    near = near_words(words)
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
    assert [(r["a"], r["b"]) for r in near.collect()] == [("latter", "letter")]
