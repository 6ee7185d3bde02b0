"""Tests for upserting into a table with unique keys. All test data is synthetic."""

import pytest

from tests.comparing import assert_same_rows, plan_of
from tillframe.operators.merging import upsert


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_upsert_with_unique_keys_skips_deduplication(request, session):
    spark = request.getfixturevalue(session)
    target = spark.sql(
        "SELECT * FROM VALUES (1, ''), (2, 'old'), (NULL, 'old') AS stored(id, text)"
    )
    changes = spark.sql(
        "SELECT * FROM VALUES (2, NULL), (3, 'new'), (NULL, 'new') AS changes(id, text)"
    )
    merged = upsert(target, changes, ["id"], unique=True)
    assert "Aggregate" not in plan_of(merged)
    assert_same_rows(
        merged,
        [(1, "", "kept"), (None, "old", "kept"), (2, None, "updated")]
        + [(3, "new", "inserted"), (None, "new", "inserted")],
    )
