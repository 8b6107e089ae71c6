from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from phonelog.operators.ordering import with_position


def test_positions_equal_a_plain_sort(spark):
    pick = random.Random(2)
    # Half of the rows share one key.
    rows = [(i, pick.choice(["", "a", "é", "hot", "hot", "hot"]), pick.randint(-5, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key string, n long")
    in_order = [r[0] for r in sorted(rows, key=lambda r: (r[1].encode(), -r[2], r[0]))]
    for partitions in ("1", "7", "40"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = with_position(df.repartition(3), [F.col("key"), -F.col("n"), F.col("id")]).collect()
            groups = with_position(df, [F.col("id")], within=["key"], name="place").collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        assert [r.id for r in sorted(got, key=lambda r: r.position)] == in_order
        assert sorted(r.position for r in got) == list(range(1, 3001))
        for key in {r[1] for r in rows}:
            assert [r.place for r in sorted(groups) if r.key == key] == list(range(1, sum(r[1] == key for r in rows) + 1))
    assert with_position(df.limit(0), [F.col("id")]).count() == 0
