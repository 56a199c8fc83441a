"""Heavy-commenter summaries with fewer counters than there are commenters."""

import math
from collections import Counter

from pyspark.sql import functions as F

from vidlake.operators.sketches import approx_top_commenters


def test_heavy_commenters_bounds_hold_with_a_small_summary(spark):
    # Made-up comments: a heavy commenter on a third of all rows, some regulars, many one-offs.
    rows = ([("Big Fan",)] * 3000 + [(f"Regular {i % 7}",) for i in range(2100)]
            + [(f"once{i}",) for i in range(4000)])
    df = spark.createDataFrame(rows, "author string").repartition(6)
    support, error = 0.05, 0.04
    got = {r["author_key"]: r["approx_comments"] for r in approx_top_commenters(df, support, error).collect()}
    exact = Counter(a.strip().lower() for (a,) in rows)
    n = len(rows)
    assert all(k in got for k, c in exact.items() if c >= support * n)
    assert all(exact[k] >= (support - error) * n and abs(v - exact[k]) <= error * n for k, v in got.items())
    assert math.ceil(8 / error) < len(exact)
    assert df.select(F.countDistinct("author")).first()[0] == len(exact)
