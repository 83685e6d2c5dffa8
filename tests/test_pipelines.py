"""File-to-file pipelines give the same rows as the jobs over line tables."""

import os

from pyspark.sql import functions as F

from linework.operators import recommend
from linework.plans import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_files(df, folder, file_col, order_col):
    pdf = df.toPandas().sort_values(order_col)
    os.makedirs(folder)
    for i, (_, part) in enumerate(pdf.groupby(file_col)):
        with open(os.path.join(folder, f"part{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in part["line"]))


def test_user_item_pairs_include_each_item_with_itself(spark):
    prefs = spark.createDataFrame([("u", "a", 1), ("u", "b", 1), ("v", "a", 1)],
                                  "user_id string, item_id string, pref bigint")
    assert _rows(recommend.user_item_pairs(prefs)) == [
        ("u", "a", "a"), ("u", "a", "b"), ("u", "b", "a"), ("u", "b", "b"), ("v", "a", "a")]
