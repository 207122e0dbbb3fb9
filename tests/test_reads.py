import random

from pyspark.sql import functions as F

from cellworks.operators.reads import count_in_ranges, get_rows
from tests.support import STUDENT_CELLS, cells, frame, rows


def test_hot_key_lookup_returns_full_row_per_request(spark, either_plan):
    requests = [(i, "s1") for i in range(50)] + [
        (50, None),
        (51, "unknown"),
        (52, "s4"),
    ]
    result = get_rows(
        cells(spark, STUDENT_CELLS),
        frame(spark, requests, "request_id BIGINT, row_key STRING"),
    )
    expected = [(i, value) for i in range(50) for value in ("Anna", "Oslo")] + [
        (52, "90")
    ]
    assert rows(result.select("request_id", "value")) == expected


def test_high_fan_out_lookup_is_distributed_across_partitions(spark):
    wide_row = cells(spark, [("guest", "f", str(i), 1, "") for i in range(64)])
    requests = spark.range(20_000).selectExpr("id AS request_id", "'guest' AS row_key")
    partition_counts = (
        get_rows(wide_row, requests).groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts.collect()]
    assert sum(counts) == 64 * 20_000 and max(counts) < sum(counts) / 3


def test_range_counts_match_brute_force(spark, either_plan):
    rng = random.Random(1)

    def random_key():
        return "".join(rng.choices("ab_é😀", k=rng.randint(0, 3)))

    keys = sorted({random_key() for _ in range(60)})
    ranges = [
        (i, *(rng.choice([None, "b", random_key(), random_key()]) for _ in "ab"))
        for i in range(400)
    ]
    expected = []
    for request_id, start, stop in ranges:
        in_range = [
            key for key in keys if key >= (start or "") and (not stop or key < stop)
        ]
        expected.append(
            (
                request_id,
                len(in_range),
                min(in_range, default=None),
                max(in_range, default=None),
            )
        )
    result = count_in_ranges(
        frame(spark, zip(keys), "key STRING"),
        frame(spark, ranges, "request_id BIGINT, start STRING, stop STRING"),
    )
    assert rows(result) == expected
