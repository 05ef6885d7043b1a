import os

import pyarrow.parquet as pq
import pytest
from quarry.streaming import pool_leaks
from tests.sqlcheck import rows


def _split(src: str, dest: str, name: str, parts: int) -> None:
    """Cut one export into several files, as a log arriving over time."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"{name}-{i:03d}.parquet"))


def test_a_late_lease_corrects_an_earlier_finding(spark, scratch_dir):
    """Made-up leases of one session: the first finding names the only known origin, a late lease is a nearer one."""
    import datetime as dt

    from quarry.sources.schemas import LEASES

    def lease(number, app, minute, requested, at_open, at_close):
        opened = dt.datetime(2024, 1, 1, 0, minute)
        return (number, 9, app, opened, opened, requested, at_open, at_close)

    where = [f"{scratch_dir}/leases", f"{scratch_dir}/findings"]
    batches = [
        [lease(1, "a", 1, 4, 2, 4), lease(4, "d", 9, None, 4, 4)],
        [lease(3, "c", 5, 4, 4, 4)],
        [lease(3, "c", 5, 4, 4, 4)],
        [lease(5, "e", 7, 1, 4, 1)],
    ]
    standing, appended = [], []
    for number, rows_of in enumerate(batches):
        pool_leaks.process_batch(spark.createDataFrame(rows_of, LEASES), number, *where)
        findings = spark.read.schema(pool_leaks.FINDINGS).parquet(where[1])
        standing.append(sorted((r.lease_id, r.origin_lease) for r in pool_leaks.current_leaks(findings).collect()))
        appended.append(findings.count())
    assert standing == [[(4, 1)], [(3, 1), (4, 3)], [(3, 1), (4, 3)], [(3, 1), (5, 3)]]
    assert appended == [1, 3, 3, 5]
