"""The running payment-method count survives a stop and matches the batch answer."""

from __future__ import annotations

import os
import shutil

from tablewright.plans import churn, streams
from tablewright.plans.tables import CHURN_COLUMNS
from tablewright.streaming import ingest as streaming
from tests.helpers import assert_same_rows, duck


def test_payment_churn_stream_matches_batch(spark, odd_dir):
    assert_same_rows(streams.payment_churn_stream(spark, odd_dir), duck(odd_dir, churn.PAYMENT_CHURN_SQL))


def test_restart_counts_each_file_once(spark, odd_dir, tmp_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "churn_accounts.parquet"))
    staged = os.path.join(tmp_dir, "staged")
    rows.repartition(4).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source, out, ckpt = (os.path.join(tmp_dir, n) for n in ("source", "out", "ckpt"))
    os.makedirs(source)
    for batch in (parts[:2], parts[2:]):
        for name in batch:
            shutil.copy(os.path.join(staged, name), os.path.join(source, name))
        streaming.start_payment_churn(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(streaming.latest_snapshot(spark, out), duck(odd_dir, churn.PAYMENT_CHURN_SQL))


def test_small_files_share_a_batch(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing")
    header = ",".join(CHURN_COLUMNS)
    for i in range(12):
        with open(f"{tmp_dir}/landing/{i}.csv", "w") as file:
            file.write(f"{header}\nC{i}{',' * 19},Yes\n")
    query = streaming.start_export_ingest(
        spark, f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/checkpoint", max_bytes_per_trigger=1 << 20
    )
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert spark.read.parquet(f"{tmp_dir}/table").where("Churn = 'Yes'").count() == 12
