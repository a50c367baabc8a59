"""Build a table folder whose rows arrive as several files, one micro-batch each."""

from __future__ import annotations

import glob
import os
import shutil
import time

from pyspark.sql import Window
from pyspark.sql import functions as F


def split_table(spark, src_dir: str, name: str, dest_dir: str, parts: int, order_col: str,
                reverse: bool = False) -> None:
    """Write ``name`` into ``dest_dir/name.parquet/`` as ``parts`` files cut by
    ``order_col`` rank, with modification times in that order (or reversed)."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    target = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    order = list(range(1, parts + 1))
    if reverse:
        order.reverse()
    for i, k in enumerate(order):
        tmp = os.path.join(dest_dir, f"_tmp_{name}_{k}")
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("overwrite").parquet(tmp)
        part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
        out = os.path.join(target, f"part-{i:05d}.parquet")
        shutil.copyfile(part, out)
        stamp = time.time() - 1000 + i * 10
        os.utime(out, (stamp, stamp))
