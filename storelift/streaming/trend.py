"""Per-chain weekly sales totals kept current as lake rows are loaded, late loads included.

Each micro-batch writes its partial sums and its distinct (chain, week,
store) and (chain, week, product) keys under its own batch number; a retried
batch replaces only the partials it wrote itself, so nothing is counted twice. The result
combines the partials: sums add up, distinct counts count the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.functions.numeric import money


def _write_partials(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("retailer", "week").agg(
            F.sum(money("sales_dollars")).alias("sales_dollars"),
            F.sum(F.coalesce(F.col("sales_units"), F.lit(0.0))).alias("sales_units"))
        sums.write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")
        batch.select("retailer", "week", "store_id").filter(F.col("store_id").isNotNull()).distinct() \
            .write.mode("overwrite").parquet(f"{out_dir}/stores/batch={batch_id}")
        batch.select("retailer", "week", "product").filter(F.col("product").isNotNull()).distinct() \
            .write.mode("overwrite").parquet(f"{out_dir}/products/batch={batch_id}")

    return write


def start_weekly_trend(lake_rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start maintaining weekly totals from a stream of lake rows."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (lake_rows.writeStream.foreachBatch(_write_partials(out_dir)).trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir).start())


def read_weekly_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-chain weekly totals."""
    sums = (spark.read.parquet(f"{out_dir}/sums").groupBy("retailer", "week")
            .agg(F.sum("sales_dollars").cast("double").alias("sales_dollars"), F.sum("sales_units").alias("sales_units")))
    stores = (spark.read.parquet(f"{out_dir}/stores").select("retailer", "week", "store_id").distinct()
              .groupBy("retailer", "week").agg(F.count("*").alias("stores")))
    products = (spark.read.parquet(f"{out_dir}/products").select("retailer", "week", "product").distinct()
                .groupBy("retailer", "week").agg(F.count("*").alias("products")))
    return (sums.join(stores, ["retailer", "week"], "left").join(products, ["retailer", "week"], "left")
            .select("retailer", "week", "sales_dollars", "sales_units",
                    F.coalesce("stores", F.lit(0)).alias("stores"), F.coalesce("products", F.lit(0)).alias("products")))
