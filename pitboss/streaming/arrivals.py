"""Streaming job that monitors feed replication."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions.clock import MINUTE, utc_day
from pitboss.operators.arrivals import arrival_rates
from pitboss.sources.outputs import Editions
from pitboss.stores.upserts import upsert
from pitboss.streaming.job import FeedJob


class ArrivalRateJob(FeedJob):
    """Counts rows per feed and arrival window. The counts are additive, so late data is never dropped."""

    columns = ("created_at", "synced_at")

    def __init__(
        self, spark: SparkSession, path: str, every: timedelta = 5 * MINUTE
    ) -> None:
        super().__init__(path)
        self.rates = Editions(spark, path, "arrival_day")
        self._every = every

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rates = arrival_rates(batch, self._every).withColumn(
            "arrival_day", utc_day("arrived_from")
        )
        upsert(self.rates, rates, _added_up, batch_id)

    def result(self) -> DataFrame:
        return self.rates.read().drop("arrival_day")


def _added_up(rates: DataFrame) -> DataFrame:
    return rates.groupBy("feed", "arrived_from", "arrival_day").agg(
        F.sum("records").alias("records"),
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
    )
