"""Bronze, Silver, staging and Gold derived lazily, in one plan, from raw messages.

Reports that only need a view of the pipeline's layers (and not stored tables)
use this: each layer is a DataFrame built from the one below, so Catalyst can
prune columns and push filters through all of them down to the message scan.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.bronze import parse_messages
from shopstream.operators.cleaning import clean_events
from shopstream.operators.marts import gold_marts
from shopstream.operators.silver import route_all
from shopstream.operators.staging import staging_relations
from shopstream.session import configure, new_work_dir
from shopstream.sources.messages import read_message_tables

SHOP_MESSAGES = "shop_messages"
LATE_MESSAGES = "late_messages"
PRODUCT_CATALOG = "product_catalog"

# What decides an event's Silver table, its day and its revenue.
ROUTING_COLUMNS = ("event_id", "user_id", "event_type", "event_timestamp", "quantity", "price", "order_id",
                   "total_amount", "status")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class Layers:
    """The pipeline's layers over a set of messages, derived on demand."""

    def __init__(self, messages: DataFrame | None = None, run_time: _dt.datetime | None = None,
                 bronze: DataFrame | None = None,
                 share: bool | tuple[str, ...] = False):
        self.messages = messages
        self.run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.share = share
        if bronze is not None:
            self.__dict__["bronze"] = bronze

    @classmethod
    def from_bronze(cls, bronze: DataFrame, run_time: _dt.datetime | None = None) -> "Layers":
        """Layers above an already parsed (for example stored) Bronze table."""
        return cls(None, run_time, bronze=bronze)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    tables: tuple[str, ...] = (SHOP_MESSAGES,),
                    run_time: _dt.datetime | None = None,
                    share: bool | tuple[str, ...] = False) -> "Layers":
        """Layers over the message tables of a folder.

        With ``share``, the cleaned events are written once, as Parquet in the
        session's shared folder, so a report that reads several Silver tables
        parses and deduplicates the messages once instead of once per table.
        Given as column names, only these and the columns that routing needs are
        parsed, shuffled and written; the others are null.
        """
        configure(spark)
        paths = [table_path(data_dir, t) for t in tables]
        return cls(read_message_tables(spark, paths), run_time, share=share)

    @cached_property
    def bronze(self) -> DataFrame:
        return parse_messages(self.messages)

    @cached_property
    def bronze_with_raw(self) -> DataFrame:
        return parse_messages(self.messages, keep_raw=True)

    @cached_property
    def cleaned(self) -> DataFrame:
        cleaned = clean_events(self.bronze)
        if self.share is not False:
            if self.share is not True:
                cleaned = cleaned.select(*(c if c in ROUTING_COLUMNS + self.share else F.lit(None).cast(t).alias(c)
                                           for c, t in cleaned.dtypes))
            path = new_work_dir(cleaned.sparkSession, "cleaned-events")
            cleaned.write.parquet(path)
            cleaned = cleaned.sparkSession.read.schema(cleaned.schema).parquet(path)
        return cleaned

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return route_all(self.cleaned, self.run_time)

    @cached_property
    def staging(self) -> dict[str, DataFrame]:
        return staging_relations(self.silver)

    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        return gold_marts(self.staging)

    @property
    def fct_orders(self) -> DataFrame:
        return self.marts["fct_orders"]


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, PRODUCT_CATALOG))
