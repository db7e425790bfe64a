"""Readers for the product's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftwise.session import clone_session
from liftwise.sizing import compute_task_settings
from liftwise.sources import schemas
from liftwise.sources.files import Folder

USERS_TABLE = "app_users"
EVENTS_TABLE = "app_events"
PAYMENTS_TABLE = "app_payments"
USER_UPDATES_TABLE = "user_updates"
SHOP_ORDERS_TABLE = "shop_orders"


@dataclass(frozen=True)
class Warehouse:
    """A folder that holds each table as a file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. An explicit schema avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def sized_for(self, *table_names: str) -> "Warehouse":
        """Return a copy whose session scales the task count with the size of the given tables.

        Use for operations that hold about one entry per row, such as deduplicating events by id.
        """
        files = Folder(self.spark, self.folder)
        settings = compute_task_settings(
            self.spark, sum(files.size(f"{name}.parquet") for name in table_names)
        )
        return Warehouse(clone_session(self.spark, settings), self.folder)

    @property
    def users(self) -> DataFrame:
        """One row per registered user; `user_id` is unique and never null."""
        return self.table(USERS_TABLE, schemas.USERS)

    @property
    def events(self) -> DataFrame:
        """One row per event delivery, so `event_id` may contain duplicates."""
        return self.table(EVENTS_TABLE, schemas.DELIVERED_EVENTS)

    @property
    def payments(self) -> DataFrame:
        """One row per ledger entry; refunds are negative."""
        return self.table(PAYMENTS_TABLE, schemas.DELIVERED_PAYMENTS)

    @property
    def user_updates(self) -> DataFrame:
        """One row per delivery of a user update."""
        return self.table(USER_UPDATES_TABLE, schemas.USER_UPDATES)

    @property
    def shop_orders(self) -> DataFrame:
        """One row per order record received from the legacy web shop; returns are negative."""
        return self.table(SHOP_ORDERS_TABLE, schemas.SHOP_ORDERS)

    def raw_lines(self, source: str) -> DataFrame:
        """Read the unparsed CSV export of `users`, `events` or `payments`, one row per line."""
        return self.table(f"{source}_csv_lines", schemas.RAW_LINES)
