"""Input and output helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators.revenue import user_revenue
from liftwise.sources.scratch import scratch_folder
from liftwise.sources.versioned import VersionedFolder
from liftwise.sources.warehouse import Warehouse


def read_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Read users from the warehouse with their exact total revenue."""
    warehouse = Warehouse(spark, folder)
    return user_revenue(warehouse.users, warehouse.payments)


def create_output_folder(spark: SparkSession, purpose: str) -> VersionedFolder:
    """Create an empty versioned output folder on the cluster's shared storage."""
    return VersionedFolder(spark, scratch_folder(spark, purpose))
