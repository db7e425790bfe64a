"""Load the three analysis input tables from a folder of CSV or Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftwise.sources.csv_files import read_csv_by_header, require_columns
from liftwise.sources.files import Folder
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.versioned import VersionedFolder


@dataclass(frozen=True)
class InputFolder:
    """A folder containing the `users`, `events` and `payments` tables, each resolved lazily.

    The lookup order is a published export, a `<name>.csv` file or folder, a `<name>` folder of CSV
    files, `app_<name>.parquet`, then `<name>.parquet`. `multiline` allows line breaks in the quoted
    values of CSV files written by other tools.
    """

    spark: SparkSession
    folder: str
    multiline: bool = False

    def path(self, name: str) -> str:
        """Resolve the path of an input table."""
        export = VersionedFolder(self.spark, self.folder).current()
        if name in export.tables:
            return export.paths(name)[0]
        candidates = [f"{name}.csv", name, f"app_{name}.parquet", f"{name}.parquet"]
        matched_name = next(
            filter(Folder(self.spark, self.folder).contains, candidates), None
        )
        if matched_name is None:
            raise FileNotFoundError(
                f"{self.folder} holds none of {', '.join(candidates)}"
            )
        return f"{self.folder}/{matched_name}"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema, raising if a column is missing."""
        export = VersionedFolder(self.spark, self.folder).current()
        if name in export.tables:
            return export.read(name).select(*ANALYSIS_INPUTS[name].names)
        path = self.path(name)
        schema = ANALYSIS_INPUTS[name]
        if not path.endswith(".parquet"):
            return read_csv_by_header(self.spark, path, schema, self.multiline)
        df = self.spark.read.parquet(path)
        require_columns(path, df.columns, schema)
        return df.select(*(col(field.name).cast(field.dataType) for field in schema))

    def tables(self) -> dict[str, DataFrame]:
        """Return all three input tables, keyed by name."""
        return {name: self.table(name) for name in ANALYSIS_INPUTS}
