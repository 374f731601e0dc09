"""Reading the passenger tables.

Every table is one Parquet dataset below a folder; the reader keeps Spark's
vectorised scan so that filters and column selections reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "manifest"
MANIFEST_CSV = "manifest_csv"
CSV_DELIVERIES = "csv_deliveries"
VOYAGES = "voyages"
PORTS = "ports"

# The manifest's twelve passenger columns, in table order.
PASSENGER_COLUMNS = [
    "PassengerId",
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
]

# Load metadata that follows the passenger columns in the manifest.
LOAD_COLUMNS = ["VoyageId", "LoadedAt"]

MANIFEST_COLUMNS = PASSENGER_COLUMNS + LOAD_COLUMNS

# Spark types of the passenger columns, as DDL.
PASSENGER_SCHEMA = (
    "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, Age double, "
    "SibSp bigint, Parch bigint, Ticket string, Fare double, Cabin string, Embarked string"
)


# Splits from which an input is large enough to be left as it is, however many cores there are.
FEW_SPLITS = 8


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a DataFrame, spread over the cluster's cores when its files give too few splits.

    Parquet splits at row-group boundaries, so a file written as one row group
    is read by one task and everything before the first shuffle would run on
    one core. Such inputs are spread with a round-robin repartition; inputs
    that already yield enough splits (any large dataset) are left untouched.
    """
    df = spark.read.parquet(table_path(folder, name))
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without a local SparkContext (Spark Connect) plan the scan on the server
        return df
    return df.repartition(cores) if splits < min(cores, FEW_SPLITS) else df


def stream_glob(path: str) -> str:
    """A glob that names exactly one file, so a file stream source can watch a single dataset file."""
    return path[:-1] + "[" + path[-1] + "]"
