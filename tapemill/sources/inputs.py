"""Read the input tables, each stored as one Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.schemas import INPUT_TABLES, Schema, to_ddl


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table is missing."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        get_input_path(data_dir, table_name)
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
