"""Pack size extraction from item names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import lenient_pack_kg, pack_kg
from tillroll.plans.spending.purchases import read_item_names


def parse_name_sizes(names: DataFrame) -> DataFrame:
    """Parse each distinct name's pack size with the strict parser (used by the spending table) and the lenient one."""
    name = F.col("item_name")
    return (
        names.select(name)
        .distinct()
        .withColumns({"strict_kg": pack_kg(name), "lenient_kg": lenient_pack_kg(name)})
    )


def pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack sizes from item names, both strictly and leniently (allowing uppercase, spaces and multipacks)."""
    return parse_name_sizes(read_item_names(spark, data_dir))
