"""Small lookup tables embedded in the query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal from JSON. Spark constant-folds it once; ``lit`` would need one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
