"""Column expressions for money, number formats, dates, text and national ids.

All of them use Spark's built-in functions, so they run in generated JVM code.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value
