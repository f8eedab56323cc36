"""Column expressions that run in the JVM and do not depend on the session time zone or ANSI mode.

Helpers applied to many columns at once take a column name and are written in SQL. Each Column method call makes several
Py4J round trips, and thousands of them would add seconds before a job starts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression, such as JSON parsing, into every filter on its result."""
    return F.explode(F.array(expr))
