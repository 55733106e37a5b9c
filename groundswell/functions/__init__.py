"""Column expressions and small NumPy helpers that run on executors."""

from pyspark.sql import Column

ColumnOrName = Column | str
