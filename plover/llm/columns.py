"""Names for columns that an operator adds to a caller's table."""

from pyspark.sql import DataFrame


def free_name(name: str, table: DataFrame) -> str:
    """``name``, with underscores after it for as long as ``table`` has a column called that in any letter case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
