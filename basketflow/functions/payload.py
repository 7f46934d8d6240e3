"""Debug copy of a source row as JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    # NULL fields stay in the object so the payload shows every landing column.
    "ignoreNullFields": "false",
    # Microsecond precision; the default format stops at milliseconds.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def row_to_json(*cols: str) -> Column:
    """JSON object of the named columns, NULLs included, times with microseconds."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)
