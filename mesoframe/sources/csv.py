"""CSV folders of station lines (catalog and roster).

Values must survive a write and a read unchanged: ids stay text, nulls stay
null, empty strings stay empty, and names keep commas, quotes, apostrophes,
surrounding blanks and non-ASCII letters.  Spark trims trailing blanks when
writing CSV unless told not to, so both trims are switched off, quotes are
escaped by doubling (RFC 4180), and the reader declares the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mesoframe.schemas import STATION_COLUMNS, STATION_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_station_csv(df: DataFrame, path: str) -> None:
    """Write station lines as a CSV folder with a header, overwriting."""
    (
        df.select(*STATION_COLUMNS)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .csv(path)
    )


# An unquoted empty field is a null; a quoted empty field ("") is an empty
# string.  The reader maps both to its null marker unless quoted empties are
# read as a marker of their own, which is then turned back into "".
_EMPTY_MARKER = "\u0000empty\u0000"


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder of station lines with the declared schema."""
    raw = (
        spark.read.schema(STATION_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    columns = []
    for field in STATION_SCHEMA.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, StringType):
            col = F.when(col == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(col)
        columns.append(col.alias(field.name))
    return raw.select(*columns)
