"""An index of stored keys, bucketed by key.

A load that covers many dates and stations compares its keys with much of the table.
Without an index that shuffles every stored key again. The index holds just the keys,
in buckets, so only the load's own rows are dealt out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mesoframe.operators.bucketed import drop_entry, open_bucketed, write_bucketed
from mesoframe.session import path_exists

KEY = ["unique_key"]


@dataclass(frozen=True)
class KeyIndex:
    """The index of one table: its name in the catalog, folder and number of buckets.

    A bucket should hold about 100 MB of keys. Another number of buckets needs a new folder.
    """

    name: str
    path: str
    buckets: int

    def keys(self, stored: DataFrame) -> DataFrame:
        """The keys of ``stored``. The index is built if it is missing or does not hold as
        many, as when a load stopped before it could add its keys."""
        spark = stored.sparkSession
        if path_exists(spark, self.path):
            index = open_bucketed(spark, self.name, self.path, "unique_key STRING", KEY, self.buckets)
            if index.count() == stored.count():
                return index
            drop_entry(spark, self.name)
        return write_bucketed(stored.select(*KEY), self.name, self.path, KEY, self.buckets)

    def add(self, rows: DataFrame) -> None:
        """Add the keys of rows that were appended to the table."""
        write_bucketed(rows.select(*KEY), self.name, self.path, KEY, self.buckets, "append")
