"""A probabilistic sketch of any number of 64-bit keys, small enough to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, shiftrightunsigned

_INDEX_BITS = 23
_NUM_CELLS = 1 << _INDEX_BITS
_CELLS_PER_ROW = 1 << 12


class MaxSketch:
    """A fixed 8 MB sketch that gives an upper bound on each key's value (1 to 255), and 0 for most absent keys.

    Like a Bloom filter, it has no false negatives, so it can prefilter rows that cannot match in a join.
    The false positive rate grows with the number of keys.
    """

    def __init__(self, rows: DataFrame, key: Column, value: Column):
        cell_indices = array(
            *(
                shiftrightunsigned(key, shift).bitwiseAND(_NUM_CELLS - 1)
                for shift in (0, _INDEX_BITS)
            )
        )
        cells_df = rows.select(
            explode(cell_indices).alias("cell"), value.alias("value")
        )
        cells_df = cells_df.groupBy("cell").agg(
            (col("cell") * 256 + F.max("value")).cast("int").alias("entry")
        )
        packed_df = cells_df.groupBy(col("cell") % (_NUM_CELLS // _CELLS_PER_ROW)).agg(
            collect_list("entry").alias("row")
        )
        entries = packed_df.toArrow()["row"].combine_chunks().flatten().to_numpy()
        table = np.zeros(_NUM_CELLS, np.uint8)
        table[entries >> 8] = entries & 255
        self._table = rows.sparkSession.sparkContext.broadcast(table)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys that may be in the sketch and the upper bounds on their values."""
        table = self._table.value
        candidate_indices = np.flatnonzero(table.take(keys & (_NUM_CELLS - 1)))
        values = np.minimum(
            *(
                table.take(keys[candidate_indices] >> shift & (_NUM_CELLS - 1))
                for shift in (0, _INDEX_BITS)
            )
        )
        return candidate_indices[values > 0], values[values > 0]
