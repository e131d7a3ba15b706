"""A small test for membership in a large table of keys, to spare rows a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def possible_members(keys: DataFrame) -> Callable[..., Column]:
    """A function of columns that is true for every row of ``keys`` and for few others.

    It looks the columns' hash up in an array of 8 MB, whatever the number of keys;
    with 7 million keys about a tenth of the others pass, with very many all do. An
    exact join of the rows that pass gives the rest of the answer.
    """
    place = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(BITS))
    places = keys.select(place(*keys.columns).alias("place"))
    word = F.shiftright("place", 6)
    bit = F.expr("shiftleft(1L, int(place & 63))")
    found = places.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(BITS // 64, "i8")
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(words.view("u8"))

    @F.pandas_udf("boolean")
    def holds(places: pd.Series) -> pd.Series:
        at = places.to_numpy("u8")
        return pd.Series(shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1)

    return lambda *columns: holds(place(*columns))
