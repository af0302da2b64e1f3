"""Column functions for character ranges of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 4096


def blocks_of(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, so that ranges of a long text are cut in linear time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of the text behind ``blocks``."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor((end - 1) / BLOCK).cast("int")
    some = F.array_join(F.slice(blocks, first + 1, F.greatest(last - first + 1, F.lit(1))), "")
    return F.when(end > start, F.substring(some, (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")


def join_spans(spans: Column) -> Column:
    """Union of ranges with ``start`` and ``end`` that are sorted by start; a joined range keeps the first one's other fields."""
    none = F.filter(spans, lambda s: F.lit(False))

    def add(joined, s):
        last = F.get(joined, F.size(joined) - 1)
        longer = F.transform(F.slice(joined, F.greatest(F.size(joined), F.lit(1)), F.lit(1)),
                             lambda x: x.withField("end", F.greatest(x["end"], s["end"])))
        return F.when((F.size(joined) > 0) & (s["start"] <= last["end"]),
                      F.concat(F.slice(joined, F.lit(1), F.greatest(F.size(joined) - 1, F.lit(0))), longer)).otherwise(F.concat(joined, F.array(s)))

    return F.aggregate(spans, none, add)
