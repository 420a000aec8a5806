"""Money arithmetic. Amounts arrive in copper: 100 copper = 1 silver, 100 silver = 1 gold.

The store keeps whole gold and silver, split the way the original loader did
it: ``gold = floor(c / 10000)`` and ``silver = floor((c / 10000 - gold) * 100)``
in double precision. Floating point makes some multiples of 100 come out one
silver short (12,000 copper gives 1 gold 19 silver); ``exact=True`` splits with
integer arithmetic instead. Prices used for analysis are fractional gold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def copper_gold(copper: Column | str) -> Column:
    """Whole gold in a copper amount."""
    return F.floor(_col(copper).cast("double") / F.lit(10000.0)).cast("int")


def copper_silver(copper: Column | str, exact: bool = False) -> Column:
    """Whole silver left after the gold, as the store computes it (see module doc)."""
    c = _col(copper)
    if exact:
        return F.floor(F.pmod(c.cast("long"), F.lit(10000)) / F.lit(100)).cast("int")
    in_gold = c.cast("double") / F.lit(10000.0)
    return F.floor((in_gold - F.floor(in_gold)) * F.lit(100.0)).cast("int")


def gold_price(gold: Column | str, silver: Column | str) -> Column:
    """Fractional gold from whole gold and silver: ``gold + silver / 100`` in double."""
    return _col(gold).cast("double") + _col(silver).cast("double") / F.lit(100.0)


def copper_price(copper: Column | str, exact: bool = False) -> Column:
    """Fractional gold of a copper amount, after the store's silver split."""
    return gold_price(copper_gold(copper), copper_silver(copper, exact))


def unit_price(buyout_price: Column | str, quantity: Column | str) -> Column:
    """Price of one unit of a stack; null when the quantity is 0 or null."""
    q = _col(quantity)
    return F.when(q != 0, _col(buyout_price) / q.cast("double"))
