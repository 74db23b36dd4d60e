"""Derive unit attributes from plot numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factories and warehouses occupy an estate's first plots, assigned round-robin to these blocks.
LAST_FACTORY_PLOT = 250
FACTORY_BLOCKS = "ABCDEFGHIJ"
# Plot ranges for each row of shops, as (name, first plot, last plot).
SHOP_ROWS = (("Bizpark", 251, 300), ("Blok K", 301, 316), ("Blok L", 317, 332))


def block_code(plot: Column) -> Column:
    """Return a plot's address, such as `Blok B-1` or `Bizpark-7`, or null if out of range."""
    letter = F.substring(F.lit(FACTORY_BLOCKS), plot % len(FACTORY_BLOCKS) + 1, 1)
    code = F.when(
        plot.between(1, LAST_FACTORY_PLOT),
        F.concat(F.lit("Blok "), letter, F.lit("-"), plot.cast("string")),
    )
    for name, first, last in SHOP_ROWS:
        number = (plot - first + 1).cast("string")
        code = code.when(plot.between(first, last), F.concat(F.lit(f"{name}-"), number))
    return code


def unit_family(plot: Column) -> Column:
    """Classify a plot as `factory` or `shop`."""
    return F.when(plot <= LAST_FACTORY_PLOT, "factory").otherwise("shop")
