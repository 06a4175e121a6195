"""Cargo-capacity arithmetic and tonnage classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Barrels per cubic metre.
BARRELS_PER_M3 = 6.28981
# Tonnes-per-barrel factors of a light and a heavy cargo grade.
CARGO_GRADES = [("gasoline", 0.11), ("fuel_oil", 0.16)]


def dwt_to_barrels(dwt: Column, density: float = 0.85, cargo_fraction: float = 1.0) -> Column:
    """Tonnes of cargo / density (t per m3) * barrels per m3; null for density <= 0."""
    cargo = dwt * F.lit(cargo_fraction)
    if density <= 0:
        return F.lit(None).cast("double")
    return cargo / F.lit(density) * F.lit(BARRELS_PER_M3)


def tonnes_to_barrels(tonnes: Column, factor: Column) -> Column:
    """Tonnes / a tonnes-per-barrel factor."""
    return F.try_divide(tonnes, factor)
