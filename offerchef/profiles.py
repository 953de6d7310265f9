"""Market profiles: everything that differs between markets, as data.

A profile names the market's customer column in its offer files, whether baskets
keep only food departments, the prompt texts and the published table name. The
profile table holds one row per market, so it is read to the driver as
configuration; all table data stays in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MarketProfile:
    opco: str
    customer_column: str
    food_filter: bool
    language: str
    system_text: str
    user_template: str
    n_extra: int
    recipe_table: str


def load_profiles(profiles: DataFrame) -> dict[str, MarketProfile]:
    """Read the profile table into a dict keyed by market."""
    out: dict[str, MarketProfile] = {}
    for r in profiles.collect():
        if r["opco"] in out:
            raise ValueError(f"market {r['opco']!r} has two profiles")
        out[r["opco"]] = MarketProfile(
            opco=r["opco"],
            customer_column=r["customer_column"],
            food_filter=bool(r["food_filter"]),
            language=r["language"],
            system_text=r["system_text"],
            user_template=r["user_template"],
            n_extra=int(r["n_extra"]),
            recipe_table=r["recipe_table"],
        )
    return out


def profile_for(profiles: dict[str, MarketProfile], opco: str) -> MarketProfile:
    try:
        return profiles[opco]
    except KeyError:
        raise KeyError(f"no market profile for {opco!r}") from None


def customer_columns(profiles: dict[str, MarketProfile]) -> list[str]:
    """All customer column names used by any market, in a stable order."""
    return sorted({p.customer_column for p in profiles.values()})


def customer_key(profiles: dict[str, MarketProfile], opco_col: str = "opco") -> Column:
    """The value of the row's own market customer column (NULL for unknown markets)."""
    expr = None
    for p in sorted(profiles.values(), key=lambda p: p.opco):
        cond = F.col(opco_col) == F.lit(p.opco)
        val = F.col(p.customer_column)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None).cast("string")


def foreign_key_present(profiles: dict[str, MarketProfile], opco_col: str = "opco") -> Column:
    """True when any other market's customer column is filled on the row."""
    expr = None
    cols = customer_columns(profiles)
    for p in sorted(profiles.values(), key=lambda p: p.opco):
        others = [c for c in cols if c != p.customer_column]
        present = F.lit(False)
        for c in others:
            present = present | F.col(c).isNotNull()
        cond = F.col(opco_col) == F.lit(p.opco)
        expr = F.when(cond, present) if expr is None else expr.when(cond, present)
    return expr if expr is not None else F.lit(False)


def food_filter_markets(profiles: dict[str, MarketProfile]) -> list[str]:
    return sorted(p.opco for p in profiles.values() if p.food_filter)


def applies_food_filter(profiles: dict[str, MarketProfile], opco_col: str = "opco") -> Column:
    markets = food_filter_markets(profiles)
    if not markets:
        return F.lit(False)
    return F.col(opco_col).isin(markets)


def profiles_frame(spark, profiles: dict[str, MarketProfile]) -> DataFrame:
    """The profiles as a small DataFrame (for joins that add prompt settings)."""
    rows = [
        (p.opco, p.customer_column, p.food_filter, p.language, p.system_text,
         p.user_template, p.n_extra, p.recipe_table)
        for p in sorted(profiles.values(), key=lambda p: p.opco)
    ]
    return spark.createDataFrame(
        rows,
        "opco string, customer_column string, food_filter boolean, language string, "
        "system_text string, user_template string, n_extra int, recipe_table string",
    )
