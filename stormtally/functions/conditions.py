"""The 16 weather conditions and the two rule sets that classify them.

A condition is either a weather flag, the none-of-the-flags condition
``clear``, or a band of daily mean visibility (miles) or temperature
(degrees F).  Bands are generated from a small spec, so the batch and
streaming rule sets are two presets of the same builder rather than two
hand-written copies.

Semantics shared by every job:

* a NULL or NaN measure falls in no band;
* ``clear`` holds when no flag is true and none is NULL;
* every condition column is a non-null boolean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")

VISIBILITY_BANDS = ("visibility_clean", "visibility_moderate", "visibility_low", "visibility_poor")
TEMPERATURE_BANDS = ("temp_very_cold", "temp_cold", "temp_chilly", "temp_warm", "temp_hot")
BANDS = VISIBILITY_BANDS + TEMPERATURE_BANDS

# Display order of the 16 conditions, used for every wide layout and report.
CONDITIONS = ("clear",) + FLAGS + BANDS


@dataclass(frozen=True)
class Band:
    """One band of a measure: ``lo`` and ``hi`` are cut points (None = open)."""

    name: str
    measure: str  # "visibility" or "temperature"
    lo: float | None
    hi: float | None
    closed: str = "left"  # "left": lo <= v < hi; "right": lo < v <= hi


@dataclass(frozen=True)
class RuleSet:
    name: str
    bands: tuple[Band, ...]


def _bands(vis_closed: str, warm_hot_cut: float) -> tuple[Band, ...]:
    # Visibility cut points 2, 10, 30 miles; temperature cut points 32, 50, 65
    # and the warm/hot cut (80 in batch, 75 in streaming) degrees F.
    return (
        Band("visibility_clean", "visibility", 30.0, None, vis_closed),
        Band("visibility_moderate", "visibility", 10.0, 30.0, vis_closed),
        Band("visibility_low", "visibility", 2.0, 10.0, vis_closed),
        Band("visibility_poor", "visibility", None, 2.0, vis_closed),
        Band("temp_very_cold", "temperature", None, 32.0),
        Band("temp_cold", "temperature", 32.0, 50.0),
        Band("temp_chilly", "temperature", 50.0, 65.0),
        Band("temp_warm", "temperature", 65.0, warm_hot_cut),
        Band("temp_hot", "temperature", warm_hot_cut, None),
    )


# Batch rules: left-closed visibility bands, warm/hot cut at 80.
BATCH = RuleSet("batch", _bands("left", 80.0))
# Streaming rules: right-closed visibility bands, warm/hot cut at 75.
SPEED = RuleSet("speed", _bands("right", 75.0))

RULE_SETS = {"batch": BATCH, "speed": SPEED}


def rule_set(rules: RuleSet | str) -> RuleSet:
    return RULE_SETS[rules] if isinstance(rules, str) else rules


def measure(col: Column | str) -> Column:
    """A measure with NaN turned into NULL (NaN sorts above every number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def band_expr(band: Band, value: Column) -> Column:
    tests = []
    if band.lo is not None:
        tests.append(value >= band.lo if band.closed == "left" else value > band.lo)
    if band.hi is not None:
        tests.append(value < band.hi if band.closed == "left" else value <= band.hi)
    test = tests[0]
    for t in tests[1:]:
        test = test & t
    return F.coalesce(test, F.lit(False))


def clear_expr(flags: dict[str, Column]) -> Column:
    """True when no flag is true and none is NULL."""
    any_flag = None
    for c in flags.values():
        any_flag = c if any_flag is None else (any_flag | c)
    return F.coalesce(~any_flag, F.lit(False))


def condition_exprs(rules: RuleSet | str = BATCH, temperature: str | Column = "mean_temperature",
                    visibility: str | Column = "mean_visibility",
                    flags: dict[str, Column] | None = None) -> dict[str, Column]:
    """Non-null boolean expressions for the 16 conditions, in display order."""
    rules = rule_set(rules)
    flag_cols = flags or {f: F.col(f) for f in FLAGS}
    values = {"temperature": measure(temperature), "visibility": measure(visibility)}
    out: dict[str, Column] = {"clear": clear_expr(flag_cols)}
    for f in FLAGS:
        out[f] = F.coalesce(flag_cols[f], F.lit(False))
    for band in rules.bands:
        out[band.name] = band_expr(band, values[band.measure])
    return out


def band_exprs(rules: RuleSet | str = BATCH, temperature: str | Column = "mean_temperature",
               visibility: str | Column = "mean_visibility") -> dict[str, Column]:
    """Only the nine band columns."""
    exprs = condition_exprs(rules, temperature, visibility)
    return {b: exprs[b] for b in BANDS}


def conditions_met(exprs: dict[str, Column]) -> Column:
    """Array of the names of the conditions that hold, in display order."""
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in exprs.items()]),
                    lambda x: x.isNotNull())


def stack_expr(pairs: list[tuple[str, str]], key_name: str, value_names: list[str]) -> str:
    """SQL ``stack`` expression turning wide columns into (key, values...) rows.

    ``pairs`` holds (key literal, column list) where the column list is a comma
    separated list of len(value_names) column names.
    """
    body = ", ".join(f"'{k}', {cols}" for k, cols in pairs)
    names = ", ".join([key_name] + value_names)
    return f"stack({len(pairs)}, {body}) as ({names})"
