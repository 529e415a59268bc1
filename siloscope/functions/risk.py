"""Spoilage risk from per-period statistics: rule-based scoring, model features and risk categories."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from siloscope.functions.numbers import finite_or_default, null_if_missing

# Defaults imputed for missing means, in degrees Celsius, % humidity and CO2 ppm.
DEFAULT_TEMPERATURE = 20.0
DEFAULT_HUMIDITY = 50.0
DEFAULT_CO2 = 400.0


class RiskCategory(NamedTuple):
    """A risk band whose minimum probability (inclusive) is ``floor``."""

    floor: float
    label: str
    marker: str
    advice: str


# Risk categories in descending order. Stored records and their clients depend on these labels.
RISK_CATEGORIES = (
    RiskCategory(
        0.8,
        "CRÍTICO",
        "red",
        "Act now: raise aeration and check the moisture of the grain.",
    ),
    RiskCategory(
        0.6, "ALTO", "orange", "Watch the silo continuously and consider aeration."
    ),
    RiskCategory(0.4, "MODERADO", "yellow", "Adjust ventilation if needed."),
    RiskCategory(0.0, "BAIXO", "green", "Conditions are safe."),
)
CRITICAL, HIGH, MODERATE, LOW = (category.label for category in RISK_CATEGORIES)

# Spoilage model features, in feature vector order.
FEATURES = (
    "avg_temperature",
    "avg_humidity",
    "avg_co2_ppm",
    "temp_humidity_interaction",
    "temp_variability",
    "humid_variability",
    "co2_trend",
    "consecutive_high_humidity_periods",
    "temp_elevation_from_safe",
    "critical_zone_duration",
)


def get_category_attribute(probability: Column, attribute: str = "label") -> Column:
    """Return the ``label``, ``marker`` or ``advice`` of a probability's risk category; null for null input."""
    return _first_match(
        [
            (probability >= category.floor, lit(getattr(category, attribute)))
            for category in RISK_CATEGORIES
        ]
    )


def environment_score(
    pct_over_temp: Column, pct_over_hum: Column, std_co2_ppm: Column
) -> Column:
    """Score a silo, with 100 meaning stable and within limits. Not clamped, so volatile CO2 can make it negative."""
    return 100 - (0.3 * pct_over_temp + 0.3 * pct_over_hum + 0.4 * std_co2_ppm / 10)


@dataclass(frozen=True)
class Conditions:
    """The seven statistics used to compute risk, with no missing values."""

    temperature: Column
    humidity: Column
    co2: Column
    temperature_swing: Column
    humidity_swing: Column
    pct_too_warm: Column
    pct_too_damp: Column

    @classmethod
    def of_record(cls) -> Conditions:
        """Build from a period record's columns, imputing missing values. A mean of exactly 0 counts as missing."""
        return cls(
            coalesce(null_if_missing(col("avg_temperature")), lit(DEFAULT_TEMPERATURE)),
            coalesce(null_if_missing(col("avg_humidity")), lit(DEFAULT_HUMIDITY)),
            coalesce(null_if_missing(col("avg_co2_ppm")), lit(DEFAULT_CO2)),
            finite_or_default(col("std_temperature")),
            finite_or_default(col("std_humidity")),
            finite_or_default(col("pct_over_temp")),
            finite_or_default(col("pct_over_hum")),
        )

    def features(self) -> dict[str, Column]:
        """Return the model features. All are computed from a single period, even where the name suggests otherwise."""
        in_critical_zone = (self.temperature > 21) & (self.humidity > 65)
        high_humidity_fraction = self.pct_too_damp / 100
        values = (
            self.temperature,
            self.humidity,
            self.co2,
            (self.temperature / 20) * (self.humidity / 100),
            self.temperature_swing,
            self.humidity_swing,
            _clip_lower(0, (self.co2 - DEFAULT_CO2) / 100),
            high_humidity_fraction,
            _clip_lower(0, self.temperature - 15) / 10,
            when(
                in_critical_zone, (self.pct_too_warm / 100) * high_humidity_fraction
            ).otherwise(0.0),
        )
        return dict(zip(FEATURES, values, strict=True))

    def rule(self) -> tuple[Column, Column]:
        """Return the 1-based number and the probability of the first matching branch of the spoilage rule."""
        temp = self.temperature
        humidity = self.humidity
        temp_std = self.temperature_swing
        # Each branch is (condition, risk, risk cap).
        branches = [
            (
                (temp > 25) & (humidity > 75),
                0.85 + (self.co2 - DEFAULT_CO2) / 1000,
                1.0,
            ),
            (
                (temp > 20) & (humidity > 70),
                0.6 + (temp - 20) * 0.05 + (humidity - 70) * 0.01,
                0.8,
            ),
            ((humidity > 65) & (temp_std > 2), 0.4 + temp_std * 0.1, 0.65),
            (humidity > 70, 0.3 + (humidity - 70) * 0.05, 0.55),
            (lit(True), (humidity - 50) * 0.005, 1.0),
        ]
        branch_number = _first_match(
            [
                (condition, lit(index))
                for index, (condition, _, _) in enumerate(branches, 1)
            ]
        )
        risk = _first_match(
            [(condition, least(value, lit(cap))) for condition, value, cap in branches]
        )
        return branch_number, _clip_lower(0, risk)


def _clip_lower(lower_bound: float, value: Column) -> Column:
    return greatest(lit(float(lower_bound)), value)


def _first_match(cases: list[tuple[Column, Column]]) -> Column:
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr
