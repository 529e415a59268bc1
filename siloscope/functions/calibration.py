"""Calibration curves that convert MQ-135 gas sensor resistance to CO2 in ppm."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log10, nullif, rint, when

from siloscope.functions.numbers import is_finite

# Analytics curve: clean-air resistance in ohms, and the slope and intercept of a log-log line.
BASELINE_OHMS = 1040.0
LOG_SLOPE = -0.42
LOG_INTERCEPT = 1.92

# Curve used for legacy bridge payloads: a power law with its own baseline.
LEGACY_BASELINE_OHMS = 5500.0
POWER_SCALE = 116.6020682
POWER_EXPONENT = -2.7690348537


def co2_ppm(ohms: Column, baseline_ohms: float = BASELINE_OHMS) -> Column:
    """Compute CO2 ppm to two decimals with the log-log curve; null unless the resistance is finite and positive."""
    return _round_ppm(
        F.pow(
            10.0,
            (log10(_resistance_ratio(ohms, baseline_ohms)) - LOG_INTERCEPT) / LOG_SLOPE,
        )
    )


def legacy_co2_ppm(ohms: Column, baseline_ohms: float = LEGACY_BASELINE_OHMS) -> Column:
    """Compute CO2 ppm to two decimals with the legacy power law; null unless the resistance is finite and positive."""
    return _round_ppm(
        POWER_SCALE * F.pow(_resistance_ratio(ohms, baseline_ohms), POWER_EXPONENT)
    )


def _resistance_ratio(ohms: Column, baseline_ohms: float) -> Column:
    if not baseline_ohms > 0:
        raise ValueError(f"the sensor baseline must be positive, not {baseline_ohms}")
    return when(is_finite(ohms) & (ohms > 0), ohms / float(baseline_ohms))


def _round_ppm(ppm: Column) -> Column:
    """Round to two decimals, returning null if a near-zero resistance caused an overflow."""
    return nullif(rint(ppm * 100) / 100, lit(math.inf))
