"""Derived clinical measures and the operational alert rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operational alert thresholds (strict comparisons): low SpO2, fast or slow heart
# rate, low systolic pressure, fever; a detected fall always alerts.
SPO2_BELOW = 90
HEART_RATE_ABOVE = 130
HEART_RATE_BELOW = 45
SYSTOLIC_BELOW = 85
TEMPERATURE_ABOVE = 39.5

VALID_ACUITY = (1, 5)
VALID_AGE = (0, 120)
ADT_TYPES = ["A01_ADMIT", "A02_TRANSFER", "A03_DISCHARGE"]
ADMIT, TRANSFER, DISCHARGE = ADT_TYPES


def shock_index(heart_rate: Column, systolic: Column) -> Column:
    """Heart rate over systolic pressure; null unless systolic is positive."""
    return F.when(systolic > 0, heart_rate.cast("double") / systolic.cast("double"))


def pulse_pressure(systolic: Column, diastolic: Column) -> Column:
    return systolic - diastolic


def operational_alert(
    spo2: Column,
    heart_rate: Column,
    systolic: Column,
    temperature: Column,
    fall: Column,
) -> Column:
    """True if any abnormal term holds; null if none holds but some input is null.

    SQL ``OR`` already has this three-valued behaviour.
    """
    return (
        (spo2 < SPO2_BELOW)
        | (heart_rate > HEART_RATE_ABOVE)
        | (heart_rate < HEART_RATE_BELOW)
        | (systolic < SYSTOLIC_BELOW)
        | (temperature > TEMPERATURE_ABOVE)
        | fall
    )


def heart_rate_rule_acuity(heart_rate: Column) -> Column:
    """Rule-based acuity from heart rate alone, for the rule scorer of predictions."""
    return (
        F.when(heart_rate.isNull(), 3)
        .when(heart_rate >= 130, 1)
        .when(heart_rate >= 115, 2)
        .when(heart_rate >= 100, 3)
        .when(heart_rate >= 85, 4)
        .otherwise(5)
        .cast("int")
    )
