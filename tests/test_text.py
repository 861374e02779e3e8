"""Text categories of incident and repair descriptions, on hand-written texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulstar.functions.text import maintenance_category, safety_category

SAFETY = [
    ("Moderate incident involving weather", "Weather-Related"),
    ("Severe incident involving other driver", "Driver-Related"),
    ("  MODERATE INCIDENT INVOLVING LOW BRIDGE  ", "Bridge-Related"),
    ("Driver reported contact with road debris near the yard gate; no citation issued",
     "Debris-Related"),
    ("Minor incident involving equipment, towed to yard", "Equipment-Related"),
    ("Truck backed to dock - scraped door", "Dock-Related"),
    ("Severe incident – rear bumper", "Bumper-Related"),
    ("Incident involving, weather", "Weather-Related"),
    ("collided with", "With-Related"),
    ("incident", "Uncategorized Incident"),
    ("", "Uncategorized Incident"),
    ("123 !!!", "Uncategorized Incident"),
    ("Incident involving wildlife and a fence", "Wildlife-Related"),
    ("involving to the", "The-Related"),
    ("Café incident with élan", "Lan-Related"),
    (None, "Uncategorized"),
]

MAINTENANCE = [
    ("Scheduled Inspection", "Inspection"),
    ("Emergency Inspection", "Emergency"),
    ("Routine Brake", "Brake"),
    ("Scheduled Repair", "Repair"),
    ("Routine Repair", "Routine"),
    ("Emergency Engine", "Engine"),
    ("routine inspection   ", "Routine"),
    ("Scheduled preventive replacement and check", "Preventive"),
    ("Emergency repair replacement and check", "Emergency"),
    ("Scheduled Transmission: replaced drive belt torque spec", "Spec"),
    ("repair and check", "Check"),
    ("the scheduled", "General Maintenance"),
    ("", "General Maintenance"),
    ("TIRES", "Tires"),
    (None, "Uncategorized"),
]


def _apply(spark, rows, fn):
    df = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    return [r[0] for r in df.select(fn(F.col("text"))).collect()]


@pytest.mark.parametrize("rows,fn", [(SAFETY, safety_category), (MAINTENANCE, maintenance_category)])
def test_categories(spark, rows, fn):
    assert _apply(spark, rows, fn) == [expected for _, expected in rows]


def test_long_text_is_read_whole(spark):
    # A note longer than any prefix a reader might keep: the category comes from its last word.
    text = "Scheduled Brake: " + "checked " * 400 + "gasket"
    assert _apply(spark, [(text, None)], maintenance_category) == ["Gasket"]
