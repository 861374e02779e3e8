"""The stored dashboard shows the same numbers as each report over the raw sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from haulstar import runs
from haulstar.plans import dimensions, facts, reports
from haulstar.plans.dashboard import as_measures, categorized_incidents, visuals
from haulstar.plans.warehouse import Warehouse
from tests.compare import diff_rows


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_same_numbers_as_the_reports(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    found = runs.refresh_dashboard(spark, folder)
    assert found.columns == ["visual", "row_key", "measure", "value"]
    rows = found.collect()
    assert len({r[:3] for r in rows}) == len(rows)
    for name, (_, key) in visuals(Warehouse(spark, folder)).items():
        expected = as_measures(name, getattr(runs, name)(spark, folder), key).collect()
        assert expected and not diff_rows([r for r in rows if r.visual == name], expected), name


def test_incidents_without_a_type_count_once(spark, data_dir):
    incidents = Warehouse(spark, os.path.join(data_dir, "odd")).clean_incidents
    kind = F.pmod(F.xxhash64("incident_id"), F.lit(3))
    mixed = incidents.withColumn("incident_type", F.when(kind == 0, "None").when(kind == 1, F.col("incident_type")))
    causes = dimensions.dim_incident_category(mixed)
    stored = categorized_incidents(facts.fact_safety_incident(mixed, causes), causes)
    assert stored.count() == mixed.count() < facts.fact_safety_incident(mixed, causes).count()
    assert not diff_rows(reports.damage_by_category(stored).collect(), reports.damage_by_category(mixed).collect())
