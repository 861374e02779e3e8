"""Labels of free text against a search over all ways to label it, and the categories that follow from them."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstar.functions import tagging
from haulstar.sources.tables import Sources


@pytest.fixture(scope="module")
def model(spark, sf001):
    sources = Sources(spark, sf001)
    return tagging.read_model(sources.tagger_words, sources.tagger_pairs)


def best_path(model, words: list[int]) -> tuple[int, list[tuple[int, ...]]]:
    ways: dict[tuple[int, ...], int] = {}
    for path in product(*([k for k in range(len(model.labels)) if model.fit[w, k] > -1 << 40] for w in words)):
        ways[path] = sum(int(model.fit[w, k]) for w, k in zip(words, path, strict=True)) + sum(int(model.follows[a, b]) for a, b in zip(path, path[1:], strict=False))
    best = max(ways.values())
    return best, [path for path, weight in ways.items() if weight == best]


def test_labels_are_the_best_of_all_ways(model):
    pick = random.Random(5)
    texts = [[pick.randrange(len(model.words) + 1) for _ in range(pick.randrange(8))] for _ in range(250)]
    starts = np.cumsum([0] + [len(t) for t in texts])
    found = tagging.best_labels(model, np.array([w for t in texts for w in t], np.int64), starts)
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        if text:
            assert tuple(found[a:b].tolist()) in best_path(model, text)[1]


SAFETY = [("Moderate incident involving weather", "Weather-Related"), ("  SEVERE INCIDENT INVOLVING LOW BRIDGES  ", "Bridge-Related"),
          ("Driver reported contact with road debris near the yard gate; no citation issued", "Debris-Related"),
          ("incident", "Uncategorized Incident"), ("", "Uncategorized Incident"), (" - 12 !", "Uncategorized Incident"), (None, "Uncategorized")]
MAINTENANCE = [("Scheduled brakes inspection", "Brake"), ("Scheduled Inspection", "Inspection"), ("Scheduled annual", "Annual"), ("scheduled", "General Maintenance"),
               ("Brake " * 5000 + "repair", "Brake"), ("qqq", "General Maintenance"), ("", "General Maintenance"), (None, "Uncategorized")]


@pytest.mark.parametrize("context,rows", [("safety", SAFETY), ("maintenance", MAINTENANCE)])
def test_categories_follow_from_labels(spark, model, context, rows):
    texts = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "k int, note string")
    found = tagging.categorize_by_labels(texts, model, "note", context).orderBy("k").collect()
    assert [r.category for r in found] == [category for _, category in rows]
    assert tagging.categorize_by_labels(texts.limit(0), model, "note", context).count() == 0


def test_every_text_of_the_tables_is_labelled(spark, sf001):
    from haulstar import runs
    found = runs.categorize_text_language_model(spark, sf001).cache()
    sources = Sources(spark, sf001)
    assert found.count() == (sources.safety_incidents.select("description").distinct().count()
                             + sources.maintenance_records.select("service_description").distinct().count())
    unknown = F.exists("labelled_words", lambda w: w["part"] == "X")
    assert found.where(F.col("category").isNull() | unknown).count() == 0
    found.unpersist()
