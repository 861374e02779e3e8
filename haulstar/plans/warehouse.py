"""The star schema over one folder of raw sources, built lazily.

``Warehouse(spark, folder)`` exposes the cleaned tables, staged views,
dimensions and facts as DataFrames. Nothing runs until an action; each
property builds its plan once and reuses it, so every report over the same
warehouse shares one definition of each table. ``store`` writes the marts and
returns a warehouse that reads them back, for runs that model once and query
many times. ``cleaned`` gives cleaned tables to use in place of those made from
the sources, by property name (``clean_trips``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulstar.plans import cleaning_jobs, dimensions, facts, staging
from haulstar.sources.tables import Sources, write_tables

# Marts in build levels: each level is written (its tables concurrently) before the next, whose
# tables are built from the stored ones. The shipment rows hold what reports need beside the shipment fact.
MART_LEVELS = (
    ("dim_driver", "dim_truck", "dim_trailer", "dim_customer", "dim_facility", "dim_route",
     "dim_incident_category", "dim_date", "shipment_rows"),
    ("fact_shipment", "fact_fuel_purchase", "fact_maintenance_event", "fact_safety_incident",
     "fact_truck_monthly_snapshot", "fact_driver_monthly_snapshot"),
)
MART_TABLES = tuple(name for level in MART_LEVELS for name in level)
# How many independent tables are written at once.
CONCURRENT_WRITES = 4


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, stored: str | None = None,
                 cleaned: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.sources = Sources(spark, folder)
        self._stored = stored.rstrip("/") if stored else None
        self._written: set[str] = set(MART_TABLES) if stored else set()
        #: What ``store`` counted in each mart while writing it.
        self.observed: dict[str, dict[str, int]] = {}
        self._cleaned = cleaned or {}
        self.__dict__.update(self._cleaned)  # takes the place of the cached properties

    def _mart_or(self, name: str, build) -> DataFrame:
        """The stored mart ``name`` when it has been stored, else ``build()``."""
        if self._stored is None or name not in self._written:
            return build()
        return self.spark.read.parquet(f"{self._stored}/{name}")

    # Cleaned tables -------------------------------------------------------
    @cached_property
    def clean_drivers(self) -> DataFrame:
        return cleaning_jobs.clean_drivers(self.sources.drivers)

    @cached_property
    def clean_trips(self) -> DataFrame:
        return cleaning_jobs.clean_trips(self.sources.trips)

    @cached_property
    def clean_fuel(self) -> DataFrame:
        return cleaning_jobs.clean_fuel_purchases(self.sources.fuel_purchases)

    @cached_property
    def clean_events(self) -> DataFrame:
        return cleaning_jobs.clean_delivery_events(self.sources.delivery_events)

    @cached_property
    def _maintenance_split(self) -> tuple[DataFrame, DataFrame]:
        return cleaning_jobs.clean_maintenance_records(self.sources.maintenance_records)

    @property
    def clean_maintenance(self) -> DataFrame:
        return self._maintenance_split[0]

    @property
    def quarantined_maintenance(self) -> DataFrame:
        return self._maintenance_split[1]

    @cached_property
    def clean_incidents(self) -> DataFrame:
        return cleaning_jobs.clean_safety_incidents(self.sources.safety_incidents)

    @property
    def loads(self) -> DataFrame:
        return self.sources.loads

    @property
    def routes(self) -> DataFrame:
        return self.sources.routes

    @property
    def facilities(self) -> DataFrame:
        return self.sources.facilities

    @property
    def customers(self) -> DataFrame:
        return self.sources.customers

    @property
    def trucks(self) -> DataFrame:
        return self.sources.trucks

    @property
    def truck_utilization(self) -> DataFrame:
        return self.sources.truck_utilization_metrics

    # Staging --------------------------------------------------------------
    @cached_property
    def staged_drivers(self) -> DataFrame:
        return staging.stage_drivers(self.clean_drivers)

    @cached_property
    def staged_trucks(self) -> DataFrame:
        return staging.stage_trucks(self.trucks)

    @cached_property
    def staged_events(self) -> DataFrame:
        return staging.stage_delivery_events(self.clean_events)

    @cached_property
    def staged_trailers(self) -> DataFrame:
        return staging.stage_trailers(self.sources.trailers)

    @cached_property
    def staged_driver_months(self) -> DataFrame:
        return staging.stage_driver_monthly_metrics(self.sources.driver_monthly_metrics)

    # Dimension rows without surrogate keys --------------------------------
    # Reports and checks that need attributes or natural keys only read these,
    # so no surrogate keys are numbered for them.
    def _rows_or(self, dim: str, key: str, build) -> DataFrame:
        if self._stored is not None and dim in self._written:
            return getattr(self, dim).drop(key)
        return build()

    @cached_property
    def driver_rows(self) -> DataFrame:
        return self._rows_or("dim_driver", "driver_sk", lambda: dimensions.driver_rows(
            self.staged_drivers, self.clean_trips, self.clean_incidents))

    @cached_property
    def truck_rows(self) -> DataFrame:
        return self._rows_or("dim_truck", "truck_sk", lambda: dimensions.truck_rows(
            self.staged_trucks, self.clean_trips))

    @cached_property
    def customer_rows(self) -> DataFrame:
        return self._rows_or("dim_customer", "customer_sk", lambda: dimensions.customer_rows(
            staging.stage_customers(self.customers), self.loads))

    @cached_property
    def route_rows(self) -> DataFrame:
        return self._rows_or("dim_route", "route_sk", lambda: dimensions.route_rows(
            staging.stage_routes(self.routes)))

    @cached_property
    def facility_rows(self) -> DataFrame:
        return self._rows_or("dim_facility", "facility_sk",
                             lambda: staging.stage_facilities(self.facilities))

    @cached_property
    def incident_category_rows(self) -> DataFrame:
        return self._rows_or("dim_incident_category", "incident_category_sk",
                             lambda: dimensions.incident_category_rows(self.clean_incidents))

    # Dimensions -----------------------------------------------------------
    @cached_property
    def dim_driver(self) -> DataFrame:
        return self._mart_or("dim_driver", lambda: dimensions.dim_driver(
            self.staged_drivers, self.clean_trips, self.clean_incidents))

    @cached_property
    def dim_truck(self) -> DataFrame:
        return self._mart_or("dim_truck", lambda: dimensions.dim_truck(self.staged_trucks, self.clean_trips))

    @cached_property
    def dim_trailer(self) -> DataFrame:
        return self._mart_or("dim_trailer", lambda: dimensions.dim_trailer(
            self.staged_trailers))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._mart_or("dim_customer", lambda: dimensions.dim_customer(
            staging.stage_customers(self.customers), self.loads))

    @cached_property
    def customer_billing(self) -> DataFrame:
        return dimensions.customer_billing(staging.stage_customers(self.customers), self.loads)

    @cached_property
    def dim_facility(self) -> DataFrame:
        return self._mart_or("dim_facility", lambda: dimensions.dim_facility(
            staging.stage_facilities(self.facilities)))

    @cached_property
    def dim_route(self) -> DataFrame:
        return self._mart_or("dim_route", lambda: dimensions.dim_route(staging.stage_routes(self.routes)))

    @cached_property
    def dim_incident_category(self) -> DataFrame:
        return self._mart_or("dim_incident_category", lambda: dimensions.dim_incident_category(
            self.clean_incidents))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._mart_or("dim_date", lambda: dimensions.dim_date(self.spark))

    # Facts ----------------------------------------------------------------
    @cached_property
    def shipment_rows(self) -> DataFrame:
        return self._mart_or("shipment_rows", lambda: facts.shipments(
            self.loads, self.clean_trips, self.clean_events, self.clean_fuel,
            self.clean_incidents, self.routes, self.truck_utilization))

    @cached_property
    def fact_shipment(self) -> DataFrame:
        return self._mart_or("fact_shipment", lambda: facts.fact_shipment(self.shipment_rows))

    @cached_property
    def shipment_sla_attribution(self) -> DataFrame:
        return facts.shipment_sla_attribution(self.shipment_rows)

    @cached_property
    def fact_fuel_purchase(self) -> DataFrame:
        return self._mart_or("fact_fuel_purchase", lambda: facts.fact_fuel_purchase(
            self.clean_fuel, self.facilities))

    @cached_property
    def fact_maintenance_event(self) -> DataFrame:
        return self._mart_or("fact_maintenance_event", lambda: facts.fact_maintenance_event(
            self.clean_maintenance))

    @cached_property
    def fact_safety_incident(self) -> DataFrame:
        return self._mart_or("fact_safety_incident", lambda: facts.fact_safety_incident(
            self.clean_incidents, self.dim_incident_category))

    @cached_property
    def fact_truck_monthly_snapshot(self) -> DataFrame:
        return self._mart_or("fact_truck_monthly_snapshot", lambda: facts.fact_truck_monthly_snapshot(
            self.truck_utilization, self.dim_truck))

    @cached_property
    def fact_driver_monthly_snapshot(self) -> DataFrame:
        return self._mart_or("fact_driver_monthly_snapshot", lambda: facts.fact_driver_monthly_snapshot(
            self.staged_driver_months, self.dim_driver))

    # SQL access -----------------------------------------------------------
    def staged_views(self) -> dict[str, DataFrame]:
        """Typed staging views of every source, named ``stg_<table>``."""
        return {
            "stg_customers": staging.stage_customers(self.customers),
            "stg_delivery_events": self.staged_events,
            "stg_drivers": self.staged_drivers,
            "stg_facilities": staging.stage_facilities(self.facilities),
            "stg_fuel_purchases": staging.stage_fuel_purchases(self.clean_fuel),
            "stg_loads": staging.stage_loads(self.loads),
            "stg_maintenance_records": staging.stage_maintenance_records(self.clean_maintenance),
            "stg_routes": staging.stage_routes(self.routes),
            "stg_safety_incidents": staging.stage_safety_incidents(self.clean_incidents),
            "stg_trailers": self.staged_trailers,
            "stg_driver_monthly_metrics": self.staged_driver_months,
            "stg_trips": staging.stage_trips(self.clean_trips),
            "stg_truck_utilization_metrics": staging.stage_truck_utilization(self.truck_utilization),
            "stg_trucks": self.staged_trucks,
        }

    def register_views(self, names: tuple[str, ...] = MART_TABLES, staging_views: bool = True) -> None:
        """Publish the marts (and the staging views) as temporary views, for
        ``spark.sql`` queries by name. Over raw sources, numbering the dimensions' keys runs Spark jobs at once; over
        a stored warehouse nothing runs until a view is queried."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        if staging_views:
            for name, df in self.staged_views().items():
                df.createOrReplaceTempView(name)

    # Storing --------------------------------------------------------------
    def store(self, out_folder: str, counts: Callable[[str], list[Column]] = lambda mart: []) -> "Warehouse":
        """Write every mart with ``overwrite`` and return a warehouse reading them.

        Marts are written level by level, and each later level is built from
        the stored tables, so the shipment rows are computed once, not once
        per fact. The tables of a level do not depend on each other and are
        submitted as concurrent Spark jobs.

        ``counts`` gives aggregates to take of a mart's rows on their way to the
        files; the result has them as ``observed[mart]``.
        """
        out = out_folder.rstrip("/")
        builder = Warehouse(self.spark, self.folder, cleaned=self._cleaned)
        builder._stored = out
        watched = {name: (Observation(), columns) for name in MART_TABLES if (columns := counts(name))}
        for level in MART_LEVELS:
            frames = {name: getattr(builder, name) for name in level}
            write_tables({f"{out}/{name}": df.observe(watched[name][0], *watched[name][1]) if name in watched else df
                          for name, df in frames.items()}, concurrency=CONCURRENT_WRITES)
            for name in level:
                builder._written.add(name)
                builder.__dict__.pop(name, None)
        stored = Warehouse(self.spark, self.folder, stored=out, cleaned=self._cleaned)
        stored.observed = {name: observation.get for name, (observation, _) in watched.items()}
        return stored
