"""One entry point per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the raw source tables (one Parquet table per source). Each
entry point builds the warehouse lazily over that folder and returns the
job's result as a DataFrame; nothing is collected to the driver. Jobs that
store output (cleaning runs, the stored warehouse, streams, incremental
merges) keep it below the session's checkpoint folder, in a subfolder fixed
by the job and its input, so a rerun replaces or resumes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.plans import cleaning_jobs, dashboard, drill_through, facts, measures, quality, recovery, reports, staging, trips
from haulstar.plans.warehouse import Warehouse
from haulstar.session import work_folder
from haulstar.sources.tables import Sources, file_status, table_path, write_table

# Cleaning -----------------------------------------------------------------


def _stored_output(spark: SparkSession, folder: str, job: str, df: DataFrame) -> DataFrame:
    out = f"{work_folder(spark, job, folder)}/table"
    write_table(df, out)
    return spark.read.parquet(out)


def clean_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned driver roster (active flag, repaired dates), stored and read back."""
    return _stored_output(spark, folder, "clean_drivers",
                           cleaning_jobs.clean_drivers(Sources(spark, folder).drivers))


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips (parsed dispatch date, placeholder IDs), stored and read back."""
    return _stored_output(spark, folder, "clean_trips",
                           cleaning_jobs.clean_trips(Sources(spark, folder).trips))


def clean_fuel_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned fuel receipts, stored and read back."""
    return _stored_output(spark, folder, "clean_fuel_purchases",
                           cleaning_jobs.clean_fuel_purchases(Sources(spark, folder).fuel_purchases))


def clean_delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned delivery scans with the telematics-drop flag, stored and read back."""
    return _stored_output(spark, folder, "clean_delivery_events",
                           cleaning_jobs.clean_delivery_events(Sources(spark, folder).delivery_events))


def clean_maintenance_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean repair rows; negative-cost rows are stored aside in the quarantine table."""
    clean, quarantined = cleaning_jobs.clean_maintenance_records(
        Sources(spark, folder).maintenance_records)
    base = work_folder(spark, "clean_maintenance_records", folder)
    write_table(quarantined, f"{base}/quarantine")
    write_table(clean, f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def clean_safety_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned safety incidents with their category, stored and read back."""
    return _stored_output(spark, folder, "clean_safety_incidents",
                           cleaning_jobs.clean_safety_incidents(Sources(spark, folder).safety_incidents))


def clean_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cleaning run over the folder: row counts per source table."""
    return cleaning_jobs.clean_raw_folder(spark, folder, work_folder(spark, "clean_raw_folder", folder))


# Tables that are joined trip by trip lie together by trip, loads by load.
STAGING_KEYS = {"trips": "trip_id", "delivery_events": "trip_id", "fuel_purchases": "trip_id", "safety_incidents": "trip_id", "loads": "load_id"}


def load_staging_schema(spark: SparkSession, folder: str, if_exists: str = "replace", schema: str = "staging") -> DataFrame:
    """Load the cleaned and the other source tables into the catalog: the stored rows of each."""
    from haulstar.sources.catalog import load_table
    wh = Warehouse(spark, folder)
    tables = {"drivers": wh.clean_drivers, "trips": wh.clean_trips, "fuel_purchases": wh.clean_fuel, "delivery_events": wh.clean_events,
              "maintenance_records": wh.clean_maintenance, "safety_incidents": wh.clean_incidents}
    tables |= {name: wh.sources.table(name) for name in ("customers", "trucks", "trailers", "loads", "routes", "facilities",
                                                         "truck_utilization_metrics", "driver_monthly_metrics")}
    for name, rows in tables.items():
        load_table(rows, name, schema, if_exists, bucket_by=[STAGING_KEYS[name]] if name in STAGING_KEYS else [])
    counts = [spark.table(f"`{schema}`.`{name}`").agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(name).alias("table_name"), "stored_rows")
              for name in tables]
    return reduce(DataFrame.unionAll, counts)


def categorize_safety_text(spark: SparkSession, folder: str) -> DataFrame:
    """Category of each distinct incident description."""
    from haulstar.functions.text import safety_category
    texts = Sources(spark, folder).safety_incidents.select("description").distinct()
    return texts.select("description", safety_category(F.col("description")).alias("incident_category"))


def categorize_maintenance_text(spark: SparkSession, folder: str) -> DataFrame:
    """Category of each distinct service description."""
    from haulstar.functions.text import maintenance_category
    texts = Sources(spark, folder).maintenance_records.select("service_description").distinct()
    return texts.select("service_description",
                        maintenance_category(F.col("service_description")).alias("delay_reason"))


def categorize_text_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Category of each distinct incident and repair description, from its words' parts of speech and roles."""
    from haulstar.functions.tagging import categorize_by_labels, read_model
    sources = Sources(spark, folder)
    model = read_model(sources.tagger_words, sources.tagger_pairs)
    parts = []
    for context, rows, column in (("safety", sources.safety_incidents, "description"),
                                  ("maintenance", sources.maintenance_records, "service_description")):
        texts = rows.select(F.lit(context).alias("context"), F.col(column).alias("text")).distinct()
        parts.append(categorize_by_labels(texts, model, "text", context).select("context", "text", "category", "labelled_words"))
    return parts[0].unionAll(parts[1])


# Staging and dimensions ---------------------------------------------------


def stage_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).staged_drivers


def stage_trucks(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).staged_trucks


def stage_delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).staged_events


def dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_driver


def dim_truck(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_truck


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_customer


def dim_facility(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_facility


def dim_route(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_route


def dim_trailer(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_trailer


def dim_incident_category(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_incident_category


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension, widened where load dates fall outside the calendar span."""
    from haulstar.plans.dimensions import dim_date_covering
    return dim_date_covering(Warehouse(spark, folder).loads, "load_date")


# Facts ----------------------------------------------------------------------


def fact_shipment(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_output(spark, folder, "fact_shipment", Warehouse(spark, folder).fact_shipment)


def shipment_sla_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).shipment_sla_attribution


def fact_fuel_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_output(spark, folder, "fact_fuel_purchase", Warehouse(spark, folder).fact_fuel_purchase)


def fact_maintenance_event(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_output(spark, folder, "fact_maintenance_event", Warehouse(spark, folder).fact_maintenance_event)


def fact_safety_incident(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_output(spark, folder, "fact_safety_incident", Warehouse(spark, folder).fact_safety_incident)


def fact_truck_monthly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_output(spark, folder, "fact_truck_monthly_snapshot", Warehouse(spark, folder).fact_truck_monthly_snapshot)


def fact_driver_monthly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_output(spark, folder, "fact_driver_monthly_snapshot", Warehouse(spark, folder).fact_driver_monthly_snapshot)


# Measures -------------------------------------------------------------------


def monthly_shipment_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_shipment_measures(Warehouse(spark, folder).shipment_rows)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.executive_kpis(Warehouse(spark, folder).shipment_rows)


def ytd_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.ytd_measures(Warehouse(spark, folder).shipment_rows)


def prior_month_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.prior_month_measures(Warehouse(spark, folder).shipment_rows)


def prior_year_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.prior_year_measures(Warehouse(spark, folder).shipment_rows)


def cumulative_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.cumulative_measures(Warehouse(spark, folder).shipment_rows)


def trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.trend_summary(Warehouse(spark, folder).shipment_rows)


def asset_cost_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return measures.asset_cost_totals_by_month(wh.fact_maintenance_event, wh.clean_incidents)


# Reports --------------------------------------------------------------------


def route_sla_ranking(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.route_sla_ranking(wh.shipment_rows, wh.route_rows)


def measures_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.measures_by_customer_type(wh.shipment_rows, wh.customers)


def volume_vs_sla_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_vs_sla_by_quarter(Warehouse(spark, folder).shipment_rows)


def facility_performance(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.facility_performance(wh.shipment_rows, wh.facilities)


def top_bottom_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_bottom_routes(Warehouse(spark, folder).shipment_rows)


def delay_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_pareto(Warehouse(spark, folder).shipment_rows)


def driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.driver_ranking(wh.shipment_rows, wh.driver_rows)


def truck_age_vs_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.truck_age_vs_maintenance(wh.truck_rows, wh.fact_maintenance_event)


def cost_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.cost_decomposition(wh.shipment_rows, wh.fact_maintenance_event)


def damage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.damage_by_category(Warehouse(spark, folder).clean_incidents)


def asset_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.asset_watchlist(wh.truck_rows, wh.fact_maintenance_event)


def restrict_to_facilities(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.restrict_to_facilities(wh.shipment_rows, wh.facilities)


def trip_details(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.trip_details(wh.shipment_rows, wh.facilities)


def audit_worst_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments of the least profitable facility, from the stored details of all shipments."""
    wh, path = Warehouse(spark, folder), work_folder(spark, "audit_worst_facility", folder)
    drill_through.store_details(wh.shipment_rows, wh.facilities, path)
    return drill_through.worst_facility_details(spark, path, wh.facilities)


def safety_yoy(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return reports.safety_yoy(wh.shipment_rows, wh.clean_incidents)


def unallocated_delay_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unallocated_delay_share(Warehouse(spark, folder).shipment_rows)


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_concentration(Warehouse(spark, folder).customer_billing)


def approx_delay_quantiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_delay_quantiles_by_route(Warehouse(spark, folder).shipment_rows)


def approx_distinct_trips_by_facility_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_trips_by_facility_month(Warehouse(spark, folder).clean_events)


def truck_empty_miles(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return trips.truck_empty_miles(wh.clean_trips, wh.clean_events, wh.facilities)


def double_booked_assets(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return trips.double_booked_assets(wh.clean_trips, wh.clean_events)


def reconcile_driver_months(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return trips.reconcile_driver_months(wh.clean_trips, wh.loads, wh.sources.driver_monthly_metrics)


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema once, then compute every dashboard number from the stored tables."""
    stored = Warehouse(spark, folder).store(work_folder(spark, "refresh_dashboard", folder))
    return dashboard.all_visuals(stored)


def assign_stray_fuel(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return recovery.assign_stray_fuel(wh.clean_fuel, wh.clean_trips)


def recover_missing_drivers(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return recovery.recover_missing_drivers(wh.clean_trips, wh.clean_fuel)


def restate_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard number before and after lost drivers and stray fuel receipts find their trips."""
    return recovery.restate_dashboard(Warehouse(spark, folder), work_folder(spark, "restate_dashboard", folder))


def profit_after_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    # Margins don't depend on scans, so the largest table isn't read.
    no_scans = wh.clean_events.where(F.lit(False))
    margins = facts.shipments(wh.loads, wh.clean_trips, no_scans, wh.clean_fuel, wh.clean_incidents, wh.routes)
    return trips.profit_after_maintenance(margins, wh.clean_maintenance)


def sla_compliance_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return trips.sla_compliance_bounds(Warehouse(spark, folder).clean_events)


# Quality --------------------------------------------------------------------


def check_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_source_keys(Warehouse(spark, folder))


def check_source_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_source_not_null(Warehouse(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(Warehouse(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(Warehouse(spark, folder))


def check_driver_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_driver_tenure(Warehouse(spark, folder))


def check_fuel_math(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_fuel_math(Warehouse(spark, folder))


def check_ghost_members(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ghost_members(Warehouse(spark, folder))


def check_margin_identity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_margin_identity(Warehouse(spark, folder))


def check_positive_gallons(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_positive_gallons(Warehouse(spark, folder))


def check_risk_index(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_risk_index(Warehouse(spark, folder))


def check_sla_flag(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sla_flag(Warehouse(spark, folder))


def check_underutilized_trucks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_underutilized_trucks(Warehouse(spark, folder))


def check_truck_month_grain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_truck_month_grain(Warehouse(spark, folder))


def check_driver_month_grain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_driver_month_grain(Warehouse(spark, folder))


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check with its failure count.

    The marts are stored first (each computed once). Checks on single rows are counted while they are written; the
    others read the stored marts.
    """
    stored = Warehouse(spark, folder).store(work_folder(spark, "run_quality_suite", folder), quality.counts_while_written)
    return quality.quality_suite(stored)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Model the folder into stored marts, then run the quality suite on them."""
    stored = Warehouse(spark, folder).store(work_folder(spark, "build_warehouse", folder), quality.counts_while_written)
    return quality.quality_suite(stored)


def stage_trailers(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).staged_trailers


def stage_driver_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).staged_driver_months


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_trips(Warehouse(spark, folder).clean_trips)


def stage_loads(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_loads(Warehouse(spark, folder).loads)


def stage_fuel_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_fuel_purchases(Warehouse(spark, folder).clean_fuel)


def stage_maintenance_records(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_maintenance_records(Warehouse(spark, folder).clean_maintenance)


def stage_safety_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_safety_incidents(Warehouse(spark, folder).clean_incidents)


def stage_truck_utilization_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_truck_utilization(Warehouse(spark, folder).truck_utilization)


# Streams --------------------------------------------------------------------


def _stream_state(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """Where a stream over ``table`` keeps its progress.

    A table in one file is another input once the file is replaced, so it starts anew. A folder of files keeps its
    progress, as files are added to it.
    """
    path = table_path(spark, folder, table)
    status = file_status(spark, path)
    version = f"{status.getLen()}:{status.getModificationTime()}" if status is not None and status.isFile() else ""
    return work_folder(spark, job, folder, version)


def stream_clean_delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    """Scans cleaned as a stream and appended to a stored table (resumes on rerun)."""
    from haulstar.streaming import scans
    return scans.stream_clean_delivery_events(
        spark, folder, _stream_state(spark, "stream_clean_delivery_events", folder, "delivery_events"))


def stream_dedupe_delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event ID from the scan stream (resumes on rerun)."""
    from haulstar.streaming import scans
    return scans.stream_dedupe_delivery_events(
        spark, folder, _stream_state(spark, "stream_dedupe_delivery_events", folder, "delivery_events"))


def stream_facility_daily_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Running arrival, late-arrival and telematics-drop counts per facility and day."""
    from haulstar.streaming import scans
    return scans.stream_facility_daily_sla(
        spark, folder, _stream_state(spark, "stream_facility_daily_sla", folder, "delivery_events"))


def stream_fuel_spend_by_truck_day(spark: SparkSession, folder: str) -> DataFrame:
    """Running fuel spend, gallons and receipts per truck and day."""
    from haulstar.streaming import scans
    return scans.stream_fuel_spend_by_truck_day(
        spark, folder, _stream_state(spark, "stream_fuel_spend_by_truck_day", folder, "fuel_purchases"))
