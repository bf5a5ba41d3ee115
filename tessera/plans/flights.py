"""Flight jobs: read the flight feed under ``root`` (or a given Parquet path) and run one analysis.

The ``run_*`` functions are the end-to-end batch jobs: they take an input
Parquet path and an output folder, and write their result there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import arrival_model, delay_cube
from tessera.operators import flights as ops
from tessera.operators.delay_shifts import delay_shifts
from tessera.session import work_dir
from tessera.sources.files import list_folders
from tessera.sources.snapshots import committed, write_new
from tessera.sources.tables import read_parquet, read_table, table_path
from tessera.sources.text import write_text


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def flights_delay_preview(spark, root, n=100):
    """A sample of n departure delays, NULLs kept."""
    return ops.delay_preview(_flights(spark, root), n)


def flights_destinations(spark, root, origin=ops.SEATTLE):
    """Distinct destinations of flights leaving one origin."""
    return ops.destinations(_flights(spark, root), origin)


def flights_monthly_departures(spark, root):
    """Non-cancelled flights per origin and month, years pooled."""
    return ops.monthly_departures(_flights(spark, root))


def flights_best_connected(spark, root):
    """The origin with the most distinct destinations."""
    return ops.best_connected(_flights(spark, root))


def flights_avg_delay(spark, root):
    """Mean departure delay per origin over flights that report one."""
    return ops.avg_delay(_flights(spark, root))


def flights_route_degree(spark, root):
    """Distinct destinations served from every origin."""
    return ops.route_degree(_flights(spark, root))


def flights_origin_summary(spark, root):
    """Rows, departures, distinct destinations and mean delay per origin."""
    return ops.origin_summary(_flights(spark, root))


def flights_destinations_approx(spark, root, rsd=0.01):
    """Estimated distinct destinations per origin (HyperLogLog++)."""
    return ops.destinations_approx(_flights(spark, root), rsd)


def flights_delay_quantiles(spark, root, accuracy=10000):
    """Approximate median and 90th percentile of departure delay per origin."""
    return ops.delay_quantiles(_flights(spark, root), accuracy)


def flights_ingest_validate(spark, root):
    """The feed with invalid rows dropped and exact repeats removed."""
    return ops.clean_feed(_flights(spark, root))


def flights_reachable_cities(spark, root, origin=ops.SEATTLE, max_hops=None):
    """Cities reachable from an origin, with the fewest flights needed."""
    return ops.reachable_cities(_flights(spark, root), origin, max_hops)


def flights_route_components(spark, root):
    """Each city with the smallest city name of its route network."""
    return ops.route_components(_flights(spark, root))


# ---------------------------------------------------------------------------
# End-to-end batch jobs: Parquet path in, folder out.

TEXT_JOBS = {
    "delay_preview": ops.delay_preview,
    "destinations": ops.destinations,
    "monthly_departures": ops.monthly_departures,
    "best_connected": ops.best_connected,
    "avg_delay": ops.avg_delay,
}


def run_text_job(spark: SparkSession, job: str, input_path: str, output_dir: str,
                 single_file: bool = False, **params) -> DataFrame:
    """Read the feed from ``input_path``, run ``job`` and write its rows as text lines."""
    flights = read_parquet(spark, input_path, "flights")
    result = TEXT_JOBS[job](flights, **params)
    return write_text(result, output_dir, single_file=single_file)


def text_export(flights: DataFrame) -> DataFrame:
    """The best-connected-city result as tab-separated text lines."""
    from tessera.sources.text import text_lines
    return text_lines(ops.best_connected(flights))


def flights_text_export(spark, root):
    """The best-connected-city result as tab-separated text lines."""
    return text_export(_flights(spark, root))


def run_text_export(spark: SparkSession, input_path: str, output_dir: str,
                    single_file: bool = False) -> DataFrame:
    """Best-connected city end to end: Parquet in, text lines out; returns the lines read back."""
    run_text_job(spark, "best_connected", input_path, output_dir, single_file=single_file)
    return spark.read.text(output_dir)


def run_ingest_validate(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write invalid rows to ``output_dir/quarantine`` and the cleaned feed to ``output_dir/clean``."""
    flights = read_parquet(spark, input_path, "flights")
    ops.invalid_rows(flights).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    ops.clean_feed(flights).write.mode("errorifexists").parquet(f"{output_dir}/clean")
    return spark.read.parquet(f"{output_dir}/clean")


def flights_route_delays(spark, root, min_flights=10):
    """Mean departure delay per route, for routes with enough flights."""
    return ops.route_delays(_flights(spark, root), min_flights)


def flights_carrier_delays(spark, root):
    """Flights, cancellations and mean delays per carrier and month."""
    return ops.carrier_delays(_flights(spark, root))


def flights_city_importance(spark, root, follow=0.85):
    """Cities by how much of the traffic through the whole network passes them."""
    return ops.city_importance(_flights(spark, root), follow)


def flights_route_triangles(spark, root):
    """How closely each city's neighbours are linked with each other."""
    return ops.route_triangles(_flights(spark, root))


def flights_core_network(spark, root):
    """The innermost core of the flight network that each city belongs to."""
    return ops.core_network(_flights(spark, root))


def flights_shortest_routes(spark, root, origin=ops.SEATTLE):
    """Fewest miles from one city to every other by chains of flights, with the way."""
    return ops.shortest_routes(_flights(spark, root), origin)


def flights_delay_shifts(spark, root, penalty=20):
    """Days on which a city's usual departure delay changed."""
    return delay_shifts(_flights(spark, root), penalty)


def run_delay_summary(spark: SparkSession, input_path: str, store: str) -> DataFrame:
    """Add the flights at ``input_path`` to the delay summary in ``store`` and return the cube of all added so far."""
    flights = read_parquet(spark, input_path, "flights")
    write_new(delay_cube.summarise_delays(flights), f"{store}/part-{uuid.uuid4().hex}")
    parts = [f"{store}/{name}" for name in list_folders(spark, store) if committed(spark, f"{store}/{name}")]
    return delay_cube.delay_cube(spark.read.parquet(*parts))


def flights_delay_cube(spark, root):
    """Delays and distinct routes by any mix of carrier, month and origin city."""
    return run_delay_summary(spark, table_path(root, "flights"), work_dir(spark, "delay-summary"))


def flights_arrival_delay_model(spark, root, split_date=arrival_model.SPLIT_DATE):
    """Arrival delays of later flights, predicted with a model of the earlier ones."""
    flights = _flights(spark, root)
    model = arrival_model.learn(flights.where(F.col("fl_date") < F.lit(split_date)))
    return arrival_model.predict(model, flights.where(F.col("fl_date") >= F.lit(split_date)))


def run_arrival_delay_model(spark: SparkSession, input_path: str, output_dir: str,
                            split_date=arrival_model.SPLIT_DATE) -> DataFrame:
    """Save the model to ``output_dir/model``, later flights' predictions and the errors beside it.

    The saved model scores new flights with ``PipelineModel.load`` and
    :func:`tessera.operators.arrival_model.predict`.  Returns the errors.
    """
    flights = read_parquet(spark, input_path, "flights")
    past, later = (flights.where(c) for c in (F.col("fl_date") < F.lit(split_date), F.col("fl_date") >= F.lit(split_date)))
    model = arrival_model.learn(past)
    model.save(f"{output_dir}/model")
    arrival_model.predict(model, later).write.mode("errorifexists").parquet(f"{output_dir}/predictions")
    arrival_model.errors(past, spark.read.parquet(f"{output_dir}/predictions")).write.mode("errorifexists").parquet(
        f"{output_dir}/errors")
    return spark.read.parquet(f"{output_dir}/errors")
