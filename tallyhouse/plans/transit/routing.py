"""Graph searches over the transit network. Each iteration advances the frontier by one leg until it is empty.

Reached stops are checkpointed after every iteration, so the query plan doesn't grow and losing an executor requires
recomputing at most one iteration.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from tallyhouse.operators.skew import repeated_lookups
from tallyhouse.session import cached, durable, measured


def transit_fewest_lines(passages: DataFrame, origin: str) -> DataFrame:
    """Return the minimum number of lines needed to reach each served stop from `origin`, or null if unreachable.

    Breadth-first search on the bipartite stop-line graph avoids generating all pairs of stops on a line.
    """
    edges = durable(passages.select("stop_name", "line").dropna().distinct())
    stops = edges.select("stop_name").distinct()
    reached = stops.filter(col("stop_name") == origin).select(
        "stop_name", lit(0).alias("best")
    )
    frontier = reached
    with (
        repeated_lookups(edges, "stop_name") as lookup_by_stop,
        repeated_lookups(edges, "line") as lookup_by_line,
    ):
        while frontier is not None:
            line_costs = (
                lookup_by_stop(frontier)
                .groupBy("line")
                .agg((F.min("best") + 1).alias("offer"))
            )
            reached, frontier = _relax_stop_costs(reached, lookup_by_line(line_costs))
    return stops.join(reached.withColumnRenamed("best", "n_lines"), "stop_name", "left")


def transit_earliest_arrival(
    passages: DataFrame, origin: str, start: datetime
) -> DataFrame:
    """Return the earliest arrival at each stop reachable when leaving `origin` at `start`, assuming zero transfer time.

    Each iteration boards every journey at its earliest reachable departure and relaxes all its later stops (based on
    RAPTOR by Delling, Pajor and Werneck, ALENEX 2012).
    """
    start_ts = lit(start.isoformat()).cast("timestamp_ntz")
    departure_ts = col("departure_ts")
    stop_times = (
        passages.select("stop_name", "journey_id", departure_ts)
        .dropna()
        .filter(departure_ts >= start_ts)
    )
    reached = (
        passages.sparkSession.range(1, numPartitions=1)
        .select(lit(origin), start_ts)
        .toDF("stop_name", "best")
    )
    frontier = reached
    with (
        cached(stop_times),
        repeated_lookups(stop_times, "stop_name") as lookup_by_stop,
        repeated_lookups(stop_times, "journey_id") as lookup_by_journey,
    ):
        while frontier is not None:
            reachable_departures = lookup_by_stop(frontier).filter(
                departure_ts >= col("best")
            )
            boardings = reachable_departures.groupBy("journey_id").agg(
                F.min(departure_ts).alias("boarded")
            )
            arrivals = (
                lookup_by_journey(boardings)
                .filter(departure_ts > col("boarded"))
                .withColumn("offer", departure_ts)
            )
            reached, frontier = _relax_stop_costs(reached, arrivals)
    return reached.withColumnRenamed("best", "arrival_ts")


def _relax_stop_costs(
    reached: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Update each stop's `best` to the minimum of its current cost and its candidate costs (`offer`).

    Return all reached stops and the next frontier: the stops that improved, or None if there are none.
    """
    combined = reached.unionByName(
        candidates.select("stop_name", "offer"), allowMissingColumns=True
    )
    best = least(F.min("best"), F.min("offer"))
    stops = combined.groupBy("stop_name").agg(
        best.alias("best"), (~best.eqNullSafe(F.min("best"))).alias("improved")
    )
    stops, n_improved = measured(stops, count_if("improved"))
    return stops.drop("improved"), (
        stops.filter("improved").drop("improved") if n_improved else None
    )
