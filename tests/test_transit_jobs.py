import random
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.plans.transit import jobs, routing, waiting
from tallyhouse.sources.schemas import PASSAGES_SCHEMA
from tests.support import assert_rows_equal, make_df, write_files

START = datetime(2025, 3, 9, 1, 30)


def call(
    stop_name: str,
    offset_seconds: float,
    mode: str = "tram",
    line: int = 1,
    journey: int = 1,
) -> tuple:
    return stop_name, line, mode, START + timedelta(seconds=offset_seconds), journey, 0


def test_reads_timetable_from_csv(spark, source):
    header = "stop_name,line,mode,departure_ts,journey_id,direction"
    write_files(
        source,
        {
            "passages_1.csv": [
                header,
                *['"Quay, north",4,tram,2025-03-09 02:30:00,1,0'] * 2,
            ]
        },
    )
    levels_df = jobs.transit_traffic_levels(spark, source, medium_from=1, high_from=2)
    assert_rows_equal(
        levels_df, [("Quay, north", date(2025, 3, 9), 2, 2, 0, "fort", "faible")]
    )


def test_max_headway_spans_empty_hours_but_not_midnight(spark):
    passages_df = make_df(
        spark,
        [call("a", seconds) for seconds in (0, 0, 0.5, 14_400, 90_000)],
        PASSAGES_SCHEMA,
    )
    expected = [
        ("a", 1, 0, date(2025, 3, 9), 3, 7200.0, 14_399.5),
        ("a", 1, 0, date(2025, 3, 10), 1, None, None),
    ]
    assert_rows_equal(waiting.transit_headways(passages_df), expected)


@pytest.mark.parametrize("max_wait", [0, 3, 40])
def test_tram_to_bus_waits_match_brute_force(spark, max_wait):
    rng = random.Random(max_wait)
    tram_times, bus_times = (
        [rng.randrange(4000) / 2 for _ in range(n)] for n in (600, 150)
    )
    rows = [call("a", seconds) for seconds in tram_times] + [
        call("a", seconds, "bus") for seconds in bus_times
    ]
    waits = [
        min((bus - tram for bus in bus_times if bus >= tram), default=None)
        for tram in tram_times
    ]
    waits = [wait for wait in waits if wait is not None and wait <= max_wait]
    expected = [("a", len(tram_times), len(waits), sum(waits) / len(waits))]
    assert_rows_equal(
        waiting.transit_tram_to_bus_waits(
            make_df(spark, rows, PASSAGES_SCHEMA), max_wait
        ),
        expected,
    )


def test_fewest_lines_has_no_transfer_limit(spark):
    chain = [
        call(str(stop), 0, line=line) for line in range(25) for stop in (line, line + 1)
    ]
    passages_df = make_df(spark, [*chain, call("island", 0, line=99)], PASSAGES_SCHEMA)
    assert_rows_equal(
        routing.transit_fewest_lines(passages_df, "0"),
        [("island", None), *[(str(n), n) for n in range(26)]],
    )


def test_unknown_origin_reaches_no_other_stops(spark):
    passages_df = make_df(spark, [call("a", 0), call("b", 60)], PASSAGES_SCHEMA)
    assert_rows_equal(
        routing.transit_fewest_lines(passages_df, "nowhere"), [("a", None), ("b", None)]
    )
    assert_rows_equal(
        routing.transit_earliest_arrival(passages_df, "nowhere", START),
        [("nowhere", START)],
    )


def test_earliest_arrivals_match_brute_force_edge_relaxation(spark, either_size):
    rng = random.Random(3)
    stop_times = [
        (str(rng.randrange(30)), journey, start_step + rng.randrange(4))
        for journey in range(300)
        for start_step in [rng.randrange(-5, 40)] * 3
    ]
    edges = [
        (src, dep, dst, arr)
        for src, j, dep in stop_times
        for dst, k, arr in stop_times
        if j == k and dep < arr
    ]
    earliest_arrivals = {"0": 0}
    for src, dep, dst, arr in edges * 30:
        if earliest_arrivals.get(src, 99) <= dep:
            earliest_arrivals[dst] = min(earliest_arrivals.get(dst, 99), arr)
    passages_df = make_df(
        spark,
        [call(stop, 600 * step, journey=journey) for stop, journey, step in stop_times],
        PASSAGES_SCHEMA,
    )
    expected = [
        (stop, START + timedelta(seconds=600 * step))
        for stop, step in earliest_arrivals.items()
    ]
    assert len(expected) > 20
    assert_rows_equal(
        routing.transit_earliest_arrival(passages_df, "0", START), expected
    )
