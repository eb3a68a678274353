"""Ranking of upstream job results."""

from pyspark.sql import DataFrame

from tallyhouse.operators.ordering import rank_by_measure
from tallyhouse.sources.key_value import parse_results, sink_kv_text


def publish_ranking(lines: DataFrame, output: str | None, prefix: str) -> DataFrame:
    """Write `label TAB total` lines, unaggregated, to a new run by descending total. Return (label, total, place)."""
    ranking = rank_by_measure(
        parse_results(lines, exact=False).toDF("label", "total"), "total", "label"
    )
    sink_kv_text(ranking, "label", "total", output, prefix)
    return ranking
