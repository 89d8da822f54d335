"""DataFrame operators: filters, joins, skew handling, aggregates, ranking, layout."""

from martline.operators.aggregates import (
    conditional_counts, count_and_max, distinct_counts, exact_sum, exact_sum_squares, group_stats)
from martline.operators.layout import spread_evenly
from martline.operators.ranking import dense_rank_within, kth_largest, top_k
from martline.operators.schema import bind, conform, fill_missing, project, require
from martline.operators.udf import map_column

__all__ = [
    "bind", "conditional_counts", "conform", "count_and_max", "dense_rank_within",
    "distinct_counts", "exact_sum", "exact_sum_squares", "fill_missing",
     "group_stats",
     "kth_largest", "map_column",
    "project",
    "require", "spread_evenly", "top_k",
]
