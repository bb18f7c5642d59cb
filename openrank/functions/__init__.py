"""Column expressions shared by the operators: date parsing and score arithmetic."""

from openrank.functions.dates import iso_date, event_time, run_date_from_file_name
from openrank.functions.scores import completion_ratio, exact_mean, display_round, rank_key

__all__ = [
    "iso_date",
    "event_time",
    "run_date_from_file_name",
    "completion_ratio",
    "exact_mean",
    "display_round",
    "rank_key",
]
