"""Typed scans of the input tables and the sinks jobs write to."""

from churnlens.sources.tables import (
    read_table,
    read_player_months,
    read_churn_scores,
    read_label_feed,
    read_reference_values,
    read_segment_configs,
    validate_keys,
)
from churnlens.sources.sinks import (
    write_table,
    write_survival_curve,
    write_lines,
    write_json_row,
    append_metrics,
    write_partitioned,
)

__all__ = [
    "read_table", "read_player_months", "read_churn_scores", "read_label_feed",
    "read_reference_values", "read_segment_configs", "validate_keys",
    "write_table", "write_survival_curve", "write_lines", "write_json_row",
    "append_metrics", "write_partitioned",
]
