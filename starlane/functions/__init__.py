"""Column expressions shared by the jobs; all run inside whole-stage codegen."""
from starlane.functions.timefn import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    weekday_label,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "weekday_label",
]
