"""Column functions: JSON event fields, text lines, CSV records and date keys.

Everything here builds Catalyst expressions, so it runs inside whole-stage
codegen on the executors with no Python in the data path.
"""

from tidepool.functions.dates import format_date_key, parse_date_key
from tidepool.functions.events import event_columns, event_fields, parse_event_json, valid_event
from tidepool.functions.text import (
    append_suffix,
    count_lines,
    replace_if_contains,
    split_lines,
    strip_bom,
)

__all__ = [
    "append_suffix",
    "count_lines",
    "event_columns",
    "event_fields",
    "format_date_key",
    "parse_event_json",
    "replace_if_contains",
    "split_lines",
    "strip_bom",
    "valid_event",
]
