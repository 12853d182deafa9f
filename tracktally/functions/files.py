"""Column expressions derived from file names and arrival times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The daily check runs at this hour (UTC).
CHECK_HOUR = 2


def recording_name(file_name: str = "source_file") -> Column:
    """Return the text before the first dot, so `x.1.csv` and `x.2.csv` are grouped as `x`."""
    return F.substring_index(file_name, ".", 1)


def is_tracker_file(path: str = "file_name") -> Column:
    """Return whether a path relative to a drop folder is a top-level CSV file."""
    return F.expr(f"endswith({path}, '.csv') AND NOT contains({path}, '/')")


def is_pending_file() -> Column:
    """Return whether an entry counts towards the next check: a pending, non-hidden CSV file."""
    return F.expr(
        "folder = 'pending' AND file_name LIKE '%.csv' AND file_name NOT LIKE '.%'"
    )


def check_date(arrived_at: str = "arrived_at") -> Column:
    """Return the date of the first daily check at or after the arrival time."""
    return F.expr(
        f"date_add(date({arrived_at} - INTERVAL {CHECK_HOUR} HOURS 1 MICROSECOND), 1)"
    )
