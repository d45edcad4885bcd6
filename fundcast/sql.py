"""Reference SQL that states what some jobs return, for checking them against another engine.

Each ``.sql`` file sits beside the job it describes and reads the input tables
by their names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(relative: str) -> str:
    """The text of a reference query, e.g. ``reference_sql("plans/stitched_daily_closes.sql")``."""
    return (_ROOT / relative).read_text()
