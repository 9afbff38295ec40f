"""Reference DuckDB statements by job name, for tests and result checks.

Each statement runs over views named after the input tables and returns the
rows its job must return.  Jobs whose results are not fixed (model fits,
approximate answers) have none.
"""

from __future__ import annotations

from kindred.plans import collaborative, content, curation, monitoring, training
from kindred.streaming import trending
