"""Intermediate tables in the session's shared folder.

Writing a table and reading it back cuts the lineage: executors that are lost
later cost a reread, not a recomputation, and every executor sees the files.
"""

from __future__ import annotations

from curbside.session import written

__all__ = ["written"]
