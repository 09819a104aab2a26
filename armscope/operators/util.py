"""Small plan helpers shared by the operators."""

from __future__ import annotations

# Largest number of rows a calendar-sized side of a join may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

