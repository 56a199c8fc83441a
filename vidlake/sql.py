"""Expected-result SQL: plain statements of what each query returns, for testing.

Each ``operators/sql/<query>.sql`` file is one DuckDB statement over the
tables registered under their own names (``channel_pages``, ``video_lake``,
``topic_messages`` ...).  It computes, in plain SQL, the rows the job of the
same name returns, using the job's default parameters.  Queries whose result
is only bounded (sketches) or learned (models) have no statement.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "vidlake.operators.sql"

# The tables a statement may read, registered as views under these names.
TABLES = (
    "channel_pages", "playlist_pages", "video_pages", "comment_pages", "topic_messages",
    "channel_lake", "video_lake", "comment_lake", "labelled_texts",
)


def oracle_queries() -> dict[str, str]:
    """Query name -> expected-result SQL text."""
    folder = resources.files(SQL_PACKAGE)
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
