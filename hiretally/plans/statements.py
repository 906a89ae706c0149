"""Simple DuckDB reference queries that the tests compare plan results against.

``sql/<plan>.sql`` reads the input tables by name, and may use the views in ``sql/shared_views.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    file_stems = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in file_stems if name != _SHARED_VIEWS_NAME)


def statement(name: str) -> str:
    """Return a plan's reference query, with the shared views prepended so that it is self-contained."""
    views, query = (
        (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in (_SHARED_VIEWS_NAME, name)
    )
    return f"{views}SELECT * FROM (\n{query})"
