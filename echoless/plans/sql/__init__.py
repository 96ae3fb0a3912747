"""DuckDB reference queries for the plans, over views named after the capture tables.

They are not written to scale. The tests compare each plan's output with its reference query.
"""

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    name_parts = (file.name.rpartition(".") for file in files(__name__).iterdir())
    return sorted(
        stem
        for stem, _, suffix in name_parts
        if suffix == "sql" and stem != _SHARED_VIEWS
    )


def build_query(plan: str) -> str:
    """Build a self-contained query for the plan by prepending the shared views."""
    shared_views, query = (
        (files(__name__) / f"{name}.sql").read_text() for name in (_SHARED_VIEWS, plan)
    )
    return f"{shared_views}SELECT * FROM (\n{query})"
