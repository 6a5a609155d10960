"""Plain-SQL statements of what several jobs compute.

Each ``<name>.sql`` file states, over views named after the lender's tables,
the result of the job with the same name.  They serve as an independent check
of the DataFrame implementations on small tables (the pair-counting AUC, for
one, is quadratic and not meant for large data).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
