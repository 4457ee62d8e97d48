"""End-to-end jobs: each takes a session and a tables folder and returns a DataFrame.

``expected_sql(name)`` gives the DuckDB SQL that states what a job returns,
where one exists; the tests compare jobs with it.
"""

from __future__ import annotations

from importlib import resources


SHARED = ("readings", "submissions", "windows")


def expected_sql(name: str) -> str:
    """The DuckDB SQL for job ``name``: the file ``<name>.sql`` beside the jobs, its ``{...}`` filled in from ``shared/``."""
    here = resources.files(__package__)
    text = here.joinpath(f"{name}.sql").read_text()
    for part in SHARED:
        text = text.replace(f"{{{part}}}", here.joinpath("shared", f"{part}.sql").read_text().partition("\n")[2].rstrip())
    return text


def expected_sql_names() -> list[str]:
    """Names of the jobs that have expected SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
