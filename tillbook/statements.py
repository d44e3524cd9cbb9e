"""Reference SQL statements that define each job's expected output, in the DuckDB dialect.

Each job with an exact result has a ``.sql`` file of the same name next to its code. The file
defines the job's output with default parameters and is written for clarity, not scale. The tests
compare each job against it. A ``${name}`` placeholder includes another statement as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def load(name: str) -> str:
    """Load a statement and expand it so that it references only source tables."""
    return expand(_files()[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load(name)})" for name in template.get_identifiers()}
    )
