"""Independent DuckDB SQL reference implementations that the tests compare with the plans.

Each file is named after its plan. A `$name` placeholder expands to the subquery in parts/name.sql.
"""

from importlib.resources import files
from string import Template


def names() -> list[str]:
    """List the plans that have a reference SQL statement."""
    file_names = (file.name for file in files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Render a SQL template into a full statement over views named after the standard tables."""
    template = Template(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        part: f"(\n{build_statement(f'parts/{part}')})"
        for part in template.get_identifiers()
    }
    return template.substitute(subqueries)
