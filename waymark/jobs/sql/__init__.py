"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the input tables.

The queries favor clarity, using window functions and cross joins wherever that is shortest, so they
double as a specification. The tests compare each job with the SQL file of the same name. In a file, the
placeholder ``$name`` expands to one of the ``CONSTANTS`` or to the query in ``name.sql``.
"""

from importlib.resources import files
from string import Template

from waymark.presets import ACTIVITY_KEYWORDS

CONSTANTS = {
    "run_time": "TIMESTAMPTZ '2024-02-15 00:00:00+00'",
    "padding": r"'^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'",
    "visible": r"'[^\s\x0B\x85\p{Z}]'",
    "person": r"'[A-ZÀ-Ÿ][a-zà-ÿ]+[\s\x0B\x85\p{Z}]+[A-ZÀ-Ÿ][a-zà-ÿ]+'",
    "ascii_person": r"'[A-Z][a-z]+[\s\x0B\x85\p{Z}]+[A-Z][a-z]+'",
    "harmless": "'[a-z0-9_]{4,20}'",
    "number": r"'^[\s\x0B\x85\p{Z}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,2})?)[\s\x0B\x85\p{Z}]*$', 1",
    "non_letters": "'[^a-zàâäéèêëïîôöùûüç]+', ' ', 'g'",
    "keywords": f"'{'|'.join(ACTIVITY_KEYWORDS)}'",
    "is_located": "abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0",
    "metres_from_a_to_b": """2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    )))""",
}


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Return the query in ``name.sql`` with its constants and subqueries substituted recursively."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    substitutions = {
        key: CONSTANTS.get(key) or f"({render_statement(key)})"
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
