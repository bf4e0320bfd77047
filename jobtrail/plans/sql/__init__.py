"""Reference SQL, one file per query, written for DuckDB over the archive
tables registered as views under their own names.

Each file states what its query returns in plain SQL, independently of the
Spark plan, and the test suite compares the two on small archives.
"""

from __future__ import annotations

from importlib import resources

from jobtrail.functions.text import HTML_ENTITIES


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _unescape(expr: str) -> str:
    for entity, char in HTML_ENTITIES:
        literal = char.replace("'", "''")
        expr = f"replace({expr}, '{entity}', '{literal}')"
    return expr


def _expand_unescape(text: str) -> str:
    """Rewrite each innermost ``{unescape(...)}`` into a replace chain."""
    while "{unescape(" in text:
        start = text.rindex("{unescape(")
        depth, i = 0, start + len("{unescape")
        while True:
            if text[i] == "(":
                depth += 1
            elif text[i] == ")":
                depth -= 1
                if depth == 0:
                    break
            i += 1
        inner = text[start + len("{unescape("):i]
        assert text[i + 1] == "}", "unbalanced {unescape(...)}"
        text = text[:start] + _unescape(inner) + text[i + 2:]
    return text


def load(name: str) -> str:
    """The reference SQL of one query, with shared CTEs filled in."""
    text = _read(name)
    for fragment in ("observations", "lifecycle", "mart_core", "daily_latest", "words"):
        text = text.replace("{" + fragment + "}", _read("_" + fragment).strip())
    return _expand_unescape(text)
