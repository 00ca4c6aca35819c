"""Reference SQL kept beside the jobs, as independent statements of what they compute."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``{name}.sql`` from this package."""
    return (_HERE / f"{name}.sql").read_text()
