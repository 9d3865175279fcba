"""Column-name normalization for the document service's camelCase exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Substring renames applied after snake-casing, first occurrence only, in this order:
# older exports called the agency "agency_acronym", and the service's document id is the row id.
NAME_ALIASES = (("agency_acronym", "agency_id"), ("document_id", "id"))

_CAPITAL = re.compile(r"([A-Z])")


def normalize_name(name: str, aliases=NAME_ALIASES) -> str:
    """``documentId`` -> ``id``, ``commentOnDocumentId`` -> ``comment_on_id``.

    An underscore goes before every capital letter, the result is lower-cased, then each alias
    replaces the first occurrence of its substring. Snake-case names are left unchanged.
    """
    out = _CAPITAL.sub(r"_\1", name).lower()
    for old, new in aliases:
        out = out.replace(old, new, 1)
    return out


def normalized_names(columns: list[str], aliases=NAME_ALIASES) -> list[str]:
    """Normalized names for ``columns``; raise ValueError if two columns collide."""
    names = [normalize_name(c, aliases) for c in columns]
    seen: dict[str, str] = {}
    for raw, new in zip(columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}")
        seen[new] = raw
    return names


def normalize_columns(df: DataFrame, aliases=NAME_ALIASES) -> DataFrame:
    """Rename every column of ``df`` with :func:`normalize_name` (metadata only, no data pass)."""
    return df.toDF(*normalized_names(df.columns, aliases))
