"""JSON found in free text, such as the raw replies of a language model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column, *keys: str) -> Column:
    """The first JSON object in ``text`` that has one of ``keys``, as a variant; null without one.

    The object may stand in a code fence or amid prose.  An object that is cut off or not valid
    JSON is none, nor is one that stands first in a list.
    """
    parts = F.split(text, r"\{")
    starts = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: (i > 1) & ~F.rlike(F.element_at(parts, i - 1), F.lit(r"\[\s*$")))
    objects = F.transform(starts, lambda i: F.try_parse_json(F.concat(F.lit("{"), F.array_join(F.slice(parts, i, F.size(parts)), "{"))))
    known = F.filter(objects, lambda v: F.size(F.array_compact(F.array(*(F.try_variant_get(v, f"$.{k}", "variant") for k in keys)))) > 0)
    return F.try_element_at(known, F.lit(1))


def kind_of(value: Column, key: str) -> Column:
    """Type of a key's value as Spark names it (``STRING``, ``ARRAY<STRING>``); null if the key is missing or null."""
    kind = F.schema_of_variant(F.try_variant_get(value, f"$.{key}", "variant"))
    return F.nullif(kind, F.lit("VOID"))
