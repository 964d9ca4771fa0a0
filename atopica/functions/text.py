"""Free-text tagging and demographic key harmonisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atopica.functions.numbers import col_of

# Symptom keywords, tested in this order on lower-cased text: (substring, tag).
SYMPTOM_KEYWORDS = (
    ("runny nose", "rhinorrhea"),
    ("sneezing", "sneezing"),
    ("nasal congestion", "congestion"),
    ("congestion", "congestion"),
    ("eye itching", "eye_itching"),
    ("itchy eyes", "eye_itching"),
)
NO_MATCH_PROFILE = "other"

# Gender spellings mapped to a shared key; other text passes unchanged.
GENDER_CODES = {"0": "Male", "M": "Male", "male": "Male", "1": "Female", "F": "Female", "female": "Female"}


def symptom_profile(text) -> Column:
    """Comma-joined tags of every keyword found in the text, in keyword order, or 'other'."""
    low = F.lower(F.coalesce(col_of(text), F.lit("")))
    tags = F.array_compact(F.array(*[F.when(low.contains(k), F.lit(tag)) for k, tag in SYMPTOM_KEYWORDS]))
    return F.when(F.size(tags) > 0, F.array_join(tags, ",")).otherwise(F.lit(NO_MATCH_PROFILE))


def gender_key(gender) -> Column:
    """Harmonised gender: coded spellings and 'S<n> - Male/Female' forms to Male or Female."""
    g = col_of(gender).cast("string")
    mapping = F.create_map(*[F.lit(x) for kv in GENDER_CODES.items() for x in kv])
    coded = F.regexp_extract(g, r"^S[0-9]+ - (Male|Female)$", 1)
    return F.coalesce(F.try_element_at(mapping, g), F.when(coded != "", coded), g)
