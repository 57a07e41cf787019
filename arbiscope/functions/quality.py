"""Quality (exterior) codes and placeholder defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English exterior labels of the HTML shop and their two-letter codes.
ENGLISH_QUALITY = {
    "Factory New": "FN",
    "Minimal Wear": "MW",
    "Field-Tested": "FT",
    "Well-Worn": "WW",
    "Battle-Scarred": "BS",
}

# Russian exterior labels of the ruble dump feed and their codes.
RUSSIAN_QUALITY = {
    "Прямо с завода": "FN",
    "Немного поношенное": "MW",
    "После полевых испытаний": "FT",
    "Поношенное": "WW",
    "Закаленное в боях": "BS",
}

PLACEHOLDER = "--"


def _lookup(mapping: dict[str, str]) -> Column:
    pairs = []
    for label, code in mapping.items():
        pairs += [F.lit(label), F.lit(code)]
    return F.create_map(*pairs)


def quality_from_english(label: Column) -> Column:
    """Exact, case-sensitive map of English labels; other labels pass through."""
    return F.coalesce(F.try_element_at(_lookup(ENGLISH_QUALITY), label), label)


def quality_from_russian(label: Column) -> Column:
    """Exact map of Russian labels; anything else, null included, gives ''."""
    return F.coalesce(F.try_element_at(_lookup(RUSSIAN_QUALITY), label), F.lit(""))


def default_quality(quality: Column) -> Column:
    """Null or exactly '' becomes '--'; everything else is kept as stored."""
    return F.when(quality.isNull() | (quality == ""), F.lit(PLACEHOLDER)).otherwise(quality)


def default_url(url: Column) -> Column:
    """Null becomes '--'; a blank URL stays blank."""
    return F.coalesce(url, F.lit(PLACEHOLDER))
