"""Text expressions: complaint cleaning and keyword rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Complaint keyword rules, tested in this order on the lower-cased text; the first
# pattern that occurs anywhere in the text names the group.
KEYWORD_RULES = [
    ("chest|palpitation", "Cardiac-related keyword"),
    ("cough|breath", "Respiratory keyword"),
    ("abdominal|vomit|nausea", "Digestive keyword"),
    ("headache|dizz", "Neurological keyword"),
    ("injury|laceration|fall", "Injury keyword"),
]
OTHER_KEYWORD = "Other keyword"

# Clinical category of each keyword group.
CATEGORY_OF_GROUP = {
    "Cardiac-related keyword": "cardiac",
    "Respiratory keyword": "respiratory",
    "Digestive keyword": "gastrointestinal",
    "Neurological keyword": "neurological",
    "Injury keyword": "trauma",
    "Other keyword": "general",
}


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and newlines stay)."""
    return F.trim(text)


def clean_complaint(text: Column) -> Column:
    return F.lower(trim_spaces(text))


def keyword_group(text: Column) -> Column:
    """The first keyword rule whose pattern occurs in the lower-cased text."""
    lowered = F.lower(text)
    expr = None
    for pattern, label in KEYWORD_RULES:
        cond = lowered.rlike(pattern)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_KEYWORD)


def keyword_category(text: Column) -> Column:
    """Clinical category through the keyword rules."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_OF_GROUP.items() for x in kv])
    return mapping[keyword_group(text)]
