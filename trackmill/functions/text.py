"""Parse list fields such as `['a', 'b']`, and normalise names for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)


def list_entries(text: Column) -> Column:
    """Extract a list field's distinct, non-empty, single-quoted entries in order. Never null."""
    entries = regexp_extract_all(coalesce(text, lit("")), lit("'([^']*+)'"), 1)
    return array_distinct(array_remove(entries, ""))


def first_entry(text: Column) -> Column:
    """Return the first entry of a list field, such as a track's lead artist; null if empty."""
    return get(list_entries(text), 0)


def genre_entries(text: Column) -> Column:
    """Parse an artist's genres, lowercased for comparison because the source uses mixed case."""
    return list_entries(lower(text))


def normalise_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing repeated spaces."""
    return trim(regexp_replace(lower(name), " {2,}", " "))


def plain_title(title: Column) -> Column:
    """Normalise a track title and strip edition suffixes such as ` - Remastered` or ` (Live)`."""
    return normalise_name(get(split(title, r" - | \(", 2), 0))
