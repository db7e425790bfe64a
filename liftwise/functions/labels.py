"""Column expressions for labels. Matching is sensitive to case, whitespace and Unicode form."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, map_from_arrays, try_element_at

from liftwise.functions.numbers import as_column


def is_event(*names: str) -> Column:
    """Return whether the row's `event_name` is one of `names`."""
    return col("event_name").isin(*names)


def map_labels(label: Column | str, mapping: Mapping) -> Column:
    """Look up a label in a small mapping, returning null for unmapped or null labels."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup, as_column(label))


def label_index(label: Column | str, labels: Sequence[str]) -> Column:
    """Return the zero-based index of a label in `labels`, or null if it is not found."""
    return map_labels(label, {name: index for index, name in enumerate(labels)})


def segment_label(columns: Sequence[str]) -> Column:
    """Concatenate labels for display, e.g. `organic / web`; return null if any label is null."""
    parts = [part for name in columns for part in (lit(" / "), col(name))]
    return concat(*parts[1:])
