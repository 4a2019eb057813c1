"""Measures of the star grouped and sliced by any dimension attributes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.measures import combine_measures, partial_measures
from paystar.operators.joins import restrict_to
from paystar.operators.slicing import DIMENSION_KEYS
from paystar.sources.tables import Star


def summarize(star: Star, by: Mapping[str, Sequence[str]], measures: Sequence[str],
              slices: Mapping[str, Column] | None = None) -> DataFrame:
    """``measures`` (names of ``combine_measures``) per combination of attributes.

    ``by`` names the attributes of each dimension, as in
    ``{"merchants": ["business_category"], "dates": ["year", "month"]}``; without
    any, the result is one row.  An attribute that several dimensions have is
    named after its dimension, as in ``merchants_country`` and
    ``customers_country``.  ``slices`` keeps the transactions whose dimension
    row meets a predicate.  Transactions without a dimension row have NULL
    attributes and meet no predicate.  As in a report table, groups whose
    measures are all blank are left out.

    The fact is reduced to one row per combination of the keys in use before
    it meets a dimension, so a merchant with very many rows is no burden.
    """
    slices = slices or {}
    rows = star.fact.groupBy(*[DIMENSION_KEYS[name] for name in dict.fromkeys([*slices, *by])]).agg(*partial_measures())
    for name, predicate in slices.items():
        key = DIMENSION_KEYS[name]
        rows = restrict_to(rows, getattr(star, name).where(predicate).select(key), key)
    uses = Counter(attribute for attributes in by.values() for attribute in attributes)
    groups = {}
    for name, attributes in by.items():
        # Attributes get names of their own until the end: a key may be one of them.
        own = {f"_{name}_{a}": a for a in attributes}
        dimension = getattr(star, name).select(DIMENSION_KEYS[name], *(F.col(a).alias(c) for c, a in own.items())).distinct()
        rows = rows.join(dimension, DIMENSION_KEYS[name], "left")
        groups |= {c: f"{name}_{a}" if uses[a] > 1 else a for c, a in own.items()}
    built = combine_measures()
    found = rows.groupBy(*groups).agg(*[built[name].alias(name) for name in measures]).withColumnsRenamed(groups)
    return found.where(reduce(Column.__or__, [F.col(name).isNotNull() for name in measures])) if groups else found
