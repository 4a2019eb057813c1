"""Slices of the star: regional roles, dimension predicates, drill-through.

A slice narrows a dimension and, through its key, the fact (a semi-join);
filters never flow from the fact back to a dimension.  Roles compare the
merchant's country to the role name ignoring case; white space counts, so
' Spain' belongs to no role.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.operators.joins import restrict_to
from paystar.sources.tables import Star

# Key through which each dimension of the star meets the fact.
DIMENSION_KEYS = {"customers": "customer_key", "cards": "card_key", "merchants": "merchant_key",
                  "banks": "bank_key", "schemes": "scheme_key", "dates": "date_key"}

# The six regional roles: each sees the merchants of one country.
ROLES = ["Bulgaria", "France", "Germany", "Italy", "Netherlands", "Spain"]


def role_of(country: Column) -> Column:
    """The role a merchant country belongs to, or NULL for none."""
    lowered = F.lower(country)
    cases = reduce(lambda acc, role: acc.when(lowered == F.lit(role.lower()), F.lit(role)),
                   ROLES[1:], F.when(lowered == F.lit(ROLES[0].lower()), F.lit(ROLES[0])))
    return cases


def check_roles(roles: list[str] | None) -> list[str] | None:
    """``None`` means unrestricted; an empty list or an unknown role is an error."""
    if roles is None:
        return None
    if not roles:
        raise ValueError("an empty role list would hide every row; pass None for no restriction")
    unknown = [r for r in roles if r.lower() not in {x.lower() for x in ROLES}]
    if unknown:
        raise ValueError(f"unknown roles: {unknown}")
    return roles


def role_merchants(merchants: DataFrame, roles: list[str] | None) -> DataFrame:
    """Merchants visible to the union of ``roles``; all merchants for ``None``."""
    roles = check_roles(roles)
    if roles is None:
        return merchants
    return merchants.where(F.lower(F.col("country")).isin([r.lower() for r in roles]))


def apply_roles(fact: DataFrame, merchants: DataFrame, roles: list[str] | None) -> DataFrame:
    """Transactions of the merchants a role set sees; unrestricted for ``None``."""
    if check_roles(roles) is None:
        return fact
    return restrict_to(fact, role_merchants(merchants, roles).select("merchant_key"), "merchant_key")


def slice_star(star: Star, slices: Mapping[str, Column]) -> Star:
    """The star narrowed by dimension predicates combined with AND, as in
    ``{"cards": F.col("card_type") == "premium"}``.

    Each dimension is filtered, then the fact keeps the rows whose key is among
    the remaining dimension keys; other dimensions stay as they are.
    """
    narrowed = {name: getattr(star, name).where(predicate) for name, predicate in slices.items()}
    fact = star.fact
    for name, dimension in narrowed.items():
        fact = restrict_to(fact, dimension.select(DIMENSION_KEYS[name]), DIMENSION_KEYS[name])
    return replace(star, fact=fact, **narrowed)
