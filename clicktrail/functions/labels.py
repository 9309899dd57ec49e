"""Labels attached to report rows: the area tier and the seller type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales-area tiers of the hot products report: area name -> tier letter.
# North and Northeast China are A, East and Central B, South and Southwest C.
DEFAULT_TIERS: Mapping[str, str] = {
    "华北地区": "A",
    "东北地区": "A",
    "华东地区": "B",
    "华中地区": "B",
    "华南地区": "C",
    "西南地区": "C",
}

# Tier of any area the mapping does not name, NULL included.
OTHER_TIER = "D"

# Seller-type labels: self-operated and third party.
SELF_OPERATED = "自营"
THIRD_PARTY = "第三方"

# A flag equal to the number 1: optional plus sign, leading zeros, optional
# all-zero fraction ("1", "01", "+1", "1.0", "1.").
_ONE = r"^\+?0*1(\.0*)?\z"


def area_level(area_name: Column | str,
               tiers: Mapping[str, str] = DEFAULT_TIERS) -> Column:
    """Tier letter of an area; names compare exactly, unknown or NULL is D."""
    name = F.col(area_name) if isinstance(area_name, str) else area_name
    by_letter: dict[str, list[str]] = {}
    for area, letter in tiers.items():
        by_letter.setdefault(letter, []).append(area)
    expr = None
    for letter in sorted(by_letter):
        cond = name.isin(by_letter[letter])
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    if expr is None:
        return F.lit(OTHER_TIER)
    return expr.otherwise(F.lit(OTHER_TIER))


def seller_type(extend_info: Column | str) -> Column:
    """自营 when the raw flag, trimmed of spaces, reads as the number 1."""
    flag = F.col(extend_info) if isinstance(extend_info, str) else extend_info
    is_one = F.coalesce(F.trim(flag).rlike(_ONE), F.lit(False))
    return F.when(is_one, F.lit(SELF_OPERATED)).otherwise(F.lit(THIRD_PARTY))
