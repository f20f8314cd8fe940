"""Business and profile columns: city keys, price level, category lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) as Java regex class members.
WS_CHARS = r"\t\n\x0B\f\r\x85\p{Z}"
WS = f"[{WS_CHARS}]"

# Name of the attribute holding the price level, 1-4.
PRICE_KEY = "RestaurantsPriceRange2"

# The 40 national cuisines recognised among business categories.
CUISINES = [
    "Mexican", "Italian", "Chinese", "Japanese", "Thai", "Indian", "Vietnamese", "Korean",
    "Mediterranean", "Greek", "French", "Spanish", "Middle Eastern", "American (Traditional)",
    "American (New)", "Latin American", "Caribbean", "Cuban", "Asian Fusion", "Tex-Mex",
    "Cajun/Creole", "Southern", "Filipino", "Hawaiian", "German", "Irish", "British", "Lebanese",
    "Turkish", "Ethiopian", "Peruvian", "Brazilian", "Portuguese", "Pakistani", "Persian/Iranian",
    "Halal", "Soul Food", "Taiwanese", "Mongolian", "Afghan",
]

# Categories that mark a food business.
FOOD_MARKERS = ["Restaurants", "Food"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def title_letters(c) -> Column:
    """Capitalise every run of letters, lower-casing the rest of the run.

    ``initcap`` only looks at spaces; this treats apostrophes, hyphens and
    digits as breaks too, so ``o'brenna`` becomes ``O'Brenna``.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(?U)\p{L}+|\P{L}+"), 0)
    cap = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(cap, "")


def city_name(city) -> Column:
    """Normalised city spelling: trimmed, dots removed, Saint as St, spaces collapsed, title case."""
    c = F.lower(strip_ws(F.coalesce(_col(city), F.lit(""))))
    c = F.regexp_replace(c, r"\.", "")
    c = F.regexp_replace(c, rf"^saint{WS}+", "st ")
    c = F.regexp_replace(c, rf"{WS}+", " ")
    c = strip_ws(c)
    return title_letters(c)


def city_key(city, state) -> Column:
    """``'<normalised city>, <state as stored>'``; a null state becomes ''."""
    return F.concat(city_name(city), F.lit(", "), F.coalesce(_col(state), F.lit("")))


def normalise_key(key: str) -> tuple[str, str]:
    """Split a user-supplied city key at its last ', ' into (city, state)."""
    city, sep, state = key.rpartition(", ")
    return (city, state) if sep else (key, "")


def price_level(attributes) -> Column:
    """Price level as an integer when the stored value is only ASCII digits, else null."""
    raw = F.try_element_at(_col(attributes), F.lit(PRICE_KEY))
    return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))


def has_price(attributes) -> Column:
    """True when the price value, trimmed, is an optional sign and decimal digits."""
    raw = F.try_element_at(_col(attributes), F.lit(PRICE_KEY))
    return F.coalesce(strip_ws(raw).rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def n_friends(friends) -> Column:
    """0 for null or 'None', else pieces split on ', ' ('' counts one)."""
    f = _col(friends)
    return F.when(f.isNull() | (f == "None"), F.lit(0)).otherwise(F.size(F.split(f, ", ", -1))).cast("bigint")


def n_elite_years(elite) -> Column:
    """0 for null or '', else pieces split on ',' ('None' counts one)."""
    e = _col(elite)
    return F.when(e.isNull() | (e == ""), F.lit(0)).otherwise(F.size(F.split(e, ",", -1))).cast("bigint")


def category_list(categories) -> Column:
    """Split on ',', trim each piece, drop empty pieces; order and repeats kept; null gives []."""
    parts = F.split(F.coalesce(_col(categories), F.lit("")), ",", -1)
    return F.filter(F.transform(parts, strip_ws), lambda p: p != "")


def cuisine_list(categories) -> Column:
    """Elements of the category list that are cuisines, repeats kept."""
    cuisines = F.array(*[F.lit(c) for c in CUISINES])
    return F.filter(category_list(categories), lambda p: F.array_contains(cuisines, p))


def is_food(categories) -> Column:
    cats = category_list(categories)
    return F.exists(cats, lambda p: p.isin(FOOD_MARKERS))


def category_slug(name) -> Column:
    """``cat_`` plus the lower-cased name with non-alphanumeric runs as '_'."""
    s = F.regexp_replace(F.lower(_col(name)), r"[^a-z0-9]+", "_")
    return F.concat(F.lit("cat_"), F.regexp_replace(s, r"^_+|_+$", ""))
