"""Standardize free-text customer and store addresses into a lookup shared by all marts.

Each distinct address is parsed once. Spelling variants are then resolved by their frequency in the
data, so there is no city or street reference list to maintain:

* names that differ only in case, punctuation or е/ё map to their most frequent spelling;
* a rare city name one typo away from a much more frequent one is corrected to that name;
* an address that does not start with a city uses a known city found in a later component;
* an address with no city has it inferred from the stores that deliver to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.places import STORE_CITIES
from doorstep.functions.rows import stack_rows
from doorstep.operators.combine import join_skewed, union_all
from doorstep.operators.winners import max_row_per_key, min_row_per_key
from doorstep.sources.feeds import read_feed
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import save
from doorstep.sources.warehouse import Warehouse

# Maps each street type's standard abbreviation to a regex of its spelling variants.
STREET_TYPES = {
    "ул.": "улица|ул",
    "пр-т": "проспект|просп|пр-кт|пр-т",
    "пер.": "переулок|пер",
    "б-р": "бульвар|бул|б-р",
    "наб.": "набережная|наб",
    "ш.": "шоссе|ш",
    "пл.": "площадь|пл",
    "проезд": "проезд|пр-д",
    "тракт": "тракт",
}
# Colloquial city abbreviations that cannot be resolved by rule.
CITY_ALIASES = {"мск": "Москва", "спб": "Санкт-Петербург", "питер": "Санкт-Петербург"}

# A city name is treated as a typo of one with at least this many times as many addresses. Short
# names are excluded because distinct cities often differ by one letter (Омск, Орск).
TYPO_FREQUENCY_RATIO = 20
MIN_TYPO_NAME_LENGTH = 5

_STREET_TYPE = rf"(?<![\p{{L}}-])({'|'.join(STREET_TYPES.values())})(?![\p{{L}}-])\.?"
_HOUSE_PREFIX = r"(?<!\p{L})(?:дом|д|владение|вл|павильон|склад)\.?\s*"
# The block (корпус) or building (строение) suffix of a house number.
_BUILDING_SUFFIX = r"[,\s]*(?:корпус|корп|к|строение|стр|с)\.?\s*\d+"
_HOUSE = rf"(\d++(?:(?!{_BUILDING_SUFFIX})\p{{L}})?(?:/\d+)?(?:{_BUILDING_SUFFIX})*)(?!\p{{L}})"
_PREFIXED_HOUSE = f"(?iu){_HOUSE_PREFIX}{_HOUSE}"
# A street name ends at a comma, or before a house number that is not an ordinal ("1-я").
_NAME_END = rf"(?=\s*[,;]|\s+{_HOUSE_PREFIX}\d|\s+\d+(?!\d*-\p{{L}})|\s*\z)"
_STREET_TYPE_FIRST = rf"(?iu){_STREET_TYPE}\s*+([^,;\s.][^,;]*?){_NAME_END}"
_STREET_TYPE_LAST = rf"(?iu),\s*+([^,;]+?)\s+{_STREET_TYPE}{_NAME_END}"
# With no street type, the street is the name between the city and the house number.
_BARE_STREET = rf"(?iu),\s*(\p{{L}}[\p{{L}} .-]*?)\s*(,\s*(?:{_HOUSE_PREFIX})?\d.*)"
# Components that may precede the city: a mall, postcode, country or region.
_VENUE = r"(?:ТЦ|ТРЦ|ТК|БЦ|ЖК)\s[^,]*"
_REGION = (
    r"[^,]*(?<!\p{L})(?:область|обл|край|республика|респ|район|р-н)(?!\p{L})[^,\d]*"
)
_BEFORE_CITY = rf"(?iu)\A(?:\s*(?:{_VENUE}|\d{{6}}|Россия|РФ|{_REGION})\s*,)+"
_CITY_PREFIX = r"(?iu)\A\s*(?:г\.|(?:город|г)\s)"


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip the diacritic from ё and remove non-alphanumeric characters."""
    return F.regexp_replace(F.translate(F.lower(name), "ё", "е"), r"[^\p{L}\p{N}]", "")


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.trim(F.regexp_extract(text, pattern, group)), F.lit(""))


def parse_addresses(addresses: DataFrame) -> DataFrame:
    """Add parsed `city`, `street_kind`, `street`, `house` and `flat` columns, null if missing."""
    text = F.col("_text")
    has_type_suffix = F.col("_text").rlike(_STREET_TYPE_LAST)
    raw_street_type = F.lower(_extract_or_null(text, f"(?iu){_STREET_TYPE}"))
    after_street = F.when(
        has_type_suffix, _extract_or_null(text, rf"{_STREET_TYPE_LAST}(.*)", 3)
    ).otherwise(_extract_or_null(text, rf"{_STREET_TYPE_FIRST}(.*)", 3))
    text_from_city = F.regexp_replace(text, _BEFORE_CITY, "")
    first_component = F.regexp_replace(
        F.substring_index(text_from_city, ",", 1), rf"(?iu){_STREET_TYPE}.*", ""
    )
    bare_street, after_bare_street = (
        F.when(
            raw_street_type.isNull(),
            _extract_or_null(text_from_city, _BARE_STREET, group),
        )
        for group in (1, 2)
    )
    base_columns = {
        "city": _extract_or_null(
            first_component, r"(?iu)\A\s*(?:г\.|(?:город|г)\s)?([\p{L} .-]*)\z"
        ),
        "street": F.coalesce(
            _extract_or_null(text, _STREET_TYPE_LAST),
            _extract_or_null(text, _STREET_TYPE_FIRST, 2),
            bare_street,
        ),
        "_kind": F.coalesce(raw_street_type, F.when(bare_street.isNotNull(), "ул")),
        "_rest": F.coalesce(after_street, after_bare_street),
    }
    street_type = F.col("_kind")
    remainder = F.col("_rest")
    house_pattern = rf"(?iu)\A[,\s]*(?:{_HOUSE_PREFIX})?{_HOUSE}"
    house_number = F.upper(
        F.coalesce(
            _extract_or_null(remainder, house_pattern),
            _extract_or_null(text, _PREFIXED_HOUSE),
        )
    )
    detail_columns = {
        "street_kind": F.coalesce(
            *(
                F.when(street_type.isin(variants.split("|")), name)
                for name, variants in STREET_TYPES.items()
            )
        ),
        "house": F.regexp_replace(
            house_number, r"[,\s]*([КС])\p{L}*\.?\s*(?=\d)", " $1"
        ),
        "flat": F.coalesce(
            _extract_or_null(text, r"(?iu)(?<!\p{L})(?:квартира|кв)\.?\s*(\d+)"),
            _extract_or_null(remainder, rf"{house_pattern}-(\d+)", 2),
        ),
    }
    return (
        addresses.withColumn("_text", F.regexp_replace("address", r"[\s\h]+", " "))
        .withColumns(base_columns)
        .withColumns(detail_columns)
        .drop("_text", "_kind", "_rest")
    )


def _get_canonical_spellings(parsed: DataFrame, column: str) -> DataFrame:
    """Return each key's address count and most frequent spelling, preferring capitalized ones."""
    spellings = parsed.groupBy(
        F.col(f"{column}_key").alias("key"), F.col(column).alias("name")
    ).count()
    canonical_name = F.max(
        F.struct(F.col("name").rlike(r"\p{Lu}\p{Ll}"), "count", "name")
    )["name"]
    return (
        spellings.where(F.col("key") != "")
        .groupBy("key")
        .agg(canonical_name.alias("name"), F.sum("count").alias("addresses"))
    )


def _correct_city_typos(cities: DataFrame, min_length: int) -> DataFrame:
    """Map each city key to a much more frequent city name one typo away, if one exists.

    Uses symmetric delete matching: two keys match if deleting at most one character from each gives
    the same variant. Keeping only the most frequent city per variant avoids pairwise comparisons.
    """
    key = F.col("key")
    deletion_hashes = F.transform(
        F.sequence(F.lit(1), F.length(key) + 1),
        lambda pos: F.xxhash64(F.overlay(key, F.lit(""), pos, F.lit(1))),
    )
    variants = cities.where(F.length(key) >= min_length).withColumn(
        "form", F.explode(deletion_hashes)
    )
    most_frequent = max_row_per_key(variants, ["form"], ["addresses", "name"]).toDF(
        "form", "most", "meant"
    )
    typos = variants.join(most_frequent, "form").where(
        F.col("most") >= TYPO_FREQUENCY_RATIO * F.col("addresses")
    )
    corrected = cities.join(
        max_row_per_key(typos, ["key"], ["most", "meant"]), "key", "left"
    )
    return corrected.select("key", F.coalesce("meant", "name").alias("name"))


def _fill_missing_cities(parsed: DataFrame) -> DataFrame:
    """Fill null cities from the first component that has a city prefix or is a known city."""
    components = (
        parsed.where(F.col("city").isNull())
        .select(
            "address", F.posexplode(F.split("address", "[,;]")).alias("place", "part")
        )
        .withColumn("later_city", F.trim(F.regexp_replace("part", _CITY_PREFIX, "")))
        .withColumn("key", normalize_name("later_city"))
        .where(F.col("key") != "")
    )
    parsed_city_keys = parsed.select(
        normalize_name("city").alias("key"), F.lit(True).alias("opens")
    ).distinct()
    static_city_keys = [
        normalize_name(F.lit(name)) for name in (*STORE_CITIES, *CITY_ALIASES)
    ]
    city_matches = join_skewed(components, parsed_city_keys, "key", "left").where(
        F.col("opens")
        | F.col("key").isin(static_city_keys)
        | F.col("part").rlike(_CITY_PREFIX)
    )
    first_matches = min_row_per_key(city_matches, ["address"], ["place", "later_city"])
    joined = parsed.join(first_matches, "address", "left")
    return joined.withColumn("city", F.coalesce("city", "later_city")).select(
        parsed.columns
    )


def standard_addresses(
    deliveries: DataFrame, shortest_slip: int = MIN_TYPO_NAME_LENGTH
) -> DataFrame:
    """Return the standardized form of each distinct `address_text` and `store_address`."""
    routes = materialize(deliveries.groupBy("address_text", "store_address").count())
    unpivoted_addresses = stack_rows(
        {"address": F.col(column), "is_store": F.lit(column == "store_address")}
        for column in ("address_text", "store_address")
    )
    addresses = (
        routes.select(unpivoted_addresses, "count")
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.bool_or("is_store").alias("is_store"), F.sum("count").alias("row_count"))
    )
    parsed = materialize(_fill_missing_cities(materialize(parse_addresses(addresses))))
    alias_expansions = [
        F.when(normalize_name("city") == key, city)
        for key, city in CITY_ALIASES.items()
    ]
    parsed = parsed.withColumn(
        "city", F.coalesce(*alias_expansions, "city")
    ).withColumns(
        {"city_key": normalize_name("city"), "street_key": normalize_name("street")}
    )
    name_lookups = {
        "city": _correct_city_typos(
            materialize(_get_canonical_spellings(parsed, "city")), shortest_slip
        ),
        "street": _get_canonical_spellings(parsed, "street").select("key", "name"),
    }
    standardized = parsed.drop(*name_lookups)
    for field, lookup in name_lookups.items():
        standardized = join_skewed(
            standardized, lookup.toDF(f"{field}_key", field), f"{field}_key", "left"
        )
    standardized = materialize(standardized)

    city = F.coalesce("city", "store_city")
    street = F.concat("street_kind", F.lit(" "), "street")
    building_key = F.concat(city, F.lit("|"), street, F.lit("|"), "house")
    return standardized.join(
        _infer_cities_from_deliveries(routes, standardized), "address", "left"
    ).select(
        "address",
        "is_store",
        "row_count",
        city.alias("city"),
        (F.col("city").isNull() & city.isNotNull()).alias("city_is_inferred"),
        street.alias("street"),
        "house",
        "flat",
        F.md5(building_key).alias("building_id"),
    )


def _infer_cities_from_deliveries(routes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the most frequent delivery origin city for each address with a null city."""
    missing_city = addresses.where(F.col("city").isNull()).select("address")
    stores = addresses.where(F.col("is_store") & F.col("city").isNotNull()).select(
        "address", "city"
    )
    delivery_counts = (
        routes.withColumnRenamed("address_text", "address")
        .join(missing_city, "address", "left_semi")
        .join(stores.toDF("store_address", "store_city"), "store_address")
        .groupBy("address", "store_city")
        .agg(F.sum("count").alias("votes"))
    )
    return max_row_per_key(delivery_counts, ["address"], ["votes", "store_city"]).drop(
        "votes"
    )


def standardize_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shortest_slip: int = MIN_TYPO_NAME_LENGTH,
) -> DataFrame:
    """Write a lookup from every customer and store address to its city, street, house and flat.

    The join key is the raw address text. All spellings of a building share one `building_id`.
    Typos are corrected only in city names of at least `shortest_slip` letters.
    """
    warehouse = Warehouse(spark, data_dir)
    stores = warehouse.stores.select("store_id", "store_address")
    deliveries = union_all(
        [
            read_feed(spark, data_dir).select("address_text", "store_address"),
            warehouse.orders.select("address_text", "store_id").join(
                stores, "store_id", "left"
            ),
            stores,
        ]
    )
    return save(
        standard_addresses(deliveries, shortest_slip), output_dir, "standard_addresses"
    )
