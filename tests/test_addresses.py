"""Addresses in various formats are parsed back into their original components.

All addresses in this module are synthetic test data, including the misspelt ones.
"""

import pytest

from doorstep import jobs
from doorstep.analytics.addresses import parse_addresses
from tests.support import make_dataframe, order, collect_sorted, run_sql, write_inputs

LONG_REMARK = 'этаж\t7\nкалитка "сад" 🙂' + "; звонить" * 500
ADDRESS_FORMATS = [
    "{city}, ул. {street}, д. {house}, кв. {flat}",
    "г. {city}, улица {street}, дом {house}, квартира {flat}",
    " {city} ,  ул.{street}, {house}, кв.{flat}",
    "{city} ул. {street} {house}-{flat}",
    "123456, Россия, {city}, {street} ул., д. {house}, кв. {flat}",
    "{city}, ул. {street}, д. {house}, " + LONG_REMARK + ", кв. {flat}",
]
PARSED = {
    "Казань, просп. Победы, 12а": ("Казань", "пр-т", "Победы", "12А", None),
    "Москва, ул. 8 Марта, д. 3/1": ("Москва", "ул.", "8 Марта", "3/1", None),
    "Москва, 1-я Новая улица 5": ("Москва", "ул.", "1-я Новая", "5", None),
    "ТЦ Заря, Нижний Новгород, ш. Южное, павильон 4": (
        "Нижний Новгород",
        "ш.",
        "Южное",
        "4",
        None,
    ),
    "Московская область, Химки, ул. Новая, д. 5 корп. 2": (
        "Химки",
        "ул.",
        "Новая",
        "5 К2",
        None,
    ),
    "Москва, ул. Новая, д. 15к2, кв. 3": ("Москва", "ул.", "Новая", "15 К2", "3"),
    "Москва, ул. Новая, д. 5а, корпус 3, стр. 1": (
        "Москва",
        "ул.",
        "Новая",
        "5А К3 С1",
        None,
    ),
    "Москва, Ленина, 5": ("Москва", "ул.", "Ленина", "5", None),
    "Ульяновск": ("Ульяновск", None, None, None, None),
    ", пер. Тихий": (None, "пер.", "Тихий", None, None),
    "": (None,) * 5,
    "???": (None,) * 5,
}


def test_parses_address_components(spark):
    parsed = parse_addresses(
        make_dataframe(spark, [(text,) for text in PARSED], "address string")
    )
    actual = collect_sorted(
        parsed, "address", "city", "street_kind", "street", "house", "flat"
    )
    assert {row[0]: row[1:] for row in actual} == PARSED


def test_address_variants_resolve_to_the_same_building(cluster, tmp_path):
    expected = {}
    for city, street in [
        ("Санкт-Петербург", "Зелёная"),
        ("Тихозёрск", "Большая Садовая"),
    ]:
        for house in range(1, 5):
            for template in ADDRESS_FORMATS:
                text = template.format(city=city, street=street, house=house, flat=17)
                expected[text] = expected[text.lower()] = (
                    city,
                    f"ул. {street}",
                    f"{house}",
                    "17",
                )
    city_variants = ["СПб", "Санкт-Петрбург", "САНКТ ПЕТЕРБУРГ", ""]
    for city in city_variants:
        expected[f"{city}, ул. Зеленая, д. 1"] = (
            "Санкт-Петербург",
            "ул. Зелёная",
            "1",
            None,
        )
    data_dir = write_inputs(
        tmp_path,
        norm_orders=[order(n, address_text=text) for n, text in enumerate(expected)],
        norm_stores=[
            {"store_id": 1, "store_address": "санкт-петербург, наб. Речная, д. 9"}
        ],
    )

    lookup = jobs.standardize_addresses(cluster, data_dir).where("NOT is_store")
    actual = collect_sorted(lookup, "address", "city", "street", "house", "flat")
    assert {row[0]: row[1:] for row in actual} == expected
    assert len(set(collect_sorted(lookup, "building_id"))) == 8
    assert collect_sorted(lookup.where("city_is_inferred"), "address") == [
        (", ул. Зеленая, д. 1",)
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_lookup_has_one_row_per_address(spark, data_dirs, tables):
    addresses = run_sql(
        data_dirs[tables],
        """SELECT unnest([address_text, store_address]) FROM deliveries_raw
        UNION SELECT address_text FROM norm_orders
        UNION SELECT store_address FROM norm_stores
        EXCEPT SELECT NULL""",
    ).fetchall()
    lookup = jobs.standardize_addresses(spark, data_dirs[tables])
    assert collect_sorted(lookup, "address") == sorted(addresses)
    if tables == "sample":
        assert lookup.where("building_id IS NULL").count() <= 0.02 * len(addresses)


def test_trailing_city_takes_precedence_over_store_city(spark, tmp_path):
    expected = {
        "Тверь, ул. Новая, д. 1": "Тверь",
        "ул. Ленина, д. 5, Казань": "Казань",
        "ул. Ленина, д. 5, тверь": "Тверь",
        "ул. Ленина, д. 5, г. Клин": "Клин",
        "ул. Ленина, д. 5, Позвонить": "Москва",
    }
    data_dir = write_inputs(
        tmp_path,
        norm_orders=[order(n, address_text=text) for n, text in enumerate(expected)],
        norm_stores=[{"store_id": 1, "store_address": "Москва, ул. Складская, д. 2"}],
    )
    lookup = jobs.standardize_addresses(spark, data_dir).where("NOT is_store")
    assert dict(collect_sorted(lookup, "address", "city")) == expected


@pytest.mark.parametrize(("shortest_slip", "short_city"), [(5, "Омкс"), (4, "Омск")])
def test_typo_correction_respects_minimum_name_length(
    spark, tmp_path, shortest_slip, short_city
):
    long_city = "Верхнетихозерскозаводскопосадскоприреченск"
    valid_addresses = [
        f"{city}, ул. Новая, д. {house}"
        for city in (long_city, "Омск")
        for house in range(1, 21)
    ]
    typo_cases = {
        f"{long_city[:-1]}, ул. Новая, д. 99": long_city,
        "Омкс, ул. Новая, д. 99": short_city,
    }
    orders = [
        order(n, address_text=text)
        for n, text in enumerate([*valid_addresses, *typo_cases])
    ]
    data_dir = write_inputs(tmp_path, norm_orders=orders)
    lookup = jobs.standardize_addresses(spark, data_dir, shortest_slip=shortest_slip)
    assert (
        dict(collect_sorted(lookup.where("house = '99'"), "address", "city"))
        == typo_cases
    )
