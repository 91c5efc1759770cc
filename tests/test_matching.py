"""Test identity resolution and spelling standardization against known ground truth.

All people, identity documents and typos are synthetic.
"""

from collections import defaultdict
from random import Random

from tallyard.plans.matching import queries
from tallyard.plans.matching.identities import resolve_identities
from tallyard.plans.matching.spellings import apply_spelling_map, build_spelling_map
from tallyard.plans.matching.sql import VIN_SUGGESTIONS
from tallyard.plans.matching.vins import suggest_vins
from tallyard.plans.quality.sql import DEDUPED_TASKS, PRICE_READINGS
from tests.support.files import format_client_line
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    create_database,
    create_dataframe,
    settings,
    collect_tuples,
)


def make_vin(number: int) -> str:
    return f"TESTCAR{number:010d}"


def resolve_client_lines(
    spark, lines: list[str]
) -> tuple[list[tuple], list[list[int]]]:
    rows = [(line_no, "file", line) for line_no, line in enumerate(lines)]
    identities = resolve_identities(create_dataframe(spark, rows, "client_lines"))
    clusters = defaultdict(list)
    for line_no, person_id in sorted(collect_tuples(identities.lines)):
        clusters[person_id].append(line_no)
    return sorted(collect_tuples(identities.people)), sorted(clusters.values())


def test_merges_variants_but_not_distinct_clients_sharing_name_or_vin(
    spark, as_if_huge
):
    lines = [
        format_client_line("ЁЛКИН  Пётр Львович", "1000000001", "100001", make_vin(1)),
        format_client_line("Ёлкин Пётр Львович", "1000000001", "100001", make_vin(2)),
        format_client_line("Елкин Петр Львович🚗", "1000070001", "", make_vin(3)),
        format_client_line("Ёлкин Пётр Львович", "", "", make_vin(1).lower()),
        format_client_line(
            "Ёлкин Пётр Львович".ljust(36), "1000000001", "100001", make_vin(4)
        ),
        format_client_line("Ёлкин", "1000000001", "100009", make_vin(1)),
        format_client_line("Ёлкин Пётр Львович", "2222222222", "200002", make_vin(5)),
        format_client_line("Ёлкина Анна Ивановна", "3333333333", "300003", make_vin(1)),
        format_client_line("Чужой Иван Ильич", "1000000002", "100001", make_vin(6)),
        format_client_line("Безликий Иван Ильич", "", "", "0" * 17),
        "Ёлкина Анна Ивановна",
        "Ёлкин Пётр Львович",
        *("", "VARCHAR(34)", "FULL_CLIENT_NAME"),
    ]
    people, clusters = resolve_client_lines(spark, lines)
    assert clusters == [[0, 1, 2, 3, 4, 5], [6], [7, 10], [8], [9], [11]]
    assert people[0] == (0, "Ёлкин Пётр Львович", "1000000001", "100009", 4, 6, 5)


def test_resolves_identities_from_randomly_corrupted_lines(spark):
    rng = Random(5)

    def make_random_string(length: int, alphabet: str = "абвгдеклмнопрст") -> str:
        return "".join(rng.choices(alphabet, k=length)).capitalize()

    def inject_typo(text: str, character: str) -> str:
        index = rng.randrange(1, 5)
        return text[:index] + character + text[index + 1 :]

    lines, expected_clusters = [], []
    for _ in range(300):
        name = f"{make_random_string(6)} {rng.choice(['Иван', 'Пётр'])} Ильич"
        passport = make_random_string(10, "012345678")
        license = make_random_string(6, "0123456789")
        variants = [
            (name, inject_typo(passport, "9"), license),
            (name, "", license),
            (name, passport, make_random_string(6, "0123456789")),
            (inject_typo(name, "я"), passport, license),
            (name.split()[0].upper(), passport, ""),
        ]
        records = [(name, passport, license), *rng.sample(variants, rng.randrange(4))]
        expected_clusters.append(list(range(len(lines), len(lines) + len(records))))
        lines += [
            format_client_line(*fields, make_vin(rng.randrange(400)))
            for fields in records
        ]
    assert resolve_client_lines(spark, lines)[1] == expected_clusters


def test_sample_master_records_have_mostly_unique_passports(spark, sample_dir):
    people = collect_tuples(queries.resolve_client_identities(spark, sample_dir))
    passports = [person[2] for person in people if person[2]]
    assert len(passports) > 0.98 * len(people)
    assert len(set(passports)) > 0.995 * len(passports)


def test_build_and_apply_spelling_map(spark, as_if_huge):
    cases = {
        "Замена щёток": (40, "Замена щёток", "standard"),
        " замена  щеток ": (3, "Замена щёток", "case_or_spacing"),
        "Замена щёток: наряд 7,\nскрипят": (1, "Замена щёток", "remark"),
        "Зомена щёток": (2, "Замена щёток", "typo"),
        "Заменащёток": (1, "Замена щёток", "typo"),
        "Замена щётоок": (1, "Замена щёток", "typo"),
        "Заемна щёток: срочно": (1, "Замена щёток", "typo"),
        "Замена щиток": (20, "Замена щиток", "standard"),
        "Редкая работа: один раз": (1, "Редкая работа", "remark"),
        "Осмотр 10000": (40, "Осмотр 10000", "standard"),
        "Осмотр 20000": (1, "Осмотр 20000", "standard"),
        "ТО А": (40, "ТО А", "standard"),
        "ТО Б": (1, "ТО Б", "standard"),
        "": (1, "", "standard"),
        "Honda": (500, "Honda", "standard"),
        "Hond": (3, "Honda", "typo"),
        "Ford": (500, "Ford", "standard"),
        "Frod": (3, "Ford", "typo"),
        "Toyota": (500, "Toyota", "standard"),
        "Toyoda": (20, "Toyota", "typo"),
        "Toyodo": (1, "Toyota", "typo"),
        "A4": (500, "A4", "standard"),
        "A6": (1, "A6", "standard"),
        "Q4": (1, "Q4", "standard"),
    }
    rows = [(text,) for text, (count, *_) in cases.items() for _ in range(count)]
    tasks_df = create_dataframe(spark, [*rows, (None,)], "operation STRING")
    mapping_df = build_spelling_map(tasks_df, ["operation"])
    assert_same_rows(
        mapping_df,
        [("operation", text, *expected, n) for text, (n, *expected) in cases.items()],
    )
    standardized = [(cases[text][1],) for (text,) in rows]
    assert_same_rows(
        apply_spelling_map(tasks_df, mapping_df, ["operation"]),
        [*standardized, (None,)],
    )


def test_standardization_deduplicates_and_cleans_sample_names(spark, sample_dir):
    mappings = collect_tuples(queries.standardize_dimension_names(spark, sample_dir))
    canonical = {(column, name) for column, _, name, *_ in mappings}
    assert len(canonical) < 0.7 * len(mappings)
    assert len({(column, name.strip().lower()) for column, name in canonical}) == len(
        canonical
    )
    assert not any(":" in name for _, name in canonical)


def test_suggest_vins_matches_single_substitution_at_any_position(spark, as_if_huge):
    base_vin = "ABCDEFGH123456789"
    fleet_vins = [make_vin(number) for number in range(10, 100)]
    expected = [
        (f"{base_vin[:n]}🚗{base_vin[n + 1 :]}", 1, 1, 1, base_vin)
        for n in range(len(base_vin))
    ]
    expected += [
        (vin, 1, 1, 9, None)
        for vin in (make_vin(5), make_vin(5).lower(), f" {make_vin(5)}")
    ]
    expected += [
        (vin, 1, None, 0, None)
        for vin in ("??" + base_vin[2:], "?B?" + base_vin[3:], base_vin[1:])
    ]
    expected += [(make_vin(55).lower(), 1, 0, 1, make_vin(55))]
    tasks_df = create_dataframe(
        spark, [(base_vin,), (None,), *(row[:1] for row in expected)], "vin STRING"
    )
    clients_df = create_dataframe(
        spark, [(vin,) for vin in [base_vin, base_vin, None, *fleet_vins]], "vin STRING"
    )
    assert_same_rows(suggest_vins(tasks_df, clients_df), expected)


def test_skewed_vin_blocking_key_is_salted_without_losing_matches(
    spark, as_if_huge, caplog
):
    fleet_vins = [
        "TESTCAR0000{}X{}X{}X".format(*f"{number:03d}") for number in range(1000)
    ]
    expected = [(f"T?{vin[2:]}", 1, 1, 1, vin) for vin in fleet_vins[::50]]
    expected += [("TESTCAR0000?X1X2X", 1, 1, 10, None)]
    tasks_df = create_dataframe(spark, [row[:1] for row in expected], "vin STRING")
    clients_df = create_dataframe(spark, [(vin,) for vin in fleet_vins], "vin STRING")
    with settings(spark, {"spark.tallyard.maxGroupRows": "200"}):
        with caplog.at_level("INFO", "tallyard.operators.salting"):
            assert_same_rows(suggest_vins(tasks_df, clients_df), expected)
    assert "Salting 1 hot values of intact" in caplog.messages


def test_clean_tasks(spark, sample_dir):
    cleaned_df = queries.clean_tasks(spark, sample_dir)
    expected_sql = f"""
        SELECT row_no, master, coalesce(suggested_vin, vin) AS vin, amount
        FROM ({DEDUPED_TASKS})
        LEFT JOIN ({VIN_SUGGESTIONS}) USING (vin)
        LEFT JOIN ({PRICE_READINGS}) ON price_of_repair = price_text"""
    actual_df = cleaned_df.select("row_no", "master", "vin", "amount")
    assert_matches_sql(actual_df, create_database(sample_dir), expected_sql)
    for names in zip(
        *collect_tuples(cleaned_df.select("operation", "manufacturer", "model"))
    ):
        spellings = set(names) - {None}
        assert len({name.strip().lower() for name in spellings}) == len(spellings)
