"""Small input tables covering edge cases. All people, documents and corrupt data are synthetic.

Values are sampled from short lists to produce frequent duplicates, key collisions and a few hot
keys. Row numbers are negative, sparse or near the 64-bit limits, and rows are stored out of order.
"""

import json
from datetime import datetime
from random import Random

from pyspark.sql import SparkSession

from tests.support.files import (
    HEADERS,
    format_client_line,
    build_indicator_file,
    build_road_file,
    workbook,
)

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

VINS = [f"TESTCAR{n:010d}" for n in (1, 2, 3, 14, 25, 360, 4700, 58000)]
EDGE_CASE_VINS = [
    "0" * 17,
    "",
    VINS[0].lower(),
    "XESTCAR0000004700",
    "TESTCAR000000000🚗",
    "SHORT",
]
PASSPORTS = ["0000000001"] * 4 + [
    "0000000002",
    "0000000012",
    "7000000012",
    "5555555555",
    "",
    "12",
]
NAMES = [
    "Орлов Антон Ильич",
    "ОРЛОВ  Антон Ильич",
    f"Орлов{NBSP}Антон Ильич",
    "Ёлкин Пётр Львович",
    "Елкин Петр Львович",
    "Ким Ли",
    "Ким  Ли",
    "Оглы Али Ибн Хасан",
    "🚗Соло",
    "",
]
SURNAMES = [
    "Громов",
    "Громов",
    f" Громов{NBSP}О.П.",
    "Зуев П.Р.",
    "зуев",
    "Ван Дам",
    "Т.",
    None,
]
MECHANICS = [
    *SURNAMES,
    "Громов О.П.",
    "И. Громов",
    "Громов Я.",
    "Ван  А.Б.\tДам",
    "Зуев.П",
    "Нилов",
]
OPERATIONS = ["масло"] * 4 + [
    "Масло",
    "масло ",
    "",
    None,
    'а, "б"\r\nв\\',
    "<&>_x0041_",
    "🚗",
    "ｚ",
]
HOURS = ["2", "1,5", "0.25", "2 ч", "12345", "1.234", "3\n", "٣", "", None]
PRICES = [
    *(
        "1500",
        "12 500 руб.",
        "99.50",
        "-300",
        f"1{NBSP}000,5 ₽",
        "от 5 до 7",
        "007",
        "0",
        "5.",
    ),
    *(
        "по гарантии",
        "٣٤",
        "",
        None,
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "9",
    ),
]
YEARS = ["2015", "2015", "15", "2015 ", "0001", None]
MANUFACTURERS = ["Альфа", "Альфа", "Бета", "альфа", "", None]
MODELS = ["М1", "М1", "М2", "М1 ", None]
SHEET_NAMES = [
    *(
        "01.03.2024",
        "01.03.2024",
        "02.03.2024",
        "31.03.2024",
        "01.05.2024",
        "29.02.2024",
    ),
    *("15.08.2024", "29.02.2023", "01.03.2024 ", "1.3.2024", "01.01.0000", "Лист3"),
]
INDICATOR_CODES = [
    "4110",
    " 4110\t",
    "17050",
    "17050",
    f"17070{IDEOGRAPHIC_SPACE}",
    "17090",
    "200047",
    "200048",
]
EDGE_CASE_INDICATOR_CODES = ["007", "7", "41100", "a", "A", "", " ", None]
ROADS = [
    (1, "Старая"),
    (17, "Юг "),
    (1, "Север"),
    (8, "Север"),
    (-1, 'А/Б "В"'),
    (5, "Была"),
]
INDICATORS = [
    ("4110", "Выручка"),
    (" 17050 ", "\n Вагоны, ед. "),
    ("17070", "Уборка"),
    ("17090", "Уборка"),
    ("200047", "Простой `1.5`"),
    ("007", "YEAR"),
    ("7", "Было"),
    ("7", None),
    ("a", "уборка"),
]


def tables(spark: SparkSession, seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    base_tables = {
        "client_lines": _generate_client_lines(rng),
        "task_rows": _generate_task_rows(rng),
        "indicator_facts": [_generate_fact(rng) for _ in range(1500)],
        "roads": [*ROADS, (5, None), (None, "Ничья"), (1204, "Дальняя")],
        "indicators": [*INDICATORS, (None, "Без кода"), ("", "Пустой"), ("A", " ")],
        **{
            name: [(f"file{n % 3}", content) for n, content in enumerate(contents)]
            for name, contents in _files(spark, rng).items()
        },
    }
    numbered_tables = {
        name: _assign_row_numbers(rng, rows) for name, rows in base_tables.items()
    }
    employees = [_generate_employee(rng) for _ in range(25)] + [
        (40, "Один", "Иван", None, 1)
    ]
    return {**numbered_tables, "employees": employees + [employees[0]] * 9}


def _assign_row_numbers(rng: Random, rows: list[tuple]) -> list[tuple]:
    range_starts = (-(2**63), -40, 2**40, 2**63 - 2**20)
    row_numbers = set()
    while len(row_numbers) < len(rows):
        row_numbers.add(rng.choice(range_starts) + rng.randrange(len(rows)))
    numbered_rows = [
        (row_number, *row) for row_number, row in zip(sorted(row_numbers), rows)
    ]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _generate_client_lines(rng: Random) -> list[tuple]:
    choices = (
        NAMES,
        PASSPORTS,
        ["000001", "000001", "000009", "12 45", ""],
        VINS + EDGE_CASE_VINS[:3],
    )
    lines = [format_client_line(*map(rng.choice, choices)) for _ in range(50)]
    lines += [lines[0]] * 9 + [
        "",
        "   ",
        lines[1][:40],
        "  " + lines[2],
        lines[3] + " хвост",
    ]
    lines += ["FULL_CLIENT_NAME   PASSPORT", "varchar(34)", "VARCHAR(34)"]
    chain = [
        (f"{3 * (n * 37 % 41) + 10**9}", f"CHAIN{n + offset:012d}")
        for n in range(41)
        for offset in (0, 1)
    ]
    lines += [
        format_client_line("Цепь Звено Звеньевич", passport, "111111", vin)
        for passport, vin in chain
    ]
    rng.shuffle(lines)
    return [(rng.choice(["a.txt", "b/c.txt"]), line) for line in lines]


def _generate_employee(rng: Random) -> tuple:
    employee_numbers = [1, 2, 3, 4, 5, 6, 7, 2**62, None]
    choices = (
        employee_numbers,
        SURNAMES,
        ["Олег", "Иван", "И. Олег", "О.", None],
        ["Ильич", None],
        [1, 2, None],
    )
    return tuple(map(rng.choice, choices))


def _generate_task_cells(rng: Random) -> tuple:
    vins = [
        *VINS,
        *EDGE_CASE_VINS,
        None,
        f" {VINS[1]}",
        "TESTCAR0000000004",
        "CHAIN000000000000",
    ]
    return tuple(
        map(
            rng.choice,
            (MECHANICS, vins, OPERATIONS, HOURS, PRICES, YEARS, MANUFACTURERS, MODELS),
        )
    )


def _generate_task_rows(rng: Random) -> list[tuple]:
    rows = [
        (rng.choice("abc"), rng.choice(SHEET_NAMES), *_generate_task_cells(rng))
        for _ in range(400)
    ]
    sheet = [row[1:] for row in rows if row[:2] == ("a", SHEET_NAMES[2])]
    rows += [("resent", *row) for row in reversed(sheet)] + [
        ("again", *row) for row in sheet
    ]
    rows += [("amended", *row) for row in sheet[1:]] + [
        ("doubled", *row) for row in sheet * 2
    ]
    overhaul_tasks = [
        (None, "OVERHAUL", f"шаг {n}", "1", f"{n}", None, None, None) for n in range(70)
    ]
    return rows + [("a", SHEET_NAMES[0], *cells) for cells in overhaul_tasks]


def _generate_fact(rng: Random) -> tuple:
    def generate_timestamp() -> datetime | None:
        year = rng.choice([2001, 2003, 2003, 2004, 2005])
        month = rng.choice([1, 2, 5, 7, 12])
        year_end = datetime(year, 12, 31, 23, 59, 59, 999999)
        return rng.choice([datetime(year, month, 1)] * 8 + [year_end, None])

    value = rng.choice(
        [rng.randrange(9000) / 4] * 12 + [None, float("nan"), 0.0, -5.5, 3e7]
    )
    return (
        generate_timestamp(),
        rng.choice([1, 1, 1, 8, 17, -1, 5, 99, 1204, None]),
        rng.choice(INDICATOR_CODES * 4 + EDGE_CASE_INDICATOR_CODES),
        rng.choice(
            ["H"] * 8
            + ["P"] * 4
            + ["h", "H ", "\N{CYRILLIC CAPITAL LETTER EN}", "", None]
        ),
        value,
        rng.choice([1, 1, 1, 2, None]),
        generate_timestamp(),
    )


def _files(spark: SparkSession, rng: Random) -> dict[str, list]:
    def generate_employees(count: int) -> list[dict]:
        keys = ("emp_num", "last_name", "first_name", "second_name", "coeff")
        return [dict(zip(keys, _generate_employee(rng))) for _ in range(count)]

    def generate_rows(count: int) -> list[tuple]:
        return [_generate_task_cells(rng) for _ in range(count)]

    new_task = ("Громов", VINS[0], "новая", 1.5, 900, 2020, "Гамма", "М2")
    valid_workbook = workbook(
        {"06.01.2025": [HEADERS, *generate_rows(300), new_task], "Лист2": []}
    )
    schema_drift_sheets = {
        "07.01.2025": [
            [f" {h}{NBSP}" for h in HEADERS],
            *generate_rows(3),
            (),
            *generate_rows(2),
            (),
        ],
        "08.01.2025": [
            ["Модель", "модель", "Модель", None, "date", "а.`${б}", "ВИН ", "ВИН"],
            *generate_rows(6),
        ],
        "09.01.2025": [HEADERS],
        "10.01.2025": [(), *generate_rows(2)],
    }
    road_file = build_road_file(spark, ROADS, "deflate")
    edge_case_employees = [
        {"emp_num": 90, "shift": [1], "Shift": {"a": True}, "coeff": 1.5},
        {"emp_num": "91", "coeff": "два", "shift": False},
        {"emp_num": 40, "last_name": "Один О.", "first_name": "Иван", "coeff": 1},
        {},
    ]
    return {
        "task_workbooks": [
            valid_workbook,
            valid_workbook[:500],
            workbook(schema_drift_sheets),
            b"",
            valid_workbook,
        ],
        "employee_files": [
            json.dumps(generate_employees(5), indent=1),
            json.dumps(generate_employees(3) + edge_case_employees, ensure_ascii=False),
            *(
                "[]",
                "",
                json.dumps(generate_employees(2))[:-9],
                '{"emp_num": 1}',
                "[1]",
                '[{"emp_num": 1}] ]',
            ),
        ],
        "road_files": [
            road_file,
            build_road_file(spark, [(5, None), (300, "Новая")]),
            road_file[:-20],
            b"oops",
        ],
        "indicator_files": [
            build_indicator_file(INDICATORS),
            build_indicator_file(
                [("4110", "Сборы & пени"), ("", "Без кода"), ("555", "Новый")]
            ),
            build_indicator_file([("4110", "Обрыв")])[:-3],
        ],
        "period_files": [
            'NAME,DESCRIPTION,OLD\nH,"месяц, ""основной""\nучёт",1\nP,,2\n,без кода,3\n',
            "DESCRIPTION,NAME\r\n новый ,P\r\nиной,P \r\n",
            'NAME,DESCRIPTION\nH,"обрыв',
            "export failed",
        ],
    }
