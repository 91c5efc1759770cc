"""DuckDB equivalents of the column functions, used to build the jobs' ``sql`` modules."""

WHITESPACE = r"[\t-\r\x{85}\p{Z}]"


def stripped(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def words(text: str) -> str:
    return f"regexp_split_to_array({text}, '{WHITESPACE}+')"


def clean_name(name: str) -> str:
    parts = f"list_filter({words(name)}, lambda w: w <> '' AND NOT contains(w, '.'))"
    return f"CASE WHEN {name} IS NOT NULL THEN coalesce(array_to_string({parts}, ' '), '') END"


def split_name(name: str) -> str:
    parts = f"string_split({name}, ' ')"
    return (
        f"{parts}[1] AS last_name, {parts}[2] AS first_name, "
        f"CASE WHEN len({parts}) > 2 THEN array_to_string({parts}[3:], ' ') END AS patronymic"
    )


def price(text: str) -> str:
    return f"TRY_CAST(regexp_replace({text}, '[^0-9]', '', 'g') AS BIGINT)"


def hours(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,4}}([.,][0-9]{{1,2}})?') "
        f"THEN replace({text}, ',', '.')::DECIMAL(6, 2) END"
    )


def day(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d\d\.\d\d\.\d{{4}}') AND {text} NOT LIKE '%0000' "
        f"THEN try_strptime({text}, '%d.%m.%Y')::DATE END"
    )


def sheet_month(text: str) -> str:
    return f"coalesce(strftime({day(text)}, '%Y-%m'), 'undated')"


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 0)"


def format_with_unit(number: str, unit: str) -> str:
    return f"format('{{:,.2f}}', {number}) || ' {unit}'"
