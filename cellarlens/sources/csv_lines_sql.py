"""DuckDB SQL stating the expected result of the CSV line loader, over a view ``inbound_csv``.

Fields are split by matching a comma plus one field on the line with a comma put in
front, so every match is non-empty; quoted fields lose their quotes and doubled
quotes.  The rest follows the loader: header binding by name, trimmed NULL tokens,
type patterns, and bad lines left out.
"""

from __future__ import annotations

_WS = r"[\s\pZ\x0b\x1c-\x1f\x85]"
_TRIM = f"'^{_WS}+|{_WS}+$'"
_FIELDS = r"""list_transform(regexp_extract_all(',' || {col}, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)"""

_COLUMNS = [("VendorNumber", "int"), ("VendorName", "str"), ("Brand", "int"),
            ("Description", "str"), ("PurchasePrice", "dec"), ("Quantity", "int"),
            ("Dollars", "dec"), ("PONumber", "int"), ("PurchaseDate", "date"),
            ("Classification", "int")]
_PATTERNS = {"int": r"'^[+-]?[0-9]+$'", "dec": r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'",
             "date": r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"}
_TYPES = {"int": "BIGINT", "dec": "DECIMAL(18,4)", "date": "DATE", "str": "VARCHAR"}


def _raw(name: str) -> str:
    pos = f"coalesce(list_position(header, '{name}'), 0)"
    value = f"regexp_replace(fields[{pos}], {_TRIM}, '', 'g')"
    return (f"CASE WHEN {pos} = 0 OR {pos} > len(fields) THEN NULL "
            f"WHEN {value} IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE {value} END")


def _typed(name: str, kind: str) -> str:
    if kind == "str":
        return f"raw_{name}"
    return (f"CASE WHEN regexp_matches(raw_{name}, {_PATTERNS[kind]}) "
            f"THEN TRY_CAST(raw_{name} AS {_TYPES[kind]}) END")


_RAWS = ",\n           ".join(f"{_raw(n)} AS raw_{n}" for n, _ in _COLUMNS)
_VALUES = ",\n           ".join(f"{_typed(n, k)} AS {n}" for n, k in _COLUMNS)
_OK = " AND ".join(f"(raw_{n} IS NULL OR {n} IS NOT NULL)" for n, k in _COLUMNS if k != "str")

TYPED_PURCHASE_ROWS = f"""WITH headers AS (
    SELECT file_name, min(line_no) AS header_line_no,
           list_transform({_FIELDS.format(col="arg_min(line, line_no)")},
                          lambda h: regexp_replace(h, {_TRIM}, '', 'g')) AS header
    FROM inbound_csv GROUP BY file_name
), data AS (
    SELECT i.file_name, i.line_no, h.header, {_FIELDS.format(col="i.line")} AS fields
    FROM inbound_csv i JOIN headers h ON i.file_name = h.file_name
    WHERE i.line_no > h.header_line_no
      AND length(regexp_replace(i.line, {_TRIM}, '', 'g')) > 0
), raws AS (
    SELECT file_name, line_no, len(fields) = len(header) AS count_ok,
           {_RAWS}
    FROM data
), typed AS (
    SELECT file_name, line_no, count_ok, raws.*,
           {_VALUES}
    FROM raws
)
SELECT file_name, line_no, {", ".join(n for n, _ in _COLUMNS)}
FROM typed WHERE count_ok AND {_OK}"""
