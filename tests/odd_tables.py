"""Edge-case input tables. All rows, including the malformed text, are synthetic test data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import numpy as np

from tests.support import LOADED_AT, build_raw_sales

SEASON = np.array([-30, -20, -10, 0, 10, 20, 30, 20, 10, 0, -10, -20])
CONSTANT, LINE, SEASONAL, ZEROS = 1, 2, 3, 4
MAX_LONG_ID = 2**63 - 1

_rng = np.random.default_rng(7)
_months = np.arange(1, 61)

SERIES = {
    CONSTANT: [50] * 36,
    LINE: 10 + 2 * _months[:36],
    SEASONAL: 100 + 2 * _months[:36] + np.tile(SEASON, 3),
    ZEROS: [0] * 40,
    5: [9, None, None, 4, 0, None, None, None, 7, None] * 4,
    6: [6, 0] * 20,
    7: _rng.poisson(200 + 4 * np.tile(SEASON, 5)),
    8: [3] + [None] * 70 + list(_rng.poisson(30, 45)),
    9: list(_rng.poisson(80, 30)) + [None] * 14,
    10: [20] * 17 + [900] + [20] * 22,
    11: _months[:30] ** 2,
    12: _rng.integers(1_900_000_000, 2_100_000_000, 30),
    13: [1] + [None] * 39,
    14: (500 + _rng.normal(0, 3, 50).cumsum().cumsum()).clip(0),
    15: (40 + 6 * _months) * (1 + np.tile(SEASON, 5) / 50) * _rng.normal(1, 0.02, 60),
    16: [6, 0],
    17: [2_000_000_000] * 31,
    25: _rng.poisson(25, 60),
    -3: _rng.poisson(12, 20),
    MAX_LONG_ID: _rng.poisson(2, 33),
    **{
        100 + n: _rng.poisson(40, n)
        for n in (*range(1, 12), 15, 16, 24, 25, 26, 27, 28, 39)
    },
}

DIRTY_SALES = [
    *[("2021-03-05", 7, "6.235", "2.5", LOADED_AT)] * 3,
    ("2021-03-05", 7, "6.24", "3", LOADED_AT),
    (" 2021-03-06 ", 7, " .5", "+3. ", datetime(2021, 4, 7, 23, 59, 59, 999_999)),
    ("2021-03-07", 7, "-1.005", "-0.4", datetime(2021, 4, 8)),
    ("2021-03-07", 7, "0", "5", datetime(2021, 4, 8)),
    *[("2021-04-01", 7, None, "0", datetime(2021, 10, 1))] * 2,
    ("2021-11-30", 7, "99999999.994", "400", datetime(2021, 11, 30, 9, 0, 0, 250)),
    ("2021-11-30", 7, "3", "400", datetime(2021, 11, 30, 9, 0, 0, 500)),
    ("2021-11-02", 7, "3", "1", datetime(2021, 11, 30, 9, 0, 0, 100)),
    ("2021-12-15", 7, "2.75", "1", LOADED_AT),
    ("2022-02-01", 7, "9.99", "4", LOADED_AT),
    ("9999-12-31", 50, "1", "1", LOADED_AT),
    ("2022-01-09", 50, "1", "6", LOADED_AT),
    ("2021-12-01", 51, None, "2", LOADED_AT),
    ("2021-05-01", None, "1", "1", LOADED_AT),
    ("2021-05-01", 999, "1", "5", LOADED_AT),
    ("1000-01-01", 999, "1", "2147483647", LOADED_AT),
    (None, 998, None, None, LOADED_AT),
    *[
        (text, 7, "1", "1", LOADED_AT)
        for text in (
            "",
            "2021-02-30",
            "2020-07",
            "31/01/2020",
            "0999-01-01",
            "2021-01-01\n",
            "é" * 2000,
        )
    ],
    *[
        ("2021-05-01", 7, text, text, LOADED_AT)
        for text in (
            "",
            "-1",
            "-0.5",
            "6,20",
            "$6",
            "1e3",
            "NaN",
            ".",
            "2147483647.5",
            "9" * 50,
            "٣",
        )
    ],
]

_STORE_BY_ITEM = {
    5: None,
    6: None,
    9: 77,
    25: 2,
    MAX_LONG_ID: MAX_LONG_ID,
    101: 4,
    102: 4,
}
MENU_ITEMS = [
    *[
        (
            item,
            _STORE_BY_ITEM.get(item, 1),
            f"Dish {item % 4}",
            100 + item % 9,
            Decimal("1.25"),
        )
        for item in SERIES
    ],
    (50, 2, ' A, "quoted"\r\nnamé ', None, None),
    (51, 2, None, -5, None),
    (52, None, "", 0, Decimal("-1.00")),
]
RESTAURANTS = [(1, "Zoë's "), (2, None), (3, ""), (4, "zoë's")]

_SALES_HEADER = "date,item_id,price,item_count"
SALES_FILES = [
    (
        1,
        "a.csv",
        datetime(2022, 2, 1),
        f"\ufeff{_SALES_HEADER}\r\n2022-01-02,7,1,5\r\n\r\n2022-03-02,8,1,2",
    ),
    (
        2,
        "a.csv",
        datetime(2022, 3, 5),
        f"{_SALES_HEADER}\n2022-01-02,7,1,6\n{_SALES_HEADER}\n2021-12-30,7,,1\n",
    ),
    (3, "a.csv", datetime(2022, 4, 1), ""),
    (4, "a.csv", datetime(2022, 4, 2), None),
    (
        6,
        "A.csv",
        datetime(2022, 2, 1),
        "2022-01-02,9,1,3\n2022-01-02,9,1,3\n2022-02-02,9,1,0",
    ),
    (5, "A.csv", datetime(2022, 2, 1), "2022-01-02,10,1,3"),
    (7, "b.csv", datetime(2022, 2, 2), "2031-01-02,11,1,3"),
    (8, "b.csv", datetime(2022, 3, 2), _SALES_HEADER),
    (
        9,
        "c.csv",
        datetime(2022, 2, 3),
        'x\n,,,\n,,,,\n \n2022-01-02, 7,1,1\n2022-01-02,7,"1,5",1\r',
    ),
    (
        10,
        "d.csv",
        datetime(2022, 2, 3),
        f"2022-01-02,{2**63},1,1\n2022-01-02,-3,1,1\n,+7,1,1",
    ),
    (
        11,
        "e.csv",
        datetime(2022, 2, 3),
        f"\ufeff\ufeff{_SALES_HEADER}\n2022-01-02,999,1,1\n2022-01-02,7,1,-1",
    ),
]

_MENU_HEADER = "id,store_id,name,kcal,cost"
MENU_FILES = [
    (
        1,
        "m.csv",
        datetime(2022, 2, 2),
        f"{_MENU_HEADER}\r\n1,1,Dish 1,101.4,1.250\r\n2,,,,\r\n60,1, New ,1,x",
    ),
    (
        2,
        "m.csv",
        datetime(2022, 2, 1),
        f"{_MENU_HEADER}\n2,1,Older,1,1\n51,2,,-5,\n3,1,A, B,1,1\n,1,C,1,1",
    ),
    (
        3,
        "n.csv",
        datetime(2022, 2, 2),
        "\ufeff60,2,First,1,1\n60, 2,Second,2.5,1.005\n52,,,0,-1",
    ),
    (4, "o.csv", datetime(2022, 2, 3), None),
]

TABLES = {
    "raw_sales": build_raw_sales(SERIES) + DIRTY_SALES,
    "menu_items": MENU_ITEMS,
    "restaurants": RESTAURANTS,
    "sales_files": SALES_FILES,
    "menu_files": MENU_FILES,
}
