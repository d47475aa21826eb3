"""Small synthetic source tables covering every edge case the schemas allow."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = datetime.date(2019, 12, 20)
DAYS = 660
INT_MAX = 2**31 - 1

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
DATE = pa.date32()
IDENTIFIERS = dict.fromkeys(
    ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id"), TEXT
)

# Item, department, category, store and state of each series.
SERIES = {
    "steady": ("tea", "hot", "drinks", "CA_1", "CA"),
    "Steady": ("tea", "hot", "drinks", "TX_1", "TX"),
    " steady ": ("tea ", " hot", "Drinks", "WI_1", "WI"),
    "same shelf": ("tea", "hot", "drinks", "CA_1", "CA"),
    'comma, "quote" and \\': (
        "a,b",
        "line\nbreak",
        "carriage\rreturn",
        "nounderscore",
        "ca",
    ),
    "#moves": ("jam", "both\r\nends", "nan", "TX_1", "TX"),
    "gappy \N{GRINNING FACE}": ("\N{GRINNING FACE}", None, None, "_ZZ", "ZZ"),
    "late": ("\N{FULLWIDTH LATIN SMALL LETTER Z}", "", "", "WI_1", "WI"),
    "newcomer": ("new", "new", "new", "CA_9", "CA"),
    "ended": ("jam", "cold", "pantry", "CA_1", "CA"),
    "constant": ("salt", "dry", "pantry", "CA_1", "CA"),
    "zeros": ("dust", "dry", "dust", "TX_1", "TX"),
    "returns": ("dud", "dry", "duds", "WI_2", "WI"),
    "unknown": ("ghost", None, "ghosts", "CA_3", "CA"),
    "single": ("one", "dry", "pantry", "TX_2", "TX"),
    "mondays": ("paper", "dry", "pantry", "TX_2", "TX"),
    "enormous": ("sand", "dry", "bulk", "QQ_1", "QQ"),
}


def day(number: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(number)


def _generate_sales(rng: random.Random) -> dict[str, dict[int, int | None]]:
    def sample_sales(days) -> dict[int, int | None]:
        return {
            n: None if rng.random() < 0.03 else rng.randint(-1, 6) + 4 * (n % 7 == 1)
            for n in days
        }

    return {series_id: sample_sales(range(DAYS)) for series_id in SERIES} | {
        "gappy \N{GRINNING FACE}": sample_sales(
            n for n in range(DAYS) if n % 5 and not 200 < n < 300
        ),
        "late": sample_sales(range(DAYS - 62, DAYS)),
        "newcomer": sample_sales(range(DAYS - 10, DAYS)),
        "ended": sample_sales(range(100)) | {50: 900},
        "constant": dict.fromkeys(range(DAYS), 3) | {DAYS - 1: 4},
        "zeros": dict.fromkeys(range(300, DAYS), 0),
        "returns": {n: -1 - n % 2 for n in range(500, DAYS)},
        "unknown": dict.fromkeys(range(550, DAYS)),
        "single": {400: 5},
        "mondays": sample_sales(
            n for n in range(DAYS) if day(n).weekday() == 0 or n > DAYS - 5
        ),
        "enormous": sample_sales(range(150))
        | dict.fromkeys(range(5, 15), INT_MAX)
        | {20: -INT_MAX - 1, 40: 50_000},
    }


def _generate_calendar(rng: random.Random) -> list[tuple]:
    """Generate a calendar that omits three days of the sales history and extends ten days past it."""
    events = [None] * 12 + [
        "",
        " ",
        'Fair, "Big"',
        "F\N{LATIN SMALL LETTER E WITH CIRCUMFLEX}te",
    ]
    return [
        (
            f"d_{n + 1}",
            date,
            date.year * 100 + date.isocalendar().week,
            f"{date:%A}",
            date.weekday(),
        )
        + (date.month, date.year, rng.choice(events), rng.choice([None, "", "Local"]))
        + (int(date.day <= 10), int(10 < date.day <= 20), int(date.day > 20))
        for n, date in enumerate(map(day, range(DAYS + 10)))
        if n not in (33, 610, 650)
    ]


def _generate_prices(rng: random.Random, weeks: list[int]) -> list[tuple]:
    choices = [2.5] * 8 + [1.99, 3.25, 250.0, 0.0, -1e-6, None, math.nan, math.inf]
    store_items = sorted(
        {(attributes[3], attributes[0]) for attributes in SERIES.values()}
        - {("TX_2", "paper")}
        | {("CA_1", "orphan")}
    )
    return [
        (store, item, week, 0.7 if item == "salt" else rng.choice(choices))
        for store, item in store_items
        for week in [*weeks, 999999]
        if rng.random() < 0.9
    ]


def _generate_reports(rng: random.Random) -> list[tuple]:
    attributes_by_id = SERIES | {"feed only": ("new", None, None, "CA_9", "CA")}
    rows = []
    for report_id in rng.sample(range(10_000), 400):
        series_id = rng.choice(list(attributes_by_id))
        item, department, category, store, state = attributes_by_id[series_id]
        reported_at = datetime.datetime(2021, 11, rng.randint(1, 3), 2, 30)
        date = day(
            rng.choice([-3, 10, 250, DAYS - 118, DAYS - 60, DAYS - 1, DAYS, DAYS + 2])
        )
        store = store if rng.random() < 0.8 else f"XX_{report_id}"
        sales = rng.choice([None, -2, 0, 3, 3, 8])
        rows.append(
            (
                report_id,
                reported_at,
                series_id,
                item,
                department,
                category,
                store,
                state,
                date,
                sales,
                None,
            )
        )
    return rows


def _generate_forecast_log(rng: random.Random, sales: dict) -> list[tuple]:
    rows = [
        ("steady", day(600), 2.0, "once", 2, day(599)),
        ("steady", day(601), None, "silent", 3, day(600)),
    ]
    for fold, cutoff in ((1, 560), (2, 588), (3, 616)):
        for model in (
            "boosted",
            "recurrent",
            "zeroshot",
            "additive",
            "Boosted",
            "exact",
            "exact, too",
        ):
            for series_id in (
                "steady",
                "Steady",
                "#moves",
                "late",
                "constant",
                "zeros",
                "returns",
                "unknown",
                "no sales",
            ):
                for step in (1, 2, 3, 5, 8, 13, 21, 28, 30):
                    edge_values = [None, math.nan, -math.inf, -9.0, 0.0, 3.0]
                    prediction = (
                        rng.choice(edge_values)
                        if rng.random() < 0.2
                        else rng.uniform(-1, 8)
                    )
                    prediction = (
                        sales.get(series_id, {}).get(cutoff + step)
                        if model.startswith("exact")
                        else prediction
                    )
                    if (model, fold) != ("Boosted", 2):
                        rows.append(
                            (
                                series_id,
                                day(cutoff + step),
                                prediction,
                                model,
                                fold,
                                day(cutoff - (step == 5)),
                            )
                        )
    return rows


def _paths(rng: random.Random) -> list[tuple]:
    def sample_units() -> float | None:
        return (
            rng.choice([None, math.nan, math.inf, 2.0])
            if rng.random() < 0.2
            else rng.uniform(-2, 7)
        )

    rows = [
        ("zeros", day(600), 1, None),
        ("zeros", day(600), 2, []),
        ("constant", day(600), 1, [None, 3.0, math.nan]),
    ]
    return rows + [
        (
            series_id,
            day(cutoff),
            sample_no,
            [sample_units() for _ in range(rng.choice([3, 20, 28, 35]))],
        )
        for series_id in ("steady", "returns", "unknown", "no sales")
        for cutoff in (620, 640)
        for sample_no in range(1, 8)
    ]


def _generate_uploads() -> list[tuple]:
    # Deliberately corrupted files.
    header = ",".join(IDENTIFIERS)
    matrices = [
        None,
        "",
        f"{header},d_1",
        f"\N{BYTE ORDER MARK}{header},d_1,note,d_2,D_3,d_1\r\na,i,,,s,CA,1,x,,y,-7\r\n\r\nb,,,,,,007,,2,,3\r",
        f"{header},d_2,d_9999\na,j,d,c,s,TX,5,6\n\na,k,d,c,s,TX,,8\n,i,d,c,s,CA,x,1\na,i\n{header},d_2,d_9999\n \n",
        f"{header},d_1\n"
        + "\n".join(
            f"c,i,d,c,s,CA,{cell}"
            for cell in ("1e2", "+2", " 4", "-", "1234567890", "3,50", "4\r\r", '"4"')
        )
        + "\nc,i,d,c,s,CA,\N{FULLWIDTH DIGIT FOUR}\nc,i,d,c,s,CA,4\N{LINE SEPARATOR}",
        "id,d_1\nshort,1\n",
        f"{header},d_5\n"
        + "".join(
            f"s{n % 400},i,d,c,s,CA,{999_999_999 - n if n % 256 else 'x'}\n"
            for n in range(768)
        ),
    ]
    lines = [
        "CA_1,tea,202001,9.5",
        "CA_1,tea,202001,9.75",
        "CA_1,tea,202002,",
        "CA_1,new,000001,0",
        ",tea,202001,1",
    ]
    lines += [
        "CA_1,,x,1",
        "CA_1,tea,20201,1",
        "CA_1,tea,202003,1.",
        "CA_1,tea,202003,-1",
        "CA_1,tea,202003,3,50",
    ]
    prices = [
        None,
        "any header\n" + "\r\n".join(lines),
        "CA_1,tea,202004,1\nCA_1,tea,202001,4\nCA_1,tea,202005,NaN",
    ]
    files = (
        [("matrix", body) for body in matrices]
        + [("prices", body) for body in prices]
        + [("Matrix", "a\nb,c")]
    )
    return [
        (upload_id, kind, "upload.csv", body)
        for upload_id, (kind, body) in enumerate(files)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all source tables in random row order, adding duplicate rows to the tables that allow them."""
    rng = random.Random(seed)

    def write_table(
        name: str, rows: list[tuple], add_duplicates: bool, **columns: pa.DataType
    ) -> None:
        rows = rows + (
            rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
            if add_duplicates
            else []
        )
        rng.shuffle(rows)
        table = pa.table(
            [list(column) for column in zip(*rows)], schema=pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def get_attributes(series_id: str, number: int) -> tuple:
        return (
            ("jam", None, None, "CA_1", "CA")
            if series_id == "#moves" and number >= 575
            else SERIES[series_id]
        )

    sales = _generate_sales(rng)
    calendar = _generate_calendar(rng)
    daily = [
        (series_id, *get_attributes(series_id, n), day(n), units)
        for series_id in SERIES
        for n, units in sales[series_id].items()
        if n != 371
    ]
    wide = [
        (series_id, *SERIES[series_id], *map(sales[series_id].get, range(DAYS)))
        for series_id in SERIES
    ]
    write_table("demand_daily", daily, True, **IDENTIFIERS, date=DATE, sales=INT)
    write_table(
        "demand_wide",
        wide,
        False,
        **IDENTIFIERS,
        **{f"d_{n + 1}": INT for n in range(DAYS)},
    )
    calendar_columns = {
        "d": TEXT,
        "date": DATE,
        "wm_yr_wk": INT,
        "weekday": TEXT,
        "wday": INT,
        "month": INT,
    }
    calendar_columns |= {"year": INT, "event_name_1": TEXT, "event_type_1": TEXT}
    write_table(
        "retail_calendar",
        calendar,
        False,
        **calendar_columns,
        snap_ca=INT,
        snap_tx=INT,
        snap_wi=INT,
    )
    prices = _generate_prices(rng, sorted({row[2] for row in calendar}))
    write_table(
        "sell_prices",
        prices,
        True,
        store_id=TEXT,
        item_id=TEXT,
        wm_yr_wk=INT,
        sell_price=DOUBLE,
    )
    report_columns = {
        "report_id": LONG,
        "reported_at": pa.timestamp("us"),
        **IDENTIFIERS,
    }
    write_table(
        "demand_reports",
        _generate_reports(rng),
        True,
        **report_columns,
        date=DATE,
        sales=INT,
        note=TEXT,
    )
    forecast_log = _generate_forecast_log(rng, sales)
    write_table(
        "forecast_log",
        forecast_log,
        True,
        id=TEXT,
        date=DATE,
        prediction=DOUBLE,
        model=TEXT,
        fold=INT,
        cutoff=DATE,
    )
    write_table(
        "sample_paths",
        _paths(rng),
        True,
        id=TEXT,
        cutoff=DATE,
        sample_no=INT,
        units=pa.list_(DOUBLE),
    )
    write_table(
        "csv_uploads",
        _generate_uploads(),
        False,
        upload_id=LONG,
        kind=TEXT,
        file_name=TEXT,
        body=TEXT,
    )
