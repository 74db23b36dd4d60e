"""Generators for landing tables with edge cases and skewed keys.

All data is synthetic, and malformed values are intentional.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.tables import (
    BILL_HEADER,
    to_archive_rows,
    make_bill,
    make_bill_report,
    tenant,
    make_tenant_report,
    unit,
)

MAX_ID = 2**63 - 1

EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "meter rusak",
    "n/a",
    "inf",
    "NaN",
    "1e999",
    "1e30",
    "-1e30",
    "45e2",
    "12d",
    "1_000",
    "rp 500",
    "Rp 500,-",
    "RP. 12.500",
    "1,234,567",
    "1.234.56",
    "12.",
    ".5",
    "-0",
    "0",
    "\xa0Rp.\xa02.273,75\t",
    "١٢",
    "1,005",
    "2,675",
    "0,00001",
    "-0,004",
    "-0,005",
    "50.000,00",
    "50000.01",
    "1.999.999.999,99",
    "2.000.000.000",
    "9.999.999.999,995",
    "catatan " * 600,
    "9.999.999.999.999,99",
    "1,2.3.45",
    "1.2345.6789",
    "12.5e1",
    ". 123",
    "5\n",
    "+7,5",
]
EDGE_CASE_DATES = [
    None,
    "",
    "\N{EM SPACE}",
    " 2024-02-29\t",
    "2023-02-29",
    "5/6/2024",
    "06/25/2024",
    "2024-13-01",
    "30/02/2024",
    "05-06-2024",
    "2024/06/05",
    "20240605",
    "2024-06-05 23:59:59",
    "2024-06-05 24:00",
    "9999-12-31",
    "1677-12-31",
    "0000-01-01",
    "2024-6-5",
    "akhir bulan",
    "٢٠٢٤-06-05",
    "2024",
]
NAMES = [
    None,
    "",
    "...",
    "PT Alfa",
    "pt. ALFA",
    "PT Alfab",
    "PT Alfé",
    "PT Lafa",
    "T Alfa",
    "PT Beta",
    " PT Beta ",
    "A",
    "B",
    "AB",
    "𐐀𐐁",
    "𐐨",
    "😀" * 255,
    "x" * 256,
    'PT "Gama", Tbk',
    "PT Aalfa",
]
SECTORS = [
    *["Logistik", "Manufaktur"] * 6,
    "mnfktur\t",
    "LOGISTIK ",
    "\xa0elektronika",
    "logistik",
    "",
    "Logstik",
    "Lain-lain",
    None,
    "s" * 101,
]
COUNTRIES = [*["Selvaria"] * 8, "SELVARIA", "Côte Varuné", "", None, "c" * 101]
AREAS = [
    *[120.5, 900.0] * 6,
    None,
    0.0,
    1.005,
    -2.675,
    math.nan,
    math.inf,
    99999999.994,
    99999999.995,
]

TENANT_IDS = [*range(1, 40), -7, MAX_ID]
UNIT_IDS = [*range(1, 25), -3, MAX_ID]


def _skewed_choice(rng: random.Random, hot_key, candidates):
    return hot_key if rng.random() < 1 / 3 else rng.choice(candidates)


def _random_amount(rng: random.Random, scale: float) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_AMOUNTS)
    value = scale * rng.lognormvariate(0, 0.7) * rng.choice([1] * 15 + [-1, 40])
    return f"{value:.{rng.choice([0, 2, 3, 4])}f}".replace(".", ",")


def _bills(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        day = date(2023, 11, 1) + timedelta(days=rng.randrange(480))
        raw_date = rng.choice(
            [f"{day}"] * 6 + [f"{day:%d/%m/%Y}", rng.choice(EDGE_CASE_DATES)]
        )
        received_at = datetime(day.year, day.month, day.day) + timedelta(
            rng.choice([-9, 0, 0, 45])
        )
        rows.append(
            make_bill(
                _skewed_choice(rng, 7, range(-20, count)),
                raw_date,
                _skewed_choice(rng, 1, [*TENANT_IDS, None, 70, 999]),
                _skewed_choice(rng, 1, [*UNIT_IDS, None, 999]),
                (
                    "layar mati"
                    if day.month in (3, 4) and day.day > 5
                    else _random_amount(rng, 3000)
                ),
                _random_amount(rng, 90),
                _random_amount(rng, 2e6),
                received_at + timedelta(microseconds=rng.choice([0, 0, 1])),
            )
        )
    return rows


def _to_csv_line(row: tuple) -> str:
    fields = [
        "" if value is None else str(value).replace("\n", "") for value in row[:-1]
    ]
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def _generate_bill_files(
    rng: random.Random, raw_bills: list[tuple]
) -> dict[str, list[str]]:
    malformed_lines = [
        '5000,2026-06-01,1,1,"12',
        '5001,"2026-06-01"x,1,1',
        '"a"b"',
        "5002,2026-06-01,1,1,1,1,1,",
        "1.5,2026-06-01,1,1",
        "1e3,2026-06-01,1,1",
        "5003,2026-06-01,NULL,1",
        "T-1002,x,1,1",
        "9223372036854775808,2026-06-01,1,1",
        ' +5004 ,NA,"1",001',
        '5005,2026-06-02,1,1,4"2, 7 ,""',
        "\t5006,2026-06-02,1,1",
        "5007",
        "",
        BILL_HEADER,
        "Total halaman: 12",
        ",,,,,,,,,,",
        "5008,2026-06-03,1,1,a\N{LINE SEPARATOR}b,#N/A N/A,<NA>",
        "5009,2026-06-03,70,1,1,1,1",
    ]
    reordered_header = (
        'x,pemakaian_air,"tanggal",trx_id,properti_id,tenant_id,service_charge_base,'
        "pemakaian_listrik"
    )
    return {
        "b 100%+é#1.csv": make_bill_report(*malformed_lines),
        "Z=a:[1].csv.gz": make_bill_report(*map(_to_csv_line, _bills(rng, 150))),
        "_resent.csv": make_bill_report(*map(_to_csv_line, raw_bills[-60:]))[:-4],
        ".moved.csv": make_bill_report(
            "q,3,1/7/2026,5005,1,1,9,8", header=reordered_header
        ),
        "misnamed.csv": make_bill_report(
            "1,2026-06-01,1,1", '"', header=BILL_HEADER.upper()
        ),
        "no rows.csv": make_bill_report(),
        "cut.csv": ["Total: 3", ""],
    }


def _generate_tenants(rng: random.Random, tenant_ids: list[int]) -> list[tuple]:
    return [
        tenant(
            tenant_id,
            rng.choice(NAMES),
            rng.choice(SECTORS),
            rng.choice(COUNTRIES),
            date(2024, rng.randint(1, 12), rng.choice([1, 15])),
        )
        for tenant_id in tenant_ids
    ]


def _generate_tenant_files(rng: random.Random) -> dict[str, list[str]]:
    reordered_header = "nama_perusahaan,tenant_id,sektor_industri,asal_negara"
    return {
        "a.csv": make_tenant_report(
            *map(_to_csv_line, _generate_tenants(rng, TENANT_IDS[5:])),
            "71,NA,x,y",
            "72,z",
        ),
        "B.csv": make_tenant_report(
            "70,PT Lama,x,y", "7.0,a,b,c", '8,"open,b,c', "9,a,b,c,d"
        ),
        "é.csv": make_tenant_report(
            "Total Niaga,70,mnfktur,Zona: 5", header=reordered_header
        )[:-4],
    }


def _generate_leases(rng: random.Random) -> list[tuple]:
    rows = [
        (900, 2, 2, date.min, date.max),
        (901, 3, 2, date.max, None),
        (902, 4, 3, None, None),
    ]
    for lease_id in range(120):
        start = date(2023, 1, 31) + timedelta(days=30 * rng.randrange(44))
        end_dates = [start + timedelta(days) for days in (-1, 0, 29, 30, 200, 500)]
        end = rng.choice([None, *end_dates])
        foreign_keys = _skewed_choice(rng, 1, [*TENANT_IDS, None]), _skewed_choice(
            rng, 1, [*UNIT_IDS, None]
        )
        rows.append((lease_id, *foreign_keys, start, end))
    return rows + rows[10:20] * 3


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for `write_landing_tables`.

    Bill, tenant and unit IDs each have one hot key that accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    bills = _bills(rng, 1500) + [
        make_bill(MAX_ID, "1678-01-01", unit=30),
        make_bill(-MAX_ID - 1, "31/12/2261", unit=31, kwh=None),
    ]
    plots = [1, 10, 250, 251, 300, 301, 316, 317, 332] * 2 + [0, 333, None]
    unit_types = ["Gudang", "Ruko", "Kios"] * 5 + ["", None, "k" * 101]
    units = [
        unit(
            unit_id,
            rng.randint(1, 2),
            *map(
                rng.choice,
                (plots, unit_types, AREAS, AREAS, [None, 0, 900, 4400, 2**31 - 1]),
            ),
        )
        for unit_id in UNIT_IDS[1:]
    ]
    raw_tenant_ids = TENANT_IDS + [
        _skewed_choice(rng, 1, TENANT_IDS) for _ in range(90)
    ]
    return {
        "raw_bills": bills,
        "raw_tenants": [
            *_generate_tenants(rng, raw_tenant_ids),
            tenant(1),
            tenant(2, "😀" * 255),
        ],
        "property_units": [unit(1), unit(30), unit(31, kind="Menara"), *units],
        "leases": _generate_leases(rng),
        "bill_report_lines": to_archive_rows(_generate_bill_files(rng, bills)),
        "tenant_report_lines": to_archive_rows(_generate_tenant_files(rng)),
        "tariffs": [
            (1, "Gudang", date(2024, 3, 1), 1495, 5300, 11),
            (3, "Gudang", date(2024, 6, 22), 1533, 5750, 7),
            (2, "Gudang", date(2024, 6, 22), 1, 1, 1),
            (4, "Ruko", date(2024, 1, 1), 2**31 - 1, -5, 2**31 - 1),
        ],
        "sectors": [("Logistik",), ("Manufaktur",), ("Elektronik",), ("Logstok",)],
    }
