"""Small edge-case tables with many nulls, ties, boundary values, duplicates and malformed strings.

All names, ids, phone numbers and malformed values are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tillwatch.plans.cash.pickups import EMPTY_COMPARTMENTS
from tillwatch.sources.schemas import DEPOSIT_COLUMNS

NUM_ACCOUNTS = 60
SERIALS = ["BT000001", "BT000002", "BT000002", "BT00000é", "BT000005", "BT000006"]

# Month, quarter and reporting period boundaries, and DST transitions in Chicago.
EDGE_CASE_TIMESTAMPS = [
    "2020-12-31 23:00",
    "2021-01-01 00:00",
    "2022-12-15 12:00",
    "2023-03-12 02:00",
    "2023-11-05 01:00",
    "2023-12-01 00:00",
    "2023-12-01 00:00",
    "2023-12-10 18:00",
    "2023-12-28 00:00",
    "2024-01-01 00:00",
    "2024-01-01 00:00",
    "2024-01-08 06:00",
    "2024-01-11 00:00",
]
TIME_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (-24, -1, 0, 0, 1, 2, 24)
    for micros in (-1, 0, 0, 1)
]
AMOUNT_STRINGS = [
    *(
        "$ 1,200.00",
        "-$1,200.00",
        "$500.00",
        "500",
        " $ 500.0 ",
        "$520.00",
        "$ 20.00",
        "$0.00",
    ),
    *(
        "",
        "$ -",
        "(80.00)",
        "#REF!",
        "1e3",
        "12.345",
        "500.",
        "500\n",
        "\t500",
        "٥٠٠",
        "5 00",
    ),
    *("$-20", "20 ,", "9999999999999999.99", "99999999999999999"),
]
FREE_TEXT_VALUES = [
    "",
    " ",
    "plain",
    'said "no", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#é😀",
]
SHEET_NAMES = [
    *(
        "March '23",
        "December '23",
        "December '23",
        "January '24",
        "October '22",
        "November '23",
    ),
    *("march '23", "Mar '23", "March '23 ", "", "a/b=c {d}*%41", "Überblick " * 30),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. Low cardinality makes duplicate keys and ties common."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_digit() -> int:
        return rng.randint(1, 9)

    def random_timestamp() -> datetime:
        return datetime.fromisoformat(choice(EDGE_CASE_TIMESTAMPS)) + choice(
            TIME_OFFSETS
        )

    def random_account_pk() -> int:
        return choice(
            [1, rng.randint(-2, NUM_ACCOUNTS + 2), rng.randint(1, NUM_ACCOUNTS)]
        )

    def random_public_id() -> str:
        valid_id = f"C{rng.randint(1, NUM_ACCOUNTS)}"
        return choice([valid_id] * 6 + ["C1", valid_id.lower(), f"{valid_id} ", ""])

    def random_wallet_address() -> str | None:
        edge_cases = [
            None,
            "",
            "HOUSE",
            "VAULT",
            "house",
            "All",
            "w1 ",
            "W1",
            "ｗ",
            "😀",
            "hub",
            "hub",
        ]
        return choice([choice(edge_cases), f"w{rng.randint(1, 400)}"])

    def random_machine_id() -> int | None:
        return choice([1, 1, 2, 3, 4, 5, 99, None])

    def add_duplicates(rows: list[dict], id_col: str | None = None) -> list[dict]:
        rows = rows + [choice(rows[:20]) for _ in range(len(rows) // 10)]
        ids = rng.sample(range(-10, 10 * len(rows)), len(rows))
        return (
            [row | {id_col: new_id} for row, new_id in zip(rows, ids)]
            if id_col
            else rows
        )

    txns = [
        dict(
            account_pk=choice([None] + [random_account_pk()] * 12),
            machine_id=random_machine_id(),
            site_id=choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 99, None]),
            txn_time=random_timestamp(),
            txn_type=choice([0, 0, 0, 0, 1, 2, 9, None]),
            status=choice([1, 1, 1, 1, 1, 0, None]),
            cash=choice(
                [None, 0, -5000, "0.01", 20, 100, 5000, 5000, 10000, "10000.01", 50000]
            ),
            currency=choice(["USD"] * 6 + ["usd", "CAD", None]),
            crypto=choice([None, 0, "0.00000001", "1.5", "-0.25"]),
            coin=choice(["BTC"] * 4 + ["btc", "ETH", None]),
            wallet=random_wallet_address(),
        )
        for _ in range(1200)
    ]
    accounts = [
        dict(
            public_id=f"C{account_no}",
            first_name=choice([None, " ", "Ana", "ANA ", "Anna", "Aña", "Naa", "😀na"]),
            middle_name=choice([None, "Q"]),
            last_name=choice(
                [None, "O'Vrendal", "O'Vrendal", "OVrendal", " o'vrendal", "Li"]
            ),
            street=choice([None, "", "1 Elm St", "1 ELM ST.", f"{account_no} Oak Ave"]),
            city=choice([None, "Northmere"]),
            state=choice([None, "ZZ"]),
            zip=choice([None, "00001", "00001-1234"]),
            created_at=choice(
                [
                    None,
                    random_timestamp(),
                    *[datetime(2023, 12, 1) + choice(TIME_OFFSETS)] * 4,
                ]
            ),
            created_machine_id=choice(
                [6, random_machine_id(), random_machine_id(), random_machine_id()]
            ),
            enhanced=choice([None] * 6 + [0, 1]),
            updated_at=choice(
                [None, random_timestamp(), random_timestamp(), random_timestamp()]
            ),
        )
        for account_no in range(1, NUM_ACCOUNTS + 1)
    ]
    documents = [
        dict(
            account_pk=random_account_pk(),
            doc_type=choice([None, 1, 2, 3, 4]),
            doc_number=choice(
                [None, "", "0-0", "ß", f"d-{random_digit()}", f"D{random_digit()}"]
            ),
            birth_date=choice(
                [None, "1980-03-25", "1980-03-25", "1959-12-31", "2000-02-29"]
            ),
            tax_id=choice(
                [None, "000-00-0000", "12345678", f"900-00-000{random_digit()}"]
            ),
        )
        for _ in range(90)
    ]
    phones = [
        dict(
            account_pk=random_account_pk(),
            phone=choice(
                [
                    None,
                    "none",
                    "555-0100",
                    "0" * 10,
                    f"+1 (201) 555‑011{random_digit()}",
                ]
            ),
        )
        for _ in range(90)
    ]
    contact_addresses = ["1 Elm St", None, "", "N/A", "123 Main St.", "n/a", " "]
    sites = [
        dict(
            street=choice([None, f"{n} Elm St"]),
            city="Northmere",
            contact_address=address,
        )
        for n, address in enumerate(contact_addresses)
    ]
    summaries = [
        None,
        "cashbox = {100=5}" + EMPTY_COMPARTMENTS,
        "cashbox = {100=12}" + EMPTY_COMPARTMENTS * 2,
        "cashbox = {20=1}" + EMPTY_COMPARTMENTS + " ",
        "cashbox = {20=1}" + EMPTY_COMPARTMENTS + "\n",
        EMPTY_COMPARTMENTS,
        "Xcash_box = { 020=1 ,20=2,,5=x,1234567=1, 5 =1,\t5=1}, a = {b = {10=1}}, cut = {50=2",
        "x = {5=999999999,5=999999999,999999=1234567890}x = {5=0}",
    ]
    collections = [
        dict(
            machine_id=random_machine_id(),
            collected_at=random_timestamp(),
            total=choice([None, 0, -20, 20, 500, 500, 1200]),
            summary=choice(summaries),
        )
        for _ in range(200)
    ]
    valid_dates = [
        "01/08/2024",
        "01/09/2024",
        "01/12/2024",
        "1/8/2024",
        "12/15/2023",
        "01/15/2024",
    ]
    malformed_dates = [
        "",
        "02/30/2023",
        "13/01/2024",
        " 01/08/2024",
        "01/08/2024\n",
        "1/8/24",
    ]
    notes = [
        "?",
        "mislabeled ?",
        "over 20",
        "Over 20",
        "under 20",
        "JE 1",
        "je",
        "BD fee",
        "-",
        "",
    ]
    deposits = [
        dict(
            sheet=choice(SHEET_NAMES),
            terminal=choice(
                [f"Kiosk {choice(SERIALS)} front"] * 4 + ["BT12\n3456", "DEBT desk", ""]
            ),
            settle_date=choice(valid_dates * 4 + malformed_dates),
            amount=choice(AMOUNT_STRINGS[:7] * 4 + AMOUNT_STRINGS),
            notes=choice(
                SERIALS * 3 + notes + [f"mislabeled {SERIALS[0]}", "mislabeled JE"]
            ),
            hundreds=choice(["", "", " 5 ", "5", "12", "x"]),
            twenties=choice(["", "", " ", "0", "1", "999999999", "1234567890"]),
            extra_notes=choice(FREE_TEXT_VALUES),
            provisional=choice([""] * 8 + ["Provisional", "p"]),
        )
        for _ in range(300)
    ]
    deposits += [
        dict(sheet=SHEET_NAMES[0]),
        dict.fromkeys(DEPOSIT_COLUMNS, "Settle Date"),
    ]
    case_log = [
        dict(
            sheet=choice(SHEET_NAMES),
            public_id=random_public_id(),
            rejected=choice(
                ["Yes", "Yes", "No", "No", "No", "yes", "Yes ", "Pending", ""]
            ),
            reason=choice(
                ["", "", "All", "Stacking", "Stacking", "stacking", "Scam, other", "é"]
            ),
            department=choice(["", "Compliance", "Support", "Stacking"]),
            month_amount=choice(AMOUNT_STRINGS),
            life_amount=choice(AMOUNT_STRINGS),
            notes=choice(FREE_TEXT_VALUES),
        )
        for _ in range(200)
    ]
    case_log += [dict(sheet="February '22", rejected="No")]
    case_requests = [
        dict(
            case_id=choice([1, rng.randint(-3, 12)]),
            seq=seq,
            public_id=random_public_id(),
        )
        for seq in rng.sample(range(-5, 500), 40)
    ]
    case_requests += [dict(case_id=77, seq=1, public_id="nobody")]
    timestamp_strings = [
        *(
            "Dec 8, 2023, 9:05 AM",
            "dec 18, 2023, 1:00 PM",
            "JAN 02, 2024, 1:00 PM",
            "Dec 27 2023",
        ),
        *(
            "Dec 30, 2022, 1:00 PM",
            "Nov 31, 2023, 9:05 AM",
            "Dec  8, 2023",
            "2023-12-08",
            "",
            "?",
        ),
    ]
    competitor_export = [
        dict(
            source=source,
            line_no=line_no,
            date_time=(
                choice([None, choice(timestamp_strings)])
                if source != "undated"
                else None
            ),
            risk=choice([None, "Low"]),
            total_amount=choice([None, 0, "3.00000001"]),
            transaction_id=choice([None, "", f"t{rng.randint(1, 30)}"]),
            received_from=random_wallet_address(),
            sent_to=random_wallet_address(),
            amount=choice([None, 0, "0.00000001", "1.5", "1.5", "-1.5"]),
            entity_type=choice([None] * 20 + ["mixer", "Mixer", "scam", "exchange"]),
            entity_name=choice([None, *FREE_TEXT_VALUES]),
        )
        for source, n_rows in {
            "rival": 300,
            "Rival é/2": 100,
            "own": 50,
            "undated": 5,
        }.items()
        for line_no in rng.sample(range(-40_000, 200_000), n_rows)
    ]
    competitor_export += [dict(source="blank", line_no=1)]
    return {
        "txns": add_duplicates(txns, "txn_id"),
        "accounts": accounts,
        "account_documents": add_duplicates(documents),
        "account_phones": add_duplicates(phones),
        "machines": [
            dict(machine_no=serial, label=choice([None, "Deli"])) for serial in SERIALS
        ],
        "sites": sites,
        "machine_groups": [
            dict(machine_id=machine_id, group_id=group_id)
            for machine_id, group_id in [
                (1, 15),
                (1, 15),
                (1, 7),
                (2, 15),
                (3, 15),
                (4, 7),
                (99, 15),
            ]
        ],
        "collections": add_duplicates(collections, "collection_id"),
        "deposit_sheet": add_duplicates(deposits, "row_id"),
        "case_log": add_duplicates(case_log, "row_id"),
        "case_requests": case_requests,
        "competitor_export": competitor_export,
    }
