"""Small review tables with edge-case rows. All texts, including the malformed ones, are synthetic."""

import datetime
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.functions.themes import BANKING_THEMES
from starsift.queries.tables import SCHEMAS
from tests.support import utc

NAN, INF = float("nan"), float("inf")
BANKS = [
    "Ash Bank",
    "ASH BANK",
    "Ash Bank ",
    "Élan, O'Neil & Co",
    "Quiet Bank",
    "Stranger",
]
APPS = ["app.ash", "app.ash", "app.elan", "APP.ASH", "app.stranger"]
PHRASES = [
    "login is slow",
    "Crashes with errors",
    "quick and easy",
    "the call center never helps",
    "transfer takes time",
    "takes  time",
    "not working",
    "not-working",
    "hidden fees and charges",
    "Please add dark mode! we need it",
    "best banks ever",
    "I cannot, gonna leave",
    "oes xes",
    "slow,bad",
    "see http://a.example/login @help #slow",
    "très unstable ጥሩ ነው",
    "𝓯𝓪𝓷𝓬𝔂 ｗｉｄｅ",
    "bad bad bad",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\xa0",
    "\x1c\u2028",
    "\u200b",
    "N/A",
    "null",
    '""',
    ' "a",\r\nb\\ ',
    "\r",
    "oes",
    "👍",
    "#",
]
RESPONSE_BODIES = [
    None,
    "",
    "[ ]",
    "null",
    '{"content": "not a list"}',
    '[{"content": "cut off"',
    '[{"content": "trailing"}] x',
    '[{"content": "twice"}][{}]',
    '[{"content": "beside a number"}, 1]',
    '[{"content": "beside a null"}, null]',
    "[{'content': 'single quotes'}]",
    '[{}, {"content": 5, "score": "5", "at": 20240101}, {"content": {"content": "nested"}, "score": 4.0}]',
    '[{"score": 2147483648, "at": "2024-02-30T10:00:00Z"}, {"score": -7, "at": "2024-03-01 10:00:00"}]',
]


def write_tables(data_dir, tables):
    """Write every table in SCHEMAS as Parquet; tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def config_tables():
    rules = [
        (10 * n, theme, [*keywords, None])
        for n, (theme, keywords) in enumerate(BANKING_THEMES.keywords.items())
    ]
    stop_words = "the and with not can bank app the doesn't".split()
    lemmas = {
        "crashes": "crash",
        "errors": "error",
        "banks": "bank",
        "fees": "fee",
        "oes": "o",
        "xes": "x",
    }
    return {
        "app_registry": [
            (30, BANKS[0], "app.ash"),
            (10, "L" * 101, "app.elan"),
            (20, BANKS[3], "app.elan"),
            (40, BANKS[2], "app.ash"),
            (50, BANKS[4], "app.quiet"),
        ],
        "banks": [
            (7, BANKS[0], "app.ash"),
            (2, BANKS[3], "app.elan"),
            (9, "Unused Bank", "app.unused"),
        ],
        "theme_rules": [
            (99, "Quotes \\ 'n' ${stuff}", ['"a",', "b\\", "b\\"]),
            (98, "Silent", []),
            *rules,
        ],
        "stop_words": [(word,) for word in stop_words],
        "word_lemmas": list(lemmas.items()),
        "sentiment_lexicon": [
            ("best", 1),
            ("easy", 1),
            ("quick", 2),
            ("bad", -1),
            ("slow", -1),
            ("not", -1),
        ],
    }


def edge_case_tables(num_rows=400):
    """Generate skewed tables: one bank has about a third of the rows, many of them duplicates of one review."""
    rng = random.Random(5)
    choice = rng.choice

    def random_text():
        if rng.random() < 0.15:
            return choice(EDGE_CASE_TEXTS)
        return choice([". ", " ", "\n", "\xa0"]).join(
            rng.choices(PHRASES, k=choice([1, 1, 2, 3, 3, 4]))
        )

    def random_timestamp():
        base = choice(
            [utc("2024-12-31T22:00"), utc("2025-01-30T05:00"), utc("2025-03-31T23:00")]
        )
        return base + datetime.timedelta(
            minutes=30 * rng.randrange(30), microseconds=choice([0, 0, 0, 1])
        )

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_rating():
        return maybe_null(choice([1, 1, 2, 3, 4, 5, 5, 5, 0, 6, -1]))

    def random_label():
        return choice(
            ["POSITIVE"] * 5 + ["NEGATIVE"] * 8 + [None, "negative", "x" * 51]
        )

    def random_score():
        return choice(
            [None, NAN, INF, 0.5, 0.57, 0.99995, 0.12345, 0.0, 9.99995]
            + [rng.uniform(0.5, 1)] * 25
        )

    def random_bank():
        return choice(BANKS[:1] * 2 + BANKS[:4] + BANKS[5:])

    def random_body():
        utc_offsets = ["Z", "", "+03:00", "-09:30"]
        records = [
            {
                "content": random_text(),
                "score": random_rating(),
                "at": f"{random_timestamp():%Y-%m-%dT%H:%M:%S}{choice(utc_offsets)}",
                "extra": [{}],
            }
            for _ in range(rng.randrange(1, 5))
        ]
        return json.dumps(records, ensure_ascii=choice([True, False]))

    def random_keys():
        return rng.sample(range(-5, 10**12), num_rows)

    hot_review = ("login is slow", 1, utc("2025-01-30T06:00"))
    responses = [
        (
            n,
            choice(APPS),
            choice(["en"] * 8 + ["EN"]),
            "us",
            random_timestamp(),
            choice([None] * 8 + ["timed out", ""]),
            body,
        )
        for n, body in enumerate(
            rng.sample(RESPONSE_BODIES * 3, len(RESPONSE_BODIES) * 3)
            + [random_body() for _ in range(40)]
        )
    ]
    return {
        **config_tables(),
        "fetch_responses": responses + responses[::3],
        "review_feed": [
            (
                key,
                maybe_null(choice(["", "hot", f"r{rng.randrange(150)}", f"r{key}"])),
                choice(APPS),
                "en",
            )
            + (
                choice(["us"] * 8 + ["US"]),
                *choice(
                    [hot_review]
                    + [(random_text(), random_rating(), maybe_null(random_timestamp()))]
                    * 4
                ),
            )
            + (
                maybe_null(choice(["3.9", "3.10", "3.10 "])),
                random_timestamp() + datetime.timedelta(days=1),
            )
            for key in random_keys()
        ],
        "raw_reviews": [
            (
                key,
                *choice(
                    [hot_review]
                    + [(random_text(), random_rating(), maybe_null(random_timestamp()))]
                    * 2
                ),
                choice(["A", "B"]),
                random_bank(),
            )
            for key in random_keys()
        ],
        "scored_reviews": [
            (
                key,
                choice([hot_review[0], random_text(), random_text(), random_text()]),
                random_rating(),
                maybe_null(random_timestamp().date()),
                "A",
                random_bank(),
                random_label(),
                random_score(),
            )
            for key in random_keys()
        ]
        + [
            (
                -9,
                " ".join(f"w{n % 900}x" for n in range(3000)),
                1,
                None,
                "A",
                "Wordy Bank",
                "NEGATIVE",
                0.9,
            )
        ]
        + [(-8, None, None, None, "A", "Mute Bank", None, None)],
        "staged_reviews": [
            (
                key,
                maybe_null(choice([3, rng.randrange(300), rng.randrange(300)])),
                random_text(),
            )
            + (
                choice(
                    [1.0, 2.9, -0.9, 5.0, 2147483647.9] * 4
                    + [None, NAN, INF, 2147483648.0, -2147483649.0]
                ),
            )
            + (
                choice(
                    ["2025-01-30"] * 20
                    + [
                        None,
                        "2025-1-30",
                        "2025-02-30",
                        "2025-01-30\n",
                        "2025-01-30T00:00",
                    ]
                ),
            )
            + (
                choice(["A"] * 12 + [None, "👍" * 50, "x" * 51]),
                random_bank(),
                random_label(),
                random_score(),
            )
            for key in random_keys()
        ],
        "warehouse_reviews": [
            (
                n,
                choice([7, 7, 2, None, 404]),
                random_text() or "",
                random_rating() or 0,
                random_timestamp().date(),
                random_label(),
            )
            + (
                maybe_null(
                    choice(
                        [
                            Decimal("0.5000"),
                            Decimal("0.5001"),
                            Decimal("-0.9000"),
                            Decimal("0"),
                        ]
                    )
                ),
                "A",
            )
            for n in range(0, 200, 2)
        ],
    }
